"""Small, randomly generated synthetic input tables that consist mostly of edge cases.

Ids are drawn from small pools, so pages appear in multiple tables, workbooks share blocks and
tables, relations and block trees contain cycles, and versions tie. Some JSON is deliberately
malformed. A few well-formed rows ensure that every job produces output for any seed.
"""

import json
from pathlib import Path
from random import Random

from pageloom.template import ENTITIES, TEMPLATE
from tests import builders as b

WORKBOOKS = [f"w{n}" for n in range(9)]
TABLE_NAMES = [
    *TEMPLATE,
    "LeetCode Problems",
    "",
    "roles",
    " Roles\t",
    "a/b=%",
    "Übung",
    "x" * 300,
]
TEXTS = [
    "Acme",
    " acme ",
    "ÉCOLE",
    "école",
    "",
    "007",
    "a|b",
    "@Ann",
    "🙂",
    'q"\\\n',
    "null",
]
TEXTS += ["\tOffer Evaluation ", "Offer Evaluation"]
EDGE_CASE_NAMES = [
    "id",
    "created time",
    "workbook_id",
    "a b",
    "a_b",
    "a'_b",
    "URL",
    "Url",
    "Q&A",
    "QA",
    "",
]
EDGE_CASE_NAMES += [
    "v1.2 `x`",
    "Ä",
    "ä",
    "Notes",
    "Name'",
    "Description",
    "entity",
    "back\\slash",
    "${x}",
]
PROPERTY_TYPES = [
    "title",
    "rich_text",
    "relation",
    "select",
    "date",
    "people",
    "files",
    "url",
    "number",
]
PROPERTY_TYPES += ["checkbox", "formula", "status"]
EDIT_HOURS = [0, 0.25, 0.5, 1.0001, 218.5, 222.99999, 1500]

WELL_FORMED_PAGES = [
    b.page("Market Compensation", "quote", {"Market Base": b.number(80)}),
    b.page("Roles", "paid", {"Market Compensation": b.links("quote")}),
    b.page("Interviews", "held", {"Outcome": b.select("Passed")}),
]
WELL_FORMED_STUDENTS = [
    b.parent_row(
        "student_id",
        student_id,
        {"Cohort": b.select("Fall"), "Workbooks": b.links(*workbook_ids)},
    )
    for student_id, workbook_ids in {"one": ["w0", "w1", "w0"], "two": ["w0"]}.items()
]
WELL_FORMED_BLOCKS = [
    *b.block_tree(
        "tidy", {f"t{index}": name for index, name in enumerate(TABLE_NAMES)}
    ),
    b.response("tidy", [b.block("drills", "child_database", "Exercises")], page_no=1),
    b.response(
        "drill",
        [b.block(block_id, "child_database", "Offers") for block_id in ("o2", "o1")],
    ),
]
WELL_FORMED_RESULTS = [
    b.response("drills", [b.result("drill", {"Name": b.title("Offer Evaluation\n")})])
]


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    rng = Random(seed)
    return b.write_input_tables(
        data_dir,
        table_pages=_with_duplicates(rng, _table_pages(rng) + WELL_FORMED_PAGES),
        query_responses=_with_duplicates(
            rng, _query_responses(rng) + WELL_FORMED_RESULTS
        ),
        block_responses=_with_duplicates(
            rng, _block_responses(rng) + WELL_FORMED_BLOCKS
        ),
        workbooks=_with_duplicates(rng, _workbooks() + [b.workbook("tidy")]),
        students=_with_duplicates(rng, _students(rng) + WELL_FORMED_STUDENTS),
        sync_checkpoints=[
            (f"t{n}", rng.choice([None, b.at(0.25), b.at(0.55), b.at(220)]))
            for n in range(0, 40, 2)
        ],
        warehouse_rows=_warehouse_rows(rng),
        export_lines=_export_lines(rng),
        entity_columns=[
            (table.name, column.name, column.kind, column.target, column.dropped)
            for table in TEMPLATE.values()
            for column in table.fields
        ],
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_choices(rng, options):
    return rng.choices(options, k=rng.choice([0, 1, 1, 1, 1, 2, 2, 3]))


def _page_ids(table_name):
    return [f"{table_name[:14]}#{n}" for n in range(7)] + ["everywhere"]


def _random_property(rng, property_type, target="Roles"):
    if property_type == "relation":
        return b.links(
            *_random_choices(rng, [*_page_ids(target), "nowhere"]),
            has_more=rng.random() < 0.2,
        )
    attachments = [
        {"name": "é.pdf", "type": "file", "file": {"url": "f"}},
        {"type": "external", "external": {"url": "e"}, "name": ""},
    ]
    payloads = {
        "title": [b.fragments(_random_choices(rng, TEXTS))],
        "rich_text": [b.fragments(_random_choices(rng, TEXTS))],
        "select": [None, {"name": "Passed"}, {"name": "Failed"}, {"name": "passed"}],
        "date": [None, {"start": "2024-06-02T23:30:00-05:00"}, {"start": "2024-06-03"}],
        "people": [
            _random_choices(
                rng, [{"name": "Kim"}, {"name": "kim"}, {"name": ""}, {"id": "u"}]
            )
        ],
        "files": [_random_choices(rng, attachments)],
        "url": [None, "", "https://example.org/?a=1"],
        "number": [None, 0, -2, 0.1, 3, 125000.5, 1e21],
        "checkbox": [True, False],
    }
    return b.prop(
        property_type,
        rng.choice(payloads.get(property_type, [None, {"name": "x", "number": 1}])),
    )


def _random_properties(rng, table_name):
    fields = TEMPLATE.get(table_name, TEMPLATE["Levels"]).fields
    items = [
        (
            (
                column.name.replace("_", " "),
                _random_property(rng, column.kind, column.target),
            )
            if rng.random() < 0.93
            else (column.name, _random_property(rng, rng.choice(PROPERTY_TYPES[1:])))
        )
        for column in fields
        if rng.random() < 0.95
    ]
    names = rng.sample(EDGE_CASE_NAMES, rng.choice([0, 0, 2, 8]))
    items += [
        (name, _random_property(rng, rng.choice(PROPERTY_TYPES[1:]))) for name in names
    ]
    rng.shuffle(items)
    return dict(items)


def _maybe_corrupt_json(rng, value, probability):
    valid = json.dumps(value, ensure_ascii=rng.random() < 0.5)
    corrupted = [
        None,
        "",
        "null",
        "{}",
        f"[{valid}]",
        valid[:-1],
        valid[:9],
        valid + " x",
        valid * 2,
    ]
    return (
        rng.choice(corrupted)
        if rng.random() < probability
        else rng.choice([valid, f" {valid}\n"])
    )


def _table_pages(rng):
    return [
        b.page(
            name,
            page_id,
            _maybe_corrupt_json(rng, _random_properties(rng, name), 0.08),
            edited=rng.choice(EDIT_HOURS),
            fetch=fetch_id + (10 * index if page_id == "everywhere" else 0),
            workbook=rng.choice(["w0", "w0", "w0", "w1", "w2"]),
        )
        for index, name in enumerate(TABLE_NAMES)
        for page_id in _page_ids(name)[1:]
        for fetch_id in rng.sample(range(1, 6), rng.choice([1, 1, 2, 5]))
    ]


def _paginated_responses(rng, source_id, fetch_id, items, error_rate):
    boundaries = sorted(rng.choices(range(len(items) + 1), k=rng.choice([0, 0, 1, 3])))
    chunks = [
        items[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(items)])
    ]
    for page_no, chunk in enumerate(chunks):
        has_more = (page_no < len(boundaries)) != (rng.random() < error_rate)
        body = {
            "results": chunk,
            "has_more": has_more,
            "next_cursor": rng.choice([None, f"c{page_no}"]),
        }
        status = rng.choice([None, 429]) if rng.random() < error_rate else 200
        if rng.random() < error_rate or status == 429:
            body = rng.choice(
                [
                    {"code": "slow_down"},
                    {"results": None},
                    {"results": "x", "code": "y"},
                ]
            )
        if rng.random() >= error_rate:
            raw_body = _maybe_corrupt_json(rng, body, error_rate)
            yield b.response(
                source_id, raw_body, page_no, fetch=fetch_id, status=status
            )


def _query_responses(rng):
    def make_result(name):
        result = b.result(
            rng.choice(_page_ids(name)),
            _random_properties(rng, name),
            rng.choice(EDIT_HOURS),
        )
        if rng.random() < 0.1:
            del result[rng.choice(list(result))]
        elif rng.random() < 0.1:
            result["last_edited_time"] = "2024-03-01T06:00:00.000+05:30"
        return result

    return [
        row
        for index, name in enumerate(
            [*TABLE_NAMES, "Roles", "Exercises", "Action Items"]
        )
        for fetch_id in rng.sample([4, 5, 6], rng.choice([1, 2, 3]))
        for row in _paginated_responses(
            rng, f"t{index}", fetch_id, [make_result(name) for _ in range(4)], 0.05
        )
    ]


def _block_responses(rng):
    names = [*TABLE_NAMES, "Roles", "Exercises"]
    tables = [
        b.block(f"t{index}", "child_database", name) for index, name in enumerate(names)
    ]
    tables.append(b.block("t3", "child_database", "Renamed"))
    layouts = [b.block(f"l{n}", "column_list", has_children=n > 0) for n in range(6)]
    columns = [b.block(f"c{n}", "column") for n in range(6)]
    source_pages = [
        b.block(f"s{n}", "child_page", "Source Data" if n else "Source data")
        for n in range(6)
    ]
    noise_blocks = [
        b.block("p", "paragraph"),
        {"id": "c1"},
        b.block("w1", "toggle", has_children=False),
    ]
    candidates = {
        name: layouts + tables[:2] * 2 + tables[-2:] + noise_blocks
        for name in WORKBOOKS[:-1]
    }
    candidates |= {item["id"]: columns + noise_blocks for item in layouts}
    candidates |= {item["id"]: source_pages + noise_blocks for item in columns}
    children_by_parent = {
        parent: rng.choices(options, k=5) for parent, options in candidates.items()
    }
    children_by_parent |= {
        item["id"]: rng.choices(tables + noise_blocks, k=rng.choice([0, 30, 60]))
        for item in source_pages
    }
    return [
        row
        for parent, items in children_by_parent.items()
        for fetch_id in rng.sample([4, 5], rng.choice([1, 2]))
        for row in _paginated_responses(
            rng, parent, fetch_id, rng.sample(items, len(items) * 4 // 5), 0.02
        )
    ]


def _workbooks():
    titles = [["Mine"], [], ["unassigned"], ["A", "Unassigned"], ["@Unassigned 3"]]
    rows = [b.workbook(key, *parts) for key, parts in zip(WORKBOOKS, titles)]
    return rows + [
        b.parent_row("workbook_id", key, '{"Title":') for key in WORKBOOKS[len(rows) :]
    ]


def _students(rng):
    def make_properties():
        return {
            "Name": _random_property(rng, "title"),
            "Universal ID": _random_property(rng, "rich_text"),
            "Cohort": b.select(rng.choice([None, "Spring", "Spring", "Fall"])),
            "Workbooks": b.links(
                *_random_choices(rng, ["w0", "w1", "w3", "w5", "unknown"])
            ),
        }

    return [
        b.parent_row(
            "student_id", f"u{n}", _maybe_corrupt_json(rng, make_properties(), 0.1)
        )
        for n in range(8)
    ]


def _random_record(rng):
    entity = rng.choice(
        ["Roles", "Offers", "Companies", "Companies", "ResumesProfiles"]
    )
    return {
        "entity": rng.choice([entity] * 9 + [entity.lower(), "MarketCompensation"]),
        "workbook_id": "w",
        "CompaniesID": rng.choice([None, "a", "b"]),
        "CompaniesName": rng.choice([None, "Acme", "Acme "]),
        f"{entity}ID": rng.choice([None, *"abcdef"]),
        f"{entity}_last_edited_time": rng.choice(
            [None, *(f"2024-0{n}" for n in range(1, 7))]
        ),
        "Base_Salary": rng.choice([None, 1, 2.5]),
        "Assigned_By": rng.choice([None, [], ["Kim", None]]),
    }


def _warehouse_rows(rng):
    entity_fields = [
        f"{e.lower()}{suffix} string"
        for e in ENTITIES
        for suffix in ("id", "_last_edited_time")
    ]
    string_columns = [
        "entity",
        "workbook_id",
        "studentuniversalid",
        "companiesname",
        "title",
        "stage",
    ]
    other_fields = [
        "load_id bigint",
        "base_salary double",
        "assigned_by array<string>",
        "done boolean",
    ]
    rows = [
        {name.lower(): value for name, value in _random_record(rng).items()}
        | {"load_id": rng.choice([1, 2, 9])}
        for _ in range(90)
    ]
    schema = ", ".join(
        [*other_fields, *(f"{name} string" for name in string_columns), *entity_fields]
    )
    return b.arrow_table(schema, _with_duplicates(rng, rows))


def _export_lines(rng):
    overrides = [
        {"Equity": 1},
        {"EQUITY": "much"},
        {"equity": "1", "Equity": None},
        {"Referral": True, "Due_Date": "2024-01-01"},
        {"Due_Date": 5, "Never": None},
        {"Base_Salary": "12k"},
        {"Ä": 1, "ä": "x", "a.b`c": {"k": [1]}, "": [1, "x"]},
        {"load_id": 99, "_page_id": "x", "fields": 1},
        {"entity": None},
    ]
    batches = {3: ["", None, "  ", "oops"]}
    for load_id in range(4, 14):
        batch_overrides = [{}, {}, *rng.sample(overrides, 2)]
        batches[load_id] = [
            _maybe_corrupt_json(
                rng, _random_record(rng) | rng.choice(batch_overrides), 0.15
            )
            for _ in range(12)
        ]
    return b.export_lines(batches | {20: batches[4]})
