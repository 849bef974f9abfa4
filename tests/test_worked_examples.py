"""Test jobs on small synthetic job search datasets against hand-computed rows and schemas."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from pageloom.jobs import get_all_jobs
from tests import builders as b
from tests.builders import (
    at,
    row_multiset,
    block,
    links,
    number,
    prop,
    response,
    result,
    select,
    text,
    title,
)

DAY = "2024-03-01T00:00:00"


def page(table_name, page_id, name=None, edited=0, fetch=1, workbook="w", **columns):
    title_prop = (
        {}
        if name is None
        else {"Title" if table_name == "Roles" else "Name": title(name)}
    )
    return b.page(table_name, page_id, title_prop | columns, edited, fetch, workbook)


def task(page_id, name, assigners, due_date, done, workbook="w"):
    people = prop("people", [{"id": "u", "name": assigner} for assigner in assigners])
    columns = {
        "Assigned By": people,
        "Due Date": prop("date", due_date and {"start": due_date}),
    }
    return page(
        "Action Items",
        page_id,
        name,
        workbook=workbook,
        Done=prop("checkbox", done),
        **columns
    )


def student(name, cohort, *workbook_ids):
    columns = {
        "Name": title(name),
        "Cohort": select(cohort),
        "Workbooks": links(*workbook_ids),
    }
    return b.parent_row("student_id", name.lower(), columns)


def note(block_id, *text_parts, kind="paragraph"):
    return {
        "id": block_id,
        "type": kind,
        "has_children": False,
        kind: {"rich_text": b.fragments(text_parts)},
    }


SEARCH_INPUTS = {
    "students": [
        student("Ann", "A", "w", "w"),
        student("Bo", "A", "w", "v"),
        student("Cy", None),
    ],
    "table_pages": [
        page("Companies", "c1", "Acme"),
        page("Companies", "c2", " ACME ", workbook="v"),
        page("Companies", "c3", "Idle"),
        page("Market Compensation", "m1", Market_Base=number(100)),
        page("Market Compensation", "m2", Market_Base=number(200)),
        page("Market Compensation", "m3", Market_Base=number(0)),
        page(
            "Roles",
            "r1",
            "Dev",
            edited=2,
            Company=links("c1", "c1"),
            Domain=links("leaf", "side"),
            Market_Compensation=links("m1", "m1", "m2", "m3"),
            Requirements_Satisfied_by_Role=links("q1"),
        ),
        page(
            "Roles",
            "r2",
            "Ops",
            edited=5,
            Company=links("c1", "gone"),
            Domain=links("leaf"),
        ),
        page(
            "Roles",
            "r3",
            "Far",
            workbook="v",
            Company=links("c2"),
            Domain=links("ring1"),
        ),
        page("Domains", "root", "Tech"),
        page("Domains", "side", "Web", Parents=links("root")),
        page("Domains", "leaf", "CSS", Parents=links("root", "side")),
        page("Domains", "ring1", "Egg", Parents=links("ring2")),
        page("Domains", "ring2", "Hen", Parents=links("ring1")),
        page("Requirements", "q1", Roles_Satisfying=links("r1", "r2", "r3")),
        page("Requirements", "q2", Roles_Satisfying=links("r2")),
        page(
            "Offers",
            "o1",
            Role=links("r1"),
            Base_Salary=number(120),
            Accepted=prop("checkbox", True),
        ),
        page(
            "Offers",
            "o2",
            workbook="v",
            Role=links("r3", "gone"),
            Base_Salary=number(300),
        ),
        page("Interview Rounds", "phone", "Phone"),
        page(
            "Interviews",
            "i1",
            Round=links("phone"),
            Outcome=select("Passed"),
            Prep_Hours=number(4),
        ),
        page(
            "Interviews",
            "i2",
            Round=links("phone"),
            Outcome=select("Failed"),
            Role=links("r1", "r2"),
        ),
        page("Behavioral Patterns", "grit", "Grit", Description=text("Keep on")),
        page("Behavioral Patterns", "calm", "Calm"),
        page("Behavioral Problems", "p1", "Outage", Pattern=links("grit", "gone")),
        page("Behavioral Problems", "p2", "Delay", Pattern=links("grit")),
        page(
            "Question Retrospectives",
            "x1",
            "Both",
            Self_Rating=number(3),
            Behavioral_Problem_Equivalent=links("p1", "p2"),
        ),
        page("Question Retrospectives", "x2", "Neither"),
        task("a1", "Apply", ["Kim", "Kim", "Lee"], "2024-06-02T23:00:00-08:00", False),
        task("a2", None, ["Kim"], "2024-01-01", True, workbook="v"),
        task("a3", "Nobody's", ["Lee"], None, False, workbook="unowned"),
    ],
}

FILES = [{"name": "cv", "type": "external", "external": {"url": "u"}}, {"type": "file"}]
DRIFT_INPUTS = {
    "entity_columns": [
        ("Roles", "Title", "title", None, False),
        ("Roles", "Size", "number", None, False),
    ],
    "table_pages": [
        page("Roles", "r", "First", edited=1, fetch=3, Size=number(1)),
        page(
            "Roles",
            "r",
            "Second",
            edited=2,
            fetch=2,
            Size=text("one"),
            Company=links("c", "gone"),
        ),
        page(
            "Roles",
            "s",
            "Other",
            id=text("own"),
            **{"a b": number(1), "a_b": number(2)}
        ),
        page(
            "Companies",
            "c",
            workbook="v",
            Roles=links("s", has_more=True),
            Files=prop("files", FILES),
            FILES=prop("files", []),
            Age=prop("formula", {}),
        ),
    ],
}

NOTES = [
    note("n1", "Hi ", "@Kim", kind="heading_1"),
    block("sub", "child_page", "Notes"),
    note("n4", ""),
]
LANDING_INPUTS = {
    "entity_columns": [
        (name, "Name", "title", None, False)
        for name in ("Roles", "Companies", "Levels")
    ],
    "workbooks": [b.workbook("w"), b.workbook("spare", "Unassigned")],
    "block_responses": [
        *b.block_tree("w", {"firms": "Companies", "jobs": "Roles", "old": "Levels"})[
            1:
        ],
        response("w", [block("w-layout", "column_list"), *NOTES]),
        response("sub", [note("n2", "Deep"), NOTES[0]]),
        response("n2", [note("n3", "Deeper"), NOTES[1]]),
        response("n4", [note("n2", "Deep"), note("n5", "Last", kind="to_do")]),
        response("firms", [note("hidden", "In a table")]),
        response("spare", [note("unread", "Not in use")]),
        response(
            "w-source",
            [
                block(table_id, "child_database", name)
                for table_id, name in {
                    "firms": "Companies",
                    "more": "Companies",
                    "jobs": "roles ",
                }.items()
            ],
            fetch=2,
        ),
    ],
    "query_responses": [
        response(
            "firms",
            [result("c", {"Name": title(" Offer Evaluation\t")}, edited=1)],
            fetch=2,
        ),
        response("more", [], fetch=2),
    ],
    "table_pages": [
        page("Companies", "c"),
        page("Roles", "r", Company=links("c")),
        page("Offers", "o", Role=links("r")),
        page("Requirements", "q", Roles_Satisfying=links("r")),
    ],
}

STORED_SCHEMA = (
    "load_id bigint, entity string, companiesid string, companies_last_edited_time string,"
    " companiesname string, rolesid string, roles_last_edited_time string"
)
STORED_ROWS = [
    (1, "Companies", "c", "1", "Old"),
    (2, "Companies", "c", "2", "New"),
    *(
        (load_id, "Roles", "c", None, name, "r", "1")
        for load_id, name in [(1, "Old")] * 2 + [(3, None)] * 2
    ),
]

# Job name -> (input dataset name, expected schema, expected rows).
EXAMPLES = {
    "student_target_companies": (
        "search",
        "student_id string, CompaniesID string, StudentName string, CompaniesName string,"
        " roles bigint, latest_role_edit timestamp",
        [
            ("ann", "c1", "Ann", "Acme", 2, at(5)),
            ("bo", "c1", "Bo", "Acme", 2, at(5)),
            ("bo", "c2", "Bo", " ACME ", 1, at(0)),
        ],
    ),
    "student_search_funnel": (
        "search",
        "student_id string, Cohort string, roles bigint, interviews bigint,"
        " passed_interviews bigint, offers bigint, accepted_offers bigint, best_salary double",
        [
            ("ann", "A", 2, 2, 1, 1, 1, 120),
            ("bo", "A", 3, 2, 1, 2, 1, 300),
            ("cy", None, 0, 0, 0, 0, 0, None),
        ],
    ),
    "offers_against_market": (
        "search",
        "offer_id string, role_id string, workbook_id string, Title string, Base_Salary double,"
        " quotes bigint, market_base double, pay_ratio double",
        [
            ("o1", "r1", "w", "Dev", 120, 2, 150, 0.8),
            ("o2", "r3", "v", "Far", 300, 0, None, None),
        ],
    ),
    "best_fitting_roles": (
        "search",
        "workbook_id string, fit_rank int, role_id string, Title string, satisfied bigint,"
        " coverage double",
        [("w", 1, "r2", "Ops", 2, 1.0), ("w", 2, "r1", "Dev", 1, 0.5)],
    ),
    "action_items_by_assigner": (
        "search",
        "assigner string, assigned_items bigint, workbooks bigint, open_items bigint,"
        " overdue_items bigint, oldest_due_day string",
        [("Kim", 2, 2, 1, 1, "2024-06-02"), ("Lee", 2, 2, 2, 1, "2024-06-02")],
    ),
    "company_demand": (
        "search",
        "company_key string, company_pages bigint, workbooks bigint, roles bigint,"
        " interviews bigint, offers bigint",
        [("acme", 2, 2, 3, 1, 2), ("idle", 1, 1, 0, 0, 0)],
    ),
    "interview_round_results": (
        "search",
        "Cohort string, round_name string, interviews bigint, passed bigint, failed bigint,"
        " pass_rate double, mean_prep_hours double",
        [("A", "Phone", 2, 1, 1, 0.5, 4.0)],
    ),
    "behavioral_pattern_practice": (
        "search",
        "pattern_id string, workbook_id string, pattern_name string, problems bigint,"
        " retrospectives bigint, mean_rating double",
        [("grit", "w", "Grit", 2, 1, 3.0), ("calm", "w", "Calm", 0, 0, None)],
    ),
    "domain_role_rollup": (
        "search",
        "domain_id string, workbook_id string, domain_name string, subdomains bigint,"
        " direct_roles bigint, total_roles bigint",
        [
            ("root", "w", "Tech", 2, 0, 2),
            ("side", "w", "Web", 1, 1, 2),
            ("leaf", "w", "CSS", 0, 2, 2),
            ("ring1", "w", "Egg", 1, 1, 1),
            ("ring2", "w", "Hen", 1, 0, 1),
        ],
    ),
    "gold_behavioral_problems": (
        "search",
        "BehavioralProblemsID string, BehavioralProblems_created_time string,"
        " BehavioralProblems_last_edited_time string, workbook_id string,"
        " BehavioralProblemsName string, Pattern string, BehavioralPatternsID string,"
        " BehavioralPatternsName string, BehavioralPatternsDescription string",
        [
            ("p1", DAY, DAY, "w", "Outage", "grit", "grit", "Grit", "Keep on"),
            ("p1", DAY, DAY, "w", "Outage", "gone", None, None, None),
            ("p2", DAY, DAY, "w", "Delay", "grit", "grit", "Grit", "Keep on"),
        ],
    ),
    "retrospectives_with_problem": (
        "search",
        "QuestionRetrospectivesID string, QuestionRetrospectives_created_time string,"
        " QuestionRetrospectives_last_edited_time string, workbook_id string,"
        " QuestionRetrospectivesName string, Behavioral_Problem_Equivalent string,"
        " BehavioralProblemsID string, BehavioralProblemEquivalent string",
        [
            ("x1", DAY, DAY, "w", "Both", "p1", "p1", "Outage"),
            ("x1", DAY, DAY, "w", "Both", "p2", "p2", "Delay"),
            ("x2", DAY, DAY, "w", "Neither", None, None, None),
        ],
    ),
    "student_action_items": (
        "search",
        "StudentUniversalID string, StudentName string, workbook_id string, id string,"
        " created_time string, last_edited_time string, Name string, Assigned_By string,"
        " Due_Date string, Done boolean",
        [
            (
                None,
                name,
                "w",
                "a1",
                DAY,
                DAY,
                "Apply",
                "Kim|Kim|Lee",
                "2024-06-02T23:00:00-08:00",
                False,
            )
            for name in ("Ann", "Ann", "Bo")
        ],
    ),
    "page_version_history": (
        "drift",
        "table_name string, page_id string, valid_from timestamp, valid_to timestamp,"
        " version_no int, workbook_id string, label string, first_fetch_id bigint,"
        " landed_late boolean",
        [
            ("Roles", "r", at(1), at(2), 1, "w", "First", 3, True),
            ("Roles", "r", at(2), None, 2, "w", "Second", 2, False),
            ("Roles", "s", at(0), None, 1, "w", "Other", 1, False),
            ("Companies", "c", at(0), None, 1, "v", None, 1, False),
        ],
    ),
    "page_value_changes": (
        "drift",
        "table_name string, page_id string, edited_at timestamp, column_name string,"
        " old_text string, new_text string, old_number double, new_number double,"
        " old_flag boolean, new_flag boolean",
        [
            ("Roles", "r", at(2), "Title", "First", "Second", None, None, None, None),
            ("Roles", "r", at(2), "Size", None, "one", 1.0, None, None, None),
            ("Roles", "r", at(2), "Company", None, "c|gone", None, None, None, None),
        ],
    ),
    "relation_edges": (
        "drift",
        "table_name string, page_id string, column_name string, pos int, workbook_id string,"
        " target_id string, target_table string, link_state string",
        [
            ("Roles", "r", "Company", 0, "w", "c", "Companies", "foreign"),
            ("Roles", "r", "Company", 1, "w", "gone", None, "dangling"),
            ("Companies", "c", "Roles", 0, "v", "s", "Roles", "foreign"),
        ],
    ),
    "back_reference_mismatches": (
        "drift",
        "link_name string, from_id string, to_id string, listed_by string, other_list_cut boolean",
        [
            ("role_company", "r", "c", "forward", True),
            ("role_company", "s", "c", "reverse", False),
        ],
    ),
    "template_column_check": (
        "drift",
        "workbook_id string, table_name string, column_name string, pages bigint,"
        " missing_pages bigint, retyped_pages bigint, found_kind string",
        [("w", "Roles", "Size", 2, 1, 1, "rich_text")],
    ),
    "property_name_clashes": (
        "drift",
        "workbook_id string, table_name string, column_name string, reason string, pages bigint",
        [
            ("w", "Roles", "id", "system", 1),
            ("w", "Roles", "a_b", "cleaned", 1),
            ("v", "Companies", "Files", "case", 1),
            ("v", "Companies", "FILES", "case", 1),
        ],
    ),
    "gold_column_names": (
        "drift",
        "table_name string, column_name string, entity string, gold_name string, clashes boolean",
        [
            ("Roles", "id", "Roles", "RolesID", False),
            ("Roles", "created_time", "Roles", "Roles_created_time", False),
            ("Roles", "last_edited_time", "Roles", "Roles_last_edited_time", False),
            *(
                ("Roles", name, "Roles", name, False)
                for name in ("workbook_id", "Title", "Size", "Company", "a_b")
            ),
        ],
    ),
    "discover_properties": (
        "drift",
        "table_name string, column_name string, kind string, supported boolean, pages bigint,"
        " workbooks bigint",
        [
            ("Roles", "Title", "title", True, 2, 1),
            ("Roles", "Size", "rich_text", True, 1, 1),
            ("Roles", "Company", "relation", True, 1, 1),
            ("Roles", "id", "rich_text", True, 1, 1),
            ("Roles", "a_b", "number", True, 1, 1),
            ("Companies", "Roles", "relation", True, 1, 1),
            ("Companies", "Files", "files", True, 1, 1),
            ("Companies", "FILES", "files", True, 1, 1),
            ("Companies", "Age", "formula", False, 1, 1),
        ],
    ),
    "file_attachments": (
        "drift",
        "table_name string, page_id string, column_name string, pos int, workbook_id string,"
        " file_name string, file_type string, url string",
        [
            ("Companies", "c", "Files", 0, "v", "cv", "external", "u"),
            ("Companies", "c", "Files", 1, "v", None, "file", None),
        ],
    ),
    "catalog_changes": (
        "landing",
        "workbook_id string, table_id string, change_type string, old_name string, new_name string",
        [
            ("w", "more", "added", None, "Companies"),
            ("w", "old", "removed", "Levels", None),
            ("w", "jobs", "renamed", "Roles", "roles "),
        ],
    ),
    "template_table_check": (
        "landing",
        "workbook_id string, table_name string, finding string, copies bigint, likely_table string",
        [
            ("w", "Companies", "doubled", 2, None),
            ("w", "Roles", "missing", 0, None),
            ("w", "Levels", "missing", 0, None),
            ("w", "roles ", "unknown", 1, "Roles"),
        ],
    ),
    "gold_pages_to_refresh": (
        "landing",
        "entity string, page_id string, workbook_id string, hops int",
        [("Companies", "c", "w", 0), ("Roles", "r", "w", 1), ("Offers", "o", "w", 2)],
    ),
    "find_page_by_title": (
        "landing",
        "table_id string, page_id string",
        [("firms", "c"), ("more", None)],
    ),
    "extract_block_text": (
        "landing",
        "workbook_id string, block_id string, text_no int, depth int, block_type string,"
        " page_id string, page_title string, block_text string",
        [
            ("w", "n1", 1, 1, "heading_1", None, None, "Hi @Kim"),
            ("w", "n2", 2, 2, "paragraph", "sub", "Notes", "Deep"),
            ("w", "n3", 3, 3, "paragraph", "sub", "Notes", "Deeper"),
            ("w", "n5", 4, 2, "to_do", None, None, "Last"),
        ],
    ),
    "latest_version_per_page": (
        "stored",
        "entity string, page_id string, latest_version string, versions bigint, total_rows bigint,"
        " superseded_rows bigint",
        [("Companies", "c", "2", 2, 2, 1), ("Roles", "r", "1", 1, 4, 0)],
    ),
    "remove_replayed_rows": (
        "stored",
        "entity string, page_id string, version_time string, first_load_id bigint, loads bigint,"
        " kept_rows bigint, removed_rows bigint",
        [("Roles", "r", "1", 1, 2, 2, 2)],
    ),
    "warehouse_stale_lookups": (
        "stored",
        "entity string, page_id string, companiesid string, stored_name string,"
        " current_name string, stale_rows bigint",
        [("Roles", "r", "c", "Old", "New", 2), ("Roles", "r", "c", None, "New", 2)],
    ),
    "warehouse_column_fill": (
        "stored",
        "entity string, column_name string, filled_rows bigint, entity_rows bigint,"
        " fill_rate double, table_rows bigint, table_columns int",
        [
            *(
                ("Companies", name, 2, 2, 1, 6, 7)
                for name in ("load_id", "entity", "companiesid")
            ),
            ("Companies", "companies_last_edited_time", 2, 2, 1, 6, 7),
            ("Companies", "companiesname", 2, 2, 1, 6, 7),
            *(
                ("Roles", name, 4, 4, 1, 6, 7)
                for name in ("load_id", "entity", "companiesid", "rolesid")
            ),
            ("Roles", "roles_last_edited_time", 4, 4, 1, 6, 7),
            ("Roles", "companiesname", 2, 4, 0.5, 6, 7),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory):
    """Run the selected jobs in a thread pool and yield (schema, rows) futures keyed by job name."""
    warehouse_inputs = {"warehouse_rows": b.arrow_table(STORED_SCHEMA, STORED_ROWS)}
    inputs = {
        "search": SEARCH_INPUTS,
        "drift": DRIFT_INPUTS,
        "landing": LANDING_INPUTS,
        "stored": warehouse_inputs,
    }
    input_dirs = {
        name: b.write_input_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in inputs.items()
    }
    jobs = get_all_jobs()

    def run_job(name):
        result_df = jobs[name](spark, input_dirs[EXAMPLES[name][0]])
        return ", ".join(map(" ".join, result_df.dtypes)), row_multiset(result_df)

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "worked" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_schema_and_rows(name, worked):
    schema, rows = worked[name].result()
    assert schema == EXAMPLES[name][1]
    assert rows == Counter(EXAMPLES[name][2])
