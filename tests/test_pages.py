"""Tests for selecting the latest version of a page and parsing its properties."""

import json

import pytest

from pageloom.model import Field
from pageloom.operators.pages import (
    flatten_table,
    flatten_to_sparse_table,
    get_latest_pages,
)
from pageloom.operators.schemas import flatten_discovered
from pageloom.plans.silver import union_workbooks
from tests.builders import (
    row_multiset,
    make_df,
    links,
    number,
    page,
    prop,
    select,
    make_silver_df,
    text,
    title,
)
from tests.duck import run_statement

ALL_PROPERTY_TYPES = {
    "Name": title("Acme"),
    "Why it's interesting": text("@x", "one", "two"),
    "Roles": links("r1", "r2"),
    "Contacts": links(),
    "Stage": select("Applied"),
    "Link": prop("url", "https://example.com"),
    "Done": prop("checkbox", False),
    "Due": prop("date", {"start": "2024-02-01", "end": "2024-02-03"}),
    "Size": number(3),
    "Assigned By": prop("people", [{"name": "Coach 1"}, {"id": "nameless"}]),
    "Files": prop("files", []),
    "Score": prop("formula", {"number": 1}),
}


def flatten_to_rows(spark, *page_properties):
    pages = [
        page("T", str(index), properties)
        for index, properties in enumerate(page_properties)
    ]
    table = (
        flatten_discovered(make_silver_df(spark, pages), "T").orderBy("id").toArrow()
    )
    return table.drop_columns(
        ["id", "created_time", "last_edited_time", "workbook_id"]
    ).to_pylist()


def test_parses_supported_property_types_and_skips_unsupported(spark):
    assert flatten_to_rows(spark, ALL_PROPERTY_TYPES) == [
        {
            "Name": "Acme",
            "Why_its_interesting": "one",
            "Roles": ["r1", "r2"],
            "Contacts": None,
            "Stage": "Applied",
            "Link": "https://example.com",
            "Done": False,
            "Due": "2024-02-01",
            "Size": 3.0,
            "Assigned_By": ["Coach 1", None],
            "Files": "[]",
        }
    ]


def test_empty_payloads_are_null_and_numeric_text_is_not_cast(spark):
    properties = {
        "A": text("@only"),
        "B": select(None),
        "C": prop("date", None),
        "D": text("007"),
    }
    assert flatten_to_rows(spark, properties) == [
        {"A": None, "B": None, "C": None, "D": "007"}
    ]


def test_files_serialize_to_compact_json_in_source_order(spark):
    files = [
        {"type": "file", "name": "é🙂🙂 \\uD83D\\uDE42.pdf", "file": {"url": "a/b"}}
    ]
    compact_json = json.dumps(files, ensure_ascii=False, separators=(",", ":"))
    assert flatten_to_rows(spark, {"Files": prop("files", files)}) == [
        {"Files": compact_json}
    ]


def test_name_collision_keeps_last_supported_property(spark):
    properties = {
        "a b": number(1),
        "a_b": number(2),
        "a'_b": prop("status", {"name": "x"}),
    }
    assert flatten_to_rows(spark, properties) == [{"a_b": 2.0}]


def test_title_is_used_as_label_despite_name_collision(spark):
    silver_df = make_silver_df(
        spark, [page("T", "p", {"a b": title("Label"), "a_b": number(1)})]
    )
    assert row_multiset(silver_df, "label") == {("Label",): 1}


def test_column_with_conflicting_types_is_cast_to_string(spark):
    values = [number(1.5), text("high"), links("a", "b"), prop("checkbox", True)]
    rows = flatten_to_rows(spark, *({"Score": value} for value in values))
    assert [row["Score"] for row in rows] == ["1.5", "high", '["a","b"]', "true"]


def test_reserved_colliding_and_special_character_names_preserve_values(spark):
    names = ["id", "URL", "Url", "v1.2 `x`", "${env:HOME}"]
    assert flatten_to_rows(spark, {name: text(name) for name in names}) == [
        dict(zip(["id_2", "URL", "Url_2", "v1.2_`x`", "${env:HOME}"], names))
    ]


def test_wide_table_has_typed_column_for_every_property(spark):
    (row,) = flatten_to_rows(spark, {f"c{n}": number(n) for n in range(2100)})
    assert row == {f"c{n}": float(n) for n in range(2100)}


def test_missing_mistyped_or_malformed_property_is_null(spark):
    # The last page's JSON is intentionally truncated.
    payloads = [
        {"Size": number(1)},
        {"Size": text("1")},
        {"size": number(1)},
        '{"Size": {"ty',
    ]
    silver_df = make_silver_df(
        spark, [page("T", str(n), properties) for n, properties in enumerate(payloads)]
    )
    flattened_df = flatten_table(silver_df, "T", [Field("Size", "number")])
    assert set(row_multiset(flattened_df, "id", "Size")) == {
        ("0", 1.0),
        ("1", None),
        ("2", None),
        ("3", None),
    }


def test_sparse_table_rejects_conflicting_column_types(spark):
    fields = {"A": [Field("Size", "number")], "B": [Field("Size", "select")]}
    with pytest.raises(ValueError, match="disagree"):
        flatten_to_sparse_table(make_silver_df(spark, []), fields)


def test_deduplicates_pages_by_latest_edit_then_latest_fetch(spark):
    versions = [(1, 9), (2, 3), (2, 4), (2, 4)]
    pages = [
        page("T", "p", None, edited_at, fetch_id) for edited_at, fetch_id in versions
    ]
    latest_df = get_latest_pages(
        make_df(spark, "table_pages", [*pages, page("t", "p", None)])
    )
    assert row_multiset(latest_df, "table_name", "fetch_id") == {
        ("T", 4): 1,
        ("t", 1): 1,
    }


def test_union_workbooks_matches_discovered_non_null_counts(spark, samples):
    roles = union_workbooks(spark, str(samples / "sf0.01")).toArrow()
    schemas = run_statement("silver_table_schemas", samples / "sf0.01").sort_by(
        "column_name"
    )
    expected = [
        row["filled_pages"]
        for row in schemas.to_pylist()
        if row["table_name"] == "Roles"
    ]
    assert [len(column) - column.null_count for column in roles.columns[4:]] == expected
