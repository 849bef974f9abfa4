"""Test loading landed responses into the warehouse across runs. All pages are synthetic."""

import json
from functools import partial

import pytest

from pageloom.model import Table
from pageloom.plans.warehouse import publish_gold
from pageloom.stores.warehouse import Warehouse
from pageloom.streaming.responses import stream_discover_and_load, stream_sync_gold
from tests import builders as b
from tests.builders import (
    SMALL_TEMPLATE,
    row_multiset,
    make_df,
    links,
    named,
    number,
    page,
    response,
    result,
    text,
)

TABLES = {"companies": "Companies", "levels": "Levels", "jobs": "Jobs"}
CLOSED_ROWS_SCHEMA = (
    "load_id bigint, entity string, levelsid string, levels_last_edited_time string"
)


def write_initial_inputs(data_dir, pages, responses):
    return b.write_input_tables(
        data_dir,
        workbooks=[b.workbook("w")],
        students=[b.student("ann", "w")],
        block_responses=b.block_tree("w", TABLES),
        sync_checkpoints=[],
        warehouse_rows=b.arrow_table(
            CLOSED_ROWS_SCHEMA, [(4, "Levels", "closed", v) for v in "12"]
        ),
        table_pages=pages,
        query_responses=responses,
    )


def test_republish_replaces_rows_whose_own_version_is_unchanged(spark, tmp_path):
    pages = [
        page("Companies", "firm", named("Old")),
        page("Roles", "role", {"Company": links("firm")}),
    ]
    data_dir = write_initial_inputs(tmp_path / "in", pages, [])
    publish_gold(spark, data_dir, str(tmp_path))
    b.write_input_tables(
        tmp_path / "in", table_pages=[page("Companies", "firm", named("New"), fetch=2)]
    )
    publish_gold(spark, data_dir, str(tmp_path))
    warehouse_df = Warehouse(spark, f"{tmp_path}/warehouse").read()
    assert row_multiset(warehouse_df, "load_id", "_page_id", "companiesname") == {
        (4, "closed", None): 1,
        (6, "firm", "New"): 1,
        (6, "role", "New"): 1,
    }


def test_loads_table_discovered_after_its_pages_landed(spark, tmp_path):
    *ancestor_responses, tables_response = b.block_tree("w", TABLES)
    responses = [response("companies", [result("firm")])]
    inputs = {
        "workbooks": [b.workbook("w")],
        "students": [],
        "query_responses": responses,
    }
    data_dir = b.write_input_tables(
        tmp_path / "in", block_responses=ancestor_responses, **inputs
    )
    run_stream = partial(
        stream_sync_gold, spark, data_dir, str(tmp_path), template=SMALL_TEMPLATE
    )
    assert run_stream().isEmpty()
    b.write_input_tables(
        tmp_path / "in",
        block_responses=[tables_response],
        students=[b.student("ann", "w")],
    )
    assert row_multiset(run_stream(), "page_id", "least_student") == {
        ("firm", "0ann"): 1
    }


def test_warehouse_tracks_discovered_renamed_and_removed_tables(spark, tmp_path):
    def ingest_listing(fetch, **tables):
        blocks = [b.block(key, "child_database", name) for key, name in tables.items()]
        b.write_input_tables(
            tmp_path / "in", block_responses=[response("w-source", blocks, fetch=fetch)]
        )
        loaded_df = stream_discover_and_load(
            spark, f"{tmp_path}/in", str(tmp_path), template=SMALL_TEMPLATE
        )
        return sorted(
            row_multiset(loaded_df, "entity", "page_id", "companiesname").elements()
        )

    responses = [
        response("new", [result("firm", named("Newer"), edited=2)]),
        response("old", [result("firm", named("Older"), edited=1)]),
        response("jobs", [result("job", {"Company": links("firm")})]),
    ]
    ancestor_responses = b.block_tree("w", {})[:-1]
    b.write_input_tables(
        tmp_path / "in",
        workbooks=[b.workbook("w")],
        students=[],
        block_responses=ancestor_responses,
        query_responses=responses,
    )
    assert ingest_listing(1, jobs="Jobs", new="Companies", old="Companies") == [
        ("Companies", "firm", "Newer"),
        ("Jobs", "job", "Newer"),
    ]
    assert ingest_listing(2, jobs="Jobs", new="Levels", old="Companies") == [
        ("Companies", "firm", "Older"),
        ("Jobs", "job", "Older"),
        ("Levels", "firm", None),
    ]
    assert ingest_listing(3, jobs="Jobs") == [("Jobs", "job", None)]
