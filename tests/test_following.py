"""Test that batch runs and streams track the catalog consistently. All pages are synthetic."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from pageloom.operators import blocks, discovery
from pageloom.stores.streamed import StreamingSync
from pageloom.stores.warehouse import Warehouse
from pageloom.streaming.responses import incremental_stream, stream_added_properties
from tests import builders as b
from tests.builders import (
    SMALL_TEMPLATE,
    at,
    row_multiset,
    make_df,
    links,
    named,
    page,
    response,
    result,
)
from tests.watching import corrupt_files, written_plans


@pytest.mark.parametrize("job", [stream_added_properties])
def test_empty_inputs_produce_empty_warehouse(spark, tmp_path, job):
    empty_inputs = dict.fromkeys(
        ["workbooks", "students", "block_responses", "query_responses"], []
    )
    assert not row_multiset(
        job(
            spark,
            b.write_input_tables(tmp_path, **empty_inputs),
            template=SMALL_TEMPLATE,
        )
    )


def test_single_page_batch_skips_discovery_and_full_table_counts(
    spark, tmp_path, monkeypatch
):
    data_dir = b.write_input_tables(
        tmp_path / "in",
        workbooks=[b.workbook("w")],
        students=[b.student("ann", "w")],
        block_responses=b.block_tree("w", {"levels": "Levels", "firms": "Companies"}),
        query_responses=[
            response(f"{name}s", [result(name)]) for name in ("level", "firm")
        ],
    )
    incremental_stream(spark, data_dir, str(tmp_path), template=SMALL_TEMPLATE)
    edit = response("firms", [result("firm", named("New"), edited=1)], fetch=2)
    b.write_input_tables(tmp_path / "in", query_responses=[edit])
    store_dir = tmp_path / "streamed_loading"
    corrupt_files(
        [
            *store_dir.glob("blocks/**/*.parquet"),
            *store_dir.rglob("_part=levels/*.parquet"),
        ]
    )
    monkeypatch.delattr(blocks, "parse_block_responses")
    monkeypatch.delattr(discovery, "find_layouts")
    monkeypatch.delattr(discovery, "assigned_workbooks")

    with written_plans() as plans:
        incremental_stream(spark, data_dir, str(tmp_path), template=SMALL_TEMPLATE)
    assert not any("child_database" in plan for plan in plans)
    warehouse = Warehouse(spark, f"{store_dir}/warehouse", SMALL_TEMPLATE)
    assert row_multiset(
        warehouse.read().filter("entity = 'Companies'"), "companiesname"
    ) == {("New",): 1}
    assert warehouse.row_counts() == {"Companies": 1, "Levels": 1, "Jobs": 0, "": 0}


def test_stream_adds_column_for_each_new_property_name_and_type(spark, tmp_path):
    data_dir = b.write_input_tables(
        tmp_path / "in",
        workbooks=[b.workbook("w")],
        students=[b.student("ann", "w"), b.student("bo", "w")],
        block_responses=b.block_tree("w", {"levels": "Levels", "firms": "Companies"}),
    )
    run_stream = partial(
        stream_added_properties, spark, data_dir, str(tmp_path), template=SMALL_TEMPLATE
    )
    sync = StreamingSync(spark, f"{tmp_path}/streamed_all_properties", SMALL_TEMPLATE)

    def ingest_responses(*responses):
        b.write_input_tables(tmp_path / "in", query_responses=responses)
        return set(
            row_multiset(run_stream().drop("entity", "workbook_id", "version_time"))
        )

    size_row = ("firm", "size", 2, "number", None, 3.0, None)
    assert ingest_responses(
        response("firms", [result("firm", {"Size": b.number(3)})]),
        response("levels", [result("level", {"Note": b.text("old")})]),
    ) == {size_row, ("level", "note", 2, "text", "old", None, None)}

    untouched = [
        name for name in sync.warehouse.table.latest().live if "companies" in name
    ]
    new_properties = {
        "size": b.text("7"),
        "Size text": links("x", "y"),
        "Load ID": b.text("x"),
    }
    new_properties |= {"Q&A": b.text("lost"), "qa": b.prop("checkbox", True)}
    assert ingest_responses(
        response("levels", [result("level", new_properties, edited=1)], fetch=2)
    ) == {
        size_row,
        ("level", "size", 2, "text", "7", None, None),
        ("level", "size_text", 2, "list", "x|y", None, None),
        ("level", "qa", 2, "flag", None, None, True),
    }
    assert set(untouched) < set(sync.warehouse.table.latest().live)
    assert set(row_multiset(sync.warehouse.read(), "size", "size_text")) == {
        (3.0, None),
        (None, "7"),
    }
    expected_problems = {
        ("size", "several_types"): 1,
        ("qa", "clash"): 1,
        ("load_id", "left_out"): 1,
    }
    assert row_multiset(sync.name_problems.read()) == expected_problems
