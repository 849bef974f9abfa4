"""Test that JSON lines with a known schema are parsed directly into typed columns."""

import json

import pytest

from pageloom.operators import exports
from pageloom.stores.warehouse import Warehouse
from tests.builders import make_df
from tests.watching import final_plan

RECORDS = [
    {
        "Name": 'a "b"',
        "size": 3.0,
        "Tags": ["x", None],
        "Ä": True,
        "ä": 0.1,
        "Count": 2.0,
    },
    {"Name": "", "size": "big", "Tags": None, "_corrupt_record": "kept", "Count": None},
    {"Name": None, "size": ["s"], "Tags": [], "ä": 1e300, "Count": 1e300},
]
TYPES = {
    "name": {"text"},
    "size": {"number", "text", "list"},
    "tags": {"list"},
    "Ä": {"flag"},
    "ä": {"number"},
    "count": {"number"},
    "_corrupt_record": {"text"},
}


@pytest.mark.parametrize("keep_types", [False, True])
def test_typed_rows_match_map_lookup_results(spark, tmp_path, keep_types):
    warehouse = Warehouse(spark, str(tmp_path), keep_types=keep_types)
    warehouse.start_with(make_df(spark, "load_id bigint, entity string, count int", []))
    lines_df = make_df(
        spark, "load_id bigint, line_text string", [(1, json.dumps(r)) for r in RECORDS]
    )
    typed_df, _ = warehouse.typed_rows(lines_df, TYPES, ["Name", "Tags", "Count"])
    map_lookup_df = exports.records_to_rows(
        exports.parse_lines(lines_df), typed_df.schema
    )
    assert typed_df.collect() == map_lookup_df.collect() and typed_df.count() == len(
        RECORDS
    )
    assert "MapType" in final_plan(map_lookup_df) and "MapType" not in final_plan(
        typed_df
    )


def test_parsed_rows_are_generated_only_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), keep_types=True)
    warehouse.start_with()
    lines_df = make_df(
        spark, "load_id bigint, line_text string", [(1, json.dumps(r)) for r in RECORDS]
    )
    typed_df, _ = warehouse.typed_rows(lines_df, TYPES, ["Name", "Tags", "Count"])
    assert (
        typed_df.schema
        == exports.add_typed_columns(warehouse.table.schema(), TYPES).toNullable()
    )
    assert final_plan(typed_df).count("Generate ") == 1
