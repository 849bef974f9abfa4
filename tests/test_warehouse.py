"""Tests for loading and deduplicating the warehouse table."""

import json
from collections import Counter
from random import Random

from pageloom.operators import exports, versions
from pageloom.plans.gold import export_gold_table
from pageloom.plans.warehouse import typed_export_rows
from pageloom.sources.json_lines import read_export
from pageloom.stores.warehouse import Warehouse
from tests.builders import row_multiset, export_lines, make_df
from tests.duck import run_statement
from tests.watching import final_plan, corrupt_files, stored_files

WAREHOUSE_SCHEMA = (
    "load_id bigint, entity string, companiesid string, companies_last_edited_time string,"
    " rolesid string, roles_last_edited_time string"
)


def company(page_id, version):
    return {
        "entity": "Companies",
        "CompaniesID": page_id,
        "Companies_last_edited_time": version,
    }


def make_export_lines_df(spark, batches):
    return make_df(spark, "export_lines", export_lines(batches))


def make_warehouse(spark, path, rows):
    warehouse = Warehouse(spark, str(path))
    warehouse.start_with(make_df(spark, WAREHOUSE_SCHEMA, rows))
    return warehouse


def test_keep_latest_drops_only_rows_below_max_version(spark):
    rows = [("a", 1), ("a", 2), ("a", 2), ("a", None), (None, 7), (None, 8)]
    latest_df = versions.keep_latest(
        make_df(spark, "id string, version int", rows), ["id"], "version"
    )
    assert (
        row_multiset(latest_df)
        == row_multiset(versions.keep_latest(latest_df, ["id"], "version"))
        == Counter(rows[1:])
    )


def test_deduplication_ignores_foreign_keys(spark):
    rows = [
        (1, "Companies", "c", "1"),
        (1, "Companies", "c", "2"),
        (1, "Roles", "c", "0", "r", "1"),
    ]
    deduplicated_df = versions.drop_superseded(make_df(spark, WAREHOUSE_SCHEMA, rows))
    assert set(
        row_multiset(deduplicated_df, "entity", "companies_last_edited_time")
    ) == {
        ("Companies", "2"),
        ("Roles", "0"),
    }


def test_append_loads_valid_batches_and_skips_empty_or_rejected_ones(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, [(0, "Roles")])
    # The last line of the second batch is intentionally malformed.
    batches = {
        1: ["", None],
        2: [{"Size": 1, "Unset": None}, {"SIZE": 2.5}, '{"Size":'],
        3: [{"size": "large", "Extra": 1}],
        4: [{"Extra": 1}, {"extra": True}],
        5: [{"Extra": ["x"], "Blob": {"k": 1}}],
    }
    assert sorted(
        row_multiset(warehouse.append_batches(make_export_lines_df(spark, batches)))
    ) == [
        (1, "empty", 0, 0, "", 1, 6),
        (2, "loaded", 2, 1, "size", 3, 7),
        (3, "rejected", 1, 0, "", 3, 7),
        (4, "rejected", 2, 0, "", 3, 7),
        (5, "loaded", 1, 0, "blob|extra", 4, 9),
    ]
    assert set(row_multiset(warehouse.table.read(), "load_id", "size", "extra")) == {
        (0, None, None),
        (2, 1.0, None),
        (2, 2.5, None),
        (5, None, ("x",)),
    }
    assert row_multiset(warehouse.set_aside.read(), "line_text", "reason") == {
        ('{"Size":', "bad_line"): 1
    }


def test_ambiguous_field_names_map_to_same_columns_across_loads(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, [])
    for load_id in (1, 2):
        record = {"Ä": load_id, "ä": "x", "${a}": True, "_version": "own"}
        warehouse.upsert_batches(make_export_lines_df(spark, {load_id: [record]}))
    rows = row_multiset(warehouse.table.read(), "Ä", "ä_2", "${a}", "_version_2")
    assert set(rows) == {(1.0, "x", True, "own"), (2.0, "x", True, "own")}


def test_batch_is_not_rejected_for_column_count(spark, tmp_path):
    batches = {1: [{f"c{row}_{n}": n for n in range(1001)} for row in range(10)]}
    report_df = make_warehouse(spark, tmp_path, []).append_batches(
        make_export_lines_df(spark, batches)
    )
    assert row_multiset(report_df, "outcome", "table_rows", "table_columns") == {
        ("loaded", 10, 10_016): 1
    }


def test_spark_job_count_does_not_grow_with_batch_count(spark, tmp_path):
    def count_load_jobs(num_batches):
        warehouse = make_warehouse(spark, tmp_path / str(num_batches), [])
        lines_df = make_export_lines_df(
            spark, {n: [{f"c{n % 3}": n}] for n in range(num_batches)}
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"load {num_batches}")
        report = row_multiset(
            warehouse.append_batches(lines_df), "load_id", "table_rows", "table_columns"
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert sorted(report) == [(n, n + 1, min(7 + n, 9)) for n in range(num_batches)]
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"load {num_batches}")
        )

    # Allow a small margin because adaptive query execution may add or remove a broadcast job.
    assert count_load_jobs(9000) <= count_load_jobs(3) + 3


def test_empty_export_skips_load_and_deduplication(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, [(0, "Companies", "c", v) for v in "12"]
    )
    files_before = stored_files(tmp_path)
    warehouse.upsert_batches(
        make_export_lines_df(spark, {1: [" "], 2: [{"entity": 5}]})
    )
    assert (warehouse.table.latest().number, warehouse.table.read().count()) == (1, 2)
    assert stored_files(tmp_path) == files_before


def test_upsert_rewrites_only_affected_entity_and_read_prunes_partitions(
    spark, tmp_path
):
    initial_rows = [
        (0, "Companies", "c", "1"),
        (0, "Companies", "d", "1"),
        (0, "Roles"),
        (0, "a/b"),
    ]
    warehouse = make_warehouse(spark, tmp_path, initial_rows)
    warehouse.upsert_batches(
        make_export_lines_df(spark, {1: [company("c", "2") | {"Size": 3}]})
    )
    assert row_multiset(warehouse.table.read(written_by=[1]), "entity") == {
        ("Roles",): 1,
        ("a/b",): 1,
    }

    corrupt_files(tmp_path.glob("rows/data/_write=*001-*/*/*.parquet"))
    companies_df = warehouse.read().filter("entity = 'Companies'")
    assert row_multiset(companies_df, "_page_id", "_version", "size") == {
        ("c", "2", 3): 1,
        ("d", "1", None): 1,
    }
    plan = final_plan(companies_df)
    assert "Join" not in plan
    assert "= companies)" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_batch_validation_is_independent_of_schema_signature_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pageloom.stores.warehouse._SIGNATURES_AT_ONCE", 2)
    records = [
        {"a": 1},
        {"a": "x", "b": 1},
        {"b": True},
        {"a": 2, "b": False},
        {"b": 1},
        {"a": 3},
    ]
    lines_df = make_export_lines_df(
        spark, {load_id: [record] for load_id, record in enumerate(records)}
    )
    report_df = (
        make_warehouse(spark, tmp_path, [])
        .append_batches(lines_df)
        .filter("outcome = 'loaded'")
    )
    assert set(row_multiset(report_df, "load_id", "new_columns")) == {
        (0, "a"),
        (2, "b"),
        (3, ""),
        (5, ""),
    }


def test_multi_batch_upsert_matches_sequential_upserts(spark, tmp_path):
    rng = Random(5)

    def make_random_versions():
        return [
            (rng.choice([None, *"abcdefgh"]), rng.choice([None, *"123456"]))
            for _ in range(15)
        ]

    initial_rows = make_random_versions()
    batches = {load_id: make_random_versions() for load_id in range(1, 6)}
    expected = [(3, *row) for row in initial_rows]
    for load_id, batch in batches.items():
        existing_versions = {row[1:] for row in expected if None not in row}
        expected += [(load_id, *row) for row in batch if row not in existing_versions]
        non_null_versions = [row[1:] for row in expected if None not in row]
        latest_by_id = dict(sorted(non_null_versions))
        expected = [
            row for row in expected if None in row or row[2] == latest_by_id[row[1]]
        ]

    warehouse = make_warehouse(
        spark, tmp_path, [(3, "Companies", *row) for row in initial_rows]
    )
    records = {
        load_id: [company(*row) for row in batch] for load_id, batch in batches.items()
    }
    warehouse.upsert_batches(make_export_lines_df(spark, records))
    actual = row_multiset(
        warehouse.table.read(), "load_id", "companiesid", "companies_last_edited_time"
    )
    assert actual == Counter(expected)


def test_gold_export_loads_into_new_warehouse_unchanged(spark, samples, tmp_path):
    gold = export_gold_table(spark, str(samples / "sf0.001"), str(tmp_path)).toArrow()
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    for load_id in (1, 2):
        warehouse.upsert_batches(read_export(spark, f"{tmp_path}/gold_export", load_id))
    populated_columns = [
        name for name in gold.column_names if gold[name].null_count < gold.num_rows
    ]
    populated_columns.remove("Assigned_By")
    assert row_multiset(
        warehouse.table.read(), *map(str.lower, populated_columns)
    ) == row_multiset(gold, *populated_columns)


def test_schema_inference_uses_all_lines(spark):
    batches = {
        1: [{"A": "007", "B": 1, "C": None}, ""],
        2: [{"a": "2024-01-01", "b": "x", "D": 2}],
    }
    typed_df = exports.infer_typed_rows(make_export_lines_df(spark, batches))
    assert typed_df.columns == ["load_id", "a", "b", "c", "d"]
    assert set(row_multiset(typed_df)) == {
        (1, "007", "1", None, None),
        (2, "2024-01-01", "x", None, 2.0),
    }


def test_typed_export_rows_preserve_all_sample_values(spark, samples):
    def normalize_value(value):
        return (
            f"{float(value):g}" if str(value).replace(".", "").isdigit() else str(value)
        )

    rows = (
        typed_export_rows(spark, str(samples / "sf0.001"))
        .drop("load_id")
        .toArrow()
        .to_pylist()
    )
    fields = run_statement("record_fields", samples / "sf0.001").to_pylist()
    assert Counter(
        (name, normalize_value(value))
        for row in rows
        for name, value in row.items()
        if value is not None
    ) == Counter(
        (field["field_name"], normalize_value(json.loads(field["value"])))
        for field in fields
        if field["field_type"]
    )
