"""Tests for versioned tables: atomic commits, partition-level copy-on-write and pruned scans."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from pageloom.sources.versioned import BUCKETS_SETTING, VersionedTable, after
from tests.builders import row_multiset, make_df
from tests.watching import final_plan, corrupt_files


def pairs(spark, **values):
    return make_df(spark, "key string, value int", values.items())


@pytest.fixture
def bucketed(spark):
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, "4")
    return session


def test_commits_apply_in_order_and_earlier_versions_stay_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["key"])
    table.upsert(pairs(spark, a=1, b=1, c=1))
    table.upsert(pairs(spark, a=2))
    table.delete_and_append(pairs(spark, a=0, b=0), pairs(spark, b=3))
    assert row_multiset(table.read()) == {("b", 3): 1, ("c", 1): 1}

    table.append(pairs(spark, a=4, c=1))
    assert row_multiset(table.read()) == {("a", 4): 1, ("b", 3): 1, ("c", 1): 2}
    assert row_multiset(table.read(2)) == {("a", 2): 1, ("b", 1): 1, ("c", 1): 1}
    assert row_multiset(table.read(written_by=after(3))) == {("a", 4): 1, ("c", 1): 1}
    assert len(table.unused_folders()) == 2


def test_random_deletes_and_appends_match_in_memory_model(bucketed, tmp_path):
    partition_expr = "coalesce(left(key, 1), 'none')"
    table = VersionedTable(
        bucketed, str(tmp_path), ["key"], partition=partition_expr, spread_by="key"
    )
    rng, keys, expected = (
        Random(2),
        [None, *(f"{c}{n}" for c in "ab" for n in range(6))],
        [],
    )
    for step in range(6):
        deleted_keys, new_rows = rng.sample(keys, 3), [
            (key, step) for key in rng.choices(keys, k=6)
        ]
        expected = [row for row in expected if row[0] not in deleted_keys] + new_rows
        table.delete_and_append(
            make_df(bucketed, "key string", zip(deleted_keys)),
            make_df(bucketed, "key string, value int", new_rows),
        )
    corrupt_files(
        path
        for unused_dir in table.unused_folders()
        for path in Path(unused_dir).rglob("*.parquet")
    )
    assert sorted(row_multiset(table.read()).elements(), key=repr) == sorted(
        expected, key=repr
    )


def test_upsert_reads_and_rewrites_only_affected_partition(bucketed, tmp_path):
    key_columns = ["kind", "id"]
    table = VersionedTable(
        bucketed, str(tmp_path), key_columns, partition="kind", spread_by="id"
    )
    df = bucketed.range(100).selectExpr(
        "if(id % 2 = 0, 'a', 'b') AS kind", "id", "0 AS value"
    )
    table.replace(table.gather(df))
    update_df = df.filter("id = 7").selectExpr("kind", "id", "1 AS value")
    live_before = set(table.latest().live)
    partition_row_count = table.read_beside(update_df).count()
    (affected_file,) = (
        table.read_beside(update_df).selectExpr("input_file_name()").distinct().first()
    )
    corrupt_files(set(table.read().inputFiles()) - {affected_file})

    table.upsert(update_df)
    assert (len(live_before), len(live_before - set(table.latest().live))) == (8, 1)
    assert row_multiset(table.read_beside(update_df), "value") == {
        (1,): 1,
        (0,): partition_row_count - 1,
    }


def test_read_is_single_scan_with_partition_pruning(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], partition="lower(key)")
    table.upsert(pairs(spark, A=1, B=1))
    table.upsert(pairs(spark, A=2))
    corrupt_files(tmp_path.rglob("_part=b/*.parquet"))

    filtered_df = VersionedTable(spark, str(tmp_path)).read().filter("key = 'A'")
    plan = final_plan(filtered_df)
    assert row_multiset(filtered_df) == {("A", 2): 1}
    assert plan.count("FileScan") == 1 and "PartitionFilters: []" not in plan
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("partition", [None, "key"])
def test_empty_write_commits_only_metadata(spark, tmp_path, partition):
    table = VersionedTable(spark, str(tmp_path), key=["key"], partition=partition)
    table.replace(pairs(spark, a=1))
    table.upsert(pairs(spark))
    assert table.latest().number == 1
    table.append(pairs(spark), batch=4)
    latest = table.latest()
    assert (len(latest.live), latest.changed_in, latest.marks) == (1, 1, {"batch": 4})


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(make_df(spark, "a int", [(1,)]))
    table.append(make_df(spark, "a int, b string", [(2, "x")]))
    with pytest.raises(TypeError, match="'a' is stored as int"):
        table.append(make_df(spark, "a string", [("3",)]))
    assert row_multiset(table.read()) == {(1, None): 1, (2, "x"): 1}
    assert table.unused_folders() == []

    merged_df = spark.read.parquet(f"{tmp_path}/data", mergeSchema=True).drop("_write")
    assert (merged_df.schema, row_multiset(merged_df)) == (
        table.schema(),
        row_multiset(table.read()),
    )


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], partition="key")
    table.replace(pairs(spark, a=1, b=0))
    failing_df = table.read().selectExpr("key", "int(1 / value) AS value")
    for write in (table.replace, lambda df: table.delete_and_append(table.read(), df)):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert row_multiset(table.read()) == {("a", 1): 1, ("b", 0): 1}


def test_table_keeps_partitioning_until_replaced(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), ["key"]).replace(pairs(spark, a=1, b=2))
    table = VersionedTable(spark, str(tmp_path), ["key"], partition="key")
    table.upsert(pairs(spark, b=3, c=4))
    assert row_multiset(table.read_beside(pairs(spark, a=0))) == {
        ("a", 1): 1,
        ("b", 3): 1,
        ("c", 4): 1,
    }
    table.replace(table.read())
    assert row_multiset(table.read_beside(pairs(spark, a=0, b=0))) == {
        ("a", 1): 1,
        ("b", 3): 1,
    }
    assert table.read(parts=()).isEmpty()
