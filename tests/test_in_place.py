"""Test that stored rows are filtered and deleted without shuffling the full rows."""

import pytest

from pageloom.operators import joins
from pageloom.sources.scratch import materialize
from pageloom.sources.versioned import VersionedTable
from tests.builders import row_multiset
from tests.watching import shuffled_columns, without_broadcasts


@pytest.mark.parametrize("how, most_bitmaps", [("semi", 9), ("anti", 9), ("anti", 0)])
def test_row_position_join_matches_null_safe_join(
    spark, monkeypatch, how, most_bitmaps
):
    monkeypatch.setattr(joins, "_BROADCAST_BITMAPS", most_bitmaps)
    df = spark.range(70_000, numPartitions=2)
    stored_df = materialize(
        df.selectExpr("nullif(id % 1001, 0) AS key", "id AS _metadata")
    )
    keys_df = spark.range(600).selectExpr("nullif(id * id % 1001, 0) AS key")
    expected = row_multiset(joins.null_safe_join(stored_df, keys_df, ["key"], how))
    assert (
        row_multiset(
            joins.filter_join_by_row_position(stored_df, keys_df, ["key"], how)
        )
        == expected
    )


def test_upsert_shuffles_only_key_columns(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], partition="id % 2")
    table.replace(spark.range(6).selectExpr("id", "'old' AS wide"))
    with without_broadcasts(spark), shuffled_columns() as shuffled:
        table.upsert(spark.range(4, 8).selectExpr("id", "'new' AS wide"))
    assert "id" in shuffled and "wide" not in shuffled
    assert row_multiset(table.read()) == {
        (n, "old" if n < 4 else "new"): 1 for n in range(8)
    }
