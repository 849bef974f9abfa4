"""Tests for the on-disk size of persisted and intermediate tables."""

from pathlib import Path

from pageloom.sources.scratch import materialize
from pageloom.sources.versioned import VersionedTable


def test_random_ids_compress_well_below_raw_size(spark, tmp_path):
    ids_df = spark.range(20_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS page_id"
    )
    for stored_df in (
        materialize(ids_df),
        VersionedTable(spark, str(tmp_path)).append(ids_df),
    ):
        paths = [Path(uri.removeprefix("file://")) for uri in stored_df.inputFiles()]
        assert sum(path.stat().st_size for path in paths) < 0.7 * 32 * 20_000
