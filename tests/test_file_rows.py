"""Test the per-file row limit of versioned tables."""

from pageloom.sources.versioned import VersionedTable
from tests.bulky import row_counts_by_file


def test_wide_rows_are_split_across_files_regardless_of_byte_size(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    narrow_df = spark.range(0, 90_000, 1, 1)
    table.replace(narrow_df)
    assert row_counts_by_file(table) == [90_000]
    table.replace(
        narrow_df.selectExpr("id", *(f"string(NULL) AS c{n}" for n in range(99)))
    )
    assert sorted(row_counts_by_file(table)) == [10_000, 80_000]
