"""Test helpers for inspecting Spark query plans, reads and writes."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def corrupt_files(paths):
    """Overwrite files with invalid Parquet data so that any attempt to read them fails."""
    paths = [Path(str(path).removeprefix("file://")) for path in paths]
    assert paths
    for path in paths:
        path.write_text("not Parquet")


def stored_files(directory):
    """Return all paths under a directory, excluding the run log since every run appends to it."""
    return {path for path in Path(directory).rglob("*") if "run_log" not in path.parts}


@contextmanager
def without_broadcasts(spark):
    """Disable automatic broadcast joins within the context to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@contextmanager
def shuffled_columns():
    """Capture the column names of every shuffle in the Parquet write plans within the context."""
    column_names = []
    original_write = DataFrameWriter.parquet

    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            column_names.extend(node.schema().fieldNames())
        for index in range(node.children().size()):
            visit(node.children().apply(index))

    def capture_and_write(writer, *args, **kwargs):
        visit(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield column_names
