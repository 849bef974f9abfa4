"""Jobs that profile the stored pages: schemas, version history and ingestion latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    percentile_approx,
    xxhash64,
)

from pageloom.functions.times import seconds_between
from pageloom.operators import history, schemas
from pageloom.operators.pages import explode_cells
from pageloom.plans.inputs import read_current_pages, read_silver
from pageloom.sources.tables import read_table

# 2**14 HyperLogLog registers give a standard error of 0.8%, using at most 16 KB per column.
CARDINALITY_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
DELAY_PERCENTILES = (50, 90, 99)


def discover_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the properties observed in each table, including types that silver ignores."""
    return schemas.count_property_usage(read_current_pages(spark, data_dir))


def silver_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one schema per table, falling back to text where types conflict across workbooks."""
    return schemas.infer_table_schemas(read_silver(spark, data_dir))


def template_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift per workbook: declared columns that were removed, renamed or retyped."""
    entity_columns = read_table(spark, data_dir, "entity_columns")
    return schemas.check_declared_columns(read_silver(spark, data_dir), entity_columns)


def clean_property_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each property name to its column name, counting the pages where it takes precedence."""
    return schemas.count_property_spellings(read_current_pages(spark, data_dir))


def property_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find property names that collide after cleaning, by case, or with a system column."""
    return schemas.find_name_collisions(read_current_pages(spark, data_dir))


def gold_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every silver column to its gold name, flagging names that collide in a warehouse."""
    entity_columns = read_table(spark, data_dir, "entity_columns")
    return schemas.map_gold_names(read_silver(spark, data_dir), entity_columns)


def page_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each page's versions with their validity intervals, flagging late-arriving ones."""
    return history.build_version_history(read_table(spark, data_dir, "table_pages"))


def page_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that changed between consecutive versions of each page."""
    return history.find_value_changes(read_table(spark, data_dir, "table_pages"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each text column, shuffling only HyperLogLog sketches."""
    text_cells = explode_cells(read_silver(spark, data_dir)).filter(
        "cell.text IS NOT NULL AND cell.kind != 'files'"
    )
    # Hash the values first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("cell.text"), CARDINALITY_SKETCH_BITS)
    return text_cells.groupBy("table_name", "column_name").agg(
        count("*").alias("filled_pages"),
        least(hll_sketch_estimate(sketch), count("*")).alias("distinct_values"),
    )


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion latency percentiles per table, to help choose run intervals."""
    edits = (
        read_table(spark, data_dir, "table_pages")
        .groupBy("table_name", "page_id", "last_edited_time")
        .agg(seconds_between("last_edited_time", F.min("landed_at")).alias("delay"))
    )
    quantiles = [percentile / 100 for percentile in DELAY_PERCENTILES]
    table_stats = edits.groupBy("table_name").agg(
        count("*").alias("edits"),
        percentile_approx("delay", quantiles, PERCENTILE_ACCURACY).alias("delays"),
    )
    delay_exprs = [
        f"delays[{i}] AS p{percentile}_seconds"
        for i, percentile in enumerate(DELAY_PERCENTILES)
    ]
    return table_stats.selectExpr("table_name", "edits", *delay_exprs)
