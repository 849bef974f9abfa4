"""Readers and writers for JSON Lines, the format used to export tables to other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

# Spark's default format would truncate timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Sparse table records are mostly field names and nulls, and compress to a few percent of their
# size. Gzip is not splittable, so cap the records per file to keep reads parallel.
_COMPRESSED_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 20_000}


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines with a known schema, skipping blank lines and failing on malformed ones."""
    return spark.read.json(path, schema, mode="FAILFAST")


def write_json_lines(
    df: DataFrame, path: str, keep_nulls: bool = True, compress: bool = False
) -> DataFrame:
    """Write one JSON object per row to a new directory and read the result back."""
    writer = df.write.options(
        timeZone="UTC", **(_COMPRESSED_WRITE_OPTIONS if compress else {})
    )
    writer.json(path, timestampFormat=_TIME_FORMAT, ignoreNullFields=not keep_nulls)
    return read_json_lines(df.sparkSession, path, df.schema)


def write_export(lines: DataFrame, path: str, compress: bool) -> None:
    """Write already serialized JSON lines to a new directory, to be read by ``read_export``."""
    lines.write.options(**(_COMPRESSED_WRITE_OPTIONS if compress else {})).text(path)


def read_export(spark: SparkSession, path: str, load_id: int) -> DataFrame:
    """Read JSON Lines with an unknown schema as one warehouse batch of unparsed text."""
    return spark.read.text(path).select(
        lit(load_id).cast("bigint").alias("load_id"), col("value").alias("line_text")
    )
