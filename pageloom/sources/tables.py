"""Batch and streaming readers for the input tables, using their declared schemas.

A table called ``name`` resolves to the file or directory ``name.parquet``, falling back to JSON
Lines in ``name.jsonl``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.sources import files

_RESPONSE_SCHEMA = (
    "source_id string, fetch_id bigint, page_no int, landed_at timestamp, http_status int,"
    " body string"
)
_PAGE_COLUMNS_DDL = (
    "created_time timestamp, last_edited_time timestamp, properties string"
)

# ``warehouse_rows`` has no entry because its schema evolves with every load.
SCHEMAS = {
    "table_pages": (
        "page_id string, fetch_id bigint, landed_at timestamp, workbook_id string,"
        f" table_name string, {_PAGE_COLUMNS_DDL}"
    ),
    "query_responses": _RESPONSE_SCHEMA,
    "block_responses": _RESPONSE_SCHEMA,
    "workbooks": f"workbook_id string, {_PAGE_COLUMNS_DDL}",
    "students": f"student_id string, {_PAGE_COLUMNS_DDL}",
    "sync_checkpoints": "table_id string, edited_after timestamp",
    "export_lines": "line_id bigint, load_id bigint, line_text string",
    "entity_columns": (
        "table_name string, column_name string, kind string, target_table string, dropped boolean"
    ),
}

# By default, a file stream ignores files more than a week older than the latest one it has seen.
_MAX_FILE_AGE = "36500d"


def _resolve_table_source(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, str]:
    for file_format, file_name in (
        ("parquet", f"{name}.parquet"),
        ("json", f"{name}.jsonl"),
    ):
        if files.exists(spark, f"{data_dir}/{file_name}"):
            return file_format, file_name
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.jsonl")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in ``data_dir``."""
    return any(
        files.exists(spark, f"{data_dir}/{name}.{extension}")
        for extension in ("parquet", "jsonl")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    file_format, file_name = _resolve_table_source(spark, data_dir, name)
    path = f"{data_dir}/{file_name}"
    return spark.read.load(path, file_format, SCHEMAS.get(name), mode="FAILFAST")


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return a hash of an input table's file metadata, to detect changes without reading rows."""
    return files.path_fingerprint(
        spark, f"{data_dir}/{_resolve_table_source(spark, data_dir, name)[1]}"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream that picks up new files as they arrive."""
    file_format, file_name = _resolve_table_source(spark, data_dir, name)
    path = f"{data_dir}/{file_name}"
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = f"{data_dir}/{{{file_name}}}"
    return spark.readStream.load(
        path,
        file_format,
        SCHEMAS[name],
        mode="FAILFAST",
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
    )
