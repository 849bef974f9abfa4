"""Streaming ingestion of export lines into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.operators.versions import drop_superseded
from pageloom.plans.warehouse import select_overview_columns
from pageloom.sources.scratch import output_path
from pageloom.sources.tables import read_table, stream_table
from pageloom.stores.warehouse import Warehouse
from pageloom.streaming.runner import run_stream


def stream_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load each export line exactly once as it arrives, keeping each page's latest version."""
    path = output_path(spark, out_dir, "streamed_warehouse")
    warehouse = Warehouse(spark, path)
    warehouse.start_with(drop_superseded(read_table(spark, data_dir, "warehouse_rows")))
    run_stream(
        stream_table(spark, data_dir, "export_lines"),
        path,
        warehouse.upsert_lines,
        every,
    )
    return select_overview_columns(warehouse.table.read())
