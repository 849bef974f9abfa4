"""Streaming jobs over landed API responses, whose listings may arrive out of order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pageloom.model import Template
from pageloom.operators import listings
from pageloom.operators.versions import summarize_pages
from pageloom.operators.warehouse_views import added_values, main_columns
from pageloom.plans.inputs import read_owners
from pageloom.sources.scratch import output_path, scratch_scope
from pageloom.sources.tables import read_table, stream_table, table_fingerprint
from pageloom.sources.versioned import VersionedTable
from pageloom.stores.block_trees import BlockTrees
from pageloom.stores.streamed import ResponseHeaderStore, StreamingSync
from pageloom.streaming.runner import run_stream
from pageloom.template import TEMPLATE


class TableFreshness:
    """Freshness metrics for each queried table, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, f"{path}/tables", ["source_id"], spread_by="source_id"
        )
        self._ledger = ResponseHeaderStore(spark, f"{path}/headers")

    def add(self, responses: DataFrame) -> None:
        """Recompute and upsert freshness for the tables these responses belong to."""
        headers = self._ledger.add(responses)
        self.table.upsert(
            listings.compute_source_freshness(listings.describe_listings(headers))
        )


def stream_table_freshness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track listings as their responses arrive and return the freshness of each table."""
    path = output_path(spark, out_dir, "table_freshness")
    freshness = TableFreshness(spark, path)
    responses = stream_table(spark, data_dir, "query_responses")
    run_stream(responses, path, lambda batch, _: freshness.add(batch), every)
    return freshness.table.read()


def stream_sync_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    template: Template = TEMPLATE,
) -> DataFrame:
    """Incrementally update silver and gold from response files; summarize gold by page.

    Block listings, workbooks and students are reprocessed only when their files change. Pages of a
    table that is not in the catalog are retained and applied once the table is discovered.
    """
    sync = StreamingSync(spark, output_path(spark, out_dir, "streamed_sync"), template)
    _stream_responses(spark, data_dir, sync, every)
    return summarize_pages(sync.gold.read())


def incremental_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    template: Template = TEMPLATE,
) -> DataFrame:
    """Run ``stream_sync_gold`` and load each batch's changes; summarize the warehouse by page."""
    sync = StreamingSync(
        spark, output_path(spark, out_dir, "streamed_loading"), template, load=True
    )
    _stream_responses(spark, data_dir, sync, every)
    return summarize_pages(sync.warehouse.read())


def stream_discover_and_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    template: Template = TEMPLATE,
) -> DataFrame:
    """Incrementally update the warehouse from block and query response streams; return its rows.

    Tables are discovered as their listings arrive. When a later listing renames a table or removes
    it from the catalog, the change propagates to its pages and to all values looked up from them.
    """
    path = output_path(spark, out_dir, "streamed_discovery")
    sync = StreamingSync(spark, path, template, load=True)
    _stream_responses(spark, data_dir, sync, every)
    return main_columns(sync.warehouse.read())


def stream_added_properties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    template: Template = TEMPLATE,
) -> DataFrame:
    """Run ``stream_discover_and_load`` with schema evolution for properties that owners add.

    A property gets a warehouse column in the first batch that contains it, plus one per additional
    type, so no batch is rejected and no stored row changes type. Returns the stored value of each
    added column for each page.
    """
    path = output_path(spark, out_dir, "streamed_all_properties")
    sync = StreamingSync(spark, path, template, keep_added=True, load=True)
    _stream_responses(spark, data_dir, sync, every)
    return added_values(
        sync.warehouse.read(), sync.gold.table.schema().names
    ).selectExpr(
        *(
            "entity",
            "page_id",
            "column_name",
            "workbook_id",
            "version_time",
            "stored_rows",
        ),
        *("column_type AS value_type", "text_value", "number_value", "flag_value"),
    )


def _stream_responses(
    spark: SparkSession, data_dir: str, sync: StreamingSync, every: str | None
) -> None:
    """Process query and block responses as they arrive."""
    trees = BlockTrees(spark, f"{sync.path}/blocks")

    def process_batch(batch: DataFrame) -> None:
        queries, blocks = (
            batch.filter(f"origin = '{kind}'").drop("origin")
            for kind in ("query", "block")
        )
        with sync.running() as run:
            # Fingerprint before reading, so a file that arrives in between is detected next time.
            workbooks_fingerprint = table_fingerprint(spark, data_dir, "workbooks")
            owners_fingerprint = table_fingerprint(spark, data_dir, "students")
            workbooks = read_table(spark, data_dir, "workbooks")
            run.phase = "discover"
            with trees.discover(blocks, workbooks, workbooks_fingerprint) as discovered:
                sync.add(
                    queries,
                    discovered,
                    read_owners(spark, data_dir),
                    owners_fingerprint,
                )

    streams = (
        stream_table(spark, data_dir, f"{kind}_responses")
        for kind in ("query", "block")
    )
    _run_at_least_once(
        listings.union_responses(*streams), sync.path, process_batch, every
    )


def _run_at_least_once(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
) -> None:
    """Run a stream. With no new data, process an empty batch, as other inputs may have changed."""
    spark, is_idle = stream.sparkSession, True

    def handle_batch(batch: DataFrame, _: int) -> None:
        nonlocal is_idle
        is_idle = False
        process_batch(batch)

    run_stream(stream, path, handle_batch, every)
    if is_idle:
        with scratch_scope(spark):
            process_batch(spark.createDataFrame([], stream.schema).limit(0))
