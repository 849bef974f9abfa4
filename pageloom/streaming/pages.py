"""Streaming jobs that consume raw pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from pageloom.functions.times import utc_date
from pageloom.operators.joins import skew_join
from pageloom.sources.scratch import materialize, output_path
from pageloom.sources.tables import stream_table
from pageloom.sources.versioned import VersionedTable
from pageloom.stores.silver import SilverStore
from pageloom.streaming.runner import run_stream

_EDIT_KEY = ["workbook_id", "page_id", "last_edited_time"]
_DAY_KEY = ["workbook_id", "edit_day"]


class EditActivity:
    """Daily edit counts under ``path``, backed by a deduplicated edit log that keeps them exact."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.days = VersionedTable(
            spark, f"{path}/days", _DAY_KEY, partition="trunc(edit_day, 'MM')"
        )
        self._ledger = VersionedTable(spark, f"{path}/edits", partition="edit_day")

    def add(self, pages: DataFrame) -> None:
        """Append new edits to the log, then recompute the counts for the days in ``pages``.

        Recomputing the counts instead of incrementing them makes batch replays idempotent.
        """
        edit_day = utc_date("last_edited_time").alias("edit_day")
        batch_edits = pages.select(*_EDIT_KEY, edit_day).distinct()
        if self._ledger.exists():
            batch_edits = materialize(batch_edits)
            affected_days = batch_edits.select(*_DAY_KEY).distinct()
            existing_edits = materialize(
                skew_join(
                    self._ledger.read_beside(batch_edits),
                    affected_days,
                    _DAY_KEY,
                    "left_semi",
                )
            )
            new_edits = self._ledger.gather(
                batch_edits.join(existing_edits, _EDIT_KEY, "left_anti")
            )
            edits = existing_edits.unionByName(self._ledger.append(new_edits))
        else:
            edits = self._ledger.append(self._ledger.gather(batch_edits))
        self.days.upsert(
            edits.groupBy(*_DAY_KEY).agg(
                count("*").alias("edits"),
                count_distinct("page_id").alias("pages_edited"),
                F.min("last_edited_time").alias("first_edit"),
                F.max("last_edited_time").alias("last_edit"),
            )
        )


def stream_edit_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count page edits per workbook and UTC day, handling duplicate and late-arriving records."""
    path = output_path(spark, out_dir, "edit_activity")
    activity = EditActivity(spark, path)
    pages = stream_table(spark, data_dir, "table_pages")
    run_stream(pages, path, lambda batch_df, _: activity.add(batch_df), every)
    return activity.days.read()


def stream_silver_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert a stream of raw pages into silver, keeping each page's latest decoded version."""
    path = output_path(spark, out_dir, "streamed_silver")
    silver = SilverStore(spark, path)
    pages = stream_table(spark, data_dir, "table_pages")
    run_stream(pages, path, lambda batch_df, _: silver.upsert(batch_df), every)
    return silver.table.read().selectExpr(
        "table_name",
        "page_id",
        "workbook_id",
        "last_edited_time",
        "fetch_id",
        "label",
        "if(cells IS NULL, 0, size(cells)) AS column_count",
    )
