"""Run a file stream that writes to stored tables through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pageloom.sources import files
from pageloom.sources.scratch import scratch_scope


def run_stream(
    stream: DataFrame,
    store_path: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its id, checkpointing under ``store_path``.

    Returns once all available files have been processed. If ``every`` is a trigger interval such as
    ``"5 minutes"``, keeps polling for new files instead. The last batch is replayed after a
    failure, so ``process_batch`` must be idempotent. If no file has ever arrived, it is called with
    an empty batch and batch id -1 so that the store's tables are created.
    """
    spark = stream.sparkSession
    checkpoint_dir = f"{store_path}/progress"

    def process_in_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_in_scope).trigger(**trigger)
    query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.last_glob_match(spark, f"{checkpoint_dir}/commits/[0-9]*"):
        process_in_scope(spark.createDataFrame([], stream.schema).limit(0), -1)
