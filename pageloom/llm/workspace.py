"""Helpers for materializing intermediate tables in shared scratch storage and sizing shuffles."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from pageloom.llm.kernels.text import BLOCK_BYTES
from pageloom.session import ScopedSparkConf
from pageloom.sources.files import TemporaryFolder
from pageloom.sources.scratch import scratch_path, scratch_scope

_STEP_SETTINGS = {
    # Spark otherwise keeps shuffle files until their plan is garbage-collected, so a multi-step
    # operator would need disk space for all of its steps at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process one block at a time, so larger batches would only waste off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES),
}
_running_steps = ScopedSparkConf(_STEP_SETTINGS)
# Packets are already compressed and unique. Their Parquet pages are also very large, and a codec
# would hold off-heap buffers of that size for the lifetime of the executor.
_PACKET_WRITE_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


def settle(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize rows in shared scratch storage, clean up their shuffles and read them back."""
    spark = rows.sparkSession
    path = path or scratch_path(spark)
    with _running_steps.step(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class MaterializedTable:
    """Materialized ``rows`` whose backing ``folders`` can be deleted before their scope ends."""

    rows: DataFrame
    folders: tuple[TemporaryFolder, ...] = ()

    @classmethod
    def union(cls, tables: Iterable[MaterializedTable]) -> MaterializedTable:
        """Combine the rows and folders of several tables into one table."""
        rows, folders = zip(*((table.rows, table.folders) for table in tables))
        return cls(reduce(DataFrame.union, rows), sum(folders, ()))

    def free(self) -> None:
        """Delete the backing folders. The rows cannot be read afterwards."""
        for folder in self.folders:
            folder.remove()


def materialize_packets(
    packets: DataFrame, index_expr: str, num_tables: int, path: str | None = None
) -> list[MaterializedTable]:
    """Write packets to ``num_tables`` tables in one pass, partitioned by the SQL ``index_expr``."""
    spark = packets.sparkSession
    path = path or scratch_path(spark)
    # Hive-style partition names make these the same folders that Spark writes to.
    folders = [TemporaryFolder(spark, path, "folder=") for _ in range(num_tables)]
    folder_name = lit([folder.name for folder in folders])[expr(index_expr)]
    writer = (
        packets.withColumn("folder", folder_name)
        .write.mode("append")
        .partitionBy("folder")
    )
    with _running_steps.step(spark):
        writer.options(**_PACKET_WRITE_OPTIONS).parquet(path)
    reader = spark.read.schema(packets.schema)
    return [
        MaterializedTable(reader.parquet(folder.path), (folder,)) for folder in folders
    ]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope whose intermediate tables are deleted on exit.

    Yields a function that materializes one result outside the scope, so that it is retained.
    """
    path = scratch_path(spark)
    with scratch_scope(spark):
        yield lambda result: settle(result, path)


def compute_shard_count(spark: SparkSession, total_size: float, shard_size: int) -> int:
    """Return the shard count needed for ``total_size``, with at least one per shuffle partition."""
    return max(_get_shuffle_partitions(spark), math.ceil(total_size / shard_size))


def compute_shuffle_pass_count(
    spark: SparkSession, total_size: float, partition_size: int
) -> int:
    """Return the number of passes to shuffle ``total_size`` at ``partition_size`` per partition."""
    return math.ceil(total_size / (partition_size * _get_shuffle_partitions(spark)))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
