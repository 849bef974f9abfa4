"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pageloom.functions.expressions import quote
from pageloom.sources.files import TemporaryFolder

# Tables that are mostly IDs take about half as much space with zstd as with Spark's default codec.
PARQUET_CODEC = "zstd"

_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, valid until the enclosing scope (if any) or the application ends."""
    temp_dir = _scope_folder.get()
    if temp_dir is None:
        checkpoint_dir = get_checkpoint_dir(spark)
        if checkpoint_dir not in _application_folders:
            _application_folders[checkpoint_dir] = TemporaryFolder(
                spark, checkpoint_dir
            )
        temp_dir = _application_folders[checkpoint_dir]
    return f"{temp_dir.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the block when the block exits."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope_folder.set(temp_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        temp_dir.remove()


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path of job output ``name``, under ``out_dir`` if set or else in scratch space."""
    return f"{out_dir or scratch_path(spark)}/{name}"


def materialize(df: DataFrame, folder_per: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so it is computed only once.

    Besides truncating the lineage, this enables column pruning for downstream readers and gives
    the optimizer accurate size statistics for broadcast decisions. ``folder_per`` names a
    low-cardinality column with non-empty values to partition by, enabling partition pruning.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    if folder_per is None:
        df.write.parquet(path, compression=PARQUET_CODEC)
        return spark.read.schema(df.schema).parquet(path)
    writer = df.hint("rebalance", folder_per).write.partitionBy(folder_per)
    writer.parquet(path, compression=PARQUET_CODEC)
    return (
        spark.read.schema(df.schema).parquet(path).selectExpr(*map(quote, df.columns))
    )
