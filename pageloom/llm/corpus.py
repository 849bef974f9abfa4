"""Shared document model for operators that compare documents with each other."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    max_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from pageloom.functions.expressions import quote
from pageloom.llm.kernels.text import BLOCK_BYTES, blocks_of
from pageloom.llm.workspace import settle

# Maximum number of id/label rows to broadcast, at roughly 50 bytes per row.
MAX_BROADCAST_IDS = 4_000_000


@dataclass(frozen=True)
class Corpus:
    """Documents deduplicated by ``doc_id``, with size statistics for choosing shard counts."""

    rows: DataFrame
    n_docs: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame | Corpus) -> Corpus:
        """Build a corpus from a DataFrame with an integer ``doc_id`` and a ``text`` column.

        Rows with a null id are dropped. Duplicate ids are resolved by keeping the row with the
        lexicographically greatest text, breaking ties by a hash of the other columns.
        """
        if isinstance(docs, Corpus):
            return docs
        docs_df = docs.filter("doc_id IS NOT NULL")
        stats_df = docs_df.groupBy("doc_id").agg(
            count("*").alias("copies"), F.max(octet_length("text")).alias("size")
        )
        n_docs, n_rows, n_bytes = stats_df.agg(
            count("*"), F.sum("copies"), F.sum("size")
        ).first()
        if n_docs and n_rows > n_docs:
            row_struct = struct(*map(quote, docs_df.columns))
            best_row = max_by(row_struct, struct("text", xxhash64(to_json(row_struct))))
            docs_df = (
                docs_df.groupBy("doc_id").agg(best_row.alias("best")).select("best.*")
            )
        return cls(docs_df, n_docs, n_bytes or 0)

    @property
    def likely_words(self) -> float:
        """Estimated word count, accurate enough for sizing shards."""
        return self.n_bytes / 6

    @property
    def texts(self) -> DataFrame:
        """Only ``doc_id`` and ``text``, to avoid name collisions with an operator's columns."""
        return self.rows.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")

    def without(self, rejected_df: DataFrame) -> DataFrame:
        """Return the documents whose ``doc_id`` is not in ``rejected_df``, keeping all columns."""
        filtered_df = self.rows.join(
            settle(rejected_df.select("doc_id")), "doc_id", "left_anti"
        )
        return filtered_df.select(*map(quote, self.rows.columns))


def materialize_lookup(labels_df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table, broadcasting it if small to avoid shuffling the texts."""
    lookup_df = settle(labels_df.distinct())
    return broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_IDS else lookup_df


def map_blocks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    column: str = "text",
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of consecutive rows with about ``size`` bytes in ``column``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, column, size):
            yield from func(block)
        release_memory()

    return rows.mapInArrow(map_partition, schema)


def release_memory() -> None:
    """Release unused Arrow memory to the OS so that workers do not retain it between tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
