"""Pack documents into training sequences with balanced compute cost.

With attention masked to each document, a piece of ``n`` tokens costs ``n`` in the dense layers and
``n**2`` in attention. Sequences of equal length can therefore differ widely in run time, and each
training step waits for its slowest sequence. Pieces are assigned greedily, longest first, to the
lowest-cost sequence with enough remaining capacity.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
)

from pageloom.llm.corpus import Corpus
from pageloom.llm.kernels.arrays import expand_ranges
from pageloom.llm.kernels.text import build_binary_column, blocks_of
from pageloom.llm.tokenizing import CachingTokenizer, load_tokenizer_config
from pageloom.llm.workspace import settle

MAX_SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 0
# Target number of pieces balanced together. Pools are random samples, so their costs are similar.
PIECES_PER_POOL = 4096

_PLACEMENT_SCHEMA = (
    "doc_id bigint, start bigint, sequence_id bigint, offset bigint, cost double"
)


@dataclass(frozen=True)
class AttentionCost:
    """Compute cost of a piece, in units of one token's dense-layer cost.

    A layer of width ``d`` takes about ``24 * d**2`` operations per token and ``4 * d`` per pair of
    tokens.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)

    def __call__(self, tokens: np.ndarray) -> np.ndarray:
        return self.linear * tokens + self.quadratic * tokens**2


def split_into_pieces(
    docs: DataFrame | Corpus,
    tokenizer_path: str | None = None,
    capacity: int = MAX_SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it every ``capacity`` tokens.

    Each row has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, the last encoded as
    little-endian uint32. A null or empty text produces one piece containing only ``end_id``, and
    texts are never truncated. Null and duplicate ids are handled as in ``Corpus.of``, other columns
    are ignored, and empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for a token")
    texts_df = Corpus.of(docs).texts
    spark = texts_df.sparkSession
    tokenizer_config = spark.sparkContext.broadcast(
        load_tokenizer_config(tokenizer_path)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for block in blocks_of(batches):
            tokenizer = tokenizer or CachingTokenizer(**tokenizer_config.value)
            token_ids, token_counts = tokenizer.encode(block["text"])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // capacity)
            rows = np.repeat(np.arange(len(block)), piece_counts)
            starts = expand_ranges(0, piece_counts) * capacity
            lengths = np.minimum(token_counts[rows] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(rows),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[rows],
                    "ids": build_binary_column(
                        token_ids.astype("<u4", copy=False), 4 * lengths
                    ),
                }
            )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return texts_df.mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    cost: AttentionCost = AttentionCost(),
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` in the sequence and ``cost`` to ``split_into_pieces`` rows.

    Only ``doc_id``, ``start`` and ``length`` are read. Other columns pass through, except that any
    with one of the three output names are overwritten. Ties in length are broken by ``doc_id`` and
    ``start``, so the result does not depend on partitioning. Sequence ids are unique but not
    consecutive.
    """
    pieces = settle(pieces.drop("sequence_id", "offset", "cost"))
    num_pools = max(1, math.ceil(pieces.count() / pool_pieces))

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        lengths = pool["length"].to_numpy()
        costs = cost(lengths).astype(np.float64)
        sequence_ids, offsets = assign(lengths.tolist(), costs.tolist(), capacity)
        return pa.table(
            {
                "doc_id": pool["doc_id"],
                "start": pool["start"],
                "sequence_id": np.array(sequence_ids, np.int64) * num_pools
                + key[0].as_py(),
                "offset": np.array(offsets, np.int64),
                "cost": costs,
            }
        )

    pool_expr = f"pmod(xxhash64(doc_id, start), {num_pools}) AS pool"
    by_pool = pieces.selectExpr("doc_id", "start", "length", pool_expr).groupBy("pool")
    return pieces.join(
        by_pool.applyInArrow(pack_pool, _PLACEMENT_SCHEMA), ["doc_id", "start"]
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its unpadded ``ids``, piece ``lengths`` and ``cost``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("cost").alias("cost")
    )
    lengths = col("pieces.length").alias("lengths")
    return sequences_df.select("sequence_id", token_ids.alias("ids"), lengths, "cost")


def assign(
    lengths: list[int], costs: list[float], capacity: int
) -> tuple[list[int], list[int]]:
    """Return the sequence id and offset of each piece. Input must be sorted by descending length.

    Starts with the minimum number of sequences that could hold all tokens, and adds another only
    when a piece fits in none of them. A sequence stays in ``waiting_heap`` until the current piece
    is short enough to fit its remaining capacity.
    """
    if lengths and lengths[0] > capacity:
        raise ValueError(
            f"a piece of {lengths[0]} tokens exceeds the capacity of {capacity}"
        )
    num_sequences = math.ceil(sum(lengths) / capacity)
    available_heap = [(0.0, sequence_id, 0) for sequence_id in range(num_sequences)]
    waiting_heap, sequence_ids, offsets = [], [], []
    for length, cost in zip(lengths, costs):
        while waiting_heap and waiting_heap[0][0] + length <= capacity:
            used_tokens, sequence_id, total_cost = heapq.heappop(waiting_heap)
            heapq.heappush(available_heap, (total_cost, sequence_id, used_tokens))
        if not available_heap:
            available_heap.append((0.0, num_sequences, 0))
            num_sequences += 1
        total_cost, sequence_id, used_tokens = heapq.heappop(available_heap)
        heapq.heappush(
            waiting_heap, (used_tokens + length, sequence_id, total_cost + cost)
        )
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens)
    return sequence_ids, offsets
