"""Annotate fingerprint occurrences with their key's corpus-wide count and first occurrence.

This is a group-by joined back to its input, implemented as two shuffles of packets:

1. Each block of text pre-aggregates its fingerprints into one *partial count* per distinct key and
   sends it to the key's shard. Even for a hot key, the shard gets only one record per block.
2. Each shard sums its partial counts and replies to those whose key occurs more than once.
3. Each block's replies are copied to its other occurrences of the same keys, which until then only
   hold a pointer to the block's first occurrence.

Rows are sorted before being split into blocks, so a retried task sends identical packets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pageloom.llm.corpus import map_blocks
from pageloom.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    expand_ranges,
    find_runs,
    stable_argsort,
)
from pageloom.llm.packets import (
    PACKET_SCHEMA,
    RECORDS_PER_SHARD,
    Records,
    ShuffleRouter,
    pack,
    take,
    unpack_records,
)
from pageloom.llm.workspace import compute_shard_count

_OCCURRENCE_FIELDS = [("doc_id", "<i8"), ("position", "<i4"), ("tag", "<i4")]
_KEY_COUNT_DTYPE = np.dtype(
    [
        *_OCCURRENCE_FIELDS,
        ("count", "<i4"),
        ("indexed", "u1"),
        ("block", "<u4"),
        ("key", "<u8"),
    ]
)
_REPLY_DTYPE = np.dtype(
    [
        *_OCCURRENCE_FIELDS,
        ("count", "<i8"),
        ("first_id", "<i8"),
        ("first_position", "<i4"),
    ]
)


@dataclass(frozen=True)
class KeyOccurrences:
    """Occurrences of 64-bit fingerprints (``key``) in a block, ordered by ``row`` and ``position``.

    ``tag`` is an integer passed through to the result. If ``indexed`` is given, a key is reported
    only if at least one of its occurrences is indexed. ``second_key`` is an independent fingerprint
    of the same content, used to choose the shard. The shard number then acts as extra key bits, so
    the collision probability does not grow with the corpus.
    """

    key: np.ndarray
    row: np.ndarray
    position: np.ndarray
    tag: np.ndarray | None = None
    indexed: np.ndarray | None = None
    second_key: np.ndarray | None = None


def find_shared_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], KeyOccurrences],
    build_output: Callable[[Records], pa.Table],
    schema: str,
    expected_keys: float,
    key_bits: int = 40,
    count_documents: bool = False,
) -> DataFrame:
    """Apply ``build_output`` to the occurrences of duplicate keys, in batches of whole documents.

    ``df`` has a unique ``doc_id`` and a ``text``. ``build_output`` receives records ordered by
    ``doc_id`` and ``position``, each with the occurrence's ``tag`` and its key's ``count``,
    ``first_id`` and ``first_position``. With ``count_documents``, a key is counted once per
    document. Keys in the same shard whose top ``key_bits`` bits match are treated as equal.
    """
    router = ShuffleRouter.between(
        compute_shard_count(df.sparkSession, expected_keys, RECORDS_PER_SHARD)
    )

    def count_keys(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_ids = block["doc_id"].to_numpy()
        return _count_block_keys(
            doc_ids, extract_keys(block), router, key_bits, count_documents
        )

    def process_replies(packets: pa.Table) -> pa.Table:
        return build_output(
            _resolve_pointers(
                unpack_records(_REPLY_DTYPE, packets["payload"].to_pylist())
            )
        )

    partial_counts = map_blocks(
        df.sortWithinPartitions("doc_id"), count_keys, PACKET_SCHEMA
    )
    by_shard = router.carry(_KEY_COUNT_DTYPE, partial_counts).groupBy("shard")
    replies = by_shard.applyInArrow(
        lambda packets: _resolve_shard_keys(packets, router), PACKET_SCHEMA
    )
    return (
        router.carry(_REPLY_DTYPE, replies)
        .groupBy("shard")
        .applyInArrow(process_replies, schema)
    )


def _reply_shard(block_id: np.ndarray) -> np.ndarray:
    """Map block ids to reply shards, which use the negative shard numbers."""
    return -1 - block_id.astype(np.int64)


def _count_block_keys(
    doc_ids: np.ndarray,
    occurrences: KeyOccurrences,
    router: ShuffleRouter,
    key_bits: int,
    count_documents: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield a block's partial counts, then pointers from each duplicate to its first occurrence.

    The pointers are addressed to the block's own reply shard.
    """
    size = len(occurrences.key)
    block_id = int(mix64(doc_ids[:1])[0] >> 32)
    order = stable_argsort(occurrences.key)
    run_starts, counts = find_runs(occurrences.key[order])
    run_starts = run_starts[counts > 1]
    counts = counts[counts > 1] - 1
    sorted_duplicates = expand_ranges(run_starts + 1, counts)
    duplicates = order[sorted_duplicates]
    first_occurrence = np.arange(size)
    first_occurrence[duplicates] = np.repeat(order[run_starts], counts)
    is_first = np.ones(size, bool)
    is_first[duplicates] = False
    if count_documents:
        duplicates = duplicates[
            occurrences.row[duplicates] != occurrences.row[order[sorted_duplicates - 1]]
        ]

    def get_fields(indices: np.ndarray) -> dict:
        tag = 0 if occurrences.tag is None else occurrences.tag[indices]
        return {
            "doc_id": doc_ids[occurrences.row[indices]],
            "position": occurrences.position[indices],
            "tag": tag,
        }

    first_idx = np.flatnonzero(is_first)
    pointer_idx = np.flatnonzero(~is_first)
    partial_counts = get_fields(first_idx) | {
        "key": occurrences.key[first_idx] >> (64 - key_bits),
        "count": np.bincount(first_occurrence[duplicates], minlength=size)[first_idx]
        + 1,
        "indexed": 1,
        "block": block_id,
    }
    if occurrences.indexed is not None:
        partial_counts["indexed"] = (
            np.bincount(first_occurrence[occurrences.indexed], minlength=size)[
                first_idx
            ]
            > 0
        )
    shard_key = (
        occurrences.key if occurrences.second_key is None else occurrences.second_key
    )
    yield router.send(
        _KEY_COUNT_DTYPE,
        block_id,
        mix64(shard_key[first_idx]) % router.shards,
        partial_counts,
    )

    targets = get_fields(first_occurrence[pointer_idx])
    pointers = {
        "count": 0,
        "first_id": targets["doc_id"],
        "first_position": targets["position"],
    }
    yield pack(
        _REPLY_DTYPE,
        _reply_shard(np.full(len(pointer_idx), block_id)),
        get_fields(pointer_idx) | pointers,
    )


def _resolve_shard_keys(packets: pa.Table, router: ShuffleRouter) -> pa.Table:
    """Aggregate one shard's partial counts into replies. Pointer packets pass through unchanged."""
    if (shard := packets["shard"][0].as_py()) < 0:
        return packets
    partial_counts = unpack_records(_KEY_COUNT_DTYPE, packets["payload"].to_pylist())
    order = stable_argsort(partial_counts["key"])
    run_starts, sizes = find_runs(partial_counts.pop("key")[order])

    def sum_by_key(field: str) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(partial_counts.pop(field)[order])[
                np.append(run_starts, len(order))
            ]
        )

    counts = sum_by_key("count")
    shared_idx = np.flatnonzero((counts > 1) & (sum_by_key("indexed") > 0))
    counts, sizes = counts[shared_idx], sizes[shared_idx]
    order = order[expand_ranges(run_starts[shared_idx], sizes)]
    replies = take(partial_counts, order)

    def min_by_key(values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.minimum.reduceat(values, lengths_to_offsets(sizes)[:-1]), sizes
        )

    replies["count"] = np.repeat(counts, sizes)
    replies["first_id"] = min_by_key(replies["doc_id"])
    in_first_doc = replies["doc_id"] == replies["first_id"]
    replies["first_position"] = min_by_key(
        np.where(in_first_doc, replies["position"], 2**31 - 1)
    )
    # Restore the input order so that the replies compress as well as the partial counts did.
    replies = take(replies, stable_argsort(order))
    return pa.table(
        router.send(_REPLY_DTYPE, shard, _reply_shard(replies["block"]), replies)
    )


def _resolve_pointers(records: Records) -> Records:
    """Fill in each pointer from its target's reply, drop unresolved pointers and sort the rest."""
    doc_ids = np.unique(records["doc_id"][find_runs(records["doc_id"])[0]])

    def make_sort_key(doc_id: np.ndarray, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(doc_ids, doc_id) << 31 | position

    sort_keys = make_sort_key(records["doc_id"], records["position"])
    order = stable_argsort(sort_keys)
    records = take(records, order)
    sort_keys = sort_keys[order]

    pointers = np.flatnonzero(records["count"] == 0)
    doc_id = records["first_id"][pointers]
    position = records["first_position"][pointers]
    targets = np.minimum(
        np.searchsorted(sort_keys, make_sort_key(doc_id, position)), len(sort_keys) - 1
    )
    has_reply = (records["doc_id"][targets] == doc_id) & (
        records["position"][targets] == position
    )
    for field in ("count", "first_id", "first_position"):
        records[field][pointers[has_reply]] = records[field][targets[has_reply]]
    return take(records, np.flatnonzero(records["count"]))
