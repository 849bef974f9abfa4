"""Sharded counting and interpolation for the n-grams of one length, called a *level*.

N-grams with the same context are in the same shard. Counting runs from the highest order down: each
shard counts its n-grams and sends their distinct suffixes to the next lower level. Interpolation
runs back up: the lower level replies with the probability of each suffix, from which the shard
computes its own weights and its replies to the next higher level.

An n-gram shares its second-to-last token with its suffix and with all n-grams of the same context.
Levels above unigrams can therefore be split by that token into *parts* and processed sequentially.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from pageloom.llm.kernels.arrays import mix64, find_runs, stable_argsort
from pageloom.llm.packets import (
    PACKET_SCHEMA,
    Records,
    ShuffleRouter,
    pack,
    take,
    unpack_records,
)
from pageloom.llm.quality.vocabulary import SHAPE_BITS, SHAPE_MASK, START
from pageloom.llm.workspace import MaterializedTable, materialize_packets

FOLD_AND_SHAPE_MASK = 1 << SHAPE_BITS | SHAPE_MASK
# Weights are fixed-point integers (millionths), so that sums do not depend on summation order.
UNIT = 1_000_000
WEIGHT_DTYPE = np.dtype(
    [("length", "<i4"), ("gram", "<i8"), ("lift", "<i4"), ("back_off", "<i4")]
)
# Maximum number of parts for counting and lookups. Only one part is shuffled at a time.
NUM_PARTS = 4

_TOKEN_FIELDS = ("token", "back_1", "back_2", "back_3")
# An n-gram's hash is the XOR of its tokens, each rotated by this many bits per position.
_HASH_ROTATION_BITS = 13
# Contexts ending in the same token are salted across this many shards. This reduces skew from
# common words while bounding the number of shards that send the same suffix.
_SPREAD = 64

# ``opens`` marks a context's first n-gram, which stores the context hash if it is ``listed``.
_CONTEXT_FIELDS = [
    ("opens", "?"),
    ("listed", "?"),
    ("after_start", "?"),
    ("context", "<u8"),
]
_NGRAM_DTYPE = np.dtype(
    [
        ("gram", "<u8"),
        ("suffix", "<i4"),
        ("shape", "u1"),
        ("count", "<i8"),
        *_CONTEXT_FIELDS,
    ]
)
_REQUEST_DTYPE = np.dtype([("row", "<i4"), ("sender", "<i4"), ("place", "<i4")])
_REPLY_DTYPE = np.dtype([("place", "<i4"), ("chance", "<f8")])
_LABELLED_PACKET_SCHEMA = f"{PACKET_SCHEMA}, kind string, part int, tally array<bigint>"

# Maps a shard's n-grams and their suffix probabilities to n-gram probabilities and weights.
Interpolation = Callable[[Records, np.ndarray | None], tuple[np.ndarray, Records]]


def hash_ngrams(tokens: Sequence[np.ndarray]) -> np.ndarray:
    """Hash n-grams given as one column per token, last token first."""
    hashes = tokens[0]
    for lag, column in enumerate(tokens[1:], 1):
        hashes = hashes ^ (
            column << _HASH_ROTATION_BITS * lag
            | column >> (64 - _HASH_ROTATION_BITS * lag)
        )
    return hashes


def assign_parts(hashes: np.ndarray, num_parts: int) -> np.ndarray:
    """Return the part index of each token or n-gram hash."""
    hash_byte = (hashes >> 40).astype(np.uint8)
    # Integer division is many times faster than modulo in NumPy.
    return hash_byte - hash_byte // num_parts * num_parts


def assign_shards(keys: np.ndarray, router: ShuffleRouter) -> np.ndarray:
    """Return the shard of each key, independently of its part."""
    return (mix64(keys) >> 32).astype(np.uint32) % router.shards


def send_ngrams(
    router: ShuffleRouter, sender: int, tokens: list[np.ndarray], asking: bool = False
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return packets of the distinct n-grams with counts, and each input's index among them."""
    tokens, counts, inverse_indices = _aggregate_ngrams(
        tokens, np.ones(len(tokens[0]), np.int64)
    )
    target_shards = assign_shards(tokens[min(1, len(tokens) - 1)], router)
    if len(tokens) > 2:
        target_shards = (
            target_shards + mix64(hash_ngrams(tokens[2:])) % _SPREAD
        ) % router.shards
    reply_address = (sender, np.arange(len(counts))) if asking else (0, 0)
    dtype = _ngram_message_dtype(len(tokens))
    records = dict(zip(dtype.names, [*tokens, counts, *reply_address]))
    return router.send(dtype, sender, target_shards, records), inverse_indices


def send_weights(router: ShuffleRouter, sender: int, weights: Records) -> pa.Table:
    """Pack ``WEIGHT_DTYPE`` records by part, addressed to the shards where they are looked up."""
    part_ids = assign_parts(weights["gram"], NUM_PARTS)
    target_shards = assign_shards(weights["gram"], router)
    return _send_parts(
        router, WEIGHT_DTYPE, "weights", sender, part_ids, target_shards, weights
    )


def count_level(
    ngram_packets: MaterializedTable,
    length: int,
    is_highest_order: bool,
    router: ShuffleRouter,
    part: int = 0,
) -> tuple[MaterializedTable, MaterializedTable]:
    """Count the n-grams of one level and return the counted level and its suffix packets.

    The level contains each shard's n-grams (``held``) and the requests for their probabilities
    (``asked``). Frees ``ngram_packets``.
    """
    dtype = _ngram_message_dtype(length)

    def count_shard(packets: pa.Table) -> pa.Table:
        shard = packets["shard"][0].as_py()
        received = unpack_records(dtype, packets["payload"].to_pylist())
        tokens, counts, inverse_indices = _aggregate_ngrams(
            [received[name] for name in _TOKEN_FIELDS[:length]], received["count"]
        )
        shapes = (tokens[0] & FOLD_AND_SHAPE_MASK).astype(np.int64)
        tables = []
        ngrams = dict.fromkeys(_NGRAM_DTYPE.names, 0)
        ngrams |= dict(gram=hash_ngrams(tokens), shape=shapes, count=counts)
        if length > 1:
            sender = part * router.shards + shard
            suffixes, ngrams["suffix"] = send_ngrams(
                router, sender, tokens[:-1], asking=True
            )
            ngrams |= _mark_contexts(tokens[1:], counts)
            tables.append(_label_packets(suffixes, "suffixes"))
        if not is_highest_order:
            requests = pack(
                _REQUEST_DTYPE,
                np.full(len(inverse_indices), shard),
                received | {"row": inverse_indices},
            )
            tables.append(_label_packets(requests, "asked"))
        count_stats = np.bincount(
            6 * shapes + np.minimum(counts, 5), minlength=6 * (FOLD_AND_SHAPE_MASK + 1)
        )
        np.add.at(count_stats, 6 * shapes, counts)
        local_packets = pack(_NGRAM_DTYPE, np.full(len(counts), shard), ngrams)
        return pa.concat_tables(
            [*tables, _label_packets(local_packets, "held", tally=count_stats.tolist())]
        )

    routed_df = router.carry(dtype, ngram_packets.rows.select("shard", "payload"))
    counted_df = routed_df.groupBy("shard").applyInArrow(
        count_shard, _LABELLED_PACKET_SCHEMA
    )
    level, suffixes = materialize_packets(counted_df, "int(kind = 'suffixes')", 2)
    ngram_packets.free()
    return level, suffixes


def collect_count_stats(level_df: DataFrame) -> np.ndarray:
    """Collect, by fold and shape, the total count and how many counts are 1, 2, 3, 4 and 5+."""
    count_stats = np.zeros((2, SHAPE_MASK + 1, 6), np.int64)
    for position, total in (
        level_df.select(posexplode("tally")).groupBy("pos").sum("col").collect()
    ):
        count_stats.flat[position] = total
    return count_stats


def interpolate_level(
    level: MaterializedTable,
    lower_order_replies: MaterializedTable | None,
    router: ShuffleRouter,
    interpolate: Interpolation,
    path: str,
) -> tuple[MaterializedTable, MaterializedTable]:
    """Compute the weights and replies of a counted level and materialize them under ``path``.

    Frees ``level`` and ``lower_order_replies``.
    """

    def interpolate_shard(packets: pa.Table) -> pa.Table:
        def unpack_kind(kind: str, dtype: np.dtype) -> Records | None:
            payloads = (
                packets["payload"].filter(pc.equal(packets["kind"], kind)).to_pylist()
            )
            return unpack_records(dtype, payloads) if payloads else None

        shard = packets["shard"][0].as_py()
        ngrams = unpack_kind("held", _NGRAM_DTYPE)
        suffix_probs = None
        if replies := unpack_kind("replies", _REPLY_DTYPE):
            suffix_probs = replies["chance"][stable_argsort(replies["place"])][
                ngrams["suffix"]
            ]
        probs, weights = interpolate(ngrams, suffix_probs)
        tables = [send_weights(router, shard, weights)]
        if requests := unpack_kind("asked", _REQUEST_DTYPE):
            outgoing_replies = {
                "place": requests["place"],
                "chance": probs[requests["row"]],
            }
            part_ids, target_shards = np.divmod(requests["sender"], router.shards)
            tables.append(
                _send_parts(
                    router,
                    _REPLY_DTYPE,
                    "replies",
                    shard,
                    part_ids,
                    target_shards,
                    outgoing_replies,
                )
            )
        return pa.concat_tables(tables)

    packets_df = level.rows.select("shard", "payload", "kind")
    if lower_order_replies:
        routed_df = router.carry(
            _REPLY_DTYPE, lower_order_replies.rows.select("shard", "payload")
        )
        packets_df = packets_df.union(routed_df.withColumn("kind", lit("replies")))
    interpolated_df = packets_df.groupBy("shard").applyInArrow(
        interpolate_shard, _LABELLED_PACKET_SCHEMA
    )
    weights, replies = materialize_packets(
        interpolated_df, "int(kind = 'replies')", 2, path
    )
    level.free()
    if lower_order_replies:
        lower_order_replies.free()
    return weights, replies


def _mark_contexts(tokens: list[np.ndarray], counts: np.ndarray) -> Records:
    """Mark context boundaries. A context is ``listed`` if it starts a text or has a count > 1."""
    hashes = hash_ngrams(tokens)
    after_start = tokens[0] & SHAPE_MASK == START
    run_starts, run_lengths = find_runs(hashes)
    is_first, is_listed = np.zeros((2, len(counts)), bool)
    is_first[run_starts] = True
    is_listed[run_starts] = after_start[run_starts] | (
        np.add.reduceat(counts, run_starts) > run_lengths
    )
    return dict(
        opens=is_first,
        listed=is_listed,
        after_start=after_start,
        context=hashes * is_listed,
    )


def _send_parts(
    router: ShuffleRouter,
    dtype: np.dtype,
    kind: str,
    sender: int,
    part_ids: np.ndarray,
    target_shards: np.ndarray,
    records: Records,
) -> pa.Table:
    tables = []
    for part in np.flatnonzero(np.bincount(part_ids)).tolist():
        indices = np.flatnonzero(part_ids == part)
        packets = router.send(
            dtype, sender, target_shards[indices], take(records, indices)
        )
        tables.append(_label_packets(packets, kind, part))
    return pa.concat_tables(tables)


def _ngram_message_dtype(length: int) -> np.dtype:
    token_fields = [(name, "<u8") for name in _TOKEN_FIELDS[:length]]
    return np.dtype(
        [*token_fields, ("count", "<i8"), ("sender", "<i4"), ("place", "<i4")]
    )


def _aggregate_ngrams(
    tokens: list[np.ndarray], counts: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the distinct n-grams grouped by context, their summed counts and inverse indices."""
    sort_order = stable_argsort(mix64(tokens[0]))
    if len(tokens) > 1:
        sort_order = sort_order[
            stable_argsort(mix64(hash_ngrams(tokens[1:]))[sort_order])
        ]
    tokens = [column[sort_order] for column in tokens]
    run_starts, run_lengths = find_runs(*tokens)
    inverse_indices = np.empty(len(sort_order), np.int32)
    inverse_indices[sort_order] = np.repeat(np.arange(len(run_starts)), run_lengths)
    return (
        [column[run_starts] for column in tokens],
        np.add.reduceat(counts[sort_order], run_starts),
        inverse_indices,
    )


def _label_packets(
    packets: pa.RecordBatch, kind: str, part: int = 0, tally: list[int] | None = None
) -> pa.Table:
    labels = {
        "kind": pa.scalar(kind),
        "part": pa.scalar(part, pa.int32()),
        "tally": pa.scalar(tally, pa.list_(pa.int64())),
    }
    columns = {name: packets[name] for name in packets.column_names}
    return pa.table(
        columns
        | {name: pa.repeat(value, len(packets)) for name, value in labels.items()}
    )
