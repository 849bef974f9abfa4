"""Exact substring deduplication across documents, using suffix arrays from prefix-free parsing.

A single suffix array would be many times the size of the corpus. Instead, the corpus is sharded so
that equal substrings are always compared in the same shard, and each shard is sorted by one task:

1. A substring's *seed* is its minimizer: the k-gram with the smallest hash. Substrings whose seed
   occurs in no other document cannot be duplicates and are not sorted.
2. The rest are routed to a shard by the first occurrence of their seed. Adjacent substrings of a
   copied passage share that shard, so it receives whole passages along with all their copies. This
   is the highly repetitive input that prefix-free parsing is designed for.
3. Each shard builds a suffix array, where equal substrings are adjacent, and compares their bytes.

A route (partition key) with too many passages for one shard is *hot* and is salted across several.
Nearly all of its duplicates are still found after salting. Unresolved substrings go to another pass
with a longer seed, which adjacent substrings share, so they are still shuffled as passages. Hot
routes in that pass are salted in the same way, and only their unresolved substrings are rerouted by
the hash of the whole substring. Hashes only determine partitioning, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    struct,
)

from pageloom.llm.corpus import Corpus, map_blocks
from pageloom.llm.kernels.arrays import (
    chain,
    build_list_column,
    flatten_list_column,
    merge_spans,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    rolling_reduce,
    find_runs,
)
from pageloom.llm.kernels.suffixes import prefix_free_suffix_array
from pageloom.llm.kernels.text import (
    TextBatch,
    blocks_of,
    pack_byte_windows,
    rolling_hashes,
)
from pageloom.llm.packets import Records
from pageloom.llm.shared_keys import KeyOccurrences, find_shared_keys
from pageloom.llm.workspace import settle, compute_shard_count, workspace
from pageloom.operators.joins import skew_join

MATCH_BYTES = 50

# Target input size for one suffix array.
_SHARD_BYTES = 1 << 19
# Salting a smaller route would forward more bytes, as individual substrings, than it contains.
_MIN_HOT_ROUTE_BYTES = 1 << 16
# Seeds that first occur in the same document segment of this size are routed to the same shard.
_SEGMENT_BYTES = 1024
# At this batch size, arrays with one entry per byte fit in the CPU cache.
_SCAN_BYTES = 1 << 16

# A row is either a span with its bytes and route, or a confirmed duplicate with a null ``passage``.
# ``next_seed`` is the seed length for the next pass if the route is hot, and 0 otherwise.
_PASSAGE_SCHEMA = "doc_id bigint, start bigint, end bigint, route bigint, next_seed int, passage binary"


def find_repeated_bytes(
    docs: DataFrame | Corpus,
    length: int = MATCH_BYTES,
    crowded_above: int | None = None,
) -> DataFrame:
    """Find UTF-8 byte spans covered by ``length``-byte substrings also in a smaller ``doc_id``.

    Returns ``doc_id``, ``start`` and ``end``. Spans within a document may overlap. A route is hot
    if it exceeds ``crowded_above`` bytes, which defaults to the average shard size.
    """
    if length < 1:
        raise ValueError("a match needs at least one byte")
    corpus = Corpus.of(docs)
    with workspace(corpus.rows.sparkSession) as persist_result:
        routed = settle(_route_passages(corpus, length))
        passages = map_blocks(
            corpus.texts.join(routed, "doc_id"), _extract_passages, _PASSAGE_SCHEMA
        )
        sizes = routed.select(inline("passages"))
        duplicates = reduce(
            DataFrame.union,
            _find_repeats_in_passes(passages, sizes, length, crowded_above),
        )
        return persist_result(duplicates.select("doc_id", "start", "end"))


def remove_repeated_bytes(
    docs: DataFrame | Corpus,
    length: int = MATCH_BYTES,
    crowded_above: int | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_bytes``, maximal ``removed`` spans and ``kept`` bytes.

    Substrings are matched against the original input and never cross document boundaries. Repeats
    within one document are not duplicates. ``kept`` is binary because a span may end mid-character.
    Null text is treated as empty, and text is never truncated. Null and duplicate ids are handled
    as in ``Corpus.of``, other columns are ignored, and empty input produces an empty result.
    """
    corpus = Corpus.of(docs)
    duplicates = find_repeated_bytes(corpus, length, crowded_above)
    spans = duplicates.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    removed_field = "removed array<struct<start bigint, end bigint>>"
    schema = f"doc_id bigint, n_bytes bigint, {removed_field}, kept binary"
    return map_blocks(
        corpus.texts.join(spans, "doc_id", "left"), _remove_byte_spans, schema
    )


def _route_passages(corpus: Corpus, length: int) -> DataFrame:
    """Return each document's candidate duplicate ``passages``, each with its ``route``."""
    seed_bytes = max(1, length * 3 // 5)
    window_size = length - seed_bytes + 1

    def extract_seeds(block: pa.RecordBatch) -> KeyOccurrences:
        """Return one occurrence per run of substrings sharing a seed, tagged with the run length."""
        parts, row_offset = [], 0
        for batch in blocks_of([block], size=_SCAN_BYTES):
            texts = TextBatch.of(batch["text"])
            seed_hashes = _compute_seed_hashes(texts, length, seed_bytes)
            n_substrings = np.maximum(texts.lengths - length + 1, 0)
            starts = expand_ranges(texts.starts, n_substrings)
            row = np.repeat(np.arange(len(batch)), n_substrings)
            run_starts, run_lengths = find_runs(seed_hashes[starts], row)
            starts, row = starts[run_starts], row[run_starts]
            parts.append(
                (
                    mix64(seed_hashes[starts]),
                    row + row_offset,
                    starts - texts.starts[row],
                    run_lengths,
                )
            )
            row_offset += len(batch)
        return KeyOccurrences(*map(np.concatenate, zip(*parts)))

    def build_passages(matches: Records) -> pa.Table:
        segment_hash = chain(
            mix64(matches["first_id"]),
            mix64(matches["first_position"] // _SEGMENT_BYTES),
        )
        route = segment_hash.view(np.int64)
        substring_offsets = lengths_to_offsets(matches["tag"])
        gaps = matches["position"] - substring_offsets[:-1]
        run_starts, run_lengths = find_runs(matches["doc_id"], route, gaps)
        sizes = (
            substring_offsets[run_starts + run_lengths]
            - substring_offsets[run_starts]
            + length
            - 1
        )
        fields = [
            matches["position"][run_starts],
            sizes.astype(np.int32),
            route[run_starts],
        ]
        passage_structs = pa.StructArray.from_arrays(fields, ["start", "size", "route"])
        doc_id = matches["doc_id"][run_starts]
        run_starts, run_lengths = find_runs(doc_id)
        return pa.table(
            {
                "doc_id": doc_id[run_starts],
                "passages": build_list_column(run_lengths, passage_structs),
            }
        )

    passage_type = "struct<start int, size int, route bigint>"
    schema = f"doc_id bigint, passages array<{passage_type}>"
    expected_seeds = corpus.n_bytes * 2 / (window_size + 1)
    return find_shared_keys(
        corpus.texts,
        extract_seeds,
        build_passages,
        schema,
        expected_seeds,
        count_documents=True,
    )


def _compute_seed_hashes(texts: TextBatch, length: int, seed_bytes: int) -> np.ndarray:
    """Return the seed (minimizer) hash of the ``length``-byte substring at each position."""
    return rolling_reduce(
        rolling_hashes(texts.data, seed_bytes), length - seed_bytes + 1, np.minimum
    )


def _extract_passages(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts = TextBatch.of(block["text"])
    row, passage_structs = flatten_list_column(block["passages"])
    start, size = (
        passage_structs.field(name).to_numpy().astype(np.int64)
        for name in ("start", "size")
    )
    yield pa.record_batch(
        {
            "doc_id": block["doc_id"].take(row),
            "start": start,
            "end": start + size,
            "route": passage_structs.field("route"),
            "next_seed": np.zeros(len(row), np.int32),
            "passage": texts.slices(texts.starts[row] + start, size),
        }
    )


def _find_repeats_in_passes(
    passages: DataFrame, sizes: DataFrame, length: int, crowded_above: int | None
) -> Iterator[DataFrame]:
    """Yield each pass's duplicates, carrying unresolved substrings of hot routes to the next."""
    prev_max_size = math.inf
    seed_bytes = max(1, length * 4 // 5)
    while True:
        route_sizes = settle(sizes.groupBy("route").agg(F.sum("size").alias("size")))
        total_size, max_size = (
            route_sizes.agg(F.sum("size"), F.max("size")).fillna(0).first()
        )
        shards = compute_shard_count(passages.sparkSession, total_size, _SHARD_BYTES)
        hot_threshold = crowded_above or max(total_size // shards, _MIN_HOT_ROUTE_BYTES)
        # If salting does not shrink a route, it consists of repeats within a single document.
        if max_size <= hot_threshold or max_size > prev_max_size / 2:
            yield _sort_shards(passages, shards, length)
            return
        salted = _split_hot_routes(passages, route_sizes, hot_threshold, seed_bytes)
        results = settle(_sort_shards(salted, shards, length))
        yield results.filter("passage IS NULL")
        passages = results.filter("passage IS NOT NULL")
        sizes = passages.selectExpr("route", "end - start AS size")
        # Different substrings can share a seed, so only routes keyed by whole substrings must shrink.
        prev_max_size = max_size if seed_bytes == length else math.inf
        seed_bytes = length


def _split_hot_routes(
    passages: DataFrame, route_sizes: DataFrame, crowded_above: int, seed_bytes: int
) -> DataFrame:
    """Flag passages on hot routes and salt them into routes of half the ``crowded_above`` size."""
    num_salts = ceil(2 * col("size") / crowded_above).alias("ways")
    hot_routes = settle(route_sizes.select("route", num_salts).filter("ways > 2"))
    salted_route = expr("xxhash64(route, pmod(xxhash64(doc_id, start), ways))")
    next_seed = expr(f"if(ways IS NULL, 0, {seed_bytes})")
    joined = skew_join(passages, hot_routes, "route", "left")
    return joined.withColumns({"route": salted_route, "next_seed": next_seed}).to(
        passages.schema
    )


def _sort_shards(passages: DataFrame, shards: int, length: int) -> DataFrame:
    by_shard = passages.withColumn("route", pmod("route", lit(shards))).groupBy("route")
    return by_shard.applyInArrow(
        lambda shard: _find_shard_repeats(shard, length), _PASSAGE_SCHEMA
    )


def _find_shard_repeats(passages: pa.Table, length: int) -> pa.Table:
    """Return a shard's duplicate spans, plus hot-route substrings that may match in other shards."""
    texts = TextBatch.of(passages["passage"])
    starts, is_duplicate = _sort_suffixes(texts, passages["doc_id"].to_numpy(), length)

    def build_spans(
        starts: np.ndarray, ends: np.ndarray, route: np.ndarray, data: pa.Array
    ) -> pa.Table:
        row = texts.row_at(starts)
        shift = passages["start"].to_numpy()[row] - texts.starts[row]
        span_columns = {
            "doc_id": passages["doc_id"].take(row),
            "start": starts + shift,
            "end": ends + shift,
        }
        return pa.table(
            span_columns
            | {
                "route": route,
                "next_seed": np.zeros(len(row), np.int32),
                "passage": data,
            }
        )

    run_starts, ends = merge_spans(starts[is_duplicate], starts[is_duplicate] + length)
    duplicates = build_spans(
        run_starts,
        ends,
        np.zeros_like(run_starts),
        pa.nulls(len(run_starts), pa.binary()),
    )
    next_seeds = passages["next_seed"].to_numpy()
    if not (seed_bytes := int(next_seeds.max())):
        return duplicates

    is_hot = np.repeat(next_seeds > 0, texts.lengths + 1)
    starts = np.sort(starts[~is_duplicate & is_hot[starts]])
    route = (
        mix64(_compute_seed_hashes(texts, length, seed_bytes)[starts]) >> 32
    ).astype(np.int64)
    run_starts, run_lengths = find_runs(route, starts - np.arange(len(starts)))
    starts, sizes = starts[run_starts], run_lengths + length - 1
    unresolved = build_spans(
        starts, starts + sizes, route[run_starts], texts.slices(starts, sizes)
    )
    return pa.concat_tables([duplicates, unresolved])


def _sort_suffixes(
    texts: TextBatch, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return substring starts in suffix order, and whether each occurs in an earlier document."""
    n_substrings = texts.lengths - length + 1
    row_by_position = np.full(len(texts.data), -1, np.int32)
    row_by_position[expand_ranges(texts.starts, n_substrings)] = np.repeat(
        np.arange(len(n_substrings)), n_substrings
    )
    starts = prefix_free_suffix_array(texts.data)
    starts = starts[row_by_position[starts] >= 0]

    packed_windows = pack_byte_windows(texts.data, length)
    offsets = [*range(0, length - 8, 8), max(length - 8, 0)]
    run_starts, run_lengths = find_runs(
        *(packed_windows[offset:][starts] for offset in offsets)
    )
    doc_id = doc_ids[row_by_position[starts]]
    return starts, doc_id > np.repeat(
        np.minimum.reduceat(doc_id, run_starts), run_lengths
    )


def _remove_byte_spans(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts = TextBatch.of(block["text"])
    row, spans = flatten_list_column(block["spans"])
    starts, ends = merge_spans(
        *(texts.starts[row] + bound.to_numpy() for bound in spans.flatten())
    )
    row = texts.row_at(starts)
    bounds = [starts - texts.starts[row], ends - texts.starts[row]]
    removed = pa.StructArray.from_arrays(bounds, ["start", "end"])
    yield pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_bytes": texts.lengths,
            "removed": build_list_column(
                np.bincount(row, minlength=len(block)), removed
            ),
            "kept": texts.without(starts, ends),
        }
    )
