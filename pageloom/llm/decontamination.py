"""Detect benchmark contamination in a training corpus using binary search over suffix arrays.

Each task builds a word-level suffix array for every document shard it reads and searches it for
every suffix of every benchmark item. The corpus is never shuffled, and words are compared exactly.
The benchmark is broadcast in blocks of bounded size, with one pass over the corpus per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    collect_list,
    expr,
    flatten,
)

from pageloom.llm.corpus import Corpus, map_blocks
from pageloom.llm.kernels.arrays import (
    build_list_column,
    expand_ranges,
    find_runs,
    stable_argsort,
)
from pageloom.llm.kernels.suffixes import suffix_ranks
from pageloom.llm.kernels.text import TextBatch, WordSpans
from pageloom.llm.workspace import settle

WINDOW_WORDS = 13
# A document is contaminated when matches cover at least 1 / WORDS_PER_HIT of its words.
WORDS_PER_HIT = 20
# Approximate size of the benchmark text searched in one pass.
BENCHMARK_BLOCK_BYTES = 8 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_MATCH_FIELDS = ["start", "length", "item_id", "item_start"]
_SEARCH_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint,"
    " matches array<struct<start bigint, length bigint, item_id string, item_start bigint>>"
)

# Number of words covered by at least one match. Requires matches to be sorted by start.
_COVERED_WORDS_SQL = """aggregate(
    matches,
    struct(0L AS covered, 0L AS reach),
    (so_far, found) -> struct(
        so_far.covered
            + greatest(found.start + found.length - greatest(found.start, so_far.reach), 0L)
            AS covered,
        greatest(found.start + found.length, so_far.reach) AS reach),
    so_far -> so_far.covered)"""


def find_contamination(
    docs: DataFrame | Corpus,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with its exact ``matches`` in a benchmark of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Matches
    are maximal and span at least ``window`` words, or the entire item if it is shorter. Each match
    has the word offsets ``start`` and ``item_start``, a ``length`` and the ``item_id`` as a string.
    The other output columns are ``n_words``, ``n_hit`` (the number of words covered by matches),
    the sorted ``item_ids`` and ``contaminated``.

    A null text has no words, and long texts are never truncated. Items that share an id count as
    one item, and a null item id becomes an empty string. Null and duplicate document ids are
    handled by ``Corpus.of``, other columns are ignored, and an empty benchmark flags no documents.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts_df = Corpus.of(docs).texts
    match_dfs = [
        _search_corpus(texts_df, items, window)
        for items in _iter_item_blocks(benchmark_df, block_bytes)
    ]
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id", "n_words")
        .agg(array_sort(flatten(collect_list("matches"))).alias("matches"))
        .withColumn("n_hit", expr(_COVERED_WORDS_SQL))
        .withColumn("item_ids", array_sort(array_distinct("matches.item_id")))
        .withColumn(
            "contaminated", expr(f"n_hit > 0 AND {words_per_hit} * n_hit >= n_words")
        )
    )


def remove_contaminated(
    docs: DataFrame | Corpus, benchmark_df: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, keeping all columns."""
    corpus = Corpus.of(docs)
    contamination_df = find_contamination(corpus, benchmark_df, **options)
    return corpus.without(contamination_df.filter("contaminated"))


@dataclass(frozen=True)
class _BenchmarkItems:
    """Benchmark items encoded as indices into ``vocabulary``; ``offsets`` mark item boundaries."""

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray


def _split_words(column: pa.Array) -> WordSpans:
    return TextBatch.of(column).lower().words(_SEPARATORS)


def _iter_item_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkItems]:
    items_df = benchmark_df.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "string(text) AS text"
    )
    items_df = items_df.filter("text IS NOT NULL").distinct()
    (total_bytes,) = items_df.selectExpr(
        "sum(octet_length(text) + octet_length(item_id))"
    ).first()
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_index in range(n_blocks):
        block = items_df.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_index}"
        ).toArrow()
        words = _split_words(block["text"])
        encoded = words.column().dictionary_encode()
        ids = block["item_id"].combine_chunks().cast(pa.string())
        yield _BenchmarkItems(
            ids, encoded.dictionary, encoded.indices.to_numpy(), words.offsets
        )


def _search_corpus(
    texts_df: DataFrame, items: _BenchmarkItems, window: int
) -> DataFrame:
    # Broadcast the fields as a dict, since this module's class would be pickled by reference.
    broadcast_items = texts_df.sparkSession.sparkContext.broadcast(vars(items))

    def search(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return _search_shard(shard, _BenchmarkItems(**broadcast_items.value), window)

    try:
        return settle(map_blocks(texts_df, search, _SEARCH_RESULT_SCHEMA))
    finally:
        broadcast_items.unpersist()


def _search_shard(
    shard: pa.RecordBatch, items: _BenchmarkItems, window: int
) -> Iterator[pa.RecordBatch]:
    words = _split_words(shard["text"])
    word_to_item = np.repeat(np.arange(len(items.ids)), np.diff(items.offsets))
    suffixes, starts, lengths = _SuffixArray(words).matches(items, word_to_item, window)

    # Keep only maximal matches: later suffixes of a matching passage also match but are redundant.
    sort_keys = word_to_item[suffixes] * (len(words.starts) + 1) + starts
    order = stable_argsort(sort_keys)
    running_max_end = np.maximum.accumulate((sort_keys + lengths)[order])
    maximal = order[find_runs(running_max_end)[0]]
    maximal = maximal[stable_argsort(starts[maximal])]

    suffixes, starts, item_indices = (
        suffixes[maximal],
        starts[maximal],
        word_to_item[suffixes[maximal]],
    )
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    fields = [
        starts - words.offsets[row_indices],
        lengths[maximal],
        items.ids.take(item_indices),
        suffixes - items.offsets[item_indices],
    ]
    counts = np.bincount(row_indices, minlength=len(shard))
    matches = build_list_column(
        counts, pa.StructArray.from_arrays(fields, _MATCH_FIELDS)
    )
    yield pa.record_batch(
        {"doc_id": shard["doc_id"], "n_words": words.counts, "matches": matches}
    )


class _SuffixArray:
    """Word-level suffix array over a shard. Suffixes never cross document boundaries."""

    def __init__(self, words: WordSpans) -> None:
        encoded = words.column().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.symbols = encoded.indices.to_numpy() + 1
        self.ends = np.repeat(words.offsets[1:], words.counts)
        self.order = stable_argsort(suffix_ranks(self.symbols, words.counts))

    def matches(
        self, items: _BenchmarkItems, word_to_item: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item suffix, start position in the shard and full length of every match.

        The search is vectorized over all item suffixes. Each tracks the suffix array range that
        matches its prefix so far and narrows it by one word per iteration until the range is empty.
        """
        vocab_to_symbol = (
            pc.index_in(items.vocabulary, self.vocabulary).fill_null(-2).to_numpy() + 1
        )
        query_symbols = vocab_to_symbol[items.words]
        item_ends = items.offsets[1:][word_to_item]
        min_lengths = np.minimum(np.diff(items.offsets), window)[word_to_item]
        low = np.zeros(len(query_symbols), np.int64)
        high = np.full(len(query_symbols), len(self.order))
        active = np.flatnonzero(query_symbols > 0)
        depth = 0
        suffixes = ranks = lengths = extending = np.zeros(0, np.int64)

        while len(active):
            targets = query_symbols[active + depth]
            low[active] = self._first_from(targets, low[active], high[active], depth)
            high[active] = self._first_from(
                targets + 1, low[active], high[active], depth
            )
            active = active[low[active] < high[active]]
            depth = depth + 1

            queries = suffixes[extending]
            in_range = (low[queries] <= ranks[extending]) & (
                ranks[extending] < high[queries]
            )
            extending = extending[in_range & (queries + depth <= item_ends[queries])]
            lengths[extending] = depth

            # Deduplicate windows that repeat within an item, keeping only the first suffix.
            new_hits = active[min_lengths[active] == depth]
            window_keys = word_to_item[new_hits] * (len(self.order) + 1) + low[new_hits]
            new_hits = new_hits[np.unique(window_keys, return_index=True)[1]]
            if len(new_hits):
                counts = high[new_hits] - low[new_hits]
                extending = np.append(extending, len(ranks) + np.arange(counts.sum()))
                suffixes = np.append(suffixes, np.repeat(new_hits, counts))
                ranks = np.append(ranks, expand_ranges(low[new_hits], counts))
                lengths = np.append(lengths, np.full(counts.sum(), depth))
            active = active[active + depth < item_ends[active]]
        return suffixes, self.order[ranks], lengths

    def _first_from(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Binary-search each range for the first suffix whose word at ``depth`` is >= target."""
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            starts = self.order[mid]
            mid_symbols = self.symbols.take(starts + depth, mode="clip")
            mid_symbols[starts + depth >= self.ends[starts]] = 0
            is_less = mid_symbols < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active = active[low[active] < high[active]]
        return low
