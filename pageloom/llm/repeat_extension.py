"""Verify candidate repeats against their sources word by word and extend them in both directions.

A document fetches only the source *chunks* that lie within a margin of its repeats, so a long
source is not copied to every document that quotes a line of it. Each chunk is extracted once,
however many documents request it. A repeat that still matches at the edge of its margin goes
through another iteration with a much wider margin, which keeps the number of words fetched
proportional to the number matched. Each repeat carries its *bounds* between iterations: on each
side, the mismatching word if one was found, or else the nearer end of the two texts. Requests are
clipped to these bounds regardless of the margin.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from pageloom.llm.corpus import materialize_lookup, map_blocks
from pageloom.llm.kernels.arrays import (
    flatten_list_column,
    merge_spans,
    expand_ranges,
    find_runs,
)
from pageloom.llm.kernels.text import TextBatch
from pageloom.llm.workspace import settle, workspace
from pageloom.operators.joins import skew_join

REPEAT_SCHEMA = (
    "doc_id bigint, start int, length int, source_id bigint, source_start int"
)

_CHUNK_WORDS = 32
_FIRST_MARGIN, _MARGIN_GROWTH = 16, 32
# A packed position has a word position in its low bits and a source or diagonal index above them.
_POSITION_BITS = 32


def extend_repeats(texts: DataFrame, repeats: DataFrame, least_words: int) -> DataFrame:
    """Return the maximal exact repeats of at least ``least_words`` words that overlap ``repeats``.

    ``repeats`` follows ``REPEAT_SCHEMA``. ``texts`` has a unique ``doc_id`` and a ``text``, and
    both occurrences of each repeat must lie within those texts. A result extends in each direction
    until a word differs or either text ends. Repeats that extend to the same span are deduplicated,
    and a candidate with mismatching words is reduced to its matching parts.
    """
    completed_dfs, margin = [], _FIRST_MARGIN
    # Text lengths are unknown until the texts are read, so there is initially no upper bound.
    repeats = repeats.withColumns(
        {"low": expr("greatest(start - source_start, 0)"), "high": expr("bigint(NULL)")}
    )
    while True:
        with workspace(texts.sparkSession) as persist:
            extended_df = persist(
                _extend_by_margin(texts, repeats, margin, least_words)
            )
        completed_dfs.append(
            extended_df.filter("NOT at_margin").drop("at_margin", "low", "high")
        )
        repeats = extended_df.filter("at_margin")
        margin = margin * _MARGIN_GROWTH
        if repeats.isEmpty():
            return reduce(DataFrame.union, completed_dfs)


def _extend_by_margin(
    texts: DataFrame, repeats: DataFrame, margin: int, least_words: int
) -> DataFrame:
    """Extend repeats by up to ``margin`` words per side, flagging unfinished ones as ``at_margin``.

    Input and output rows carry their bounds as positions ``low`` to ``high`` in their own text.
    """

    def collect_by_doc(df: DataFrame, alias: str, fields: str) -> DataFrame:
        sorted_list = expr(f"sort_array(collect_list(struct({fields}))) AS {alias}")
        # Force a sort-merge join: these lists compress so well that Spark might broadcast them.
        return df.groupBy("doc_id").agg(sorted_list).hint("merge")

    spans = repeats.withColumns(
        {
            "shift": expr("source_start - start"),
            "low": expr(f"greatest(start - {margin}L, low)"),
            "high": expr(f"least(start + length + {margin}L, high)"),
        }
    )
    repeats_by_doc = collect_by_doc(
        spans, "repeats", "source_id, shift, start, length, low, high"
    )
    chunks_by_doc = collect_by_doc(
        _fetch_chunks(texts, spans), "chunks", "source_id, chunk, words, source_end"
    )
    # Later iterations involve few documents, so filter first to avoid shuffling the other texts.
    candidate_texts = texts.join(
        materialize_lookup(repeats.select("doc_id")), "doc_id", "left_semi"
    )
    return map_blocks(
        candidate_texts.join(repeats_by_doc, "doc_id").join(chunks_by_doc, "doc_id"),
        lambda block: _compare(block, least_words),
        f"{REPEAT_SCHEMA}, at_margin boolean, low bigint, high bigint",
    )


def _fetch_chunks(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the ``words`` of every ``chunk`` that each ``doc_id`` needs from a ``source_id``."""
    first_chunk = f"(low + shift) div {_CHUNK_WORDS}"
    last_chunk = f"(high + shift - 1) div {_CHUNK_WORDS}"
    chunk_expr = f"explode(sequence({first_chunk}, {last_chunk})) AS chunk"
    requests = settle(spans.selectExpr("doc_id", "source_id", chunk_expr).distinct())
    requests_by_source = requests.groupBy("source_id").agg(
        collect_set("chunk").alias("chunks")
    )
    sources = texts.withColumnRenamed("doc_id", "source_id").join(
        requests_by_source, "source_id"
    )
    schema = "source_id bigint, chunk bigint, words binary, source_end bigint"
    chunks = map_blocks(sources, _split_into_chunks, schema)
    return skew_join(requests, settle(chunks), ["source_id", "chunk"])


def _split_into_chunks(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = TextBatch.of(block["text"]).words()
    row, chunk = flatten_list_column(block["chunks"])
    in_bounds = chunk.to_numpy() * _CHUNK_WORDS < words.counts[row]
    row = row[in_bounds]
    chunk = chunk.to_numpy()[in_bounds]
    first_word = words.offsets[row] + chunk * _CHUNK_WORDS
    last_word = np.minimum(first_word + _CHUNK_WORDS, words.offsets[row + 1]) - 1
    starts = words.starts[first_word]
    ends = words.starts[last_word] + words.lengths[last_word]
    yield pa.record_batch(
        {
            "source_id": block["source_id"].take(row),
            "chunk": chunk,
            "words": words.texts.slices(starts, ends - starts),
            "source_end": words.counts[row],
        }
    )


def _compare(block: pa.RecordBatch, least_words: int) -> Iterator[pa.RecordBatch]:
    """Compare words along each *diagonal*: a (document, source, position shift) combination."""
    words = TextBatch.of(block["text"]).words()
    row, repeats = flatten_list_column(block["repeats"])
    source_id, shift, start, length, low, high = (
        field.to_numpy().astype(int) for field in repeats.flatten()
    )
    source_positions, source_words, source_ends = _flatten_fetched_chunks(
        block["chunks"]
    )
    source_base = _run_base_offsets(row, source_id)
    diagonal_base = _run_base_offsets(row, source_id, shift)
    start += diagonal_base
    source_end = source_ends[source_base >> _POSITION_BITS]
    min_start = diagonal_base + np.maximum(-shift, 0)
    max_end = diagonal_base + np.minimum(words.counts[row], source_end - shift)
    lows, highs = merge_spans(
        diagonal_base + low, np.minimum(diagonal_base + high, max_end)
    )

    def find_repeat_index(positions: np.ndarray) -> np.ndarray:
        """Return, for each packed position, the index of an input repeat on the same diagonal."""
        return np.searchsorted(diagonal_base, positions, "right") - 1

    source_offset = (source_base + shift - diagonal_base)[find_repeat_index(lows)]
    doc_offset = (words.offsets[row] - diagonal_base)[find_repeat_index(lows)]
    first_idx = np.searchsorted(source_positions, lows + source_offset)
    sizes = np.searchsorted(source_positions, highs + source_offset) - first_idx
    is_match = pc.equal(
        words.column().take(expand_ranges(lows + doc_offset, sizes)),
        source_words.take(expand_ranges(first_idx, sizes)),
    )
    match_positions = expand_ranges(lows, sizes)[
        is_match.to_numpy(zero_copy_only=False)
    ]
    first_idx, sizes = find_runs(match_positions - np.arange(len(match_positions)))
    starts, ends = match_positions[first_idx], match_positions[first_idx] + sizes

    input_starts, input_ends = merge_spans(start, start + length)
    overlaps = np.searchsorted(input_starts, ends) > np.searchsorted(
        input_ends, starts, "right"
    )
    starts, ends = (
        endpoints[overlaps & (sizes >= least_words)] for endpoints in (starts, ends)
    )
    repeat_idx = find_repeat_index(starts)
    can_extend_left = np.isin(starts, lows) & (starts > min_start[repeat_idx])
    can_extend_right = np.isin(ends, highs) & (ends < max_end[repeat_idx])
    # Include the mismatching word in the bounds so that its side is not marked extendable again.
    low = np.where(
        can_extend_left,
        min_start[repeat_idx],
        np.maximum(starts - 1, min_start[repeat_idx]),
    )
    high = np.where(
        can_extend_right, max_end[repeat_idx], np.minimum(ends + 1, max_end[repeat_idx])
    )
    yield pa.record_batch(
        {
            "doc_id": block["doc_id"].take(row[repeat_idx]),
            "start": (starts - diagonal_base[repeat_idx]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "source_id": source_id[repeat_idx],
            "source_start": (
                starts - diagonal_base[repeat_idx] + shift[repeat_idx]
            ).astype(np.int32),
            "at_margin": can_extend_left | can_extend_right,
            "low": low - diagonal_base[repeat_idx],
            "high": high - diagonal_base[repeat_idx],
        }
    )


def _flatten_fetched_chunks(
    column: pa.ListArray,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the chunks' packed word positions (ascending), words and source lengths in words."""
    row, chunks = flatten_list_column(column)
    source_id, chunk, chunk_text, source_end = chunks.flatten()
    words = TextBatch.of(chunk_text).words()
    source_base = _run_base_offsets(row, source_id.to_numpy())
    chunk_starts = source_base + chunk.to_numpy() * _CHUNK_WORDS
    return (
        expand_ranges(chunk_starts, words.counts),
        words.column(),
        source_end.to_numpy()[find_runs(source_base)[0]],
    )


def _run_base_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return each row's base for packed positions, shared by consecutive equal rows."""
    _, lengths = find_runs(*columns)
    return np.repeat(np.arange(len(lengths)) << _POSITION_BITS, lengths)
