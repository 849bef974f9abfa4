"""Exact substring deduplication using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, the *anchors*, so every passage
of a full window contains one. A rolling window of the anchor size probes the anchors at every word.
Hits are then extended in both directions, and the rest of the corpus is not examined again.

Extending each hit against every occurrence of an anchor shared by thousands of documents would
produce millions of pairs. To avoid this, each hit is first assigned a source: hits and anchors are
both expanded to full windows, sliding one word at a time, and each window is matched by fingerprint
to the earliest identical window around an anchor. Consecutive windows with the same source are then
verified against it word by word and extended to a maximal exact repeat. Words are never removed on
a fingerprint match alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnull,
    length,
    size,
    struct,
    when,
)

from pageloom.functions.expressions import quote
from pageloom.llm.corpus import Corpus, map_blocks
from pageloom.llm.kernels.arrays import (
    chain,
    build_list_column,
    flatten_list_column,
    merge_spans,
    mix64,
    expand_ranges,
    rolling_reduce,
    find_runs,
    stable_argsort,
)
from pageloom.llm.kernels.text import TextBatch
from pageloom.llm.packets import Records
from pageloom.llm.repeat_extension import REPEAT_SCHEMA, extend_repeats
from pageloom.llm.shared_keys import KeyOccurrences, find_shared_keys
from pageloom.llm.workspace import settle, workspace

WINDOW_WORDS = 20


def find_repeats(docs: DataFrame | Corpus, window: int = WINDOW_WORDS) -> DataFrame:
    """Return maximal exact repeats covering every ``window``-word sequence that also starts earlier.

    Words are delimited by ASCII whitespace, and "earlier" means in a smaller ``doc_id`` or at a
    lower position in the same document. Each row has a ``doc_id``, a ``start`` and ``length`` in
    words, and the ``source_id`` and ``source_start`` of the matching passage. The source is the
    previous occurrence of one of the repeat's windows in the same document, or else its first
    occurrence in the corpus. A repeat extends in both directions for as long as it matches that
    source, so repeats with different sources may overlap.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus.of(docs)
    anchor_words = (window + 1) // 2
    with workspace(corpus.rows.sparkSession) as persist:
        hits = settle(_find_anchor_hits(corpus, anchor_words))
        candidates = settle(_find_candidate_matches(corpus, hits, anchor_words, window))
        return persist(extend_repeats(corpus.texts, candidates, window))


def remove_repeats(docs: DataFrame | Corpus, window: int = WINDOW_WORDS) -> DataFrame:
    """Return each ``doc_id`` with its deduplicated ``text``, ``n_words`` and ``n_removed``.

    Repeats are detected on the original input, and the first occurrence is kept. Each removed word
    is dropped along with its trailing whitespace; everything else is unchanged. A null text becomes
    empty, and long texts are never truncated. Null and duplicate ids are handled as in
    ``Corpus.of``, other columns are ignored, and an empty input gives an empty result.
    """
    corpus = Corpus.of(docs)
    return _remove_repeated_spans(corpus.texts, find_repeats(corpus, window))


def trim_documents(docs: DataFrame | Corpus, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeats as in ``remove_repeats``, preserving all document columns.

    Documents with no words removed are unchanged, and those with all words removed are dropped. The
    rest get an updated ``text`` and, if the column exists, a recomputed ``n_chars``.
    """
    corpus = Corpus.of(docs)
    columns = {name: col("original")[name] for name in corpus.rows.columns}
    original = struct(*(quote(name) for name in columns if name != "text")).alias(
        "original"
    )
    input_df = corpus.rows.select(
        "doc_id", "text", original, isnull("text").alias("was_null")
    )
    trimmed_df = _remove_repeated_spans(input_df, find_repeats(corpus, window)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns["text"] = expr("if(was_null, NULL, text)")
    if "n_chars" in columns:
        new_n_chars = length("text").cast(corpus.rows.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, new_n_chars).otherwise(
            columns["n_chars"]
        )
    return trimmed_df.select(*(column.alias(name) for name, column in columns.items()))


def _remove_repeated_spans(df: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove ``repeats`` from each row's ``text`` and add ``n_words`` and ``n_removed``."""
    spans = repeats.groupBy("doc_id").agg(
        collect_list(struct("start", "length")).alias("spans")
    )
    schema = df.drop("text").schema.toNullable().add("text", "string")
    schema = schema.add("n_words", "long").add("n_removed", "long")
    # Spans grow with the corpus but compress so well that Spark might broadcast them without a hint.
    return map_blocks(
        df.join(spans.hint("merge"), "doc_id", "left"), _remove_word_spans, schema
    )


def _find_anchor_hits(corpus: Corpus, anchor_words: int) -> DataFrame:
    """Return each document's ``hits``: the positions on both sides of every probe-anchor match."""

    def extract_probe_keys(block: pa.RecordBatch) -> KeyOccurrences:
        words = TextBatch.of(block["text"]).words()
        row, position = words.windows(anchor_words)
        keys = rolling_reduce(words.hashes(), anchor_words)[
            words.offsets[row] + position
        ]
        return KeyOccurrences(keys, row, position, indexed=position % anchor_words == 0)

    def group_by_document(matches: Records) -> pa.Table:
        run_starts, counts = find_runs(matches["doc_id"])
        hits = build_list_column(counts, matches["position"])
        return pa.table({"doc_id": matches["doc_id"][run_starts], "hits": hits})

    # 32-bit keys are enough here: a false positive simply fails to extend.
    schema = "doc_id bigint, hits array<int>"
    return find_shared_keys(
        corpus.texts,
        extract_probe_keys,
        group_by_document,
        schema,
        corpus.likely_words,
        key_bits=32,
    )


def _find_candidate_matches(
    corpus: Corpus, hits: DataFrame, anchor_words: int, window: int
) -> DataFrame:
    """Return the runs of windows around the hits whose fingerprints match one earlier passage."""

    def extract_window_keys(block: pa.RecordBatch) -> KeyOccurrences:
        words = TextBatch.of(block["text"]).words()
        rows, positions = flatten_list_column(block["hits"])
        positions = positions.to_numpy()

        def mark_window_starts(selection: np.ndarray | slice) -> np.ndarray:
            """Return a mask of the first word of each window the selected hits can expand to."""
            row = rows[selection]
            position = positions[selection]
            first = np.maximum(position - anchor_words + 1, 0)
            last = np.minimum(position, words.counts[row] - window)
            mask = np.zeros(len(words.starts), bool)
            mask[
                expand_ranges(
                    words.offsets[row] + first, np.maximum(last - first + 1, 0)
                )
            ] = True
            return mask

        window_starts = np.flatnonzero(mark_window_starts(slice(None)))
        hashes = words.hashes()
        row = np.repeat(np.arange(len(block)), words.counts)[window_starts]
        return KeyOccurrences(
            key=rolling_reduce(hashes, window)[window_starts],
            second_key=rolling_reduce(mix64(hashes), window)[window_starts],
            row=row,
            position=window_starts - words.offsets[row],
            indexed=mark_window_starts(positions % anchor_words == 0)[window_starts],
        )

    (n_hits,) = hits.agg(F.sum(size("hits"))).first()
    return find_shared_keys(
        corpus.texts.join(hits, "doc_id"),
        extract_window_keys,
        lambda matches: _merge_consecutive_matches(matches, window),
        REPEAT_SCHEMA,
        min((n_hits or 0) * anchor_words, corpus.likely_words),
        key_bits=64,
    )


def _merge_consecutive_matches(matches: Records, window: int) -> pa.Table:
    """Merge window matches that are consecutive in both the document and its source."""
    doc_id = matches["doc_id"]
    position = matches["position"]
    source_id = matches["first_id"]
    source_start = matches["first_position"]
    # Match a window seen earlier in the same document to its previous occurrence there. Periodic text
    # then forms one self-repeat; matching first occurrences would start a new repeat every period.
    order = stable_argsort(chain(mix64(source_id), mix64(source_start)))
    run_starts, counts = find_runs(doc_id[order], source_id[order], source_start[order])
    duplicates = expand_ranges(run_starts + 1, counts - 1)
    source_id[order[duplicates]] = doc_id[order[duplicates]]
    source_start[order[duplicates]] = position[order[duplicates - 1]]

    repeat_idx = np.flatnonzero((doc_id != source_id) | (position != source_start))
    row_number = np.arange(len(repeat_idx))
    run_starts, lengths = find_runs(
        doc_id[repeat_idx],
        source_id[repeat_idx],
        position[repeat_idx] - row_number,
        source_start[repeat_idx] - row_number,
    )
    first_idx = repeat_idx[run_starts]
    return pa.table(
        {
            "doc_id": doc_id[first_idx],
            "start": position[first_idx],
            "length": (lengths + window - 1).astype(np.int32),
            "source_id": source_id[first_idx],
            "source_start": source_start[first_idx],
        }
    )


def _remove_word_spans(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts = TextBatch.of(block["text"])
    words = texts.words()
    row, spans = flatten_list_column(block["spans"])
    first_word = words.offsets[row] + spans.field("start").to_numpy()
    next_word_starts = np.append(words.starts, len(texts.data))[
        first_word + spans.field("length").to_numpy()
    ]
    text_ends = (texts.starts + texts.lengths)[row]
    starts, ends = merge_spans(
        words.starts[first_word], np.minimum(next_word_starts, text_ends)
    )
    removed_counts = np.searchsorted(words.starts, ends) - np.searchsorted(
        words.starts, starts
    )
    yield pa.record_batch(
        {
            **{
                name: block[name]
                for name in block.column_names
                if name not in ("text", "spans")
            },
            "text": texts.without(starts, ends).view(pa.string()),
            "n_words": words.counts,
            "n_removed": np.bincount(
                texts.row_at(starts), removed_counts, len(block)
            ).astype(np.int64),
        }
    )
