"""Tests for substring and suffix-array dedup against brute-force reference implementations."""

from random import Random

import pytest

from pageloom.llm.repeat_extension import REPEAT_SCHEMA, extend_repeats
from pageloom.llm.substring_dedup import find_repeats, remove_repeats, trim_documents
from pageloom.llm.suffix_dedup import remove_repeated_bytes
from tests.builders import row_multiset, make_df
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    prose,
    make_texts_with_duplicates,
    with_edge_case_rows,
)

TEXTS = make_texts_with_duplicates()


@pytest.mark.parametrize("window", [20, 7])
def test_removes_words_in_repeated_windows(spark, window):
    rows = remove_repeats(
        documents(spark, with_edge_case_rows(TEXTS)), window
    ).collect()
    expected_words = plain.deduplicate_words(TEXTS, window)
    assert len(rows) == len(TEXTS)
    assert {row.doc_id: plain.split_words(row.text) for row in rows} == expected_words
    for row in rows:
        assert row.n_words == len(plain.split_words(TEXTS[row.doc_id]))
        assert row.n_removed == row.n_words - len(expected_words[row.doc_id])
        assert row.n_removed or row.text == (TEXTS[row.doc_id] or "")


def test_extends_match_to_full_repeat_and_reports_source(spark):
    passage = prose(Random(0), 47)
    docs_df = documents(spark, [(1, f"a b c {passage} d"), (2, f"e {passage} f g")])
    assert row_multiset(find_repeats(docs_df)) == {(2, 1, 47, 1, 3): 1}


def test_periodic_text_yields_single_self_overlapping_repeat(spark):
    docs_df = documents(spark, [(1, "tick tock " * 100), (2, "tick tock " * 50)])
    assert set(row_multiset(find_repeats(docs_df))) == {
        (1, 2, 198, 1, 0),
        (2, 0, 100, 1, 0),
        (2, 2, 98, 2, 0),
    }


@pytest.mark.parametrize("window", [20, 3])
def test_repeats_are_exact_maximal_and_unique(spark, window):
    # Pad both ends of each text with a unique sentinel so that boundaries never match.
    words = {
        doc_id: [object(), *plain.split_words(text), object()]
        for doc_id, text in TEXTS.items()
    }
    repeats = row_multiset(
        find_repeats(documents(spark, with_edge_case_rows(TEXTS)), window)
    )
    assert set(repeats.values()) == {1}
    for doc_id, start, length, source_id, source_start in repeats:
        repeat_words = words[doc_id][start : start + length + 2]
        source_words = words[source_id][source_start : source_start + length + 2]
        assert (source_id, source_start) < (doc_id, start) and length >= window
        assert [a == b for a, b in zip(repeat_words, source_words)] == [
            False,
            *[True] * length,
            False,
        ]


def test_extends_short_match_to_document_boundaries_over_multiple_rounds(spark):
    text = prose(Random(1), 3000)
    docs_df = documents(spark, [(1, f"a b {text}"), (2, f"{text} c")]).select(
        "doc_id", "text"
    )
    candidates_df = make_df(
        spark, REPEAT_SCHEMA, [(2, 900, 5, 1, 902), (2, 2100, 5, 1, 2102)] * 2
    )
    assert row_multiset(extend_repeats(docs_df, candidates_df, 5)) == {
        (2, 0, 3000, 1, 2): 1
    }


def test_trims_false_positive_to_matching_words(spark):
    texts = ["a b c d e f g h i", "a b c X e f g h Y", "a b X d e Y g h Z"]
    docs_df = documents(spark, enumerate(texts)).select("doc_id", "text")
    candidates_df = make_df(spark, REPEAT_SCHEMA, [(1, 0, 9, 0, 0), (2, 0, 9, 0, 0)])
    assert row_multiset(extend_repeats(docs_df, candidates_df, 3)) == {
        (1, 0, 3, 0, 0): 1,
        (1, 4, 4, 0, 4): 1,
    }


def test_trim_documents_preserves_schema_and_line_breaks(spark):
    rows = [
        (1, "a b c", 5, "s"),
        (2, "x\na b c y\nz", 11, "t"),
        (3, "a b c", 5, "u"),
        (4, None, 9, None),
    ]
    docs_df = make_df(
        spark, "doc_id int, text string, n_chars bigint, original string", rows
    )
    trimmed_df = trim_documents(docs_df, window=3)
    assert trimmed_df.dtypes == docs_df.dtypes
    assert set(row_multiset(trimmed_df)) == {rows[0], (2, "x\ny\nz", 5, "t"), rows[3]}


@pytest.mark.parametrize(
    ("length", "crowded_above"), [(50, 1 << 21), (50, 300), (6, 2000)]
)
def test_removes_byte_ranges_seen_in_earlier_documents(spark, length, crowded_above):
    docs_df = documents(spark, with_edge_case_rows(TEXTS))
    rows = remove_repeated_bytes(docs_df, length, crowded_above).collect()
    actual = {row.doc_id: ([*map(tuple, row.removed)], bytes(row.kept)) for row in rows}
    assert len(rows) == len(TEXTS)
    assert actual == plain.deduplicate_bytes(TEXTS, length)
    assert all(row.n_bytes == len((TEXTS[row.doc_id] or "").encode()) for row in rows)


@pytest.mark.parametrize("operator", [remove_repeats, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_preserves_row_count_for_corpus_without_text(spark, operator, rows):
    assert operator(documents(spark, rows)).count() == len(rows)
