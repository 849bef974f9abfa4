"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

from random import Random

import pytest

from pageloom.llm.decontamination import find_contamination, remove_contaminated
from tests.builders import row_multiset, make_df
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    prose,
    make_texts_with_duplicates,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id bigint, text string, matches string"


@pytest.mark.parametrize("block_bytes", [1 << 20, 4000])
def test_finds_all_benchmark_ngram_occurrences(spark, block_bytes):
    rng = Random(2)
    texts = make_texts_with_duplicates()
    excerpts = [
        text[40:300].upper().replace(" ", ", ")
        for text in [*texts.values()][::12]
        if text
    ]
    items = [
        *enumerate(excerpts),
        (2, "One"),
        (30, "one two"),
        (31, "?!"),
        (32, None),
        (33, "again " * 90),
    ]
    items += [
        (40 + n, prose(rng, rng.randint(9, 30), vocabulary=2)) for n in range(20)
    ] + items[:2]
    docs_df = documents(spark, with_edge_case_rows(texts))
    benchmark_df = make_df(spark, ITEM_SCHEMA, items)
    result_df = find_contamination(docs_df, benchmark_df, block_bytes=block_bytes)
    assert row_multiset(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == {
        (
            doc_id,
            n_words,
            n_hit,
            tuple(item_ids),
            n_hit > 0 and 20 * n_hit >= n_words,
        ): 1
        for doc_id, (n_words, n_hit, item_ids) in plain.compute_contamination(
            texts, items, 13
        ).items()
    }


def test_matches_are_maximal_and_do_not_span_documents(spark):
    item_words = [f"q{n}" for n in range(40)]
    rows = [
        (1, " ".join(["a", "b", *item_words[5:35], "c"])),
        (2, " ".join(item_words[:10])),
        (3, " ".join(item_words[10:20])),
    ]
    result_df = find_contamination(
        documents(spark, rows, 1),
        make_df(spark, ITEM_SCHEMA, [(None, " ".join(item_words))]),
    )
    assert set(row_multiset(result_df, "doc_id", "matches")) == {
        (1, ((2, 30, "", 5),)),
        (2, ()),
        (3, ()),
    }


def test_removes_documents_with_at_least_five_percent_overlap(spark):
    docs_df = documents(
        spark, [(1, "leak" + " x" * 19), (2, "leak" + " x" * 20), (3, None)]
    )
    clean_df = remove_contaminated(docs_df, make_df(spark, ITEM_SCHEMA, [(1, "Leak.")]))
    assert clean_df.columns == docs_df.columns
    assert set(row_multiset(clean_df, "doc_id")) == {(2,), (3,)}


def test_empty_inputs_yield_no_contamination(spark):
    assert (
        remove_contaminated(
            documents(spark, [(1, "a")]), make_df(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
    assert find_contamination(
        documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a")])
    ).isEmpty()
