"""Test that repeat extension fetches only chunks a match can reach. All texts are synthetic."""

from random import Random

import pytest

from pageloom.llm import repeat_extension
from pageloom.llm.repeat_extension import REPEAT_SCHEMA, extend_repeats
from pageloom.llm.workspace import settle
from tests.builders import row_multiset, make_df
from tests.llm.corpora import documents, prose

PASSAGE = prose(Random(0), 600)


@pytest.mark.parametrize(
    ("before", "after_source", "after_copy"),
    [(0, 0, 0), (0, 5000, 0), (0, 0, 5000), (5000, 0, 0)],
    ids=["both end", "the copy ends", "the source ends", "the words before differ"],
)
def test_does_not_fetch_chunks_past_known_match_boundary(
    spark, monkeypatch, before, after_source, after_copy
):
    row_counts = []

    def materialize_and_count(df):
        materialized = settle(df)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(repeat_extension, "settle", materialize_and_count)
    copy_ids = range(1, 11)
    source = "a " * before + PASSAGE + " a" * after_source
    copy = "b " * before + PASSAGE + " b" * after_copy
    docs = documents(spark, [(0, source), *((doc_id, copy) for doc_id in copy_ids)])
    candidates = make_df(
        spark, REPEAT_SCHEMA, [(doc_id, before, 20, 0, before) for doc_id in copy_ids]
    )

    actual = row_multiset(extend_repeats(docs.select("doc_id", "text"), candidates, 20))

    assert actual == {(doc_id, before, 600, 0, before): 1 for doc_id in copy_ids}
    # The passage spans 19 chunks of 32 words.
    assert max(row_counts) == 19 * len(copy_ids)
