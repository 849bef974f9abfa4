"""Test that the language model makes a bounded number of passes. All texts are synthetic."""

from random import Random
from unittest.mock import patch

from pageloom.llm.corpus import Corpus
from pageloom.llm.quality import kneser_ney
from tests.builders import row_multiset
from tests.llm.corpora import documents, prose


def test_scoring_with_many_shards_scans_corpus_twice_with_same_scores(
    spark, monkeypatch
):
    rng = Random(1)
    corpus = Corpus.of(
        documents(spark, [(n - 9, prose(rng, 60, 30)) for n in range(40)])
    )
    expected = row_multiset(
        kneser_ney.KneserNey.train(corpus, corpus.rows).score(corpus)
    )

    monkeypatch.setattr(kneser_ney, "_PARTITION_GRAMS", 100)
    monkeypatch.setattr(kneser_ney, "_PARTITION_USES", 70)
    monkeypatch.setattr("pageloom.llm.packets.FAN_OUT", 7)
    model = kneser_ney.KneserNey.train(corpus, corpus.rows)
    with patch.object(kneser_ney, "with_fold", wraps=kneser_ney.with_fold) as spy:
        scores = model.score(corpus)
    assert spy.call_count == 2
    assert row_multiset(scores) == expected
