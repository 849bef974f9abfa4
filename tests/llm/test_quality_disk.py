"""Test the language model's disk usage. All texts are synthetic."""

from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq

from pageloom.llm.corpus import Corpus
from pageloom.llm.quality import kneser_ney
from pageloom.llm.quality.kneser_ney import KneserNey
from pageloom.llm.workspace import materialize_packets
from tests.builders import row_multiset
from tests.llm.corpora import documents, prose


def test_training_persists_only_one_weights_row_per_ngram(spark):
    def list_checkpoint_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))

    corpus = Corpus.of(documents(spark, [(1, " ".join(f"w{n}" for n in range(500)))]))
    files_before = list_checkpoint_files()
    model = KneserNey.train(corpus, corpus.rows)
    persisted_df = spark.read.parquet(*map(str, list_checkpoint_files() - files_before))
    assert set(row_multiset(persisted_df, "kind")) == {("weights",)}
    # An n-gram ends at each word and at the end token. Only the start is stored as a context row.
    assert row_multiset(model.weights.filter("length > 0"), "length") == {
        (1,): 502,
        (2,): 502,
        (3,): 501,
    }


def test_scoring_is_capped_at_eight_passes_with_same_scores(spark, monkeypatch):
    rng = Random(2)
    rows = [(n - 9, prose(rng, rng.randrange(80), 30)) for n in range(40)]
    rows += [(-(2**63), None), (2**63 - 1, "again " * 50), (50, "")]
    corpus = Corpus.of(documents(spark, rows))
    trusted = corpus.rows.filter("doc_id % 3 != 0")
    expected = row_multiset(KneserNey.train(corpus, trusted).score(corpus))

    monkeypatch.setattr(kneser_ney, "_PASS_BYTES", 1)
    model = KneserNey.train(corpus, trusted)
    sum_weights = KneserNey._sum_weights
    with patch.object(
        KneserNey, "_sum_weights", autospec=True, side_effect=sum_weights
    ) as spy:
        scores = model.score(corpus)
    assert (model.least_parts, spy.call_count) == (4, 8)
    assert row_multiset(scores) == expected and len(expected) == len(rows)


def test_materialized_packets_are_uncompressed(spark):
    packets = spark.range(4).selectExpr("id AS shard", "binary(string(id)) AS payload")
    even, odd = materialize_packets(packets, "shard % 2", 2)
    even.free()
    assert sorted(row.shard for row in odd.rows.collect()) == [1, 3]
    footers = (
        pq.read_metadata(path.removeprefix("file://")) for path in odd.rows.inputFiles()
    )
    assert {footer.row_group(0).column(1).compression for footer in footers} == {
        "UNCOMPRESSED"
    }
