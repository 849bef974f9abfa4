"""Test the toxicity model. Texts built here are synthetic and use nonsense words as insults."""

import math
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pageloom.llm import queries
from pageloom.llm.kernels.ftrl import Ftrl
from pageloom.llm.toxicity import (
    NGRAM_PATTERNS,
    TrainingConfig,
    extract_hashed_features,
    score_toxicity,
    train_toxicity_model,
)
from tests.builders import row_multiset, make_df
from tests.llm.corpora import documents, prose

EXAMPLE_SCHEMA = "text string, toxic int, shard string"


def labelled_texts(seed, count):
    """Generate (text, label) pairs, one in five of them toxic.

    A toxic text contains either a toxic word or a skip-gram of two otherwise harmless words.
    """
    rng, rows = Random(seed), []
    for i in range(count):
        insult = rng.choice(["Grobnik!", "“snarfle”", f"you {prose(rng, 1)} turnip"])
        harmless = rng.choice(["you", "turnip", f"turnip {prose(rng, 1)} you"])
        middle = harmless if i % 5 else insult
        text = f"{prose(rng, rng.randrange(60), 300)} {middle} {prose(rng, 20, 300)}"
        rows.append((text, int(i % 5 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(make_df(spark, EXAMPLE_SCHEMA, labelled_texts(0, 1500)))


def accuracy(model, rows):
    texts, labels = zip(*rows)
    return np.mean((model.scores(pa.array(texts)) >= 0.5) == labels)


def test_ftrl_matches_published_algorithm():
    rng = Random(1)
    alpha = 0.5
    beta = 1.0
    l1 = 1.5
    l2 = 0.1
    z, n = defaultdict(float), defaultdict(float)

    def weight(i):
        denominator = (beta + math.sqrt(n[i])) / alpha + l2
        return 0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / denominator

    learner = Ftrl(np.full(30, l1), alpha, beta, l2)
    for _ in range(400):
        x = {i: rng.random() for i in rng.sample(range(30), 6)}
        label, w = float(min(x) < 3), {i: weight(i) for i in x}
        probability = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x)))
        for i in x:
            g = (probability - label) * x[i]
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / alpha * w[i]
            n[i] += g * g
        learner.learn(np.array(list(x)), np.array(list(x.values())), label)
    assert learner.weights() == pytest.approx([weight(i) for i in range(30)])
    assert 0 < np.count_nonzero(learner.weights()) < 30


def test_feature_hashes_are_equal_iff_words_and_pattern_match():
    texts = ["a b a b c a", None, "B, A… É é", "", "a"]
    words = [text.split() for text in ("a b a b c a", "", "b a é é", "", "a")]
    raw_grams, hashes = [], []
    for pattern, (rows, features) in zip(
        NGRAM_PATTERNS, extract_hashed_features(pa.array(texts))
    ):
        grams = [
            (row, (pattern, *(doc_words[start + offset] for offset in pattern)))
            for row, doc_words in enumerate(words)
            for start in range(len(doc_words) - pattern[-1])
        ]
        assert rows.tolist() == [row for row, _ in grams]
        raw_grams = raw_grams + [gram for _, gram in grams]
        hashes = hashes + features.tolist()
    assert len(set(raw_grams)) == len(set(hashes)) == len(set(zip(raw_grams, hashes)))


def test_scores_match_reference_sum_over_distinct_features(model):
    weights = dict(zip(model.features.tolist(), model.weights))
    texts = [text * 2 for text, _ in labelled_texts(1, 40)]
    for text, score in zip(texts, model.scores(pa.array(texts))):
        doc_features = {
            f
            for _, features in extract_hashed_features(pa.array([text]))
            for f in features.tolist()
        }
        margin = model.bias + sum(weights.get(feature, 0) for feature in doc_features)
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_learns_unigrams_and_skip_grams_with_sparse_weights(model):
    assert accuracy(model, labelled_texts(1, 500)) >= 0.99
    assert len(model.features) < 200


def test_sharded_training_is_accurate_and_independent_of_partitioning(spark):
    rows = labelled_texts(0, 3000)
    config = TrainingConfig(shard_bytes=300_000)
    noisy_rows = [*rows[::-1], *rows[:50] * 20, ("Grobnik", None)]
    first, second = (
        train_toxicity_model(
            make_df(spark, EXAMPLE_SCHEMA, examples).repartition(partitions), config
        )
        for examples, partitions in ((rows, 1), (noisy_rows, 7))
    )
    assert accuracy(first, labelled_texts(1, 500)) >= 0.99
    assert (first.bias, first.weights.tolist()) == (
        second.bias,
        second.weights.tolist(),
    )


def test_model_respects_max_weight_count(spark):
    examples = make_df(spark, EXAMPLE_SCHEMA, labelled_texts(0, 1500))
    small_model = train_toxicity_model(examples, TrainingConfig(most_weights=3))
    assert (
        len(small_model.features) == 3
        and accuracy(small_model, labelled_texts(1, 500)) >= 0.99
    )


def test_scoring_handles_edge_case_rows(spark, model):
    long_text = "calm " * 600_000
    rows = [(1, None), (2, ""), (3, "?!"), (4, long_text), (5, f"{long_text} GROBNIK")]
    docs = documents(spark, [*rows, (None, "snarfle"), (None, "snarfle")])
    docs = docs.selectExpr("*", "'x' AS score")
    scored = score_toxicity(docs, model, carry=["doc_id", "a.b", "score"])
    assert scored.columns == ["doc_id", "a.b", "score", "predicted"]
    assert row_multiset(scored, "doc_id", "predicted") == {
        (n, n // 5): 1 for n, _ in rows
    } | {(None, 1): 2}

    (blank_score,) = set(scored.where("doc_id <= 3").toArrow()["score"].to_pylist())
    at_threshold = score_toxicity(
        docs.where("doc_id = 1"), model, threshold=blank_score
    )
    assert row_multiset(at_threshold, "predicted") == {(1,): 1}
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("rows", [[], [("a", None)], [(None, 0), ("", 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, rows):
    model = train_toxicity_model(make_df(spark, EXAMPLE_SCHEMA, rows))
    scored = score_toxicity(documents(spark, [(1, "a b"), (2, None)]), model)
    assert row_multiset(scored.where("score >= 0"), "predicted") == {(0,): 2}


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, samples, tmp_path
):
    labels = pq.read_table(samples / "sf0.1" / "labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    # Flip the held-out labels so that any leakage into training would hurt accuracy.
    flipped = labels.assign(toxic=labels.toxic.where(~held_out, 1 - labels.toxic))
    flipped.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(samples / "sf0.1" / "documents.parquet")

    scores = queries.toxicity_scores(spark, str(tmp_path)).toPandas()
    assert list(scores.columns) == ["doc_id", "held_out", "score", "predicted"]
    assert len(scores) == 10_000 and scores.predicted.eq(scores.score >= 0.5).all()
    eval_df = scores[scores.held_out].merge(labels)
    assert set(eval_df.doc_id) == set(labels.doc_id[held_out])
    positive_rate = eval_df.groupby("toxic").predicted.mean()
    assert positive_rate[1] >= 0.85 and positive_rate[0] <= 0.01
