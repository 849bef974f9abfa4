"""Test importance resampling against a pure-Python reference. Texts built here are synthetic."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pageloom.llm import queries
from pageloom.llm.kernels.bitplanes import SignedBitPlanes
from pageloom.llm.resampling import (
    HashedNgramFeatures,
    sample_documents,
    rank_top_percent,
    resample,
)
from tests.builders import row_multiset, make_df
from tests.llm.corpora import documents, make_texts_with_duplicates, with_edge_case_rows

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngram_buckets(text, num_buckets=10_000):
    words = split_words(text)
    ngrams = (words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]


def reference_resample(texts, targets, percent=5):
    doc_buckets = {doc_id: hash_ngram_buckets(text) for doc_id, text in texts.items()}
    src = Counter(bucket for buckets in doc_buckets.values() for bucket in buckets)
    tgt = Counter(bucket for text in targets for bucket in hash_ngram_buckets(text))
    src_total = src.total() + 10_000.0
    tgt_total = tgt.total() + 10_000.0
    log_ratios = {
        b: math.floor(
            1000 * math.log((tgt[b] + 1) * src_total / ((src[b] + 1) * tgt_total))
        )
        for b in src
    }
    rows = {}
    for doc_id, buckets in doc_buckets.items():
        id_hash = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(log_ratios[bucket] for bucket in buckets)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows[doc_id] = (doc_id, len(buckets), weight, weight + gumbel_noise)
    eligible = [
        doc_id for doc_id, text in texts.items() if len(split_words(text)) >= 20
    ]
    top_ids = sorted(eligible, key=lambda n: (-rows[n][3], n))[
        : percent * len(eligible) // 100
    ]
    ranks = {doc_id: rank for rank, doc_id in enumerate(top_ids, 1)}
    return Counter((*row, ranks.get(doc_id)) for doc_id, row in rows.items())


@settings(max_examples=200)
@given(
    st.lists(
        st.none() | st.text("aZ9é🙂 ,\0", max_size=90) | st.text("ab", max_size=80)
    )
)
def test_ngram_hashes_match_crc32_of_joined_words(texts):
    texts.append(" ".join(filter(None, texts)))
    features = HashedNgramFeatures(buckets=2**32 - 1)
    words, hashes = features.of(pa.array(texts, pa.string()))
    for text, doc_hashes in zip(texts, np.split(hashes, words.offsets[1:-1], axis=1)):
        assert doc_hashes[doc_hashes < features.buckets].tolist() == hash_ngram_buckets(
            text, features.buckets
        )


@pytest.mark.parametrize("most_gain", [0, 1, 64, 20_000])
def test_bit_plane_dot_products_are_exact(most_gain):
    rng = np.random.default_rng(most_gain)
    weights = np.append(
        rng.integers(-most_gain, most_gain + 1, 190), [most_gain, -most_gain]
    )
    counts = rng.integers(0, np.array([[1], [2], [256], [257], [1 << 33]]), (5, 192))
    assert (
        SignedBitPlanes.of(weights).dot(counts).tolist() == (counts @ weights).tolist()
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_edge_case_weights_and_sampling_match_reference(spark, partitions):
    texts = make_texts_with_duplicates()
    targets = [None, "", "One, two!", *[list(texts.values())[3]] * 2]
    target_df = make_df(
        spark, "text string, weight string", [(text, "x") for text in targets]
    )
    sampled = sample_documents(
        documents(spark, with_edge_case_rows(texts), partitions), target_df, percent=30
    )
    assert row_multiset(sampled, *COLUMNS) == reference_resample(
        texts, targets, percent=30
    )


def test_query_matches_reference(spark, samples):
    docs, items = (
        pq.read_table(samples / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "benchmark")
    )
    sampled = queries.drawn_documents(spark, str(samples / "sf0.01"))
    assert sampled.dtypes[:5] == [(name, "bigint") for name in COLUMNS]
    texts = dict(row_multiset(docs, "doc_id", "text").keys())
    assert row_multiset(sampled, *COLUMNS) == reference_resample(
        texts, items["text"].to_pylist()
    )


def test_ties_break_by_smaller_id_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scored = session.range(1000).selectExpr("id AS doc_id", "id % 2 AS score")
    ranked = rank_top_percent(scored, col("doc_id") >= 200, percent=60)
    top_ids = [*range(201, 1000, 2), *range(200, 1000, 2)][:480]
    assert dict(
        row_multiset(ranked.filter("rank > 0"), "rank", "doc_id").keys()
    ) == dict(enumerate(top_ids, 1))
    assert ranked.count() == 1000


def test_resample_returns_full_rows_similar_to_target(spark):
    rows = [
        (n, ("stars and moons " if n % 10 == 0 else "pots or pans ") * 9)
        for n in range(100)
    ]
    docs = documents(spark, rows)
    target_df = make_df(spark, "text string", [(rows[0][1],)])
    sampled = resample(docs, target_df, percent=10)
    assert row_multiset(sampled) == row_multiset(docs.filter("doc_id % 10 = 0"))


def test_handles_empty_inputs_and_rejects_invalid_percent(spark):
    empty_df = documents(spark, [])
    texts = {1: "a b c", 2: None}
    assert sample_documents(empty_df, empty_df).isEmpty()
    sampled = sample_documents(documents(spark, texts.items()), empty_df)
    assert row_multiset(sampled, *COLUMNS) == reference_resample(texts, [])
    with pytest.raises(ValueError, match="percent"):
        sample_documents(empty_df, empty_df, percent=101)
