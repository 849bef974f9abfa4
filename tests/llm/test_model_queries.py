"""End-to-end tests for queries that train a model or use approximate search."""

import re
import zlib
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pageloom.llm import queries
from tests.builders import row_multiset
from tests.llm import plain


def read_rows_by_key(data_dir, table_name, key_col):
    return {
        row[key_col]: row
        for row in pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()
    }


def test_main_texts_returns_article_text_and_length_for_each_page(spark, samples):
    pages = read_rows_by_key(samples / "sf0.001", "pages", "page_id")
    rows = queries.main_texts(spark, str(samples / "sf0.001")).collect()
    n_compared = 0
    assert sorted(row.page_id for row in rows) == sorted(pages)
    for row in rows:
        page = pages[row.page_id]
        assert (row.url, row.n_chars) == (page["url"], len(row.text))
        if article := re.search("<article.*?</article>", page["html"] or "", re.S):
            expected_chars = "".join(
                unescape(re.sub("<[^>]*>", "", article[0])).split()
            )
            assert "".join(row.text.split()) == expected_chars
            n_compared += 1
    assert n_compared > len(pages) / 2


def test_predicted_languages_are_accurate_on_held_out_split(spark, samples):
    docs = read_rows_by_key(samples / "sf0.01", "documents", "doc_id")
    rows = queries.predicted_languages(spark, str(samples / "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1
        has_letter = any(map(str.isalpha, docs[row.doc_id]["text"] or ""))
        assert (row.lang_pred != "und") == has_letter
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) >= 0.97


def test_document_quality_keeps_documents_within_per_language_thresholds(
    spark, samples
):
    data_dir = samples / "sf0.001"
    docs, labels = (
        read_rows_by_key(data_dir, name, "doc_id") for name in ("documents", "labels")
    )
    rows = queries.document_quality(spark, str(data_dir)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        assert row.n_words == len(plain.split_words(docs[row.doc_id]["text"]))
        assert row.keep == (
            row.n_words > 0
            and row.word_perplexity >= row.least_perplexity
            and row.perplexity <= row.most_perplexity
            and row.disorder <= row.most_disorder
        )
    high_quality_ids = {
        doc_id
        for doc_id, label in labels.items()
        if label["quality"] == 1 and label["toxic"] != 1
    }
    assert np.mean([row.keep for row in rows if row.doc_id in high_quality_ids]) >= 0.97


def test_clusters_near_duplicate_sample_vectors(spark, samples, tmp_path):
    embeddings = read_rows_by_key(samples / "sf0.001", "embeddings", "vec_id")
    vectors = np.array([row["embedding"] for row in embeddings.values()])
    # Add synthetic near-duplicates: 40 of the first vector and one each of the next 20.
    originals = vectors[[0] * 40 + [*range(1, 21)]]
    noise = np.random.default_rng(0).normal(0, 0.2 * vectors.std(), originals.shape)
    vectors = np.concatenate([vectors, originals + noise, vectors[:2]])
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()})
    pq.write_table(table, tmp_path / "embeddings.parquet")

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    links = {(i, j) for i, j in np.argwhere(np.triu(adjacency, 1)).tolist()}
    component_ids = plain.components(range(len(vectors)), links)
    clusters_df = queries.near_copy_vectors(spark, str(tmp_path))
    assert row_multiset(clusters_df, "vec_id", "n_links", "component_id", "kept") == {
        (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n): 1
        for n in component_ids
    }
