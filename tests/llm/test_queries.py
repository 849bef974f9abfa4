"""Test the queries against their reference SQL and the pipeline on injected synthetic cases."""

import hashlib
import os
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pageloom.llm import queries, statements
from pageloom.llm.workspace import settle
from tests.builders import row_multiset
from tests.llm import plain
from tests.llm.corpora import documents


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_words, statements.REPEATED_WORDS_SQL),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (queries.near_copy_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["repeated words", "benchmark overlap", "near copy groups"],
)
def test_query_matches_reference_sql(spark, samples, query, sql):
    data_dir = samples / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, str(data_dir))
    assert actual.columns == expected.column_names
    assert row_multiset(actual) == row_multiset(expected)


def read_texts(path):
    return dict(row_multiset(pq.read_table(path), "doc_id", "text").keys())


def test_repeated_bytes_digests_match_reference(spark, samples):
    texts = read_texts(samples / "sf0.001" / "documents.parquet")
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert row_multiset(queries.repeated_bytes(spark, str(samples / "sf0.001"))) == {
        (
            n,
            sizes[n],
            sizes[n] - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        ): 1
        for n, (spans, deduped) in plain.deduplicate_bytes(texts, 50).items()
    }


def test_stored_sequences_decode_to_cleaned_texts(spark, samples, tmp_path):
    segments = corpus_pipeline.run(spark, str(samples / "sf0.001"), str(tmp_path))
    stored = row_multiset(pq.read_table(tmp_path / "sequences"), "sequence_id", "ids")
    sequences = {n: np.frombuffer(data, "<u4") for n, data in stored}
    ids_by_doc = defaultdict(list)
    for segment in segments.orderBy("start").collect():
        ids = sequences[segment.sequence_id][segment.offset :][: segment.length]
        assert (segment.start, segment.ids_crc32) == (
            len(ids_by_doc[segment.doc_id]),
            zlib.crc32(ids),
        )
        ids_by_doc[segment.doc_id] += ids.tolist()

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert decoded == read_texts(tmp_path / "decontamination") != {}


def test_each_stage_processes_previous_stage_output(spark, samples):
    data_dir = samples / "sf0.001"
    table, items = (
        pq.read_table(data_dir / f"{name}.parquet")
        for name in ("documents", "benchmark")
    )
    good_ids = {
        row["doc_id"]
        for row in pq.read_table(data_dir / "labels.parquet").to_pylist()
        if row["quality"]
    }
    first, second, *_ = [
        r["text"]
        for r in table.to_pylist()
        if r["doc_id"] in good_ids and r["n_chars"] > 2000
    ]
    unique_text = " ".join(reversed(second.split()))
    # Pick a benchmark item that no earlier document quotes; otherwise substring deduplication
    # would remove it before the decontamination stage.
    overlaps = plain.compute_contamination(
        dict(row_multiset(table, "doc_id", "text").keys()), row_multiset(items), 13
    )
    quoted_ids = {
        item_id for _, _, item_ids in overlaps.values() for item_id in item_ids
    }
    leaked_text = next(
        text for item_id, text in row_multiset(items) if str(item_id) not in quoted_ids
    )
    injected = {
        901: "BUY!! NOW!! " * 40,
        902: f"{first} the",
        903: f"{unique_text} {' '.join(first.split()[:60])}",
        904: f"{leaked_text} {' '.join(second.split()[::3])}"[:900],
        905: None,
    }
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected.items()] * 2 + [(None, first)]
    ]
    table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
    docs = spark.createDataFrame(table).selectExpr(
        "*", "7 AS keep", "8 AS component_id", "9 AS n_words"
    )

    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = settle(stage(spark, docs, str(data_dir)))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(dict(row_multiset(docs, "doc_id", "text").elements()))
    filtered, deduped, trimmed, clean = stage_outputs

    assert injected.keys() & filtered.keys() == {902, 903, 904}
    assert len(good_ids & filtered.keys()) >= 0.97 * len(good_ids)
    shingles = plain.shingle_sets(filtered, 5)
    assert deduped.keys() == set(
        plain.components(shingles, plain.jaccard_similar_pairs(shingles, 0.8)).values()
    )
    expected_words = {
        doc_id: words
        for doc_id, words in plain.deduplicate_words(deduped, 20).items()
        if words
    }
    assert {
        doc_id: plain.split_words(text) for doc_id, text in trimmed.items()
    } == expected_words
    contamination = plain.compute_contamination(trimmed, row_multiset(items), 13)
    assert clean.keys() == {
        n for n, (words, matched, _) in contamination.items() if 20 * matched < words
    }
    assert {n: clean[n].strip() for n in injected if n in clean} == {903: unique_text}

    segments = corpus_pipeline.STAGES[-1][1](spark, docs, str(data_dir))
    assert row_multiset(segments.filter("start = 0"), "doc_id") == {
        (doc_id,): 1 for doc_id in clean
    }


def test_pipeline_handles_empty_input(spark, samples, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(samples / "sf0.001" / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
