"""Tests for the Arrow batch sizes that drive executor off-heap memory, using synthetic texts."""

import pyarrow as pa

import corpus_pipeline
from pageloom.llm import corpus
from pageloom.llm.kernels.text import BLOCK_BYTES, blocks_of
from pageloom.llm.workspace import settle


def test_arrow_batches_sent_to_python_are_limited_to_block_size(spark):
    def measure_batch_sizes(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    texts_df = spark.range(0, 3000, 1, 1).selectExpr("repeat('word ', 1000) AS text")
    (max_batch_bytes,) = (
        settle(texts_df.mapInArrow(measure_batch_sizes, "size bigint"))
        .selectExpr("max(size)")
        .first()
    )
    assert max_batch_bytes < 1.1 * BLOCK_BYTES


def test_passage_removal_uses_small_batches_regardless_of_consumer(spark, monkeypatch):
    def size_checked_blocks_of(batches, *args):
        for batch in batches:
            if batch.nbytes > 1.1 * BLOCK_BYTES:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from blocks_of([batch], *args)

    monkeypatch.setattr(corpus, "blocks_of", size_checked_blocks_of)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    docs_df = session.range(600).selectExpr(
        "id AS doc_id", "rpad(id, 10000, 'x') AS text"
    )
    assert corpus_pipeline.cut_repeated_passages(session, docs_df, "").count() == 600
