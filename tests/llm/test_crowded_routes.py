"""Tests for skew handling in suffix-array dedup, using synthetic texts with shared passages."""

from random import Random

from pageloom.llm import suffix_dedup
from tests.llm import plain
from tests.llm.corpora import documents, prose


def shard_bytes_per_pass(spark, monkeypatch, texts, **options):
    """Check the dedup result against brute force and return the bytes sorted per shard and pass."""
    passes = []
    sort_shards = suffix_dedup._sort_shards

    def sort_shards_spy(passages, shards, length):
        sizes_df = passages.selectExpr(
            f"pmod(route, {shards}) AS shard", "end - start AS size"
        )
        passes.append(
            [size for _, size in sizes_df.groupBy("shard").sum("size").collect()]
        )
        return sort_shards(passages, shards, length)

    monkeypatch.setattr(suffix_dedup, "_sort_shards", sort_shards_spy)
    rows = suffix_dedup.remove_repeated_bytes(
        documents(spark, texts.items()), **options
    ).collect()
    actual = {row.doc_id: ([*map(tuple, row.removed)], bytes(row.kept)) for row in rows}
    assert actual == plain.deduplicate_bytes(texts, suffix_dedup.MATCH_BYTES)
    return passes


def test_line_shared_by_all_documents_is_spread_across_shards(spark, monkeypatch):
    rng = Random(0)
    line = prose(rng, 30)
    texts = {n: f"{prose(rng, 3)}\n{line}" for n in range(6000)}
    first_pass, *_ = shard_bytes_per_pass(spark, monkeypatch, texts)
    assert max(first_pass) < 0.4 * sum(first_pass)


def test_substring_still_skewed_after_first_pass_is_split_again(spark, monkeypatch):
    texts = dict.fromkeys(range(300), prose(Random(0), 30)) | {
        -1: "ab" * 100,
        301: "ab" * 80,
    }
    assert len(shard_bytes_per_pass(spark, monkeypatch, texts, crowded_above=300)) > 2


def test_substrings_at_common_line_boundaries_carry_over_as_passages(
    spark, monkeypatch
):
    rng = Random(0)
    lines = [prose(rng, 30) for _ in range(10)]
    texts = {n: f"{prose(rng, 6)} {lines[n % 10]} {prose(rng, 6)}" for n in range(500)}
    first_pass, second_pass, *_ = shard_bytes_per_pass(
        spark, monkeypatch, texts, crowded_above=4000
    )
    assert sum(second_pass) < 2 * sum(first_pass)
