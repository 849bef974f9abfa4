"""Test that multi-hop shuffles bound the packet count and match a direct shuffle's output."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from pageloom.llm import packets
from pageloom.llm.packets import FAN_OUT, ShuffleRouter, unpack_records
from pageloom.llm.substring_dedup import remove_repeats
from tests.llm import plain
from tests.llm.corpora import documents, make_texts_with_duplicates

RECORD_DTYPE = np.dtype([("value", "<i4")])


@pytest.mark.parametrize("shards", [1, FAN_OUT, FAN_OUT + 1, 170_000, 17_000_000])
def test_packets_per_block_are_bounded_for_any_shard_count(shards):
    targets = np.random.default_rng(0).integers(shards, size=300_000)
    sent = ShuffleRouter.between(shards).send(
        RECORD_DTYPE, 12345, targets, {"value": np.arange(len(targets))}
    )
    assert len(sent) <= FAN_OUT
    assert sent.nbytes < 8 * len(targets)


@pytest.mark.parametrize("shards", [4, 5, 50, 64])
def test_records_reach_target_shard_without_overloading_relays(monkeypatch, shards):
    monkeypatch.setattr(packets, "FAN_OUT", 4)
    router, values = ShuffleRouter.between(shards), np.arange(200 * shards).reshape(
        shards, -1
    )
    targets = np.random.default_rng(1).integers(shards, size=values.shape)
    sent = [
        pa.table(router.send(RECORD_DTYPE, n, targets[n], {"value": values[n]}))
        for n in range(shards)
    ]

    def shuffle_by_shard(tables):
        assert max(map(len, tables)) <= 4
        rows = pa.concat_tables(tables)
        return [
            rows.filter(pc.equal(rows["shard"], shard))
            for shard in rows["shard"].unique()
        ]

    while router.spans:
        sent, router = [
            router.forward(RECORD_DTYPE, partition)
            for partition in shuffle_by_shard(sent)
        ], router.onward
    assert all(
        len(unpack_records(RECORD_DTYPE, table["payload"].to_pylist())["value"]) < 400
        for table in sent
    )
    received = Counter(
        (partition["shard"][0].as_py(), value)
        for partition in shuffle_by_shard(sent)
        for value in unpack_records(RECORD_DTYPE, partition["payload"].to_pylist())[
            "value"
        ]
    )
    assert received == Counter(zip(targets.ravel(), values.ravel()))


def test_substring_dedup_matches_reference_with_two_relay_levels(spark, monkeypatch):
    monkeypatch.setattr(packets, "FAN_OUT", 2)
    assert ShuffleRouter.between(8).spans == (4, 2)
    texts = make_texts_with_duplicates()
    rows = remove_repeats(documents(spark, texts.items())).collect()
    assert {
        row.doc_id: plain.split_words(row.text) for row in rows
    } == plain.deduplicate_words(texts, 20)
