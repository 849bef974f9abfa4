"""Tests for the vectorised kernels against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pageloom.llm.kernels.arrays import merge_spans, stable_argsort
from pageloom.llm.kernels.gru import PAD, ByteGru
from pageloom.llm.kernels.lstm import SequenceLstm
from pageloom.llm.kernels.suffixes import prefix_free_suffix_array, suffix_ranks
from pageloom.llm.kernels.text import TextBatch, blocks_of
from pageloom.llm.packets import pack, unpack_records

thorough_settings = settings(max_examples=150)


@thorough_settings
@given(st.lists(st.integers(0, 5) | st.integers(2**64 - 6, 2**64 - 1)))
def test_argsort_is_stable_for_keys_differing_in_low_bits(keys):
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_merges_adjacent_and_nested_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 4]), np.array([10, 4, 2, 6]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [6, 10])


@thorough_settings
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a", "\0", "é", " ", "\n", "b" * 31])).map("".join)
    )
)
def test_splits_and_hashes_words_without_collisions(texts):
    words = TextBatch.of(pa.array(texts, pa.string())).words()
    expected = [(text or "").encode().split() for text in texts]
    flat_words = [word for text in expected for word in text]
    hashes = words.hashes().tolist()
    assert (words.column().to_pylist(), words.counts.tolist()) == (
        flat_words,
        [*map(len, expected)],
    )
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_blocks_preserve_row_boundaries_and_order():
    texts = ["abc", None, "d" * 50, "", "ef", "ghijklmnop", "q"]
    blocks = [
        block["text"].to_pylist()
        for block in blocks_of([pa.record_batch({"text": texts})], size=8)
    ]
    assert len(blocks) == 3 and sum(blocks, []) == texts


def test_pack_groups_records_by_shard_in_order():
    record_dtype = np.dtype([("id", "<i8"), ("flag", "u1"), ("same", "<u4")])
    records = {
        "id": np.array([-(2**63), 7, 2**40]),
        "flag": np.array([1, 0, 0]),
        "same": 70_000,
    }
    packets = pack(record_dtype, np.array([5, -2, 5]), records).to_pylist()
    unpacked = {
        p["shard"]: [
            v.tolist() for v in unpack_records(record_dtype, [p["payload"]]).values()
        ]
        for p in packets
    }
    assert unpacked == {
        -2: [[7], [0], [70_000]],
        5: [[-(2**63), 2**40], [1, 0], [70_000] * 2],
    }


@thorough_settings
@given(st.lists(st.lists(st.sampled_from([1, 2, 2**20]), max_size=30), max_size=6))
def test_suffix_ranks_match_sort_order_with_ties(strings):
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    ranks = suffix_ranks(
        np.array(sum(strings, []), np.int64), np.array([*map(len, strings)], np.int64)
    )
    assert ranks.tolist() == [sorted(suffixes).index(suffix) + 1 for suffix in suffixes]


@thorough_settings
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"the same long phrase "])
    ).map(b"".join),
    st.integers(1, 10),
    st.integers(1, 12),
)
def test_prefix_free_suffix_array_matches_naive_sort(data, trigger_bytes, period):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert prefix_free_suffix_array(data, trigger_bytes, period).tolist() == expected


def assert_gradients_match(network, loss_fn, gradients_fn):
    """Check backpropagated gradients against a finite difference along a random direction."""
    network.weights.update(
        {name: values.astype(float) for name, values in network.weights.items()}
    )
    for name, gradient in gradients_fn().items():
        perturbation = 1e-6 * np.random.default_rng(0).normal(size=gradient.shape)
        base_loss = loss_fn()
        network.weights[name] += perturbation
        assert loss_fn() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name
        network.weights[name] -= perturbation


def test_gru_gradients_match_finite_differences():
    network = ByteGru.untrained(3, 4, np.random.default_rng(1))
    labels = np.array([2, 0])
    symbols = np.array([[1, 2], [2, 2], [3, PAD], [1, PAD]])

    def compute_loss():
        probs = network.probabilities(symbols)[labels, :, [0, 1]].T
        return -np.log(probs[symbols != PAD]).mean()

    assert_gradients_match(
        network, compute_loss, lambda: network.gradients(symbols, labels)
    )


def test_lstm_gradients_match_finite_differences_and_sequences_are_independent():
    rng = np.random.default_rng(1)
    network = SequenceLstm.untrained(5, 3, rng)
    lengths = np.array([2, 0, 5, 1])
    features = rng.normal(0, 5, (8, 5))
    labels = rng.random(8) < 0.5

    def compute_loss():
        probs = network.probabilities(features, lengths)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    assert_gradients_match(
        network, compute_loss, lambda: network.gradients(features, lengths, labels)
    )
    unbatched_probs = network.probabilities(features[2:7], np.array([5]))
    assert network.probabilities(features, lengths)[2:7] == pytest.approx(
        unbatched_probs
    )
