"""Tests that tokenizing, splitting and sequence packing preserve all tokens and balance cost."""

import os
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pageloom.llm.packing import (
    AttentionCost,
    assemble_sequences,
    assign,
    split_into_pieces,
    pack_pieces,
)
from pageloom.llm.tokenizing import CachingTokenizer, load_tokenizer_config
from tests.llm.corpora import documents, make_texts_with_duplicates, with_edge_case_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "\0",
    "a",
    "The",
    "é",
    "я",
    "語",
    "🙂",
]
TEXT_FRAGMENTS += ["'s", "'", "12", "²", "!", "—", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(load_tokenizer_config()["definition"])
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def caching():
    return CachingTokenizer(**load_tokenizer_config())


def encode_texts(tokenizer, texts):
    ids, counts = tokenizer.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts))[:-1]]


@settings(max_examples=300)
@given(
    texts=st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
)
def test_caching_tokenizer_matches_reference_on_generated_texts(caching, encode, texts):
    assert encode_texts(caching, texts) == [*map(encode, texts)]


def test_caching_tokenizer_matches_reference_on_sample_documents(
    caching, encode, samples
):
    texts = pq.read_table(samples / "sf0.001" / "documents.parquet")["text"].to_pylist()
    assert encode_texts(caching, texts) == [*map(encode, texts)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    text = "Two  WORDS, naïvely"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(
        CachingTokenizer(**load_tokenizer_config(path)), [text, None]
    ) == [expected, []]


def test_documents_round_trip_through_packed_sequences(spark, encode):
    texts = make_texts_with_duplicates()
    pieces_df = split_into_pieces(
        documents(spark, with_edge_case_rows(texts)), capacity=256
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'clash' AS offset"), capacity=256, pool_pieces=400
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    tokens_by_doc = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: [*encode(text), 0] for doc_id, text in texts.items()
    }
    sequence_lengths = [*map(len, sequences.values())]
    assert max(sequence_lengths) <= 256
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sum(sequence_lengths)
        >= 0.97 * 256 * len(sequence_lengths)
    )


def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity():
    lengths = sorted((Random(n).randint(1, 100) for n in range(300)), reverse=True)
    costs = AttentionCost(1, 0.5)(np.array(lengths)).tolist()
    sequence_costs, used_tokens, n_sequences = (
        Counter(),
        Counter(),
        -(-sum(lengths) // 100),
    )
    for length, cost, sequence_id, offset in zip(
        lengths, costs, *assign(lengths, costs, 100)
    ):
        candidates = [i for i in range(n_sequences) if used_tokens[i] + length <= 100]
        assert (sequence_id, offset) == (
            min(candidates, key=sequence_costs.__getitem__, default=n_sequences),
            used_tokens[sequence_id],
        )
        sequence_costs[sequence_id] += cost
        used_tokens[sequence_id] += length
        n_sequences = max(n_sequences, sequence_id + 1)


def test_rejects_piece_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="exceeds the capacity"):
        assign([5], [5.0], capacity=4)


def test_empty_input_returns_no_sequences(spark):
    assert pack_pieces(split_into_pieces(documents(spark, []))).isEmpty()
