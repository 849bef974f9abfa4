"""Test cross-tokenizer alignment against a byte-by-byte reference. Texts built here are synthetic."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pageloom.llm import queries
from pageloom.llm.alignment.links import align_tokens
from pageloom.llm.alignment.support import count_pairs, compute_pair_support
from pageloom.llm.workspace import settle
from tests.builders import row_multiset
from tests.llm.corpora import documents, prose, with_edge_case_rows

# Text fragments whose boundaries are edge cases for either tokenizer.
FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\0",
        "\N{NO-BREAK SPACE}",
        "\N{REPLACEMENT CHARACTER}",
    ),
    *(
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "'s",
        "ﬁ",
        "é",
        "é",
        "🙂",
        "日本語",
    ),
    *("the", " the", "Unbelievable", " tokenization", "12345", "...", "Привет"),
]


@pytest.fixture(scope="module")
def plain_tokens():
    """Return a function that maps a text to each tokenizer's token ids and end byte offsets."""
    tokenizer_a = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )

    def piece_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id).replace("▁", " ")
        return (
            bytes([int(piece[3:5], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.encode()
        )

    def tokenize(text):
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return ([], []), ([], [])
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        # A byte-level BPE token has one character per byte.
        a_ends = list(accumulate(map(len, encoded.tokens)))
        return (encoded.ids, a_ends), (
            b_ids,
            list(accumulate(len(piece_to_bytes(n)) for n in b_ids)),
        )

    return tokenize


def reference_links(a_ends, b_ends):
    a_index_by_byte, b_index_by_byte = (
        [index for index, span in enumerate(pairwise([0, *ends])) for _ in range(*span)]
        for ends in (a_ends, b_ends)
    )
    return sorted(set(zip(a_index_by_byte, b_index_by_byte, strict=True)))


def reference_groups(a, b):
    shared_ends = set(a[1]) & set(b[1])
    groups_by_tokenizer = []
    for ids, ends in (a, b):
        serialized = "".join(
            f"{n}{' ' if end in shared_ends else ','}" for n, end in zip(ids, ends)
        )
        groups_by_tokenizer.append(serialized.split())
    return ["|".join(group) for group in zip(*groups_by_tokenizer)]


def reference_rows(texts, plain_tokens):
    tokenized = {doc_id: plain_tokens(text) for doc_id, text in texts.items()}
    links = {
        doc_id: [(a[0][i], b[0][j]) for i, j in reference_links(a[1], b[1])]
        for doc_id, (a, b) in tokenized.items()
    }
    counts = Counter(p for pairs in links.values() for p in set(pairs))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, (a, b) in tokenized.items():
        groups, pairs = reference_groups(a, b), links[doc_id]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in pairs)
        sizes = len(a[0]), len(b[0]), len(groups), len(pairs)
        yield doc_id, *sizes, n_best, sum(counts[pair] for pair in pairs), digest


def edge_case_texts():
    rng = Random(3)
    mixed = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 25))) for _ in range(400)
    ]
    lossy_texts = ["a ▁ b", "▁"]
    long_texts = [prose(rng, 200_000), "ab" * 3000, " " * 500]
    return dict(
        enumerate([*mixed, *FRAGMENTS, None, "", *lossy_texts, *long_texts, *mixed[:9]])
    )


def test_query_matches_reference_implementation(spark, samples, tmp_path, plain_tokens):
    sample = pq.read_table(samples / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts = edge_case_texts() | dict(enumerate(sample, 1000))
    documents(spark, with_edge_case_rows(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.tokenizer_alignment(spark, str(tmp_path))
    bigint_columns = "doc_id n_a n_b n_groups n_links n_best count_sum".split()
    assert result_df.dtypes == [
        *((name, "bigint") for name in bigint_columns),
        ("groups_sha256", "string"),
    ]
    assert row_multiset(result_df) == Counter(reference_rows(texts, plain_tokens))


def test_details_include_all_tokens_and_links(spark, plain_tokens):
    texts = {
        doc_id: text
        for doc_id, text in edge_case_texts().items()
        if len(text or "") < 1000
    }
    rows = (
        align_tokens(documents(spark, texts.items()), details=True)
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(texts)
    for row in rows:
        a, b = plain_tokens(texts[row["doc_id"]])
        for (ids, ends), tokens in ((a, row["a_tokens"]), (b, row["b_tokens"])):
            assert [tuple(token.values()) for token in tokens] == list(
                zip(ids, [0, *ends], ends)
            )
        assert [(link["a"], link["b"]) for link in row["links"]] == reference_links(
            a[1], b[1]
        )
        assert row["groups"] == ";".join(reference_groups(a, b))


def test_pair_support_is_independent_of_broadcast_limit(spark):
    aligned_df = settle(
        align_tokens(documents(spark, list(edge_case_texts().items())[:400]))
    )
    counts_df = settle(count_pairs(aligned_df))
    tied_df = counts_df.filter("is_best").groupBy("a_id").count().filter("count > 1")
    assert counts_df.count() > 100 and not tied_df.isEmpty()
    expected = row_multiset(compute_pair_support(aligned_df, counts_df))
    assert [
        row_multiset(compute_pair_support(aligned_df, counts_df, limit))
        for limit in (1, 100)
    ] == [expected, expected]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_corpus_without_tokens_returns_zero_counts(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = {(doc_id, 0, 0, 0, 0, 0, 0, ""): 1 for doc_id, _ in rows}
    assert row_multiset(queries.tokenizer_alignment(spark, str(tmp_path))) == expected
