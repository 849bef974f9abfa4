"""Tokenizers for the two sides of an alignment: byte-level BPE (A) and SentencePiece (B)."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from pageloom.llm.kernels.arrays import lengths_to_offsets
from pageloom.llm.tokenizing import (
    CachingTokenizer,
    EncodedBatch,
    Encoder,
    WordCache,
    vocab_entry_to_bytes,
    load_tokenizer_config,
    resolve_tokenizer_path,
)

DEFAULT_SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class TokenBatch:
    """Flattened tokens of several texts. Token ``i`` spans ``borders[i]`` to ``borders[i + 1]``."""

    ids: np.ndarray
    counts: np.ndarray
    borders: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class SentencePieceTokenizer(WordCache):
    """Tokenizer for texts that already have the leading space the model would otherwise add.

    Words are encoded independently, unless a vocabulary piece has a space after another character.
    """

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self._model = SentencePieceProcessor(model_proto=model)
        self.spellings = [
            self._spelling(token_id) for token_id in range(self._model.vocab_size())
        ]
        self._spans_words = any(b" " in piece.lstrip(b" ") for piece in self.spellings)

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if piece.startswith("<0x") and self._model.is_byte(token_id):
            return bytes.fromhex(piece[3:-1])
        return piece.replace(_SPACE_MARKER, " ").encode()

    def _opens_word(self, codes: np.ndarray) -> np.ndarray | bool:
        is_space = codes == 0x20
        return not self._spans_words and is_space[1:-1] & ~is_space[:-2] & ~is_space[2:]

    def _encoders(self, words: pa.Array) -> list[tuple[np.ndarray, Encoder]]:
        return [(np.ones(len(words), bool), self._encode_each)]

    def _encode_each(self, words: list[bytes]) -> EncodedBatch:
        ids = self._model.encode([word[1:] for word in words], num_threads=1)
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.array(
            [*map(len, ids)]
        )


def load_tokenizer_args(a_path: str | None = None, b_path: str | None = None) -> dict:
    """Load the ``TokenizerPair`` arguments, by default from two files in ``$TOKENIZER_DIR``."""
    a_arguments = load_tokenizer_config(a_path, special_tokens=False)
    config = json.loads(a_arguments["definition"])
    bytes_by_id = {
        token_id: vocab_entry_to_bytes(entry)
        for entry, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return {
        "a_arguments": a_arguments,
        "a_spellings": [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ],
        "b_model": resolve_tokenizer_path(
            b_path, DEFAULT_SENTENCEPIECE_MODEL
        ).read_bytes(),
    }


class TokenizerPair:
    """Both tokenizers, each with a lookup table from token id to bytes."""

    def __init__(
        self, a_arguments: dict, a_spellings: list[bytes], b_model: bytes
    ) -> None:
        b_tokenizer = SentencePieceTokenizer(b_model)
        self._tokenizers = CachingTokenizer(**a_arguments), b_tokenizer
        self._spellings = [
            pa.array(s, pa.large_binary()) for s in (a_spellings, b_tokenizer.spellings)
        ]
        self.id_count = max(map(len, self._spellings))

    def encode(self, column: pa.Array) -> list[TokenBatch]:
        """Encode each space-prefixed text on both sides; it has no tokens unless both round-trip."""
        texts = column.cast(pa.large_binary()).to_pylist()
        prefixed = pa.array(
            [b" " + text if text else b"" for text in texts], pa.large_binary()
        )
        encoded = [tokenizer.encode(prefixed) for tokenizer in self._tokenizers]

        is_lossless = np.ones(len(prefixed), bool)
        for (ids, counts), token_bytes in zip(encoded, self._spellings):
            decoded = concat_groups(token_bytes.take(ids), counts)
            is_lossless &= pc.equal(decoded, prefixed).to_numpy(zero_copy_only=False)
        valid_ids = [ids[np.repeat(is_lossless, counts)] for ids, counts in encoded]
        return [
            TokenBatch(
                ids,
                counts * is_lossless,
                lengths_to_offsets(pc.binary_length(token_bytes).to_numpy()[ids]),
            )
            for ids, (_, counts), token_bytes in zip(
                valid_ids, encoded, self._spellings
            )
        ]


def concat_groups(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate consecutive ``values`` in groups of sizes ``counts``, without copying the data.

    ``values`` must be a newly built (unsliced) large string or large binary array.
    """
    _, offsets, data = values.buffers()
    group_offsets = np.frombuffer(offsets, np.int64)[lengths_to_offsets(counts)]
    return pa.Array.from_buffers(
        values.type, len(counts), [None, pa.py_buffer(group_offsets), data]
    )
