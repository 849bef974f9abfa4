"""Tokenization from a ``tokenizers`` file, with a per-task cache to avoid re-encoding words."""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from pageloom.llm.kernels.arrays import lengths_to_offsets, expand_ranges
from pageloom.llm.kernels.text import TextBatch, build_binary_column

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches anything except Latin, Greek, Cyrillic and common punctuation, whose character classes
# are stable across Unicode versions.
_UNSAFE_CHAR_PATTERN = r"[^\x01-\x{4FF}\x{2010}-\x{2027}]"
_BETWEEN_WORDS, _BETWEEN_WORDS_ID = "\0", 2**31
# The cache is cleared once its words exceed this many bytes.
_CACHE_BYTES = 8 << 20
# Tokenizer files map printable bytes to themselves and other bytes to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    code for code in range(256) if not chr(code).isprintable() or code == 0x20
]
_CODEPOINT_TO_BYTE = {
    256 + index: code for index, code in enumerate(_NON_PRINTABLE_BYTES)
}

# The concatenated token ids of a batch of texts or words, and the token count of each.
EncodedBatch = tuple[np.ndarray, np.ndarray]
Encoder = Callable[[list[bytes]], EncodedBatch]


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise the path of ``default_name`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def load_tokenizer_config(path: str | None = None, special_tokens: bool = True) -> dict:
    """Load ``CachingTokenizer`` arguments from ``path`` or the default file in ``$TOKENIZER_DIR``.

    If ``special_tokens`` is false, special token strings in the input are encoded as plain text.
    """
    config = json.loads(
        resolve_tokenizer_path(path, DEFAULT_TOKENIZER).read_text(encoding="utf-8")
    )
    config["added_tokens"] = [
        token
        for token in config["added_tokens"]
        if special_tokens or not token["special"]
    ]
    return {
        "definition": json.dumps(config),
        "added_tokens": [token["content"] for token in config["added_tokens"]],
        "ranks": (
            _build_merge_ranks(config["model"]) if _is_plain_byte_bpe(config) else None
        ),
    }


def vocab_entry_to_bytes(entry: str) -> bytes:
    """Decode a byte-level vocabulary entry to its raw bytes."""
    return entry.translate(_CODEPOINT_TO_BYTE).encode("latin-1", errors="replace")


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether text is split only by ``_SPLIT_PATTERN``, so a space starts a new word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"^\w|\s", token["content"])
            for token in config["added_tokens"]
        )
    )


def _build_merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if a byte is missing or ids are not in merge order."""
    byte_tokens = [
        chr(code)
        for code in range(256 + len(_NON_PRINTABLE_BYTES))
        if code not in _NON_PRINTABLE_BYTES
    ]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    vocab = model["vocab"]
    if not vocab.keys() >= {*byte_tokens} or merged_tokens != sorted(
        merged_tokens, key=vocab.get
    ):
        return None
    return {
        vocab_entry_to_bytes(token): vocab[token]
        for token in byte_tokens + merged_tokens
    }


class WordCache(ABC):
    """Base class for encoders that cache token ids per word. Tokens must not span words."""

    def __init__(self) -> None:
        self._forget()

    def encode(self, column: pa.Array) -> EncodedBatch:
        """Return concatenated token ids and per-text token counts. Null text has no tokens."""
        words, word_offsets = self._split(column)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._look_up(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        counts = self._counts[cache_indices]
        ids = self._ids[
            expand_ranges(lengths_to_offsets(self._counts)[cache_indices], counts)
        ]
        return ids, np.diff(lengths_to_offsets(counts)[word_offsets])

    @abstractmethod
    def _opens_word(self, codes: np.ndarray) -> np.ndarray | bool:
        """Return whether a word may start at each byte, excluding the first and last."""

    @abstractmethod
    def _encoders(self, words: pa.Array) -> list[tuple[np.ndarray, Encoder]]:
        """Return ``(mask, encoder)`` pairs that assign each uncached word to an encoder."""

    def _split(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        texts = TextBatch.of(column)
        codes = np.delete(texts.codes, texts.starts + texts.lengths)
        text_offsets = lengths_to_offsets(texts.lengths)
        is_boundary = np.zeros(len(codes) + 1, bool)
        is_boundary[1:-2] = self._opens_word(codes)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return build_binary_column(codes, np.diff(boundaries)), np.searchsorted(
            boundaries, text_offsets
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes > _CACHE_BYTES:
            self._forget()
        # Use the cache as the probe side so the hash table only holds one block's words.
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)

        for mask, encode in self._encoders(words.take(misses)):
            if len(new_indices := misses[mask]):
                cache_indices[new_indices] = len(self._words) + np.arange(
                    len(new_indices)
                )
                ids, counts = encode(
                    words.take(new_indices).to_numpy(zero_copy_only=False).tolist()
                )
                self._words = pa.concat_arrays([self._words, words.take(new_indices)])
                self._ids, self._counts = np.append(self._ids, ids), np.append(
                    self._counts, counts
                )
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)


class CachingTokenizer(WordCache):
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    Given byte-level BPE ``ranks``, words are encoded and cached individually. Cache misses without
    unsafe characters or added tokens use ``tiktoken``, which applies the same merges several times
    faster. Without ranks, each text is treated as a single word.
    """

    def __init__(
        self, definition: str, added_tokens: list[str], ranks: dict | None
    ) -> None:
        super().__init__()
        self._definition, self._merger = definition, None
        self._unusual = "|".join(
            [_UNSAFE_CHAR_PATTERN, *(rf"\Q{text}\E" for text in added_tokens)]
        )
        if ranks:
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={_BETWEEN_WORDS: _BETWEEN_WORDS_ID},
            )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _opens_word(self, codes: np.ndarray) -> np.ndarray | bool:
        if self._merger is None:
            return False
        # Avoid splitting inside a whitespace run, which may include any Unicode whitespace.
        after_visible = (codes[:-2] > 0x20) & (codes[:-2] < 0x7F)
        before_letter = (codes[2:] | 0x20) - np.uint8(ord("a")) < 26
        return (codes[1:-1] == 0x20) & (after_visible | before_letter)

    def _encoders(self, words: pa.Array) -> list[tuple[np.ndarray, Encoder]]:
        needs_fallback = pc.match_substring_regex(
            words.view(pa.string()), self._unusual
        )
        needs_fallback = needs_fallback.to_numpy(zero_copy_only=False) | (
            self._merger is None
        )
        return [(~needs_fallback, self._merge), (needs_fallback, self._encode_each)]

    def _merge(self, words: list[bytes]) -> EncodedBatch:
        text = _BETWEEN_WORDS.encode().join([*words, b""]).decode(errors="replace")
        ids = self._merger.encode_to_numpy(text, allowed_special="all")
        is_separator = ids == _BETWEEN_WORDS_ID
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def _encode_each(self, words: list[bytes]) -> EncodedBatch:
        texts = (word.decode(errors="replace") for word in words)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), np.array([*map(len, ids)])
