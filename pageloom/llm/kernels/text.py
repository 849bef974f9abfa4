"""Vectorized tokenization and hashing of texts stored in one contiguous UTF-8 buffer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pageloom.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    expand_ranges,
    rolling_reduce,
    find_runs,
)

# Target bytes of text a task processes at a time. A longer text is never split; its block grows.
BLOCK_BYTES = 2 << 20

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Words up to this length are hashed in vectorized 8-byte chunks; longer ones individually.
_SHORT_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def blocks_of(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of whole rows with about ``size`` bytes in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, count in zip(*find_runs(lengths_to_offsets(lengths)[:-1] // size)):
            yield batch.slice(start, count)


def pack_byte_windows(data: bytes, window_size: int = 8) -> np.ndarray:
    """Pack the ``window_size`` bytes at each position into an integer, zero-padded past the end."""
    view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    return view if window_size >= 8 else view & _LOW_BYTE_MASKS[window_size]


def rolling_hashes(data: bytes, window_size: int) -> np.ndarray:
    """Return the rolling hash of every full window of ``window_size`` bytes."""
    return rolling_reduce(mix64(pack_byte_windows(data, window_size)), window_size - 7)[
        : max(0, len(data) - window_size + 1)
    ]


def build_binary_column(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary column by splitting ``data`` into values of ``lengths`` bytes."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


@dataclass(frozen=True)
class TextBatch:
    """Texts concatenated in ``data``, each followed by a space that is excluded from its length."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        values = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        lengths = np.fromiter(map(len, values), np.int64, len(values))
        return cls(
            b" ".join([*values, b""]), lengths_to_offsets(lengths + 1)[:-1], lengths
        )

    @property
    def codes(self) -> np.ndarray:
        """The buffer as a uint8 array."""
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> TextBatch:
        """Return the texts with A-Z lowercased."""
        return TextBatch(self.data.lower(), self.starts, self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text that contains each byte position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def words(self, separators: bytes = WHITE_SPACE) -> WordSpans:
        """Split the texts into words on ``separators``, which must include the space character."""
        flags = self.data.translate(
            bytes(code not in separators for code in range(256))
        )
        is_word_byte = np.frombuffer(b"\0" + flags, bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2].copy()
        offsets = np.append(np.searchsorted(starts, self.starts), len(starts))
        return WordSpans(self, starts, boundaries[1::2] - starts, offsets)

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the bytes of each span as a binary column."""
        return build_binary_column(self.codes[expand_ranges(starts, lengths)], lengths)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each text with the given spans removed. Spans must be sorted and not overlap."""
        boundaries = np.column_stack([starts, ends]).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        keep_mask[self.starts + self.lengths] = False
        removed_lengths = np.bincount(
            self.row_at(starts), ends - starts, len(self.starts)
        )
        return build_binary_column(
            self.codes[keep_mask], self.lengths - removed_lengths.astype(np.int64)
        )


@dataclass(frozen=True)
class WordSpans:
    """The byte spans of all words. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    texts: TextBatch
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def column(self) -> pa.Array:
        """Return the words as a binary column."""
        return self.texts.slices(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        data = self.texts.data
        starts = self.starts
        lengths = self.lengths
        byte_windows = pack_byte_windows(data)
        hashes = byte_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        active_words = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[active_words] - offset
            chunks = (
                byte_windows[starts[active_words] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[active_words] = mix64(hashes[active_words]) ^ chunks
            active_words = active_words[remaining > 8]
        for i in active_words:
            hashes[i] = xxhash.xxh3_64_intdigest(
                data[starts[i] : starts[i] + lengths[i]]
            )
        return mix64(hashes) + lengths.view(np.uint64)

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and word position of each window of ``window_size`` words."""
        counts = np.maximum(self.counts - window_size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), expand_ranges(0, counts)
