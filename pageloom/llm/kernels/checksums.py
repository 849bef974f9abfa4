"""CRC-32 checksums of word n-grams, computed without materializing the n-grams.

CRCs are linear: the CRC of two concatenated strings is the CRC of the first, shifted by one zero
byte per byte of the second, XOR the CRC of the second. Each shift takes four table lookups.
"""

from __future__ import annotations

import zlib

import numpy as np

from pageloom.llm.kernels.text import WordSpans, pack_byte_windows

# Words up to this length use the vectorized path; longer ones are checksummed individually.
_SHORT_WORD_BYTES = 31
_ALL_ONES = np.uint32(0xFFFFFFFF)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(5)], np.uint32)
# Shifted CRC values, indexed by number of zero bytes, register byte position and byte value.
_CRC_SHIFT_TABLE = np.array(
    [
        zlib.crc32(bytes(count), value << 8 * byte) ^ zlib.crc32(bytes(count))
        for count in range(_SHORT_WORD_BYTES + 2)
        for byte in range(4)
        for value in range(256)
    ],
    np.uint32,
)


def ngram_checksums(words: WordSpans, max_n: int) -> np.ndarray:
    """Return the CRC of the space-joined n-gram starting at each word, in row ``n - 1``.

    N-grams continue across text boundaries. Entries are zero where too few words remain.
    """
    data = words.texts.data
    starts = words.starts
    lengths = words.lengths
    short_lengths = np.where(lengths <= _SHORT_WORD_BYTES, lengths, 0)
    long_words = {
        i: data[starts[i] : starts[i] + lengths[i]]
        for i in np.where(short_lengths == 0)[0]
    }

    crcs = np.zeros((max_n, len(starts)), np.uint32)
    crcs[0] = _span_checksums(data, starts, short_lengths)
    for i, word in long_words.items():
        crcs[0, i] = zlib.crc32(word)
    space_prefixed_crcs = (
        _shift_crc(np.full(len(starts), zlib.crc32(b" "), np.uint32), short_lengths)
        ^ crcs[0]
    )
    for offset in range(1, max_n):
        crcs[offset, :-offset] = (
            _shift_crc(crcs[offset - 1, :-offset], short_lengths[offset:] + 1)
            ^ space_prefixed_crcs[offset:]
        )
        for i, word in long_words.items():
            if i >= offset:
                crcs[offset, i - offset] = zlib.crc32(
                    b" " + word, int(crcs[offset - 1, i - offset])
                )
    return crcs


def _span_checksums(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the CRC of each span, four bytes at a time."""
    windows = pack_byte_windows(data)
    registers = np.full(len(starts), _ALL_ONES)
    active_spans = np.arange(len(starts))
    for offset in range(0, lengths.max(initial=0), 4):
        remaining = lengths[active_spans] - offset
        chunk_sizes = np.minimum(remaining, 4)
        chunks = (
            windows[starts[active_spans] + offset].astype(np.uint32)
            & _LOW_BYTE_MASKS[chunk_sizes]
        )
        registers[active_spans] = _shift_crc(
            registers[active_spans] ^ chunks, chunk_sizes
        )
        active_spans = active_spans[remaining > 4]
    return ~registers


def _shift_crc(registers: np.ndarray, zero_bytes: np.ndarray) -> np.ndarray:
    register_bytes = registers.astype("<u4").view(np.uint8).reshape(-1, 4)
    table_offsets = zero_bytes * 1024
    shifted = np.zeros(len(registers), np.uint32)
    for byte in range(4):
        shifted ^= _CRC_SHIFT_TABLE[256 * byte :].take(
            table_offsets + register_bytes[:, byte]
        )
    return shifted
