"""Suffix sorting by prefix doubling, and by prefix-free parsing for repetitive text."""

from __future__ import annotations

import numpy as np

from pageloom.llm.kernels.arrays import (
    lengths_to_offsets,
    expand_ranges,
    find_runs,
    stable_argsort,
)
from pageloom.llm.kernels.text import rolling_hashes


def suffix_ranks(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the 1-based rank of every suffix of concatenated strings with the given ``lengths``.

    Symbols must be positive. A suffix stops at the end of its string, and equal suffixes share a
    rank. Each pass doubles the comparison depth and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_lengths = np.repeat(np.cumsum(lengths), lengths) - np.arange(size)
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    depth = max(1, (63 - size.bit_length()) // symbol_bits)
    padded = np.append(symbols, np.zeros(depth, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size] * (suffix_lengths > offset)

    # ``tied`` lists the unresolved suffixes, and ``slots`` the suffix array positions they fill.
    ranks = np.zeros(size + 1, np.int64)
    tied = slots = np.arange(size)
    while len(tied):
        order = stable_argsort(keys)
        tied = tied[order]
        run_starts, run_lengths = find_runs(keys[order])
        group_ranks = np.repeat(slots[run_starts] + 1, run_lengths)
        ranks[tied] = group_ranks
        unresolved = np.flatnonzero(
            np.repeat(
                (run_lengths > 1) & (suffix_lengths[tied[run_starts]] >= depth),
                run_lengths,
            )
        )
        tied, slots = tied[unresolved], slots[unresolved]
        keys = group_ranks[unresolved] * (size + 1) + ranks[tied + depth] * (
            suffix_lengths[tied] > depth
        )
        depth *= 2
    return ranks[:size]


def prefix_free_suffix_array(
    data: bytes, trigger_bytes: int = 6, period: int = 48
) -> np.ndarray:
    """Build the suffix array of ``data`` by prefix-free parsing (Boucher et al., 2019).

    A *trigger* is a window of ``trigger_bytes`` whose rolling hash is in the lowest ``1 / period``
    of the range. A *phrase* runs from one trigger through the next. Only the *dictionary* of
    distinct phrases and the *parse*, the text encoded as phrase IDs, are suffix-sorted, and both
    are small for repetitive text. No phrase suffix longer than a trigger is a proper prefix of
    another, so text suffixes are ordered by their phrase suffixes, then by the rest of the parse.
    """
    if not data:
        return np.zeros(0, np.int64)
    is_trigger = rolling_hashes(data, trigger_bytes) <= (2**64 - 1) // period
    starts = np.append(0, np.flatnonzero(is_trigger[1:]) + 1)
    strides = np.diff(starts, append=len(data))

    # Symbol 1 is a sentinel that sorts before every byte and forms the last phrase's end trigger.
    symbols = np.ones(len(data) + trigger_bytes, np.uint16)
    symbols[: len(data)] = np.frombuffer(data, np.uint8).astype(np.uint16) + 2
    encoded, phrase_ids = symbols.tobytes(), {}
    phrase_bounds = zip(
        (2 * starts).tolist(), (2 * (starts + strides + trigger_bytes)).tolist()
    )
    parse = np.array(
        [
            phrase_ids.setdefault(encoded[start:end], len(phrase_ids))
            for start, end in phrase_bounds
        ]
    )

    phrase_lengths = np.fromiter(map(len, phrase_ids), np.int64, len(phrase_ids)) // 2
    dictionary_ranks = suffix_ranks(
        np.frombuffer(b"".join(phrase_ids), np.uint16), phrase_lengths
    )
    dictionary_offsets = lengths_to_offsets(phrase_lengths)[parse]
    parse_ranks = suffix_ranks(
        dictionary_ranks[dictionary_offsets], np.array([len(parse)])
    )

    keys = dictionary_ranks[expand_ranges(dictionary_offsets, strides)]
    keys *= len(parse) + 1
    keys += np.repeat(np.append(parse_ranks[1:], 0), strides)
    return stable_argsort(keys)
