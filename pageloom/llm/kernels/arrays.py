"""Hashing, sorting and grouping of NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator, all odd.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + _GOLDEN
    hashes ^= hashes >> 30
    hashes *= _FIRST
    hashes ^= hashes >> 27
    hashes *= _SECOND
    hashes ^= hashes >> 31
    return hashes


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    hashes = left * _FIRST
    hashes ^= hashes >> 29
    hashes += right
    hashes *= _SECOND
    return hashes


def rolling_reduce(values: np.ndarray, window_size: int, combine=chain) -> np.ndarray:
    """Reduce every sliding window of ``window_size`` values, doubling the span on each pass."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    Sorting values is many times faster than sorting indices, so each index is packed into the low
    bits of its key. If that truncates the keys, a second sort corrects the nearly sorted result.
    """
    keys = keys.astype(np.uint64, copy=False)
    index_bits = len(keys).bit_length()
    truncated_bits = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 64)
    packed = keys >> truncated_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    if truncated_bits:
        nearly_sorted = keys[order]
        if (nearly_sorted[1:] < nearly_sorted[:-1]).any():
            order = order[np.argsort(nearly_sorted, kind="stable")]
    return order


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, from 0 to their sum."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their starts and ends in sorted order."""
    order = stable_argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def build_list_column(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list column by splitting ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def flatten_list_column(column: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten an Arrow list column, returning each element's row index and the elements."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), lengths), column.flatten()
