"""Vectorized intersection sizes and upper bounds for pairs of sorted sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pageloom.llm.kernels.arrays import expand_ranges


@dataclass(frozen=True)
class SortedSets:
    """Sets of non-negative integers, each stored as an ascending slice of ``values``."""

    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> SortedSets:
        """Read sets from a binary column of little-endian int64 values, without copying them."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = (
            np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset) // 8
        )
        return cls(np.frombuffer(data, "<i8", offsets[-1]), offsets[:-1], offsets[1:])

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return self.ends - self.starts

    def take(self, rows: np.ndarray) -> SortedSets:
        """Return the sets at the given row indices."""
        return SortedSets(self.values, self.starts[rows], self.ends[rows])

    def split(self, pivots: np.ndarray) -> tuple[SortedSets, np.ndarray, SortedSets]:
        """Partition each set around its pivot, returning (below, pivot found, above)."""
        low, high = self.starts.copy(), self.ends.copy()
        while len(rows := np.flatnonzero(low < high)):
            middle = (low[rows] + high[rows]) // 2
            is_less = self.values[middle] < pivots[rows]
            low[rows[is_less]], high[rows[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
        found = low < self.ends
        found[found] = self.values[low[found]] == pivots[found]
        below = SortedSets(self.values, self.starts, low)
        return below, found, SortedSets(self.values, low + found, self.ends)


def overlap_upper_bounds(left: SortedSets, right: SortedSets, depth: int) -> np.ndarray:
    """Return an upper bound on each pair's overlap from a few binary searches (the suffix filter).

    Both sets are split at the left set's median. The overlap on each side of the split is at most
    the size of the smaller subset.
    """
    bounds = np.minimum(left.sizes, right.sizes)
    if depth and len(rows := np.flatnonzero(bounds)):
        left, right = left.take(rows), right.take(rows)
        pivots = left.values[(left.starts + left.ends) // 2]
        below, (_, is_pivot_shared), above = zip(
            left.split(pivots), right.split(pivots)
        )
        subset_bounds = overlap_upper_bounds(*below, depth - 1) + overlap_upper_bounds(
            *above, depth - 1
        )
        bounds[rows] = subset_bounds + is_pivot_shared
    return bounds


def intersection_sizes(left: SortedSets, right: SortedSets) -> np.ndarray:
    """Return the intersection size of each pair of sets."""
    n_pairs = len(left.starts)
    index_bits = n_pairs.bit_length()

    def flatten_with_keys(sets: SortedSets) -> tuple[np.ndarray, np.ndarray]:
        """Return all values and their ascending keys: the pair index, then a value's high bits."""
        values = sets.values[expand_ranges(sets.starts, sets.sizes)]
        return (
            values,
            np.repeat(np.arange(n_pairs) << 63 - index_bits, sets.sizes)
            | values >> index_bits,
        )

    (left_values, left_keys), (right_values, right_keys) = flatten_with_keys(
        left
    ), flatten_with_keys(right)
    if not len(right_values):
        return np.zeros(n_pairs, np.int64)
    # Values may differ only in the bits that keys truncate, so scan back from the last equal key.
    positions = np.searchsorted(right_keys, left_keys, side="right") - 1
    rows = np.flatnonzero(
        (right_keys[positions] == left_keys) & (right_values[positions] > left_values)
    )
    while len(rows := rows[positions[rows] > 0]):
        positions[rows] -= 1
        rows = rows[
            (right_keys[positions[rows]] == left_keys[rows])
            & (right_values[positions[rows]] > left_values[rows])
        ]
    matched_keys = left_keys[
        (right_keys[positions] == left_keys) & (right_values[positions] == left_values)
    ]
    return np.bincount(matched_keys >> 63 - index_bits, minlength=n_pairs)
