"""Exact dot products of integer vectors, using AND and popcount over their bit planes.

Plane ``p`` of a vector holds bit ``p`` of each of its entries. Each pair of planes contributes the
popcount of their AND, multiplied by the product of the planes' powers of two.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD_BITS = 64


@dataclass(frozen=True)
class SignedBitPlanes:
    """A two's complement vector as bit ``planes``, with each plane's place value in ``worth``."""

    planes: np.ndarray
    worth: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> SignedBitPlanes:
        """Split a vector into bit planes. Its length must be a multiple of ``WORD_BITS``."""
        bits = np.arange(int(np.abs(values).max()).bit_length() + 1)
        place_values = 1 << bits
        place_values[-1] *= -1
        return cls(_pack_bits(values >> bits[:, None] & 1), place_values)

    def dot(self, counts: np.ndarray) -> np.ndarray:
        """Return the dot product with each row of non-negative ``counts``; skip empty planes."""
        totals = np.zeros(len(counts), np.int64)
        row_max = counts.max(axis=1)
        for bit in range(int(row_max.max()).bit_length()):
            if bit % 8 == 0:
                low_bytes = (counts >> bit if bit else counts).astype(np.uint8)
            rows = np.flatnonzero(row_max >> bit)
            plane = _pack_bits(low_bytes[rows] & (1 << bit % 8))
            popcounts = np.bitwise_count(plane[:, None] & self.planes).sum(
                axis=2, dtype=np.int32
            )
            totals[rows] += (popcounts @ self.worth) << bit
        return totals


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=-1).view(np.uint64)
