"""Minimal perfect hashing of 128-bit keys, at about three bits per key (Limasset et al., 2017).

Each level hashes keys into a bit array. A key with no collision sets its bit, and colliding keys
move on to the next, smaller level. A key's slot is its rank: the number of set bits before its own.
"""

from collections.abc import Sequence

import numpy as np

from cellweave.llm.arrays import combine_hashes, mix64
from cellweave.llm.bit_vectors import BitVector, pack_bits

NO_SLOT = -1

_BITS_PER_KEY = 2
_MAX_LEVELS = 200


class PerfectHash:
    """Maps n distinct keys, each given as two unsigned 64-bit halves, onto 0 to n - 1."""

    def __init__(self, level_sizes: Sequence[int], words: np.ndarray):
        self.level_sizes = list(level_sizes)
        self.bits = BitVector(words)

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build a perfect hash over the given keys, which must be distinct."""
        levels = []
        while high.size:
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct.")
            size = _BITS_PER_KEY * len(high)
            positions = _hash_positions(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            collided = ~levels[-1][positions]
            high, low = high[collided], low[collided]
        bits = np.concatenate([np.zeros(0, bool), *levels])
        return cls([len(level) for level in levels], pack_bits(bits))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key gets ``NO_SLOT`` or another key's slot."""
        slots = np.full(len(high), NO_SLOT)
        pending = np.arange(len(high))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _hash_positions(
                high[pending], low[pending], level, size
            )
            is_set = self.bits.get(positions)
            slots[pending[is_set]] = self.bits.rank(positions[is_set])
            pending, offset = pending[~is_set], offset + size
        return slots


def _hash_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (combine_hashes(high, mix64(low + level)) % size).astype(np.int64)
