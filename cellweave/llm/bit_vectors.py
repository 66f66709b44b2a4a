"""Bit vectors with constant-time rank queries."""

import numpy as np

from cellweave.llm.arrays import lengths_to_offsets


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack booleans into 64-bit words, padded with at least one trailing zero bit."""
    words = np.zeros(len(bits) // 64 + 1, "<u8")
    packed = np.packbits(bits, bitorder="little")
    words.view(np.uint8)[: len(packed)] = packed
    return words


class BitVector:
    """Bit vector over the words from ``pack_bits``, with a precomputed rank for each word."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._before = lengths_to_offsets(np.bitwise_count(words))
        self.total = int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(
            self.words[word_idx] & low_mask
        )
