"""An FM-index over integer symbols (Ferragina and Manzini, 2000), with batched phrase search."""

import numpy as np

from cellweave.llm.arrays import run_start_mask, stable_sort
from cellweave.llm.bit_vectors import BitVector, pack_bits
from cellweave.llm.suffix_doubling import build_suffix_array

NOT_FOUND = -1


class WaveletTree:
    """A wavelet tree stored level by level, with one bit vector per bit of the symbols.

    Levels start at the least significant bit, so the leaves are in stable sorted order. A position
    therefore maps to the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray):
        self._size, self._levels = len(symbols), []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(pack_bits(is_set)))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def leaf(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to leaf indices, descending by ``symbols`` or else by the stored symbols."""
        for bit, level in enumerate(self._levels):
            is_set = (
                level.get(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ranks = level.rank(positions)
            positions = np.where(
                is_set, self._size - level.total + ranks, positions - ranks
            )
        return positions


class FmIndex:
    """The Burrows-Wheeler transform and sampled suffix array of a text ending in a unique 0."""

    def __init__(self, text: np.ndarray, sample_interval: int = 8):
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_interval == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._sampled = BitVector(pack_bits(is_sampled))
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and match count of each phrase sliced from ``symbols``.

        Each symbol must occur in the text or be ``NOT_FOUND``. Phrases with a common suffix have
        the same row range, so they share one wavelet tree traversal until they diverge.
        """
        size, active = self._size, np.arange(len(starts))
        bounds = np.tile([[0], [size]], len(starts))
        for step in range(int(lengths.max(initial=0))):
            active = active[
                (lengths[active] > step) & (bounds[0, active] < bounds[1, active])
            ]
            if not active.size:
                break
            symbol = symbols[starts[active] + lengths[active] - 1 - step]
            keys, order = stable_sort(
                (symbol.astype(np.int64) - NOT_FOUND) * size + bounds[0, active]
            )
            active = active[order]
            is_run_start = run_start_mask(keys)
            symbol = symbol[order[is_run_start]]
            next_bounds = self._preceding.leaf(
                bounds[:, active[is_run_start]], symbol
            ) * (symbol != NOT_FOUND)
            bounds[:, active] = next_bounds[:, np.cumsum(is_run_start) - 1]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by LF-mapping back to the nearest sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while pending.size:
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.leaf(rows[~is_sampled])
            steps += 1
        return positions
