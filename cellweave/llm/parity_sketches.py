"""Shingle sets and their parity sketches.

Each shingle flips one sketch bit, selected by its hash. Shared shingles cancel out, so the Hamming
distance between two sketches is at most the size of the sets' symmetric difference. For sets that
differ in at most d shingles:

- Their sketches, folded to any width, have a Hamming distance of at most d.
- Their sketches, split into blocks, differ in at most d blocks, so one of any d + 1 blocks matches.

An unfolded sketch has one bit per possible hash. Only its non-empty blocks are materialized, each
identified by the XOR of the mixed hashes of its set bits.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cellweave.llm.arrays import (
    combine_hashes,
    distinct,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    run_start_mask,
    mix64,
)
from cellweave.llm.words import NON_SPACE, split_words

_FOLDED_BITS_PER_SHINGLE = 4
_MIN_BAND_RATIO = 1.5
# Using more blocks than can differ lets a set be pruned even if some blocks match by chance.
_BLOCKS_PER_DIFFERENCE = 1.5
_EXTRA_BLOCKS = 24


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes; set i is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ``width``-word shingle sets. Shorter texts yield one shingle, wordless texts none."""
        words = split_words(texts, NON_SPACE)
        # Zero-pad after each text so that a short text still fills its single shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
        hashes = padded[:-width]
        for shift in range(1, width):
            hashes = combine_hashes(hashes, padded[shift : shift - width])
        starts = words.bounds[:-1] + width * np.arange(len(texts))
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        sets = [
            distinct(hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]
        return cls(
            np.concatenate(sets), lengths_to_offsets([len(members) for members in sets])
        )

    @property
    def sizes(self) -> np.ndarray:
        """Number of shingles in each set."""
        return np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        """Return one array of hashes per set."""
        return np.split(self.hashes, self.bounds[1:-1])


def folded_sketch(members: np.ndarray) -> bytes:
    """Return a set's parity sketch, folded to a power-of-two width of a few bits per shingle."""
    width = max(64, 1 << (_FOLDED_BITS_PER_SHINGLE * len(members)).bit_length())
    flip_counts = np.bincount((members % width).astype(np.int64), minlength=width)
    return np.packbits(flip_counts & 1).tobytes()


def build_sketch_matrix(sketches: list[bytes]) -> np.ndarray:
    """Stack sketches as rows of 64-bit words, XOR-folding each to the narrowest sketch's width."""
    width = min(map(len, sketches)) // 8
    reshaped = (
        np.frombuffer(sketch, np.uint64).reshape(-1, width) for sketch in sketches
    )
    return np.stack([np.bitwise_xor.reduce(segments) for segments in reshaped])


def compute_sketch_blocks(sets: ShingleSets, percent: int) -> list[np.ndarray]:
    """Return each non-empty block's key, set index, size band and the set's surplus in that band.

    Two sets with a Jaccard similarity of at least ``percent`` share a key in the smaller set's band.
    This holds even if each drops its last ``surplus`` keys in any global order (prefix filtering).
    Sets so small that they can only match an identical set produce no blocks.
    """
    sizes = sets.sizes
    upper_bounds = _band_upper_bounds(percent, int(sizes.max(initial=0)))
    min_band, max_band = np.searchsorted(
        upper_bounds, [-(-sizes * percent // 100), sizes]
    )
    band_counts = max_band - min_band + 1
    set_idx, band = lengths_to_parent_indices(band_counts), ranges(
        min_band, band_counts
    )
    max_distance = (
        np.minimum(sizes[set_idx], upper_bounds[band]) * (100 - percent) // percent
    )
    set_idx, band, max_distance = (
        values[max_distance > 0] for values in (set_idx, band, max_distance)
    )
    blocks_per_band = (
        _BLOCKS_PER_DIFFERENCE * upper_bounds * (100 - percent) / percent
        + _EXTRA_BLOCKS
    )
    num_blocks = blocks_per_band.astype(np.uint64)[band]

    # Hashes are sorted, so the bits of each block are contiguous.
    sketch_idx = lengths_to_parent_indices(sizes[set_idx])
    bits = sets.hashes[ranges(sets.bounds[set_idx], sizes[set_idx])]
    block_starts = np.flatnonzero(
        run_start_mask((bits >> 32) * num_blocks[sketch_idx] >> 32)
        | run_start_mask(sketch_idx)
    )
    block_hashes = np.bitwise_xor.reduceat(mix64(bits), block_starts)
    sketch_idx = sketch_idx[block_starts]
    # A sparse sketch may share only empty blocks with another, so emit an empty block with hash 0.
    num_nonempty = np.bincount(sketch_idx, minlength=len(set_idx))
    sparse_idx = np.flatnonzero(num_nonempty <= max_distance)
    block_hashes = np.append(block_hashes, np.zeros(len(sparse_idx), np.uint64))
    sketch_idx = np.append(sketch_idx, sparse_idx)
    keys = combine_hashes(band[sketch_idx].astype(np.uint64), block_hashes).view(
        np.int64
    )
    return [
        keys,
        set_idx[sketch_idx],
        band[sketch_idx],
        np.maximum(num_nonempty - max_distance - 1, 0)[sketch_idx],
    ]


def _band_upper_bounds(percent: int, max_size: int) -> np.ndarray:
    """Return the inclusive upper bound of each size band, up to the one containing ``max_size``."""
    upper_bounds = [8]
    ratio = max(_MIN_BAND_RATIO, 100 / percent)
    while upper_bounds[-1] < max_size:
        upper_bounds.append(math.ceil(upper_bounds[-1] * ratio))
    return np.array(upper_bounds)
