"""Find near-duplicate pairs of parity sketches without an all-pairs comparison.

Sketches are split into blocks whose depths sum to d + 1. Any two sketches within Hamming distance d
then have a block whose number of differing bits is less than its depth. Each bit in a block of
depth m is labelled with a non-zero m-bit vector, and each such vector u defines a mask that clears
the bits whose label is orthogonal to u. For any m - 1 labels, some u is orthogonal to all of them,
so the two blocks are equal under its mask (a covering family; Pagh, 2016). There are no false
negatives for any choice of depths.

Depth 1 reduces to the pigeonhole principle. Deeper blocks need more masks but produce far fewer
collisions between distant sketches, so the depth grows with the number of sketches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cellweave.llm.arrays import lengths_to_offsets, run_start_mask, mix64

_CANDIDATE_DEPTHS = np.arange(1, 12.5, 0.5)
# Sampling only affects the choice of search strategy; every strategy finds all close pairs.
_SAMPLED_PAIRS = 2048
_SAMPLED_ROWS = 256
# Per-row and fixed cost of one mask, measured in pairwise sketch comparisons.
_MASK_COST_PER_ROW = 0.5
_MASK_COST = 200

_WORDS_PER_BATCH = 1 << 17
_PAIRS_HELD = 1 << 19


class ClosePairs(NamedTuple):
    """Pairs of query and matching rows, and whether any query exceeded its match limit."""

    seekers: np.ndarray
    partners: np.ndarray
    has_more: bool


class _LazyCandidatePairs(NamedTuple):
    """Candidate pairs materialized by index. Each query row pairs with a slice of ``sought``."""

    seekers: np.ndarray
    sought: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @property
    def total(self) -> int:
        return int(self.offsets[-1])

    def pairs(self, pair_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        query_indices = np.searchsorted(self.offsets, pair_indices, "right") - 1
        positions = (
            self.starts[query_indices] + pair_indices - self.offsets[query_indices]
        )
        return self.seekers[query_indices], self.sought[positions]


@dataclass(frozen=True)
class SketchTile:
    """A tile of sets, represented by their folded ``sketches`` and their ``sizes``.

    Row i is matched against the rows in ``sought`` whose index is less than ``reach[i]``.
    """

    sketches: np.ndarray
    sizes: np.ndarray
    sought: np.ndarray
    reach: np.ndarray

    def close_pairs(
        self, percent: int, most: int | None = None
    ) -> Iterator[ClosePairs]:
        """Yield bounded batches of pairs whose Jaccard similarity may be at least ``percent``.

        Each batch is deduplicated and keeps only the ``most`` nearest matches per query row.
        """
        most = most or len(self.sizes)
        buffer = []
        num_buffered = 0
        for queries, candidates in self._candidates(percent):
            query_sizes = self.sizes[queries]
            candidate_sizes = self.sizes[candidates]
            distance = np.maximum(
                self.distances(queries, candidates), abs(query_sizes - candidate_sizes)
            )
            excess = (100 + percent) * distance - (100 - percent) * (
                query_sizes + candidate_sizes
            )
            buffer.append(np.stack([queries, excess, candidates])[:, excess <= 0])
            num_buffered += buffer[-1].shape[1]
            if num_buffered > _PAIRS_HELD:
                buffer = [_keep_nearest(buffer, most + 1)[0]]
                num_buffered = buffer[0].shape[1]
                if num_buffered > _PAIRS_HELD // 2:
                    yield _to_close_pairs(buffer, most)
                    buffer, num_buffered = [], 0
        if num_buffered:
            yield _to_close_pairs(buffer, most)

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Hamming distance of each pair of rows."""
        diff_bits = self.sketches.take(left, axis=0) ^ self.sketches.take(right, axis=0)
        return np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)

    def _candidates(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        radius = 2 * int(self.sizes.max()) * (100 - percent) // (100 + percent)
        all_pairs = self._meetings(np.zeros(len(self.sizes), np.int64))
        depths = self._cheapest_depths(all_pairs, radius)
        passes = (
            map(self._meetings, covering_keys(self.sketches, depths))
            if depths
            else [all_pairs]
        )
        batch_size = math.ceil(_WORDS_PER_BATCH / self.sketches.shape[1])
        for candidates in passes:
            for start in range(0, candidates.total, batch_size):
                yield candidates.pairs(
                    np.arange(start, min(start + batch_size, candidates.total))
                )

    def _meetings(self, keys: np.ndarray) -> _LazyCandidatePairs:
        """Self-join rows on ``keys``. Row indices replace the low key bits to sort both at once."""
        row_mask = (1 << len(keys).bit_length()) - 1
        keys = keys & ~row_mask
        queries = np.flatnonzero(self.reach)
        targets = np.sort(keys[self.sought] | self.sought)
        queries = np.sort(keys[queries] | queries) & row_mask
        starts, ends = np.searchsorted(
            targets, [keys[queries], keys[queries] | self.reach[queries]]
        )
        return _LazyCandidatePairs(
            queries, targets & row_mask, starts, lengths_to_offsets(ends - starts)
        )

    def _cheapest_depths(
        self, all_pairs: _LazyCandidatePairs, radius: int
    ) -> list[int]:
        """Choose block depths from sampled distances, or return [] if brute force is cheaper."""
        mask_cost = _MASK_COST + _MASK_COST_PER_ROW * len(self.sizes)
        if all_pairs.total <= (radius + 1) * mask_cost:
            return []
        sample = np.random.default_rng(0).integers(all_pairs.total, size=_SAMPLED_PAIRS)
        distances, counts = np.unique(
            self.distances(*all_pairs.pairs(sample)), return_counts=True
        )
        variances = _bit_variances(self.sketches)
        effective_bits = max(
            variances.sum() ** 2 / (variances @ variances or 1), distances[-1] + 1
        )

        def estimate_cost(depths: np.ndarray) -> float:
            num_masks = 2**depths - 1
            key_bits = (
                effective_bits * depths / (radius + 1) * 2 ** (depths - 1) / num_masks
            )
            collision_rate = np.average(
                (1 - distances / effective_bits) ** key_bits[:, None], 1, counts
            )
            return (num_masks * (mask_cost + all_pairs.total * collision_rate)).sum()

        block_counts = np.unique(np.ceil((radius + 1) / _CANDIDATE_DEPTHS).astype(int))
        best = min(
            ((radius + 1 + np.arange(n)) // n for n in block_counts), key=estimate_cost
        )
        return best.tolist() if estimate_cost(best) < all_pairs.total else []


def covering_keys(sketches: np.ndarray, depths: list[int]) -> Iterator[np.ndarray]:
    """Yield, for each mask, one hash key per sketch.

    Sketches that differ in fewer than ``sum(depths)`` bits collide under at least one mask. Bits
    from a shared template carry no information, so blocks and labels are balanced by bit variance.
    """
    variances = _bit_variances(sketches)
    rng = np.random.default_rng(0)
    cutoffs = np.cumsum(depths)[:-1] / sum(depths) * variances.sum()
    block_bounds = [0, *np.searchsorted(np.cumsum(variances), cutoffs), len(variances)]
    for depth, start, end in zip(depths, block_bounds, block_bounds[1:]):
        start_word = start // 64
        end_word = -(-end // 64)
        vectors = np.arange(1, 2**depth)
        words = np.ascontiguousarray(sketches[:, start_word:end_word].T)
        multipliers = mix64(np.arange(1, len(words) + 1, dtype=np.uint64))[:, None] | 1
        labels = np.zeros(64 * len(words), np.int64)
        bits_by_variance = (
            start - 64 * start_word + np.argsort(-variances[start:end], kind="stable")
        )
        labels[bits_by_variance] = np.resize(rng.permutation(vectors), end - start)
        for vector in vectors:
            mask = np.packbits(np.bitwise_count(labels & vector) & 1).view(np.uint64)
            yield ((words & mask[:, None]) * multipliers).sum(axis=0).view(np.int64)


def _bit_variances(sketches: np.ndarray) -> np.ndarray:
    sample = sketches[:: math.ceil(len(sketches) / _SAMPLED_ROWS)]
    bit_means = np.unpackbits(sample.view(np.uint8), axis=1).mean(axis=0)
    return bit_means * (1 - bit_means)


def _keep_nearest(batches: list[np.ndarray], most: int) -> tuple[np.ndarray, bool]:
    """Deduplicate (query, excess, match) columns and keep the ``most`` nearest per query.

    Also return whether the limit dropped any pairs.
    """
    pairs = np.hstack(batches)
    pairs = pairs[:, np.lexsort(pairs[::-1])]
    pairs = pairs[:, run_start_mask(pairs[0]) | run_start_mask(pairs[2])]
    within_limit = (
        np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0]) < most
    )
    return pairs[:, within_limit], not within_limit.all()


def _to_close_pairs(batches: list[np.ndarray], most: int) -> ClosePairs:
    (queries, _, matches), has_more = _keep_nearest(batches, most)
    return ClosePairs(queries, matches, has_more)
