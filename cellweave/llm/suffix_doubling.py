"""In-memory suffix array construction by prefix doubling."""

import numpy as np

from cellweave.llm.arrays import run_start_mask, stable_sort


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. ``text`` must end in a unique 0.

    Each pass doubles the sorted prefix length and re-sorts only the suffixes that are still tied.
    """
    size, prefix_length = len(text), 1
    keys, suffixes = stable_sort(text)
    rank = np.empty(size, np.int64)
    positions = np.arange(size)
    tied = suffixes
    while tied.size:
        is_group_start = run_start_mask(keys)
        group_rank = np.maximum.accumulate(positions * is_group_start)
        rank[tied] = group_rank
        tie_indices = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        positions = positions[tie_indices]
        tied = tied[tie_indices]
        keys, order = stable_sort(
            group_rank[tie_indices] * size + rank[tied + prefix_length]
        )
        suffixes[positions] = tied = tied[order]
        prefix_length *= 2
    return suffixes
