"""Top-k retrieval within a shard using sorted access only (NRA; Fagin, Lotem and Naor, 2001).

A query's posting lists are scanned from the highest impact down in steps of increasing size, with
no random access. A document's lower bound is its accumulated score. Its upper bound adds the next
impact of every list in which it has not yet been seen. Scanning continues past the classic stopping
condition until ties at rank k are resolved and every top-k score is exact.
"""

from typing import NamedTuple

import numpy as np

from cellweave.llm.arrays import lengths_to_parent_indices, ranges

_INITIAL_STEP = 64


class TopKResult(NamedTuple):
    """The top-k rows in ascending row order, their exact scores and the number of postings read."""

    rows: np.ndarray
    scores: np.ndarray
    postings_read: int


class PostingLists(NamedTuple):
    """Concatenated posting lists, each sorted by descending impact, over rows in ``[0, size)``."""

    rows: np.ndarray
    impacts: np.ndarray
    bounds: np.ndarray
    size: int

    def best(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, bar: int = 1
    ) -> TopKResult:
        """Return the top ``k`` rows by the sum of weight times impact over the selected lists.

        Ties go to the lower row index. ``bar`` is the minimum score and must be positive.
        """
        cursors = self.bounds[list_ids]
        ends = self.bounds[list_ids + 1]
        lower = np.zeros(self.size, np.int64)
        candidates = np.arange(self.size)
        seen_rows = seen_lists = np.zeros(0, np.int64)
        is_active = np.ones(len(list_ids), bool)
        step = _INITIAL_STEP
        while True:
            lengths = np.minimum(ends - cursors, step) * is_active
            positions = ranges(cursors, lengths)
            list_idx = lengths_to_parent_indices(lengths)
            np.add.at(
                lower, self.rows[positions], weights[list_idx] * self.impacts[positions]
            )
            seen_rows, seen_lists = np.append(
                seen_rows, self.rows[positions]
            ), np.append(seen_lists, list_idx)
            cursors = cursors + lengths

            next_gain = (
                weights * self.impacts[np.minimum(cursors, ends - 1)] * (cursors < ends)
            )
            upper = lower + next_gain.sum()
            np.subtract.at(upper, seen_rows, next_gain[seen_lists])
            candidates = _prune_by_bounds(
                candidates[upper[candidates] >= bar], lower, upper, k
            )

            is_candidate = np.zeros(self.size, bool)
            is_candidate[candidates] = True
            seen_rows, seen_lists = (
                seen[is_candidate[seen_rows]] for seen in (seen_rows, seen_lists)
            )
            is_active = (next_gain > 0) & (
                np.bincount(seen_lists, minlength=len(list_ids)) < len(candidates)
            )
            if not is_active.any():
                return TopKResult(
                    candidates,
                    lower[candidates],
                    (cursors - self.bounds[list_ids]).sum(),
                )
            step *= 2


def _prune_by_bounds(
    rows: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
) -> np.ndarray:
    """Drop rows whose upper bound ranks below the k-th best lower bound. ``rows`` must ascend."""
    if len(rows) <= k:
        return rows
    lower, upper = lower[rows], upper[rows]
    kth_score = np.partition(lower, -k)[-k]
    kth_row = rows[lower == kth_score][k - 1 - np.count_nonzero(lower > kth_score)]
    return rows[(upper > kth_score) | (upper == kth_score) & (rows <= kth_row)]
