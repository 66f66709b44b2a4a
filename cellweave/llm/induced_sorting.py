"""External-memory suffix sorting with longest common prefix (LCP) lengths.

This is induced sorting with priority queues (Bingmann, Fischer and Osipov, "Inducing Suffix
and LCP Arrays in External Memory", 2013). A suffix is *S-type* if it is smaller than the next one
and *L-type* otherwise; an *LMS* (leftmost S-type) suffix is an S-type suffix after an L-type one.
Once the LMS suffixes are sorted, an ascending pass induces the order of the L-type suffixes from
their successors, and a descending pass does the same for the S-type suffixes. The LMS suffixes are
sorted by recursing on a reduced text of at most half the length.

Suffixes are streamed in blocks of two rows: their positions, and the LCP length of each suffix
with the previous one in the stream.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np

from cellweave.llm.arrays import run_start_mask, stable_sort
from cellweave.llm.spilling import BlockQueue, Memory, AppendOnlyArray
from cellweave.llm.suffix_doubling import build_suffix_array

_UNKNOWN = -1
# Lowest bit of a queue priority: for each symbol, a pass pops the suffixes it induced first.
_INDUCED, _GIVEN = 0, 1
_COMPARISON_BATCH_SIZE = 1 << 16

Blocks = Iterable[np.ndarray]


def descending_suffixes(text: np.ndarray, memory: Memory) -> Iterator[np.ndarray]:
    """Return blocks of all suffixes in descending order. The text must end in a unique 0."""
    if len(text) == 1:
        return iter([np.zeros((2, 1), np.int64)])
    lms_positions = _find_lms_positions(text, memory)
    reduced_text = _name_stretches(text, lms_positions, memory)
    sort_fn = (
        descending_suffixes if len(reduced_text) > memory.items else _sort_in_memory
    )
    return _induced_sort(
        text,
        _map_to_lms_suffixes(sort_fn(reduced_text, memory), text, lms_positions),
        memory,
    )


def _find_lms_positions(text: np.ndarray, memory: Memory) -> np.ndarray:
    """Return the LMS positions in text order: where a decrease is next followed by an increase."""
    lms_positions = AppendOnlyArray(memory, np.int64)
    change_positions = np.zeros(0, np.int64)
    is_decrease = np.zeros(0, bool)
    for start in range(0, len(text) - 1, memory.block):
        chunk = text[start : start + memory.block + 1]
        change_offsets = np.flatnonzero(chunk[:-1] != chunk[1:])
        change_positions = np.concatenate(
            [change_positions[-1:], change_offsets + start + 1]
        )
        is_decrease = np.concatenate(
            [is_decrease[-1:], (chunk[:-1] > chunk[1:])[change_offsets]]
        )
        lms_positions.append(change_positions[:-1][is_decrease[:-1] & ~is_decrease[1:]])
    lms_positions.append(np.array([len(text) - 1]))
    return lms_positions.values


def _name_stretches(
    text: np.ndarray, lms_positions: np.ndarray, memory: Memory
) -> np.ndarray:
    """Build the reduced text by ranking the LMS substrings, each from one LMS position to the next.

    Inducing from the LMS suffixes in any order sorts these substrings.
    """
    lms_index_lookup = memory.zeros(len(text) // 2 + 1, np.int64)

    def iter_unsorted_blocks() -> Iterator[np.ndarray]:
        for start in range(0, len(lms_positions), memory.block):
            positions = lms_positions[start : start + memory.block]
            lms_index_lookup[positions // 2] = start + np.arange(len(positions))
            positions = positions[stable_sort(text[positions])[1]]
            yield np.stack([positions, np.zeros_like(positions)])

    names = memory.zeros(len(lms_positions), np.int64)
    last_index = len(lms_positions) - 1
    prev_index, max_name = np.array([last_index]), 0
    for positions, _ in _induced_sort(
        text, iter_unsorted_blocks(), memory, only_valleys=True
    ):
        lms_indices = np.concatenate([prev_index, lms_index_lookup[positions // 2]])
        starts = lms_positions[lms_indices]
        lengths = lms_positions[np.minimum(lms_indices + 1, last_index)] - starts + 1
        stop_lengths = lengths[1:] * (lengths[1:] == lengths[:-1])
        differs = (
            _compute_lcp_lengths(text, starts[:-1], starts[1:], stop_lengths)
            < lengths[1:]
        )
        names[lms_indices[1:]] = max_name + np.cumsum(differs)
        prev_index = lms_indices[-1:]
        max_name = max_name + int(differs.sum())
    return np.subtract(max_name, names, out=names)


def _sort_in_memory(text: np.ndarray, memory: Memory) -> Iterator[np.ndarray]:
    """Yield the same blocks as ``descending_suffixes``, in memory. This is the recursion's base case."""
    suffixes = build_suffix_array(text)[::-1]
    prev_suffix = np.empty_like(suffixes)
    positions = np.arange(len(text))
    prev_suffix[suffixes] = np.roll(suffixes, 1)
    # A reducible pair continues the pair one position earlier, so its match has the same end.
    is_reducible = (prev_suffix[1:] == prev_suffix[:-1] + 1) & (
        text[:-1] == text[prev_suffix[:-1]]
    )
    irreducible = np.flatnonzero(np.append(True, ~is_reducible))
    match_ends = np.zeros_like(suffixes)
    match_ends[irreducible] = irreducible + _compute_lcp_lengths(
        text, irreducible, prev_suffix[irreducible]
    )
    lcp = np.maximum.accumulate(match_ends) - positions
    for start in range(0, len(text), memory.block):
        chunk = suffixes[start : start + memory.block]
        yield np.stack([chunk, lcp[chunk]])


def _map_to_lms_suffixes(
    reduced_blocks: Blocks, text: np.ndarray, lms_positions: np.ndarray
) -> Iterator[np.ndarray]:
    """Map reduced-text suffixes to LMS suffixes, extending LCPs into the first unequal substring."""
    prev_index = len(lms_positions) - 1
    for lms_indices, reduced_lcp in reduced_blocks:
        mismatch_starts = lms_positions[lms_indices + reduced_lcp]
        prev_mismatch_starts = lms_positions[
            np.append(prev_index, lms_indices[:-1]) + reduced_lcp
        ]
        positions = lms_positions[lms_indices]
        prev_index = lms_indices[-1]
        yield np.stack(
            [
                positions,
                mismatch_starts
                - positions
                + _compute_lcp_lengths(text, mismatch_starts, prev_mismatch_starts),
            ]
        )


def _induced_sort(
    text: np.ndarray, lms_blocks: Blocks, memory: Memory, only_valleys: bool = False
) -> Iterator[np.ndarray]:
    """Yield all suffixes in descending order, given the LMS suffixes in descending order.

    If ``only_valleys`` is set, yield only the LMS suffixes and skip the LCP computation.
    """
    with closing(BlockQueue(memory)) as asc_queue, closing(
        BlockQueue(memory)
    ) as desc_queue:
        for block in lms_blocks:
            for symbol, run in _runs(text[block[0]], block):
                asc_queue.push(2 * symbol + _GIVEN, _reverse_block(run), in_front=True)
        for symbol, origin, block in _induction_pass(
            text, asc_queue, 1, not only_valleys
        ):
            if origin == _INDUCED or symbol == 0:
                desc_queue.push(
                    -2 * symbol + _GIVEN, _reverse_block(block), in_front=True
                )
        for symbol, origin, block in _induction_pass(
            text, desc_queue, -1, not only_valleys
        ):
            if not only_valleys:
                yield block
            elif origin == _INDUCED or symbol == 0:
                yield block.compress(text[block[0] - 1] > symbol, axis=1)


def _induction_pass(
    text: np.ndarray, queue: BlockQueue, direction: int, compute_lcp: bool
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Drain the queue, pushing each popped suffix's text predecessor if it comes later in this pass.

    The LCP of two suffixes queued consecutively under the same symbol is one plus the minimum LCP
    in the range between their successors. Text is only compared at block boundaries.
    """
    prev_position = len(text) - 1
    while queue:
        priority, block = queue.pop()
        symbol, origin, (positions, lcp) = (
            direction * (priority // 2),
            priority % 2,
            block,
        )
        if compute_lcp:
            boundaries = np.flatnonzero(lcp == _UNKNOWN)
            neighbours = np.where(
                boundaries > 0, positions[boundaries - 1], prev_position
            )
            lcp[boundaries], prev_position = (
                _compute_lcp_lengths(text, positions[boundaries], neighbours),
                positions[-1],
            )
        yield symbol, origin, block

        # At position 0 this wraps around to the sentinel 0, which neither pass queues.
        preceding_symbols = text[positions - 1]
        if direction > 0:
            should_induce = preceding_symbols >= symbol
        else:
            should_induce = (preceding_symbols > 0) & (
                preceding_symbols <= symbol - (origin == _GIVEN)
            )
        sources = np.flatnonzero(should_induce)
        if sources.size:
            symbols, order = stable_sort(preceding_symbols[sources])
            sources = sources[order]
            induced = np.full((2, len(sources)), _UNKNOWN)
            induced[0] = positions[sources] - 1
            if compute_lcp:
                induced[1, 1:] = (
                    np.minimum.reduceat(np.append(lcp, 0), sources + 1)[:-1] + 1
                )
            for target_symbol, run in _runs(symbols, induced):
                run[1, 0] = _UNKNOWN
                queue.push(2 * direction * target_symbol + _INDUCED, run)


def _runs(symbols: np.ndarray, block: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    bounds = [*np.flatnonzero(run_start_mask(symbols)).tolist(), len(symbols)]
    return (
        (int(symbols[start]), block[:, start:end])
        for start, end in zip(bounds, bounds[1:])
    )


def _reverse_block(block: np.ndarray) -> np.ndarray:
    return np.stack([block[0, ::-1], np.append(_UNKNOWN, block[1, :0:-1])])


def _compute_lcp_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    stop_lengths: np.ndarray | None = None,
) -> np.ndarray:
    """Compare pairs of suffixes until they differ or their LCP is at least ``stop_lengths``."""
    lcp = np.zeros(len(left), np.int64)
    active, width = np.flatnonzero(left != right), 1
    while True:
        if stop_lengths is not None:
            active = active[lcp[active] < stop_lengths[active]]
        if not active.size:
            return lcp
        offsets = np.arange(width)[:, None] + lcp[active]
        a, b = (
            text.take(side[active] + offsets, mode="clip") for side in (left, right)
        )
        is_match = np.logical_and.accumulate(a == b) if width > 1 else a == b
        lcp[active] += is_match.sum(axis=0)
        active = active[is_match[-1]]
        width = min(2 * width, 1 + _COMPARISON_BATCH_SIZE // (1 + len(active)))
