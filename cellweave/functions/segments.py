"""Binary encoding of matrix row segments that reduces shuffle size to a few bytes per cell.

For each cell, a segment stores the delta from the previous column index, followed by the value.
Both are zigzag-encoded varints, so the encoding is lossless for any coordinate or value.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from cellweave.functions.arrays import run_starts, xxhash64

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEGMENT_CELLS = 1024
_MAX_CHUNK_BYTES = 2**18

Batches = Iterable[pa.RecordBatch]
Arrays = Sequence[np.ndarray]


def to_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Encode ``(row_idx, col_idx, val)`` as segments. Each row's cells should be contiguous."""
    for batch in batches:
        rows, cols, vals = (column.to_numpy() for column in batch.columns)
        starts = run_starts(rows, np.arange(len(rows)) // _SEGMENT_CELLS)
        columns = [rows[starts], cols[starts], _encode_segments(cols, vals, starts)]
        yield pa.record_batch(columns, names=["inner_idx", "first_col", "segment"])


def cut_into_pieces(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split ``(row_idx, pieces, factor, segment)`` into ``(row_idx, piece, factor, segment)``.

    If a row has multiple pieces, its terms are hash-partitioned across them by column index.
    """
    names = ["row_idx", "piece", "factor", "segment"]
    for batch in batches:
        is_single_piece = batch["pieces"].to_numpy() == 1
        yield pa.record_batch(batch.filter(is_single_piece).columns, names=names)
        for rows, counts, cols, terms in _iter_product_terms(
            batch.filter(~is_single_piece)
        ):
            rows, pieces, cols, sums = _sum_terms(
                rows, xxhash64(cols) % counts + 1, cols, terms
            )
            starts = run_starts(rows, pieces)
            segments = _encode_segments(cols, sums, starts).cast(batch["segment"].type)
            columns = [
                rows[starts],
                pieces[starts],
                np.ones(len(starts), sums.dtype),
                segments,
            ]
            yield pa.record_batch(columns, names=names)


def sum_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sum ``(row_idx, piece, factor, segment)`` per cell. Input must be sorted by row and piece."""

    def to_cell_batch(sums: Arrays, end: int | None = None) -> pa.RecordBatch:
        rows, _, cols, vals = (array[:end] for array in sums)
        return pa.record_batch([rows, cols, vals], names=["row_idx", "col_idx", "val"])

    pending_sums = []
    for batch in batches:
        for terms in _iter_product_terms(batch):
            sums = _sum_terms(*map(np.concatenate, zip(*pending_sums, terms)))
            last_piece_start = run_starts(*sums[:2])[-1]
            pending_sums = [[array[last_piece_start:] for array in sums]]
            yield to_cell_batch(sums, last_piece_start)
    yield from map(to_cell_batch, pending_sums)


def _iter_product_terms(batch: pa.RecordBatch) -> Iterator[Arrays]:
    """Decode segments in chunks, yielding each cell's row, piece, column and ``value * factor``."""
    sizes = pc.binary_length(batch["segment"]).to_numpy()
    for start, end in pairwise(
        [*run_starts(np.cumsum(sizes) // _MAX_CHUNK_BYTES), len(sizes)]
    ):
        *metadata, segments = batch.slice(start, end - start).columns
        lengths, cols, vals = _decode_segments(
            segments, pa.types.is_floating(metadata[-1].type)
        )
        rows, pieces, factors = (
            np.repeat(column.to_numpy(), lengths) for column in metadata
        )
        terms = _apply_with_overflow_check(
            np.multiply, _max_abs(factors), vals, factors
        )
        yield rows, pieces, cols, terms


def _sum_terms(
    rows: np.ndarray, pieces: np.ndarray, cols: np.ndarray, terms: np.ndarray
) -> Arrays:
    """Sum terms grouped by row, piece and column, returning the result sorted by those keys."""
    is_sorted = np.where(
        rows[1:] == rows[:-1], pieces[1:] >= pieces[:-1], rows[1:] > rows[:-1]
    )
    if is_sorted.all():
        lengths = np.diff(run_starts(rows, pieces), append=len(rows))
        # Use the smallest dtype, since NumPy radix-sorts narrow integers in linear time.
        run_ids = np.repeat(
            np.arange(len(lengths), dtype=np.min_scalar_type(len(lengths))), lengths
        )
        order = np.argsort(cols)
        order = order[np.argsort(run_ids[order], kind="stable")]
    else:
        order = np.lexsort((cols, pieces, rows))
        rows, pieces = rows[order], pieces[order]
    cols = cols[order]
    starts = run_starts(rows, pieces, cols)
    sums = _apply_with_overflow_check(np.add.reduceat, len(terms), terms[order], starts)
    return rows[starts], pieces[starts], cols[starts], sums


def _apply_with_overflow_check(
    operation: Callable, max_growth: float, vals: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Apply ``operation``, raising ``OverflowError`` instead of wrapping on int64 overflow.

    ``max_growth`` is an upper bound on the factor by which the operation can scale the values.
    """
    if vals.dtype.kind == "f" or max_growth * _max_abs(vals) < 2**62:
        return operation(vals, other)
    exact = operation(vals.astype(object), other)
    if exact.min() < -(2**63) or exact.max() >= 2**63:
        raise OverflowError("A value of the product overflows 64 bits.")
    return exact.astype(np.int64)


def _max_abs(vals: np.ndarray) -> float:
    return max(-float(vals.min()), float(vals.max()))


def _encode_segments(
    cols: np.ndarray, vals: np.ndarray, starts: np.ndarray
) -> pa.Array:
    """Encode cells as binary segments, starting a new segment at each index in ``starts``."""
    deltas = np.diff(cols, prepend=0)
    deltas[starts] = cols[starts]
    # Round-valued doubles have trailing zero bytes, so byte-swapping makes them small integers.
    int_vals = vals.byteswap().view(np.int64) if vals.dtype.kind == "f" else vals
    interleaved = np.column_stack([deltas, int_vals]).ravel()
    zigzag = (interleaved << 1 ^ interleaved >> 63).view(np.uint64)
    sizes = 1 + np.searchsorted(
        2 ** np.arange(7, 64, 7, dtype=np.uint64), zigzag, side="right"
    )
    offsets = np.append(0, np.cumsum(sizes))
    shifts = 7 * (np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes))
    data = (np.repeat(zigzag, sizes) >> shifts.view(np.uint64)).astype(np.uint8) | 128
    data[offsets[1:] - 1] &= 127
    segment_offsets = np.append(offsets[2 * starts], len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _decode_segments(segments: pa.Array, is_float: bool) -> Arrays:
    """Decode segments into per-segment cell counts and flat arrays of column indices and values."""
    segments = segments.cast(pa.large_binary())
    _, offsets, data = segments.buffers()
    offsets = np.frombuffer(offsets, np.int64)[segments.offset :][: len(segments) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    varint_ends = np.flatnonzero(data < 128)
    zigzag = data[varint_ends].astype(np.uint64)
    active = np.arange(len(varint_ends))
    byte_pos = varint_ends
    while len(continued := np.flatnonzero(data[byte_pos - 1] >= 128)):
        active = active[continued]
        byte_pos = byte_pos[continued] - 1
        zigzag[active] = zigzag[active] << 7 | data[byte_pos] & 127
    interleaved = (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    starts = np.searchsorted(varint_ends, offsets - offsets[0]) // 2
    lengths = np.diff(starts)
    prefix_sums = np.append(0, np.cumsum(interleaved[::2]))
    vals = (
        interleaved[1::2].byteswap().view(np.float64) if is_float else interleaved[1::2]
    )
    return lengths, prefix_sums[1:] - np.repeat(prefix_sums[starts[:-1]], lengths), vals
