"""Exact substring deduplication: remove long repeated passages using sharded suffix arrays.

Identical passages must reach the same shard regardless of their position. Each *window* (a
substring of the minimum match length) is therefore partitioned by its *anchor* (its minimizer, the
substring with the smallest hash). Consecutive windows usually share an anchor and are shuffled
together as one *piece* of text. A piece with a unique anchor cannot contain a repeat and is not
shuffled, and identical pieces are sent once with a count. Within a shard, a window is repeated if
it is a prefix of two adjacent suffixes in sorted order.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from cellweave.llm.arrays import (
    combine_hashes,
    build_list_array,
    merge_spans,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    mix64,
    build_struct_array,
)
from cellweave.llm.corpus import (
    skew_join,
    carrying,
    with_row_key,
    map_texts,
    materialize_and_count,
)
from cellweave.llm.induced_sorting import descending_suffixes
from cellweave.llm.shared_keys import find_shared_keys
from cellweave.llm.spilling import Memory, AppendOnlyArray
from cellweave.llm.words import (
    bytes_to_binary_array,
    sliding_uint64_view,
    texts_to_bytes,
    remove_spans,
)
from cellweave.plans.parallelism import get_shuffle_partitions
from cellweave.plans.scratch import shared_folder

WINDOW_BYTES = 200

_ANCHOR_BYTES = 32
_END_OF_SHARD, _END_OF_PIECE, _FIRST_BYTE = range(3)
# Anchors are selected in chunks that fit in the CPU cache; positions in a chunk fit in 16 bits.
_POSITION_BITS = 16
_CHUNK_SIZE = 1 << (_POSITION_BITS - 1)
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


@dataclass(frozen=True)
class ShardLimits:
    """Size limits that tune execution without affecting the result."""

    pieces_per_shard: int = 8_000
    # An anchor with more distinct pieces than this is skewed and is repartitioned by window.
    pieces_per_anchor: int = 50_000
    # Arrays and queues with more items than this spill to the shared directory.
    memory_items: int = 1 << 22


@carrying
def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    keep: Sequence[str] = (),
    limits: ShardLimits = ShardLimits(),
) -> DataFrame:
    """Remove repeated passages of at least ``window`` bytes from each document.

    Returns ``doc_id``, the UTF-8 length ``n_bytes``, the removed ``spans`` and the remaining bytes
    ``kept`` for each row.

    A byte is removed if it is part of a ``window``-byte substring that also starts at another
    position, in the same row or a different one. All occurrences are removed. Spans are maximal
    and end-exclusive. A span may split a multibyte character, so decode ``kept`` leniently.

    Null or empty text has zero bytes. IDs are ignored: rows with a null ID are processed normally,
    and duplicate rows count as repeats of each other.
    """
    if not 0 < window <= _CHUNK_SIZE:
        raise ValueError(f"A window must have 1 to {_CHUNK_SIZE} bytes.")
    docs = with_row_key(docs, keep)
    spans = _find_repeated_spans(docs, window, min(window, _ANCHOR_BYTES), limits)
    row_spans = spans.groupBy("row_key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    docs_with_spans = skew_join(docs, row_spans, "row_key", how="left")
    return map_texts(
        docs_with_spans, _remove_spans, _RESULT_SCHEMA, carry=["doc_id", *keep]
    )


def _find_repeated_spans(
    docs: DataFrame, window: int, anchor: int, limits: ShardLimits
) -> DataFrame:
    """Return ``row_key``, ``start`` and ``end`` of spans that together cover repeated windows."""
    runs = find_shared_keys(
        docs, partial(_find_anchored_runs, window, anchor), "start int, length int"
    )
    runs = runs.groupBy("row_key").agg(
        sort_array(collect_set(struct("start", "length", "key"))).alias("runs")
    )
    candidates = skew_join(docs.select("row_key", "text"), runs, "row_key")
    extracted = map_texts(
        candidates,
        _extract_pieces,
        "row_key long, start long, anchor long, text binary",
    )
    occurrences, _ = materialize_and_count(
        extracted.withColumn("piece", xxhash64("text"))
    )
    pieces, count = materialize_and_count(
        occurrences.groupBy("anchor", "piece", "text").count()
    )

    hot_anchors = (
        pieces.groupBy("anchor").count().filter(col("count") > limits.pieces_per_anchor)
    )
    hot_anchors, num_hot_anchors = materialize_and_count(hot_anchors.select("anchor"))
    if num_hot_anchors and anchor < window:
        unskewed_pieces = pieces.join(hot_anchors, "anchor", "left_anti")
        repeats = _find_repeats_in_shards(
            unskewed_pieces, count, window, limits
        ).unionByName(
            _reshard_pieces(
                pieces.join(hot_anchors, "anchor", "left_semi"), window, limits
            )
        )
    else:
        repeats = _find_repeats_in_shards(pieces, count, window, limits)
    doc_repeats = skew_join(occurrences.drop("text"), repeats, "anchor", "piece")
    return doc_repeats.selectExpr(
        "row_key", "start + first AS start", "start + last AS end"
    )


def _reshard_pieces(pieces: DataFrame, window: int, limits: ShardLimits) -> DataFrame:
    """Find repeats in skewed pieces, treating each as a document and each window as an anchor.

    The output has the same form as that of ``_find_repeats_in_shards``.
    """
    copy_index = explode(sequence(lit(1), least("count", lit(2))))
    texts, _ = materialize_and_count(
        pieces.select("anchor", col("piece").alias("row_key"), "text", copy_index)
    )
    spans = _find_repeated_spans(texts, window, window, limits)
    anchored_spans = spans.distinct().join(
        texts.select("row_key", "anchor").distinct(), "row_key"
    )
    return anchored_spans.selectExpr(
        "anchor", "row_key AS piece", "start AS first", "end AS last"
    )


def _find_anchored_runs(
    window: int, anchor: int, batch: pa.RecordBatch
) -> list[np.ndarray]:
    """Return the anchor hash, row key, start and length of each piece.

    A piece that may contain an internal repeat is emitted twice, so its anchor counts as shared.
    """
    data, offsets = texts_to_bytes(batch["text"])
    # Runs of windows must break at the start of each text and after its last complete window.
    boundaries = np.concatenate([offsets, offsets - window + 1])
    chunk_runs = [np.zeros((3, 0), np.int64)]
    for base in range(0, len(data) - window + 1, _CHUNK_SIZE):
        hashes = _substring_hashes(data[base : base + _CHUNK_SIZE + window - 1], anchor)
        minimizers = _find_minimizers(hashes, window - anchor + 1)
        run_starts = run_start_mask(minimizers)
        run_starts[
            boundaries[(boundaries >= base) & (boundaries < base + len(run_starts))]
            - base
        ] = True
        run_starts = np.flatnonzero(run_starts)
        local_pos = minimizers[run_starts].astype(np.int64)
        chunk_runs.append(
            np.stack(
                [base + run_starts, base + local_pos, hashes[local_pos].view(np.int64)]
            )
        )
    starts, anchor_pos, keys = np.hstack(chunk_runs)
    ends = np.append(starts[1:], len(data) - window + 1)[: len(starts)]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + window <= offsets[rows + 1]
    starts, ends, anchor_pos, keys, rows = (
        x[in_bounds] for x in (starts, ends, anchor_pos, keys, rows)
    )

    # In periodic text the anchor's position advances while its hash stays the same. Merge such
    # runs, up to a bounded length.
    run_starts = (
        run_start_mask(keys)
        | run_start_mask(rows)
        | run_start_mask((anchor_pos - offsets[rows]) // window)
    )
    first = np.flatnonzero(run_starts)
    last = np.flatnonzero(np.roll(run_starts, -1))
    num_copies = 1 + (anchor_pos[first] != anchor_pos[last])
    first = np.repeat(first, num_copies)
    last = np.repeat(last, num_copies)
    row_keys = batch["row_key"].to_numpy()
    lengths = ends[last] - starts[first] + window - 1
    return [
        keys[first],
        row_keys[rows[first]],
        (starts - offsets[rows])[first],
        lengths,
    ]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    covered = min(length, 8)
    hashes = sliding_uint64_view(data)[: len(data) - covered + 1] << (64 - 8 * covered)
    hashes = mix64(hashes)
    while covered < length:
        step = min(covered, length - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes, comparing only high bits."""
    minima = (hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint16)


def _extract_pieces(batch: pa.RecordBatch) -> list:
    data, offsets = texts_to_bytes(batch["text"])
    rows = batch["runs"].value_parent_indices().to_numpy()
    runs = batch["runs"].flatten()
    starts = runs.field("start").to_numpy()
    lengths = runs.field("length").to_numpy()
    pieces = bytes_to_binary_array(
        data[ranges(offsets[rows] + starts, lengths)], lengths_to_offsets(lengths)
    )
    return [batch["row_key"].take(rows), starts, runs.field("key"), pieces]


def _find_repeats_in_shards(
    pieces: DataFrame, count: int, window: int, limits: ShardLimits
) -> DataFrame:
    """Return the byte ranges ``[first, last)`` of each piece that repeated windows cover."""
    spark = pieces.sparkSession
    memory = Memory.spilling_to(shared_folder(spark), limits.memory_items)

    def search(_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_shard(batches, window, memory)

    num_shards = max(1, math.ceil(count / limits.pieces_per_shard))
    num_shards = max(
        num_shards,
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )
    return (
        pieces.withColumn(
            "shard", pmod(xxhash64("anchor"), lit(num_shards)).cast("int")
        )
        .repartitionById(num_shards, col("shard"))
        .groupBy("shard")
        .applyInArrow(search, "anchor long, piece long, first long, last long")
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], window: int, memory: Memory
) -> Iterator[pa.RecordBatch]:
    text = AppendOnlyArray(memory, np.uint16)
    piece_metadata = AppendOnlyArray(memory, np.int64)
    for batch in batches:
        data, offsets = texts_to_bytes(batch["text"])
        starts = len(text.values) + offsets[:-1] + np.arange(batch.num_rows)
        metadata_cols = [
            batch[name].to_numpy() for name in ("anchor", "piece", "count")
        ]
        piece_metadata.append(
            np.column_stack([starts, np.diff(offsets), *metadata_cols]).ravel()
        )
        text.append(
            np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _END_OF_PIECE)
        )
    text.values[-1] = _END_OF_SHARD

    is_repeated = memory.zeros(len(text.values), bool)
    prev_position = 0
    for positions, lcp in descending_suffixes(text.values, memory):
        matches = np.flatnonzero(lcp >= window)
        is_repeated[positions[matches]] = is_repeated[
            np.where(matches, positions[matches - 1], prev_position)
        ] = True
        prev_position = positions[-1]

    entries = piece_metadata.values.reshape(-1, 5)
    step = 1 + memory.block // window
    for block_start in range(0, len(entries), step):
        starts, lengths, anchors, piece_ids, counts = entries[
            block_start : block_start + step
        ].T
        num_windows = lengths - window + 1
        hits = ranges(starts, num_windows)
        hits = hits[is_repeated[hits] | np.repeat(counts > 1, num_windows)]
        first, last = merge_spans(hits, hits + window)
        piece_idx = np.searchsorted(starts, first, side="right") - 1
        columns = [
            anchors[piece_idx],
            piece_ids[piece_idx],
            first - starts[piece_idx],
            last - starts[piece_idx],
        ]
        yield pa.record_batch(columns, names=["anchor", "piece", "first", "last"])


def _remove_spans(batch: pa.RecordBatch) -> list:
    _, offsets = texts_to_bytes(batch["text"])
    # Leave a one-byte gap after each text so that spans from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    shift = padded_offsets[batch["spans"].value_parent_indices()]
    input_spans = batch["spans"].flatten()
    starts, ends = merge_spans(
        *(input_spans.field(name).to_numpy() + shift for name in ("start", "end"))
    )
    rows = np.searchsorted(padded_offsets, starts, side="right") - 1
    spans = build_struct_array(
        start=starts - padded_offsets[rows], end=ends - padded_offsets[rows]
    )
    remaining_bytes = remove_spans(batch["text"], starts - rows, ends - rows)
    return [
        np.diff(offsets),
        build_list_array(rows, batch.num_rows, spans),
        remaining_bytes,
    ]
