"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, so the model sees all others intact (Ding et al.,
"Fewer Truncations Improve Language Modeling", 2024).
"""

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructType

from cellweave.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, ranges
from cellweave.llm.corpus import (
    documents,
    no_broadcast,
    map_texts,
    materialize_and_count,
)
from cellweave.llm.tokenizing import TextEncoder
from cellweave.llm.words import bytes_to_binary_array

SEQUENCE_TOKENS = 2048

# Number of documents packed together. Each group leaves about one half-empty sequence.
DOCUMENTS_PER_GROUP = 10_000

_ID_BYTES = 4
_SLICE_BYTES = 4 << 20
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split documents with ``tokenize_into_pieces`` and pack the pieces with ``place_pieces``."""
    pieces = tokenize_into_pieces(docs, tokenizer_file, end_id, capacity)
    return place_pieces(pieces, estimate_group_count(docs), capacity)


def estimate_group_count(docs: DataFrame) -> int:
    """Return the number of independently packed groups to use for these documents."""
    return max(1, math.ceil(docs.count() / DOCUMENTS_PER_GROUP))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into ``capacity``-sized pieces plus a remainder.

    Each piece has ``doc_id``, its ``start`` and ``length`` within the row's ``doc_tokens`` tokens,
    and its token ``ids`` as little-endian uint32. A null or empty text yields only the end id.
    Duplicate rows and rows with a null id are all tokenized and kept.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse a broadcast value across tasks, which preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = TextEncoder(
                broadcast_state.value["definition"]
            )
        ids, offsets = broadcast_state.value["encoder"].encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        row_idx = lengths_to_parent_indices(piece_counts)
        start = capacity * ranges(0, piece_counts)
        length = np.minimum(capacity, token_counts[row_idx] - start)
        piece_ids = bytes_to_binary_array(
            ids.view(np.uint8), _ID_BYTES * lengths_to_offsets(length)
        )
        return [
            batch["doc_id"].take(row_idx),
            start,
            length,
            token_counts[row_idx],
            piece_ids,
        ]

    return map_texts(
        documents(docs), tokenize_batch, _PIECE_SCHEMA, slice_bytes=_SLICE_BYTES
    )


def place_pieces(
    pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to pieces whose ``length`` is 1 to ``capacity``.

    Pieces are hash-partitioned into groups and sorted by descending length, with ties broken by
    hash. Each piece is then assigned to the open sequence with the least free space that fits it.
    The result does not depend on partitioning or retries. Sequence ids are not consecutive.

    Only numeric columns are streamed through the packer, since a batch with token ids would use
    hundreds of megabytes off-heap. Pieces with non-numeric columns are materialized once and
    joined back to their assignments.
    """
    hashed = pieces.withColumn("_hash", xxhash64(*pieces.columns))
    if all(isinstance(field.dataType, NumericType) for field in pieces.schema):
        return _pack_best_fit(hashed, groups, capacity)
    materialized, _ = materialize_and_count(
        hashed.withColumn("_piece", monotonically_increasing_id())
    )
    assignments = _pack_best_fit(
        materialized.select("_piece", "length", "_hash"), groups, capacity
    ).drop("length")
    return materialized.join(no_broadcast(assignments), "_piece").drop(
        "_piece", "_hash"
    )


def _pack_best_fit(hashed: DataFrame, groups: int, capacity: int) -> DataFrame:
    """Bin-pack each group, adding ``sequence_id`` and ``offset`` and dropping ``_hash``."""
    input_schema = hashed.drop("_hash").schema
    input_cols = input_schema.names
    schema = StructType(
        [*input_schema, *StructType.fromDDL("sequence_id long, offset long")]
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, bins = None, None
        for batch in batches:
            assignments = np.empty((2, batch.num_rows), np.int64)
            pieces = zip(batch["_group"].to_pylist(), batch["length"].to_pylist())
            for row_idx, (group, length) in enumerate(pieces):
                if group != current_group:
                    current_group, bins = group, OpenBins(capacity)
                bin_id, offset = bins.place(length)
                assignments[:, row_idx] = bin_id * groups + group, offset
            yield pa.record_batch(
                [*batch.select(input_cols).columns, *assignments], names=schema.names
            )

    return (
        hashed.withColumn("_group", pmod("_hash", lit(groups)).cast("int"))
        .repartitionById(groups, col("_group"))
        .sortWithinPartitions("_group", desc("length"), "_hash")
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return ``n_tokens``, ``piece_lengths`` (for attention masks) and ``ids`` for each sequence.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.length").alias("piece_lengths"),
        rpad(ids, (_ID_BYTES * padded_length).cast("int"), padding).alias("ids"),
    )


class OpenBins:
    """Partially filled bins, looked up through a max segment tree indexed by remaining capacity.

    Leaf r holds r if some bin has exactly that much free space. Each internal node holds the
    maximum of its children.
    """

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting bin and return the bin id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no window of {self._capacity}."
            )
        if self._tree[1] >= length:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            remaining = node - self._leaves
            bin_id = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            bin_id, remaining = self._opened, self._capacity
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(bin_id)
            self._refresh(remaining - length)
        return bin_id, self._capacity - remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        value = remaining if self._with_room[remaining] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])
