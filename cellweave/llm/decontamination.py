"""Benchmark decontamination, using one FM-index per shard of the training text.

A shard is a slice of a task's input partition, so the corpus is never shuffled. Each shard's index
runs a backward search for the phrases whose last words it contains, then locates their occurrences.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from cellweave.llm.arrays import (
    distinct,
    build_list_array,
    merge_spans,
    lengths_to_parent_indices,
    ranges,
    build_struct_array,
)
from cellweave.llm.corpus import carrying, documents, map_texts, materialize_and_count
from cellweave.llm.fm_index import NOT_FOUND, FmIndex
from cellweave.llm.phrases import Phrases
from cellweave.llm.words import ALPHANUMERIC, TokenizedTexts, split_words, remove_spans

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast. A larger benchmark takes one corpus pass per block.
BLOCK_BYTES = 16 << 20

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_SCHEMA = f"n_words long, spans {_SPANS_TYPE}, items array<string>, text binary"
_END_OF_SHARD, _END_OF_TEXT, _FIRST_WORD = range(3)


@carrying
def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    keep: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report each row's overlap with a benchmark (``item_id``, ``text``) and remove it from the text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. The
    search phrases are all n-grams of ``window`` words in an item, or the whole item if it is
    shorter. ``n_hit`` counts how many of a row's ``n_words`` are covered by a match. ``spans`` are
    the maximal runs of those words, as word offsets with exclusive ends, and ``items`` are the
    sorted ids, as strings, of the matched items.

    Null and empty texts have no words in either input. An item with a null id still matches but is
    not listed, and duplicate item ids are listed once. Rows are searched independently, so null
    ids and duplicate rows need no special handling.
    """
    result_df = documents(docs, keep).withColumns(
        {"spans": array().cast(_SPANS_TYPE), "items": array().cast("array<string>")}
    )
    for phrases, is_last in _broadcast_phrase_blocks(benchmark, window, block_bytes):
        result_df = map_texts(
            result_df,
            partial(_search_shard, phrases, is_last),
            _SCHEMA,
            ["doc_id", *keep],
        )
        if not is_last:
            result_df, _ = materialize_and_count(result_df)
            phrases.destroy()
    hit_count = expr(
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start)"
    )
    return result_df.select(
        "doc_id",
        col("text").cast("string"),
        *keep,
        "n_words",
        hit_count.alias("n_hit"),
        "spans",
        sort_array(array_distinct(array_compact("items"))).alias("items"),
    )


def _broadcast_phrase_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[tuple[Broadcast, bool]]:
    """Broadcast the benchmark's phrases in one or more blocks, yielding ``(broadcast, is_last)``."""
    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    )
    items_df = items_df.filter(col("text").isNotNull()).distinct()
    total_bytes = items_df.select(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    hash_bucket = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    for block_id in range(num_blocks):
        block = items_df.filter(hash_bucket == block_id).toArrow()
        phrases = Phrases(
            block["item_id"].combine_chunks(), block["text"].combine_chunks(), window
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            phrases
        ), block_id == num_blocks - 1


def _search_shard(phrases: Broadcast, cut: bool, batch: pa.RecordBatch) -> list:
    """Merge a block's matches with earlier ones. If ``cut`` is set, remove them all from the text."""
    words = split_words(batch["text"], ALPHANUMERIC)
    num_rows = batch.num_rows
    # Each text in the shard is followed by a separator, so no phrase or span crosses into the next.
    row_offsets = words.bounds + np.arange(num_rows + 1)
    starts, ends, item_rows, item_ids = _find_occurrences(
        words, row_offsets, phrases.value
    )

    prev_spans = batch["spans"].flatten()
    prev_offsets = row_offsets[batch["spans"].value_parent_indices().to_numpy()]
    starts, ends = merge_spans(
        np.concatenate([starts, prev_spans.field("start").to_numpy() + prev_offsets]),
        np.concatenate([ends, prev_spans.field("end").to_numpy() + prev_offsets]),
    )
    span_rows = np.searchsorted(row_offsets, starts, side="right") - 1
    spans = build_struct_array(
        start=starts - row_offsets[span_rows], end=ends - row_offsets[span_rows]
    )

    item_rows = np.concatenate(
        [item_rows, batch["items"].value_parent_indices().to_numpy()]
    )
    order = np.argsort(item_rows)
    item_ids = pa.concat_arrays([item_ids, batch["items"].flatten()]).take(order)
    text = batch["text"]
    if cut:
        text = remove_spans(
            text, words.starts[starts - span_rows], words.ends[ends - span_rows - 1]
        )
    return [
        words.counts,
        build_list_array(span_rows, num_rows, spans),
        build_list_array(item_rows[order], num_rows, item_ids),
        text,
    ]


def _find_occurrences(
    words: TokenizedTexts, row_offsets: np.ndarray, phrases: Phrases
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the starts and ends of all matches in the shard, and the distinct (row, item) pairs."""
    shard = np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _END_OF_TEXT)
    shard[-1] = _END_OF_SHARD
    index = FmIndex(shard)
    stride = len(row_offsets)
    candidates = phrases.sought_in(words)
    symbols = pc.add(
        pc.index_in(candidates.words, words.vocabulary), _FIRST_WORD
    ).fill_null(NOT_FOUND)
    first_rows, match_counts = index.search(
        symbols.to_numpy(), candidates.starts, candidates.lengths
    )

    # Deduplicate phrases shared by several items, so that each is located only once.
    matched = np.flatnonzero(match_counts)
    _, unique_indices, phrase_ids = np.unique(
        candidates.lengths[matched] * len(shard) + first_rows[matched], True, True
    )
    unique_phrases = matched[unique_indices]
    starts = index.locate(
        ranges(first_rows[unique_phrases], match_counts[unique_phrases])
    )
    match_phrase_ids = lengths_to_parent_indices(match_counts[unique_phrases])
    phrase_row_keys = distinct(
        match_phrase_ids * stride
        + np.searchsorted(row_offsets, starts, side="right")
        - 1
    )
    low, high = np.searchsorted(
        phrase_row_keys, [phrase_ids * stride, (phrase_ids + 1) * stride]
    )
    item_keys = np.repeat(candidates.items[matched], high - low) * stride
    items, rows = np.divmod(
        distinct(item_keys + phrase_row_keys[ranges(low, high - low)] % stride), stride
    )
    return (
        starts,
        starts + candidates.lengths[unique_phrases][match_phrase_ids],
        rows,
        phrases.item_ids.take(items),
    )
