"""Exact top-k document retrieval for many queries, using an impact-sorted index.

Only the posting lists of query terms are shuffled, partitioned by shard. Each task tracks the top
scores from the shards it has already searched, so most queries terminate after a few postings in
later shards.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    floor,
    lit,
    octet_length,
)
from pyspark.sql.types import StructType

from cellweave.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from cellweave.llm.corpus import split_batch_by_key, materialize_and_count
from cellweave.llm.impact_index import POSTING_TYPE, ImpactIndex
from cellweave.llm.score_intervals import PostingLists
from cellweave.llm.words import ALPHANUMERIC, split_words, texts_to_bytes
from cellweave.plans.ordering import top_n_per_group, with_running_totals
from cellweave.plans.scratch import write_with_metrics, staged

# Bytes of query text to broadcast at a time. Each block requires its own pass over the index.
BLOCK_BYTES = 4 << 20

_BYTES_PER_SCORE = 8


class _QueryBlock(NamedTuple):
    """A block of queries, stored as each query's distinct terms and weights, sorted by query."""

    item_ids: pa.Array
    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def ranked_search(
    index: ImpactIndex,
    queries: DataFrame,
    count: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``rank``, ``doc_id`` and ``score`` of the top matches per (``item_id``, ``text``).

    The score is the sum of weight times impact over the query's terms, including repeated terms.
    Up to ``count`` documents with a positive score are ranked, starting at 1. Ties are broken by
    ascending ID, nulls last. Duplicate document rows are ranked separately.

    Each distinct row of ``queries`` is evaluated once and independently, even if its ID is null or
    not unique. A query returns no rows if its text is null, none of its terms are indexed, or the
    index is empty.
    """
    if count < 1:
        raise ValueError("count must be at least 1.")
    base_schema = StructType.fromDDL("query long, doc_id long, score long")
    schema = base_schema.add("item_id", queries.schema["item_id"].dataType)
    blocks = _iter_query_blocks(queries, count, block_bytes)
    return reduce(
        DataFrame.union, (_rank_block(index, block, count, schema) for block in blocks)
    )


def _iter_query_blocks(
    queries: DataFrame, count: int, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield at least one block. Each exceeds ``block_bytes`` by less than its last query's size."""
    text = coalesce(col("text").cast("string"), lit(""))
    items = queries.select("item_id", text.alias("text")).distinct()
    size = octet_length(concat_ws("", "item_id", "text")) + _BYTES_PER_SCORE * count
    block = floor((col("end") - size) / block_bytes)
    items = with_running_totals(items, [], ["item_id", "text"], end=size).withColumn(
        "block", block
    )
    items, metrics = write_with_metrics(staged, items, blocks=collect_set("block"))
    for block_id in metrics["blocks"] or [0]:
        yield items.filter(col("block") == block_id).toArrow()


def _rank_block(
    index: ImpactIndex, block: pa.Table, count: int, schema: StructType
) -> DataFrame:
    spark = index.table.sparkSession
    words = split_words(block["text"].combine_chunks(), ALPHANUMERIC)
    vocab_size = len(words.vocabulary)
    query_terms = pa.table(
        {"term": words.vocabulary.cast("binary"), "number": np.arange(vocab_size)}
    )
    records = index.table.join(
        broadcast(spark.createDataFrame(query_terms)), "term", "left"
    )

    doc_counts = (
        records.filter("number IS NOT NULL").groupBy("number").sum("holders").toArrow()
    )
    doc_freqs = np.zeros(vocab_size, np.int64)
    doc_freqs[doc_counts[0].to_numpy()] = doc_counts[1].to_numpy()
    pairs, term_freqs = np.unique(
        lengths_to_parent_indices(words.counts) * vocab_size + words.ids,
        return_counts=True,
    )
    query_indices, terms = np.divmod(pairs, vocab_size)
    weights = term_freqs * index.term_weights(doc_freqs)[terms]
    item_ids = block["item_id"].combine_chunks()
    queries_bc = spark.sparkContext.broadcast(
        _QueryBlock(item_ids, query_indices, terms, weights)
    )

    candidates = (
        records.filter("number IS NOT NULL OR term IS NULL")
        .drop("term")
        .repartition("shard")
        .sortWithinPartitions("shard", "number")
        .mapInArrow(partial(_search_shards, queries_bc, count), schema)
    )
    top_k = top_n_per_group(
        candidates, ["query"], [desc("score"), asc_nulls_last("doc_id")], count
    )
    ranked, _ = materialize_and_count(
        top_k.selectExpr("item_id", "int(place) AS rank", "doc_id", "score")
    )
    queries_bc.destroy()
    return ranked


def _search_shards(
    block: Broadcast, count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's top-k candidates, pruned using scores from this task's earlier shards."""
    queries: _QueryBlock = block.value
    top_scores = np.ones((len(queries.item_ids), count), np.int64)
    for doc_ids, terms, postings in _iter_shards(batches):
        matched_terms = np.flatnonzero(np.isin(queries.terms, terms))
        matched_queries, starts = np.unique(
            queries.owners[matched_terms], return_index=True
        )
        results = []
        for query, term_idx in zip(
            matched_queries, np.split(matched_terms, starts[1:])
        ):
            list_ids = np.searchsorted(terms, queries.terms[term_idx])
            min_score = top_scores[query, 0]
            results.append(
                postings.best(list_ids, queries.weights[term_idx], count, min_score)
            )
            top_scores[query] = np.sort(
                np.append(top_scores[query], results[-1].scores)
            )[-count:]
        if results:
            query_indices = np.repeat(
                matched_queries, [len(result.rows) for result in results]
            )
            yield pa.record_batch(
                {
                    "query": query_indices,
                    "doc_id": doc_ids.take(
                        np.concatenate([result.rows for result in results])
                    ),
                    "score": np.concatenate([result.scores for result in results]),
                    "item_id": queries.item_ids.take(query_indices),
                }
            )


def _iter_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, PostingLists]]:
    """Yield each shard's document IDs, term IDs and posting lists from sorted index records."""
    runs = (
        run
        for batch in batches
        for run in split_batch_by_key(batch, batch["shard"].to_numpy())
    )
    for _, shard_batches in itertools.groupby(
        runs, lambda run: run["shard"][0].as_py()
    ):
        records = pa.Table.from_batches(shard_batches)
        doc_ids, records = records["doc_ids"][0].values, records[1:]
        rows, impacts = (
            texts_to_bytes(records[name].combine_chunks())[0].view(POSTING_TYPE)
            for name in ("rows", "impacts")
        )
        postings = PostingLists(
            rows,
            impacts,
            lengths_to_offsets(records["holders"].to_numpy()),
            len(doc_ids),
        )
        yield doc_ids, records["number"].to_numpy(), postings
