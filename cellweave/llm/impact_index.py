"""An inverted index with impact-ordered posting lists, sharded by document.

A posting's impact is the query-independent part of its BM25 score. Each task indexes its own input
partition, so no text is shuffled, and the posting list of even the most frequent term is split
across the shards.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from cellweave.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    stable_sort,
)
from cellweave.llm.corpus import SLICE_BYTES, documents, map_texts, iter_text_slices
from cellweave.llm.words import (
    ALPHANUMERIC,
    bytes_to_binary_array,
    count_words,
    split_words,
)
from cellweave.plans.scratch import staged

# Number of postings at which a task flushes a shard. A task buffers one shard at a time.
SHARD_POSTINGS = 2_000_000

POSTING_TYPE = np.dtype("<i4")

_IMPACT_SCALE = 1_000_000
_SCHEMA = "shard long, term binary, holders long, rows binary, impacts binary, doc_ids array<long>"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that equal scores tie exactly. k1 is in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 must not be negative, and b must be 0 to 100 percent.")

    def dampers(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length norm, ``k1 * (1 - b + b * dl / avgdl)``, in thousandths."""
        # In a large corpus this product would overflow int64 before the division.
        relative_lengths = (
            doc_lengths.astype(object)
            * (self.b_percent * num_docs)
            // max(total_terms, 1)
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


@dataclass(frozen=True)
class ImpactIndex:
    """A table of posting lists, and the number of ``documents`` with at least one term.

    For each ``shard`` and ``term``, the table stores the document frequency (``holders``) and the
    postings' ``rows`` and ``impacts`` in descending impact order. Each shard also has one record
    with a null term, which stores the ``doc_ids`` of its rows in ascending order, nulls last.
    """

    table: DataFrame
    documents: int

    def term_weights(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency, in thousandths, for each document frequency."""
        idf_ratio = (2 * self.documents + 2) / (2 * doc_freqs + 1)
        return np.floor(1000 * np.log(idf_ratio)).astype(np.int64)


class _Postings(NamedTuple):
    """The postings of a slice of documents, as indices into the slice's ids and vocabulary."""

    doc_ids: pa.Array
    vocabulary: pa.Array
    rows: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray


def build_impact_index(
    docs: DataFrame, scoring: Bm25 = Bm25(), shard_postings: int = SHARD_POSTINGS
) -> ImpactIndex:
    """Index every term of every row and stage the index in the shared scratch directory.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Each
    row is a document, even if it is a duplicate or has a null id. Texts that are null or have no
    terms are excluded from the posting lists and the corpus statistics.
    """
    docs = documents(docs)
    lengths_df = map_texts(
        docs, lambda batch: [count_words(batch["text"], ALPHANUMERIC)], "n long"
    )
    stats_df = lengths_df.select(count_if(col("n") > 0), coalesce(F.sum("n"), lit(0)))
    num_docs, total_terms = stats_df.first()

    def build_postings(batch: pa.RecordBatch) -> _Postings:
        words = split_words(batch["text"], ALPHANUMERIC)
        row_term_keys, term_freqs = np.unique(
            lengths_to_parent_indices(words.counts) << 32 | words.ids,
            return_counts=True,
        )
        rows = (row_term_keys >> 32).astype(POSTING_TYPE)
        terms = row_term_keys.astype(POSTING_TYPE)
        length_norms = scoring.dampers(words.counts, num_docs, total_terms)
        impacts = (
            _IMPACT_SCALE
            * 1000
            * term_freqs
            // (1000 * term_freqs + length_norms[rows])
        )
        return _Postings(
            batch["doc_id"], words.vocabulary, rows, terms, impacts.astype(rows.dtype)
        )

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = itertools.count(TaskContext.get().partitionId() << 32)
        buffer, buffer_size = [], 0
        for part in map(
            build_postings, iter_text_slices(batches, min(SLICE_BYTES, shard_postings))
        ):
            buffer.append(part)
            buffer_size += len(part.rows) + len(part.doc_ids)
            if buffer_size >= shard_postings:
                yield _build_shard(next(shard_ids), buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield _build_shard(next(shard_ids), buffer)

    return ImpactIndex(staged(docs.mapInArrow(index_partition, _SCHEMA)), num_docs)


def _build_shard(shard_id: int, parts: list[_Postings]) -> pa.RecordBatch:
    """Build a shard's records: one for its document ids, followed by one per term."""
    doc_ids = pa.concat_arrays([part.doc_ids for part in parts])
    encoded_terms = pa.concat_arrays(
        [part.vocabulary for part in parts]
    ).dictionary_encode()
    id_order = pc.sort_indices(doc_ids).to_numpy()
    row_map = np.argsort(id_order).astype(POSTING_TYPE)
    term_map = encoded_terms.indices.to_numpy()

    row_starts = lengths_to_offsets([len(part.doc_ids) for part in parts])
    term_starts = lengths_to_offsets([len(part.vocabulary) for part in parts])
    rows = np.concatenate(
        [row_map[start:][part.rows] for start, part in zip(row_starts, parts)]
    )
    terms = np.concatenate(
        [term_map[start:][part.terms] for start, part in zip(term_starts, parts)]
    )
    impacts = np.concatenate([part.impacts for part in parts])

    _, order = stable_sort((terms.astype(np.int64) + 1) * (_IMPACT_SCALE + 1) - impacts)
    doc_freqs = np.bincount(terms + 1, minlength=1)
    byte_offsets = POSTING_TYPE.itemsize * lengths_to_offsets(doc_freqs)
    id_offsets = np.minimum(np.arange(len(doc_freqs) + 1, dtype=np.int32), 1) * len(
        doc_ids
    )

    def pack_posting_lists(values: np.ndarray) -> pa.Array:
        return bytes_to_binary_array(values[order].view(np.uint8), byte_offsets).cast(
            pa.binary()
        )

    return pa.record_batch(
        {
            "shard": np.full(len(doc_freqs), shard_id),
            "term": pa.concat_arrays(
                [pa.nulls(1, pa.binary()), encoded_terms.dictionary.cast("binary")]
            ),
            "holders": doc_freqs,
            "rows": pack_posting_lists(rows),
            "impacts": pack_posting_lists(impacts),
            "doc_ids": pa.ListArray.from_arrays(id_offsets, doc_ids.take(id_order)),
        }
    )
