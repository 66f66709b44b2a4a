"""An index of benchmark phrases, keyed by the hash of their word suffix.

Backward search matches a phrase from its end, and nearly every phrase fails within a few words.
Each shard therefore searches only for the phrases whose suffix it contains. The cost then scales
with the shard's size and its overlap with the benchmark, regardless of the benchmark's size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cellweave.llm.arrays import combine_hashes, distinct, merge_spans, ranges
from cellweave.llm.words import ALPHANUMERIC, TokenizedTexts, split_words

# Unrelated texts share many 3-grams but few 5-grams.
SUFFIX_WORDS = 5


class PhraseSpans(NamedTuple):
    """Phrases stored as spans of ``words``, each with the index of its benchmark item."""

    words: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


class Phrases:
    """Index of each item's ``window``-word n-grams. A shorter item is indexed as one phrase."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        tokens = split_words(texts, ALPHANUMERIC)
        self.item_ids = item_ids
        self._vocabulary = tokens.vocabulary
        self._words = tokens.ids
        self._bounds = tokens.bounds
        self._lengths = np.minimum(tokens.counts, window)

        phrases_per_item = (tokens.counts - self._lengths + 1) * (self._lengths > 0)
        ends = ranges(tokens.bounds[:-1] + self._lengths, phrases_per_item)
        suffix_sizes = np.repeat(
            np.minimum(self._lengths, SUFFIX_WORDS), phrases_per_item
        )
        suffix_hashes = np.empty(len(ends), np.uint64)
        for n, hashes in _iter_ngram_hashes(tokens):
            suffix_hashes[suffix_sizes == n] = hashes[ends[suffix_sizes == n] - n]
        order = np.argsort(suffix_hashes)
        self._endings = suffix_hashes[order]
        self._ends = ends[order].astype(np.int32)
        self._ending_sizes = {SUFFIX_WORDS, *distinct(suffix_sizes).tolist()}

    def sought_in(self, shard: TokenizedTexts) -> PhraseSpans:
        """Return the candidate phrases that may occur in the shard, with no false negatives."""
        ngram_hashes = [
            hashes for n, hashes in _iter_ngram_hashes(shard) if n in self._ending_sizes
        ]
        shard_hashes = distinct(np.concatenate(ngram_hashes))
        low, high = (
            np.searchsorted(self._endings, shard_hashes, side)
            for side in ("left", "right")
        )
        ends = self._ends[ranges(low, high - low)]
        item_indices = np.searchsorted(self._bounds, ends) - 1
        lengths = self._lengths[item_indices]

        merged_starts, merged_ends = merge_spans(ends - lengths, ends)
        positions = ranges(merged_starts, merged_ends - merged_starts)
        words = self._vocabulary.take(self._words[positions])
        return PhraseSpans(
            words, np.searchsorted(positions, ends - lengths), lengths, item_indices
        )


def _iter_ngram_hashes(tokens: TokenizedTexts) -> Iterator[tuple[int, np.ndarray]]:
    """For each n up to ``SUFFIX_WORDS``, yield n and the n-gram hash at every start position."""
    ngram_hashes = word_hashes = tokens.hashes()
    yield 1, ngram_hashes
    for n in range(2, SUFFIX_WORDS + 1):
        ngram_hashes = combine_hashes(ngram_hashes[:-1], word_hashes[n - 1 :])
        yield n, ngram_hashes
