"""Language-agnostic text features: character classes, word statistics and n-gram repetition."""

import string

import numpy as np
import pyarrow as pa

from cellweave.llm.arrays import (
    combine_hashes,
    lengths_to_parent_indices,
    run_start_mask,
)
from cellweave.llm.words import NON_SPACE, split_words, texts_to_bytes

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
    "\"'()-/[]",
)
_CHARACTER_CLASS_MASK = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)]
)
_SHORT_WORD, _LONG_WORD = 3, 20
_MAX_NGRAM_WORDS = 3
_HASH_BITS = 40


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of finite feature values per text, computed over the full text."""
    data, offsets = texts_to_bytes(texts)
    byte_counts = np.stack(
        [np.bincount(x, minlength=256) for x in np.split(data, offsets[1:-1])]
    )
    class_ratios = (
        byte_counts @ _CHARACTER_CLASS_MASK / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = split_words(texts, NON_SPACE)
    rows = lengths_to_parent_indices(words.counts)
    lengths = words.ends - words.starts
    remaining_words = words.bounds[1:][rows] - np.arange(len(rows))

    def mean_per_word(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)) / np.maximum(
            words.counts, 1
        )

    repetition_ratios = []
    word_hashes = words.hashes()
    ngram_hashes = word_hashes
    row_prefixes = rows.astype(np.uint64) << _HASH_BITS
    for n in range(1, _MAX_NGRAM_WORDS + 1):
        keys = np.sort(
            (row_prefixes | ngram_hashes >> (64 - _HASH_BITS))[remaining_words >= n]
        )
        repetition_ratios.append(
            mean_per_word((keys[~run_start_mask(keys)] >> _HASH_BITS).astype(np.int64))
        )
        ngram_hashes = combine_hashes(ngram_hashes, np.roll(word_hashes, -n))

    word_stats = [
        np.log1p(words.counts),
        np.log1p(mean_per_word(rows, lengths)),
        mean_per_word(rows[lengths <= _SHORT_WORD]),
        mean_per_word(rows[lengths >= _LONG_WORD]),
    ]
    return np.column_stack([np.sqrt(class_ratios), *word_stats, *repetition_ratios])
