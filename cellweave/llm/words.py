"""Vectorised word tokenization of text batches, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cellweave.llm.arrays import combine_hashes, lengths_to_offsets, ranges, mix64

# Lookup tables for two definitions of a word. Each flags the byte values that can be part of one.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets of the strings in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``texts_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def remove_spans(texts: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove sorted, disjoint byte spans, given as offsets from the start of the first text."""
    data, offsets = texts_to_bytes(texts)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return bytes_to_binary_array(data[keep_mask], offsets - removed_before)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. The strings must be non-empty."""
    data, offsets = texts_to_bytes(strings)
    chunk_counts = (np.diff(offsets) + 7) // 8
    chunk_starts = np.repeat(offsets[:-1], chunk_counts) + 8 * ranges(0, chunk_counts)
    remaining = (np.repeat(offsets[1:], chunk_counts) - chunk_starts).astype(np.uint64)
    chunks = sliding_uint64_view(data)[chunk_starts] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    return np.add.reduceat(
        combine_hashes(remaining, mix64(chunks)), lengths_to_offsets(chunk_counts)[:-1]
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts in order, encoded as ``ids`` into a per-batch ``vocabulary``.

    Text i contains the words from ``bounds[i]`` up to ``bounds[i + 1]``. ``starts`` and ``ends``
    are byte offsets from the start of the first text.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike ids, hashes are stable across batches."""
        return hash_strings(self.vocabulary)[self.ids]


def count_words(texts: pa.Array, word_bytes: bytes) -> np.ndarray:
    """Count the words that ``split_words`` would find in each text, at a fraction of its cost."""
    data, offsets = texts_to_bytes(texts)
    in_word = np.frombuffer(data.tobytes().translate(word_bytes), dtype=bool)
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    return np.diff(
        np.searchsorted(np.flatnonzero(in_word & ~prev_in_word[:-1]), offsets)
    )


def split_words(
    texts: pa.Array, word_bytes: bytes, fold_case: bool = True
) -> TokenizedTexts:
    """Split each text into maximal runs of ``word_bytes``; ``fold_case`` lower-cases ASCII only."""
    data, offsets = texts_to_bytes(texts)
    raw = data.tobytes().lower() if fold_case else data.tobytes()
    in_word = np.frombuffer(raw.translate(word_bytes), dtype=bool)
    is_boundary = np.ones(len(raw) + 1, dtype=bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    word_data = np.frombuffer(raw, np.uint8)[in_word]
    encoded = bytes_to_binary_array(
        word_data, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary, bounds, starts, ends
    )
