"""The blended-spectrum presence kernel between texts and a fixed set of landmarks.

The kernel of two texts is the number of distinct n-grams they share, over all lengths up to a
maximum, divided by the geometric mean of their distinct n-gram counts (Ionescu, Popescu and Cahill,
2014). N-grams are taken over UTF-8 bytes after lowercasing the text, replacing every non-letter
ASCII character with a space, and padding both ends with a space.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellweave.llm.arrays import distinct, run_start_mask
from cellweave.llm.words import sliding_uint64_view, texts_to_bytes

# An n-gram and its row index must fit into 64 bits together.
MAX_GRAM_BYTES = 5

_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_CELLS_AT_ONCE = 1 << 19


def compute_ngram_spectra(
    texts: pa.Array, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, n-gram) pairs, with each n-gram packed into an integer."""
    data, offsets = texts_to_bytes(pc.utf8_lower(texts))
    normalized = data.tobytes().translate(_LETTERS_ONLY_TABLE)
    # Normalized texts contain no zero bytes, so an n-gram ending in one runs past its text's end.
    padded = (
        b" " + normalized[start:end] + b" " for start, end in zip(offsets, offsets[1:])
    )
    buffer = np.frombuffer(bytes(max_length).join(padded), np.uint8)
    windows = (sliding_uint64_view(buffer).view(">u8") >> (64 - 8 * max_length))[
        buffer != 0
    ]
    row_prefixes = np.repeat(
        np.arange(len(texts)) << 8 * max_length, np.diff(offsets) + 2
    )
    keys = distinct(row_prefixes | windows.view(np.int64))

    # Shorter n-grams are prefixes of longer ones, so a single sort covers all lengths.
    rows, ngrams = [], []
    for length in range(max_length, 0, -1):
        valid_keys = keys[(keys & 0xFF) != 0]
        rows.append(valid_keys >> 8 * length)
        ngrams.append(valid_keys & ((1 << 8 * length) - 1))
        keys = keys >> 8
        keys = keys[run_start_mask(keys)]
    return np.concatenate(rows), np.concatenate(ngrams)


@dataclass(frozen=True)
class Landmarks:
    """Distinct n-grams of the landmark texts, a presence bitmap per n-gram, and counts per text."""

    longest: int
    grams: pa.Array
    presence: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_length: int) -> "Landmarks":
        """Build landmarks from ``texts``, using n-grams of up to ``max_length`` bytes."""
        if not 1 <= max_length <= MAX_GRAM_BYTES:
            raise ValueError(f"N-grams can have 1 to {MAX_GRAM_BYTES} bytes.")
        rows, ngrams = compute_ngram_spectra(texts, max_length)
        encoded = pa.array(ngrams).dictionary_encode()
        presence = np.zeros((len(encoded.dictionary), -(-len(texts) // 8)), np.uint8)
        bit_masks = (0x80 >> rows % 8).astype(np.uint8)
        np.bitwise_or.at(presence, (encoded.indices.to_numpy(), rows // 8), bit_masks)
        return cls(max_length, encoded.dictionary, presence, np.bincount(rows))

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix, with one row per text and one column per landmark.

        The two presence matrices are multiplied one block of shared n-grams at a time.
        """
        rows, ngrams = compute_ngram_spectra(texts, self.longest)
        ngram_ids = pc.index_in(ngrams, self.grams).fill_null(-1).to_numpy()
        in_vocab = ngram_ids >= 0
        num_texts = len(texts)
        num_landmarks = len(self.sizes)
        is_shared = np.zeros(len(self.grams), bool)
        is_shared[ngram_ids[in_vocab]] = True
        shared_ids = np.flatnonzero(is_shared)
        id_to_column = np.cumsum(is_shared) - 1
        flat_indices = np.sort(
            id_to_column[ngram_ids[in_vocab]] * num_texts + rows[in_vocab]
        )

        overlap = np.zeros((num_texts, num_landmarks))
        step = max(1, _CELLS_AT_ONCE // max(num_texts, num_landmarks))
        for start in range(0, len(shared_ids), step):
            landmark_block = np.unpackbits(
                self.presence[shared_ids[start : start + step]], 1, num_landmarks
            )
            low, high = np.searchsorted(
                flat_indices, [start * num_texts, (start + step) * num_texts]
            )
            text_block = np.zeros(len(landmark_block) * num_texts, np.float32)
            text_block[flat_indices[low:high] - start * num_texts] = 1
            overlap += text_block.reshape(-1, num_texts).T @ landmark_block.astype(
                np.float32
            )
        return overlap / np.sqrt(
            np.outer(np.bincount(rows, minlength=num_texts), self.sizes)
        )
