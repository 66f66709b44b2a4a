"""Batch-encode texts to token ids using a vocabulary file from the ``tokenizers`` library."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cellweave.llm.arrays import lengths_to_offsets
from cellweave.llm.words import NON_SPACE, split_words

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_BYTES = 64 << 20
_MAX_CACHED_CHUNKS = 256
_STRINGS_PER_CALL = 128
_WORDS_PER_LINE = 64
_PUNCTUATION_PATTERN = "[.,;:!?#$%&*]"
_WHITESPACE_TEST_TEXT = " It's  two\twords,\r\n\n12 3 (é) . . end\x0b\x0cof it "


class TextEncoder:
    """Encodes texts without special tokens.

    A tokenizer that discards whitespace gives a word the same ids in any context. In that case
    each distinct word is tokenized once and cached, which is much faster than encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_text = pa.array([_WHITESPACE_TEST_TEXT])
        probe_words = pa.array(_WHITESPACE_TEST_TEXT.split())
        self._drops_spacing = self._ask(probe_text).values.equals(
            self._ask(probe_words).values
        )
        self._ends_run = self._run_endings()
        empty_words = pa.array([], pa.large_binary())
        self._known = pa.table({"word": empty_words, "ids": self._ask(empty_words)})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._drops_spacing:
            ids = self._ask(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = split_words(texts, NON_SPACE, fold_case=False)
        ids = self._recall(words.vocabulary).take(words.ids)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds]

    def _recall(self, vocabulary: pa.Array) -> pa.LargeListArray:
        vocab_indices = pc.index_in(self._known["word"], vocabulary)
        cached_ids = self._known["ids"].filter(vocab_indices.is_valid())
        positions = np.full(len(vocabulary), -1)
        positions[vocab_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        cache_misses = np.flatnonzero(positions < 0)
        positions[cache_misses] = len(cached_ids) + np.arange(len(cache_misses))
        new_words = vocabulary.take(cache_misses)
        new_ids = self._ask_in_lines(new_words)
        self._remember(pa.table({"word": new_words, "ids": new_ids}))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(positions)

    def _remember(self, new_entries: pa.Table) -> None:
        """Cache new words as a separate chunk, since copying the cache doubles its memory use."""
        cache = pa.concat_tables([self._known, new_entries])
        if len(cache) <= _MAX_CACHED_WORDS and cache.nbytes <= _MAX_CACHED_BYTES:
            is_fragmented = cache["word"].num_chunks > _MAX_CACHED_CHUNKS
            self._known = cache.combine_chunks() if is_fragmented else cache
        pa.default_memory_pool().release_unused()

    def _run_endings(self) -> np.ndarray | None:
        """Return a mask of the token ids that end a run of letters or punctuation.

        Return None if the vocabulary does not mark these boundaries.
        """
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            return None
        vocabulary = self._tokenizer.get_vocab()
        is_run_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_run_end[list(vocabulary.values())] = [
            token.endswith(suffix) for token in vocabulary
        ]
        probe_ids = self._ask(pa.array(["end."])).values.to_numpy()
        return is_run_end if is_run_end[probe_ids].sum() == 2 else None

    def _ask_in_lines(self, words: pa.Array) -> pa.LargeListArray:
        """Tokenize like ``_ask`` at about half the cost, by batching simple words into lines.

        A simple word is a run of letters, optionally followed by a run of punctuation. Each run
        yields at least one end-of-word token, so a line with exactly one per run can be split at
        those tokens. All other words are tokenized individually.
        """
        if self._ends_run is None:
            return self._ask(words)
        strings = words.view(pa.large_string())
        is_batched = _regex_match_mask(strings, rf"^\pL+{_PUNCTUATION_PATTERN}*$")
        strings = strings.filter(is_batched)
        run_counts = 1 + _regex_match_mask(strings, f"{_PUNCTUATION_PATTERN}$")
        line_offsets = np.append(
            np.arange(0, len(strings), _WORDS_PER_LINE), len(strings)
        )
        separator = pa.scalar(" ", strings.type)
        line_ids = self._ask(
            pc.binary_join(
                pa.LargeListArray.from_arrays(line_offsets, strings), separator
            )
        )

        cumulative_ends = lengths_to_offsets(
            self._ends_run[line_ids.values.to_numpy()]
        )[line_ids.offsets.to_numpy()]
        is_valid_line = np.diff(cumulative_ends) == np.diff(
            lengths_to_offsets(run_counts)[line_offsets]
        )
        is_batched[np.flatnonzero(is_batched)] = in_valid_line = np.repeat(
            is_valid_line, np.diff(line_offsets)
        )
        ids = line_ids.filter(is_valid_line).flatten().to_numpy()
        run_offsets = np.append(0, np.flatnonzero(self._ends_run[ids]) + 1)
        batched_ids = pa.LargeListArray.from_arrays(
            run_offsets[lengths_to_offsets(run_counts[in_valid_line])], ids
        )
        positions = (
            np.where(
                is_batched,
                np.cumsum(is_batched),
                len(batched_ids) + np.cumsum(~is_batched),
            )
            - 1
        )
        return pa.concat_arrays(
            [batched_ids, self._ask(words.filter(~is_batched))]
        ).take(positions)

    def _ask(self, strings: pa.Array) -> pa.LargeListArray:
        lengths, ids = [], [np.zeros(0, np.uint32)]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = (
                strings.slice(start, _STRINGS_PER_CALL)
                .cast(pa.large_binary())
                .to_pylist()
            )
            texts = [raw.decode(errors="replace") for raw in batch]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths.extend(map(len, id_lists))
            ids.append(np.fromiter(itertools.chain.from_iterable(id_lists), np.uint32))
        offsets = lengths_to_offsets(np.array(lengths, np.int64))
        return pa.LargeListArray.from_arrays(offsets, np.concatenate(ids))


def _regex_match_mask(strings: pa.Array, pattern: str) -> np.ndarray:
    return np.array(pc.match_substring_regex(strings, pattern), bool)
