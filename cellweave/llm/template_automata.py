"""Compile licence templates into word-level finite automata.

Templates use SPDX markup, with the length of replaceable regions measured in words:

- ``<<beginOptional>> ... <<endOptional>>`` marks an optional region, which may be nested.
- ``<<var;match=is|are not>>`` matches one of the listed alternatives.
- ``<<var;name=holder;words=1-12>>`` matches any 1 to 12 words. If ``words`` is omitted and
  ``match`` is not a plain list of alternatives, it matches up to 20 words.

All other text is required. Matching ignores case, punctuation and whitespace.
"""

import re
from collections import defaultdict

import numpy as np

from cellweave.llm.arrays import distinct, run_start_mask

OTHER_WORD, _ANY_WORD, _NO_WORD = -1, -2, -3

_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_ATTRIBUTE_PATTERN = re.compile(r';\s*(\w+)=("[^"]*"|[^;]*)')
_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
_ALTERNATIVES_PATTERN = re.compile(r"[\w\s|]+")
_DEFAULT_WORD_RANGE = "0-20"


class Automaton:
    """An acyclic NFA with topologically ordered states; the last is the accepting state.

    ``symbols`` maps words to ids. It is shared between automata and extended in place.
    """

    def __init__(self, markup: str, symbols: dict[bytes, int]):
        self._symbols = symbols
        self._edges: list[list[tuple[int, int]]] = [[]]
        optional_stack = []
        for index, part in enumerate(_TAG_PATTERN.split(markup)):
            tag = part.partition(";")[0].strip()
            if index % 2 == 0:
                self._add_wording(part)
            elif tag == "var":
                self._add_variable(
                    {k: v.strip('"') for k, v in _ATTRIBUTE_PATTERN.findall(part)}
                )
            elif tag == "beginOptional":
                optional_stack.append(self._last)
            elif tag == "endOptional" and optional_stack:
                self._add_state(_NO_WORD, self._last, optional_stack.pop())
            else:
                raise ValueError(f"Unexpected <<{part}>> in a template.")
        if optional_stack:
            raise ValueError("An optional region of a template is not closed.")
        self.opening = self._first_symbols(0)
        if _ANY_WORD in self.opening or _NO_WORD in self.opening:
            raise ValueError(
                "A template needs mandatory wording before any free words."
            )

    def find(
        self, word_ids: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the longest matches from ``starts``, bounded by ``limits``.

        All attempts advance together. Each is one integer that packs its index in ``starts`` and
        the number of words it has consumed.
        """
        num_states = len(self._edges)
        pending = defaultdict(list, {0: [np.arange(len(starts)) * num_states]})
        pending[self._last].append(np.zeros(0, np.int64))
        while (state := min(pending)) != self._last:
            incoming = pending.pop(state)
            attempts = (
                distinct(np.concatenate(incoming)) if len(incoming) > 1 else incoming[0]
            )
            start_index, consumed = np.divmod(attempts, num_states)
            position = starts[start_index] + consumed
            in_bounds = position < limits[start_index]
            word = word_ids.take(position, mode="clip")
            for symbol, target in self._edges[state]:
                if symbol == _NO_WORD:
                    advanced = attempts
                else:
                    advanced = (
                        attempts[in_bounds & ((word == symbol) | (symbol == _ANY_WORD))]
                        + 1
                    )
                if advanced.size:
                    pending[target].append(advanced)
        start_index, consumed = np.divmod(
            distinct(np.concatenate(pending[state])), num_states
        )
        is_longest = np.roll(run_start_mask(start_index), -1)
        match_starts = starts[start_index[is_longest]]
        match_ends, first_indices = np.unique(
            match_starts + consumed[is_longest], return_index=True
        )
        return match_starts[first_indices], match_ends

    @property
    def _last(self) -> int:
        return len(self._edges) - 1

    def _add_state(self, symbol: int, *sources: int) -> None:
        self._edges.append([])
        for source in set(sources):
            self._edges[source].append((symbol, self._last))

    def _add_wording(self, literal: str) -> None:
        for word in _WORD_PATTERN.findall(literal.encode().lower()):
            self._add_state(
                self._symbols.setdefault(word, len(self._symbols)), self._last
            )

    def _add_variable(self, attributes: dict[str, str]) -> None:
        entry_state, exit_states = self._last, []
        if _ALTERNATIVES_PATTERN.fullmatch(attributes.get("match", "")):
            for alternative in attributes["match"].split("|"):
                self._add_state(_NO_WORD, entry_state)
                self._add_wording(alternative)
                exit_states.append(self._last)
        else:
            min_words, max_words = map(
                int, attributes.get("words", _DEFAULT_WORD_RANGE).split("-")
            )
            for _ in range(max_words):
                self._add_state(_ANY_WORD, self._last)
            exit_states = range(entry_state + min_words, entry_state + max_words + 1)
        self._add_state(_NO_WORD, *exit_states)

    def _first_symbols(self, state: int) -> set[int]:
        first_set = {_NO_WORD} if state == self._last else set()
        for symbol, target in self._edges[state]:
            first_set |= self._first_symbols(target) if symbol == _NO_WORD else {symbol}
        return first_set
