"""Licence detection in documents, so that a corpus can be filtered by its terms of use."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellweave.llm.arrays import (
    build_list_array,
    lengths_to_parent_indices,
    stable_sort,
    build_struct_array,
)
from cellweave.llm.corpus import carrying, documents, map_texts
from cellweave.llm.license_templates import CONFIDENCE, TEMPLATES, Template
from cellweave.llm.template_automata import OTHER_WORD, Automaton
from cellweave.llm.words import ALPHANUMERIC, split_words

_SCHEMA = """n_words long, score double,
    matches array<struct<label: string, evidence: string, start: long, end: long>>"""


@carrying
def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ordered ``matches``, and highest match ``score``.

    A match is an exact occurrence of a template's required text; ``start`` and the exclusive
    ``end`` are zero-based word offsets. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lower-cased. Matches with the same start are in template order.

    A null or empty text has no words, no matches and a score of 0. Rows are scanned independently
    and without a shuffle, so null ids and duplicate rows need no special handling.
    """
    if not templates:
        raise ValueError("At least one template is needed.")
    symbol_table: dict[bytes, int] = {}
    automata = [Automaton(template.markup, symbol_table) for template in templates]
    known_words = pa.array(list(symbol_table), pa.large_binary())
    start_masks = [
        np.isin(np.arange(len(symbol_table)), list(automaton.opening))
        for automaton in automata
    ]
    labels = pa.array([template.label for template in templates])
    evidence = pa.array([template.evidence for template in templates])
    confidence = np.array([CONFIDENCE[template.evidence] for template in templates])

    def scan_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"], ALPHANUMERIC)
        vocab_symbols = (
            pc.index_in(words.vocabulary, known_words).fill_null(OTHER_WORD).to_numpy()
        )
        symbols = vocab_symbols[words.ids]
        word_rows = lengths_to_parent_indices(words.counts)
        known_positions = np.flatnonzero(symbols != OTHER_WORD)
        known_symbols = symbols[known_positions]
        template_spans = []
        for automaton, start_mask in zip(automata, start_masks):
            starts = known_positions[start_mask[known_symbols]]
            template_spans.append(
                automaton.find(symbols, starts, words.bounds[word_rows[starts] + 1])
            )
        starts, ends = map(np.concatenate, zip(*template_spans))
        starts, order = stable_sort(starts)
        template_ids = lengths_to_parent_indices(
            [len(span_starts) for span_starts, _ in template_spans]
        )[order]
        rows = word_rows[starts]
        scores = np.zeros(batch.num_rows)
        np.maximum.at(scores, rows, confidence[template_ids])
        matches = build_struct_array(
            label=labels.take(template_ids),
            evidence=evidence.take(template_ids),
            start=starts - words.bounds[rows],
            end=ends[order] - words.bounds[rows],
        )
        return [words.counts, scores, build_list_array(rows, batch.num_rows, matches)]

    return map_texts(
        documents(docs, keep), scan_batch, _SCHEMA, carry=["doc_id", *keep]
    )
