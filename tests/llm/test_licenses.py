import itertools
import re

import pytest

from cellweave.llm.license_templates import Template
from cellweave.llm.licenses import scan_licenses
from cellweave.llm.template_automata import Automaton
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    create_documents_df,
    random_text,
)


def test_license_names_match_consecutive_tokens(spark):
    rows = [
        (
            1,
            "MIT_License, mit\nLICENSE; cc-by cc cc by, but no mit licenses or admit license",
        ),
        (2, "this text ends in the word apache"),
        (3, "license is what the next one starts with"),
        (4, f"{random_text(4, 60_000)} GNU General Public License"),
        *EDGE_CASE_ROWS,
    ]
    name_matches_expr = (
        "transform(filter(matches, m -> m.evidence = 'name'), m -> (m.start, m.label))"
    )
    expected = [
        (i, len(plain.tokenize_alphanumeric(text)), plain.find_license_mentions(text))
        for i, text in rows
    ]
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, rows)).selectExpr(
            "doc_id", "n_words", name_matches_expr
        ),
        expected,
    )


def test_template_allows_variable_regions_but_requires_mandatory_text(spark):
    markup = """<<beginOptional>>Notice <<beginOptional>>well<<endOptional>>:<<endOptional>> you
        <<var;match=may|are free to>> copy <<var;name="work";words=1-3>> today"""
    cases = {
        "You may copy it today": [(0, 5)],
        "x NOTICE: you are free to copy all of this, today!": [(1, 11)],
        "notice well you may copy today today": [(0, 7)],
        "well you may copy it today": [(1, 6)],
        "you may copy today": [],
        "you may copy one two three four today": [],
        "you must copy it today": [],
        "you may not copy it today": [],
    }
    docs_df = create_documents_df(spark, list(enumerate(cases)))
    result_df = scan_licenses(docs_df, [Template("own", "grant", markup)])
    spans_df = result_df.selectExpr(
        "doc_id", "transform(matches, m -> (m.start, m.end))", "score"
    )
    assert_rows_equal(
        spans_df,
        [(i, spans, float(bool(spans))) for i, spans in enumerate(cases.values())],
    )


def test_template_matches_same_texts_as_equivalent_regex(spark):
    markup = """<<beginOptional>>c <<beginOptional>>c<<endOptional>><<endOptional>> a
        <<var;match=b|c a>> <<beginOptional>>b b<<endOptional>> <<var;words=1-2>> c"""
    texts = ["".join(letters) for letters in itertools.product("abc", repeat=7)]
    docs_df = create_documents_df(
        spark, [(i, " ".join(text)) for i, text in enumerate(texts)]
    )
    pattern = re.compile("(cc?)?a(b|ca)(bb)?..?c")
    for row in scan_licenses(docs_df, [Template("own", "grant", markup)]).collect():
        assert bool(row.matches) == bool(pattern.search(texts[row.doc_id]))
        assert all(
            pattern.fullmatch(texts[row.doc_id][m.start : m.end]) for m in row.matches
        )


def test_notices_and_grants_add_labels_and_confidence(spark):
    cases = [
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by", "cc-by-nc", "cc-by-sa"], 0.9),
        (
            "Copyright 2020 Some Body. All rights reserved.",
            ["all-rights-reserved"],
            0.9,
        ),
        ("We talked about the MIT license.", ["mit"], 0.5),
        (
            "Tool is free software; you can redistribute it and/or modify it under the terms of "
            "the GNU Lesser General Public License as published by the Free Software Foundation",
            ["lgpl"],
            1.0,
        ),
    ]
    result_df = scan_licenses(
        create_documents_df(spark, [(i, case[0]) for i, case in enumerate(cases)])
    )
    labels_df = result_df.selectExpr(
        "doc_id", "sort_array(array_distinct(matches.label))", "score"
    )
    assert_rows_equal(labels_df, [(i, *case[1:]) for i, case in enumerate(cases)])


@pytest.mark.parametrize(
    "markup",
    ["", "a <<beginOptional>> b", "a <<endOptional>>", "a <<other>>", "<<var>> a"],
)
def test_invalid_templates_are_rejected(markup):
    with pytest.raises(ValueError):
        Automaton(markup, {})


def test_null_text_and_empty_table(spark):
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, [(1, None)])), [(1, 0, 0.0, [])]
    )
    assert_rows_equal(scan_licenses(create_documents_df(spark, [])), [])
