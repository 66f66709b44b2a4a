"""Tests for PII redaction. All addresses, numbers and credentials are synthetic."""

import random

import pytest

from cellweave.llm.personal_data import redact_personal_data, train_default_model
from cellweave.llm.personal_data_examples import generate_synthetic_examples
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows_equal, create_documents_df

CERTAIN_SPANS_EXPR = "sort_array(transform(filter(spans, s -> s.certain), s -> (s.kind, s.start, s.end)))"


@pytest.fixture(scope="module")
def model(spark):
    return train_default_model(spark)


def test_high_confidence_spans_match_brute_force(spark, model):
    rng = random.Random(0)
    fragments = [
        *"a.@_+- ()😀\n",
        "1",
        "25",
        "256",
        "007",
        "1.2",
        "b.c",
        "4111111111111111",
        "+12",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=80))) for i in range(300)]
    rows += [
        (400, "a@b.c_d@e.f 0000000000001.2.3.4 1.2.3.99999999999999999999 999.1.2.3.4"),
        (401, "é x@y.zz " * 3000),
        *[(402, "4111 1111-1111 1111 and +1 (555) 555-0100")] * 2,
        *EDGE_CASE_ROWS,
    ]
    spans_df = redact_personal_data(create_documents_df(spark, rows), model).selectExpr(
        "doc_id", CERTAIN_SPANS_EXPR
    )
    assert_rows_equal(
        spans_df,
        [(i, sorted(plain.find_high_confidence_pii(text))) for i, text in rows],
    )


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark, model):
    texts = [
        "1 " * 100_000,
        "7" * 200_000,
        "a" * 200_000 + " @ ( : +1",
        "x@y" + ".z" * 100_000,
    ]
    redacted_df = redact_personal_data(
        create_documents_df(spark, list(enumerate(texts))), model
    )
    expected = [(0, []), (1, []), (2, []), (3, [("email", 0, 200_003)])]
    assert_rows_equal(redacted_df.selectExpr("doc_id", CERTAIN_SPANS_EXPR), expected)


def test_redaction_depends_on_context(spark, model):
    digest = "9f2c41d07be85a3366c1f04d8a7e5b2190cd34ef"
    cases = {
        "Écris à ann@example.org, 😀 10.0.0.1.": "Écris à [EMAIL], 😀 [IP].",
        "or ann [at] example [dot] org now": "or [EMAIL] now",
        "ring +1 (555) 555-0100 or (555) 555-0199": "ring [PHONE] or [PHONE]",
        f'token = "{digest}"': 'token = "[SECRET]"',
        f"see commit {digest}": None,
        "she was born on 1984-03-12": "she was born on [BIRTH_DATE]",
        "it was updated 1984-03-12 to version 2.0, page 123": None,
    }
    redacted_df = redact_personal_data(
        create_documents_df(spark, list(enumerate(cases))), model
    )
    expected = [
        (i, redacted or original)
        for i, (original, redacted) in enumerate(cases.items())
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text"), expected)
    plan = redacted_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan


def test_held_out_precision_and_recall(spark, model):
    examples = list(enumerate(generate_synthetic_examples(1000, seed=1)))
    redacted_df = redact_personal_data(
        create_documents_df(spark, [(i, example["text"]) for i, example in examples]),
        model,
    )
    predicted_spans = {
        (row.doc_id, s.kind, s.start, s.end)
        for row in redacted_df.collect()
        for s in row.spans
    }
    true_spans = {
        (i, *span.values()) for i, example in examples for span in example["spans"]
    }
    assert len(predicted_spans & true_spans) > 0.95 * max(
        len(predicted_spans), len(true_spans)
    )


def test_empty_table(spark, model):
    assert_rows_equal(redact_personal_data(create_documents_df(spark, []), model), [])
