import random

from cellweave.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    create_documents_df,
    random_text,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_metrics_match_brute_force(spark):
    repeated_text = random_text(1, 15)
    rows = [
        (1, "a a a a"),
        (2, "a b c x a b c A B C <#> 😀|\n\n \n \nx\nx \nx\nx"),
        (3, f"{repeated_text} {random_text(2, 30)} {repeated_text}"),
        (4, f"{repeated_text} {random_text(3, 29)} {repeated_text}"),
        (5, random_text(5, 49)),
        (6, random_text(6, 40_000, 7) + " again and" * 20_000),
        (7, "\ta\x0bb\x0cc\r\n  a b\tc \xa0 d\u2003e\x1c\x85f "),
        *EDGE_CASE_ROWS,
    ]
    metrics_df = apply_quality_rules(create_documents_df(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_rows_equal(
        metrics_df,
        [(doc_id, *plain.compute_text_metrics(text)) for doc_id, text in rows],
    )


def test_removes_boilerplate_lines_shared_by_many_distinct_texts_of_a_host(spark):
    boilerplate = random_text(0, 48)
    bodies = {i: random_text(i, 60, 20) for i in range(1, 30)}
    cases = [
        *(
            (i, f"{boilerplate} {i}\n\n{bodies[i]}", None, f"\n{bodies[i]}", True)
            for i in range(1, 5)
        ),
        (
            5,
            f" {boilerplate.upper()}\t77\njust these words",
            None,
            "just these words",
            False,
        ),
        *(
            (i, text, "few", text, True)
            for i in range(6, 10)
            for text in [f"{boilerplate} 1\n{bodies[i]}"]
        ),
        *(
            (i, bodies[10], "copies", bodies[10], True)
            for i in (10, 10, 11, 12, 13, 14, None)
        ),
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, [case[:3] for case in cases])
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "kept"),
        [(case[0], *case[3:]) for case in cases],
    )
    plan = result_df.filter("kept")._jdf.queryExecution().executedPlan().toString()
    assert (
        "Python" not in plan and "InArrow" not in plan and plan.count("sort_array") == 1
    )


def test_filter_results_match_brute_force(spark):
    rng = random.Random(0)

    def make_random_line():
        seed = int(rng.paretovariate(0.25))
        return rng.choice([str, str.upper])(
            f"{random_text(seed, 5 + seed % 20)} {rng.randrange(99)}"
        )

    hosts = ["hot", "hot", "hot", "other", None]
    rows = [
        (i, "\n".join(make_random_line() for _ in range(i % 12)), rng.choice(hosts))
        for i in range(300)
    ]
    rows += rows[:40]
    result_df = apply_quality_rules(
        create_documents_df(spark, rows), limits=QualityThresholds(line_share=0.05)
    )
    expected = list(plain.rule_verdicts(rows, 0.05))
    assert_rows_equal(result_df.select("doc_id", "text", "kept"), expected)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 250


def test_empty_table(spark):
    assert_rows_equal(apply_quality_rules(create_documents_df(spark, [])), [])
