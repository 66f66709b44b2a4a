"""Test small hand-computed examples and guard against query plan regressions."""

import re

import pytest

from cellweave.operators import blocked, blocks, documents, history, products, profiles
from cellweave.operators.entries import union_operands
from cellweave.queries import streams
from cellweave.sources.schemas import RAW_DOCUMENT_SCHEMA, RUN_RECORD_SCHEMA
from tests.awkward import make_document_json, write_tables
from tests.support import get_executed_plan, create_df, collect_sorted_rows

A = [(1, 1, 2), (1, 2, 1), (2, 9, 4)]
B = [(1, 1, 1), (2, 1, -2), (1, 2, 3), (2, 2, 4)]


def test_min_plus_breaks_ties_by_lowest_intermediate_index(spark):
    actual = products.multiply_min_plus(create_df(spark, A), create_df(spark, B))
    assert collect_sorted_rows(actual) == [(1, 1, -1, 2), (1, 2, 5, 1)]


def test_fill_report_counts_cancelled_cell_and_row_without_terms(spark):
    actual = profiles.build_product_fill_report(
        create_df(spark, A), create_df(spark, B)
    )
    assert collect_sorted_rows(actual) == [
        (1, 2, 4, 2, 1, 1, 0.5),
        (2, 1, 0, 0, 0, 0, 0.0),
    ]


def create_run_records_df(spark, *records):
    columns = [field.split()[0] for field in RUN_RECORD_SCHEMA.split(",")]
    return create_df(
        spark,
        [tuple(map(record.get, columns)) for record in records],
        RUN_RECORD_SCHEMA,
    )


def test_audit_deduplicates_mismatches_and_skips_undefined_values(spark):
    record = dict(
        time_ms=5, n=10, nn=100, a_ct=40, b_ct=24, g=3, gg=9, d=0.32, a_den=0.5
    )
    zero_density_record = dict(time_ms=6, n=10, d=0.0, c_den=0.1, rel_den=7.0)
    actual = history.audit_run_records(
        create_run_records_df(spark, record, record, zero_density_record)
    )
    assert collect_sorted_rows(actual) == [
        (5, 10, "a_den", 0.5, 0.4),
        (5, 10, "g", 3.0, 2.0),
    ]


def test_flags_slowdown_when_duration_exceeds_twice_prior_median(spark):
    durations = [2.0, 4.0, 0.0, 6.5, 8.0]
    runs = [
        dict(n=1, g=1, nodes=1, time_ms=time_ms, elap_sec=sec)
        for time_ms, sec in enumerate(durations)
    ]
    actual = [
        row[5:]
        for row in collect_sorted_rows(
            history.detect_slowdowns(create_run_records_df(spark, *runs))
        )
    ]
    assert actual == [(None, False), (2.0, False), (3.0, True), (4.0, False)]


@pytest.mark.parametrize(
    "query, expected",
    [
        (streams.stream_multiply_static, [(1, 2, 10)]),
        (streams.stream_product_refresh, [(1, 1, -5), (1, 2, 25)]),
        (streams.stream_matrix_profile, [("matrix-a", 2, 7, 5.0, 3)]),
        (
            streams.stream_write_windows,
            [("matrix-a", 0, 4, 0, 1, 2), ("matrix-a", 3_600_000, 1, 1, 0, 0)],
        ),
        (streams.stream_sweep_progress, [(1, 1, 1, 1, True), (2, 2, 1, 0, False)]),
    ],
)
def test_streaming_queries_match_worked_examples(spark, tmp_path, query, expected):
    writes = [(2, 1, 3), (1, 1, 9), (3, 2, 4), (3, 2, 4), (4, 2, 0)]
    draws = [(1, 1, "A"), (2, 1, "B"), (3, 2, "A"), (3, 2, "A")]
    tables = {
        "matrix_a": A,
        "matrix_b": B,
        "cell_writes": [(seq, 10, "matrix-a", 1, col, val) for seq, col, val in writes]
        + [(5, 3_600_000, "matrix-a", 1, 1, None)],
        "sweep_trials": [(1, 2, 0.25, 10), (2, 2, 0.5, 10)],
        "sweep_draws": [(*draw, 1, 1, 1) for draw in draws],
    }
    assert collect_sorted_rows(query(spark, write_tables(tmp_path, tables))) == expected


def test_blocked_product_uses_one_shuffle_for_both_aggregations(spark):
    product = blocked.multiply_blocked(
        union_operands(create_df(spark, A), create_df(spark, B)), blocks.Grid(9, 2)
    )
    post_join_plan, _ = re.split(r"\w+Join", get_executed_plan(product), maxsplit=1)
    assert post_join_plan.count("Exchange") == 1 and collect_sorted_rows(product) == [
        (1, 2, 10)
    ]


def test_parse_documents_keeps_raw_json_only_where_requested(spark):
    # These documents are synthetic; the last one is intentionally truncated.
    json_docs = [
        make_document_json(1, 1, 1),
        make_document_json(1, 1, 1),
        make_document_json(1, 1, 1) + " ",
        "{",
    ]
    raw_df = create_df(
        spark, [("id", "m", "elem", doc) for doc in json_docs], RAW_DOCUMENT_SCHEMA
    )
    parsed_df = documents.parse_cell_documents(
        raw_df, keep_text=raw_df["doc_json"] == "{"
    )
    assert collect_sorted_rows(parsed_df.select("val", "doc_json")) == [
        (None, "{"),
        (1, None),
        (1, None),
    ]
