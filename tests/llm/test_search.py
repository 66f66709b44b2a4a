import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellweave.llm.arrays import lengths_to_offsets
from cellweave.llm.impact_index import POSTING_TYPE, Bm25, build_impact_index
from cellweave.llm.score_intervals import PostingLists
from cellweave.llm.search import ranked_search
from cellweave.sources.tables import create_local_df
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    create_documents_df,
    random_text,
)


def make_skewed_text(seed, num_words):
    """Generate text with Pareto-distributed terms: a few are very common and most are rare."""
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(num_words))


DOCUMENT_ROWS = [
    *((i, make_skewed_text(i, 5 + i % 60)) for i in range(400)),
    # More duplicates than top-k slots, in descending ID order, to exercise tie-breaking.
    *((i, "the very same text") for i in range(700, 500, -1)),
    (None, "the very same text"),
    (800, f"{random_text(1, 60_000)} needle"),
    *EDGE_CASE_ROWS,
]
QUERY_ROWS = [
    *((f"q{i}", make_skewed_text(-i, 1 + 3 * i)) for i in range(12)),
    ("tie", "Same, same; TEXT"),
    ("long", random_text(1, 9_000)),
    ("end", "needle"),
    ("end", "needle"),
    ("end", "nothing but twice"),
    (None, "one É é 😀"),
    ("unknown", "qqq"),
    ("blank", " - "),
    ("null", None),
]


def create_queries_df(spark, rows):
    return create_local_df(
        spark, **dict(zip(["item_id", "text"], zip(*rows)))
    ).selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in ("doc_id", "rank", "score", "block", "end")),
    )


def build_posting_lists(impacts):
    """Build posting lists from a term-by-document impact matrix, where 0 means no posting."""
    rows_by_term = [
        np.argsort(-term_impacts, kind="stable")[: np.count_nonzero(term_impacts)]
        for term_impacts in impacts
    ]
    sorted_impacts = np.concatenate(
        [term_impacts[rows] for term_impacts, rows in zip(impacts, rows_by_term)]
    )
    offsets = lengths_to_offsets([len(rows) for rows in rows_by_term])
    return PostingLists(
        np.concatenate(rows_by_term), sorted_impacts, offsets, impacts.shape[1]
    )


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 10**6), st.integers(1, 12), st.integers(1, 5), st.integers(1, 20))
def test_score_intervals_converge_to_exact_scores_and_break_ties(
    seed, k, impact_levels, min_score
):
    rng = np.random.default_rng(seed)
    shape = rng.integers(1, 7), rng.integers(1, 900)
    has_posting = rng.random(shape) < rng.random((shape[0], 1))
    impacts = rng.integers(1, impact_levels + 1, shape) * has_posting
    impacts[:, -1] += 1
    weights = rng.integers(0, 4, shape[0])
    scores = weights @ impacts
    expected_rows = sorted(
        row
        for row in np.argsort(-scores, kind="stable")[:k]
        if scores[row] >= min_score
    )
    top_k = build_posting_lists(impacts).best(
        np.arange(shape[0]), weights, k, min_score
    )
    assert (top_k.rows.tolist(), top_k.scores.tolist()) == (
        expected_rows,
        scores[expected_rows].tolist(),
    )


def test_search_terminates_early_once_top_k_is_final():
    impacts = np.random.default_rng(0).integers(1, 100, (3, 50_000))
    impacts[:, 7:17] += 1000
    posting_lists = build_posting_lists(impacts)
    query_args = (np.arange(3), np.ones(3, np.int64), 10)
    top_k = posting_lists.best(*query_args)
    assert top_k.rows.tolist() == list(range(7, 17)) and top_k.postings_read < 500
    pruned_top_k = posting_lists.best(*query_args, bar=10_000)
    assert not len(pruned_top_k.rows) and pruned_top_k.postings_read < 500


@pytest.mark.parametrize(
    "scoring, count, shard_postings, block_bytes",
    [
        (Bm25(), 10, 10**6, 10**6),
        (Bm25(12, 30), 3, 700, 900),
        (Bm25(0, 100), 250, 2_000, 10**6),
    ],
)
def test_ranking_matches_brute_force(
    spark, scoring, count, shard_postings, block_bytes
):
    index = build_impact_index(
        create_documents_df(spark, DOCUMENT_ROWS), scoring, shard_postings
    )
    ranked_df = ranked_search(
        index, create_queries_df(spark, QUERY_ROWS), count, block_bytes
    )
    assert_rows_equal(
        ranked_df, plain.bm25_top_k(DOCUMENT_ROWS, QUERY_ROWS, count, **vars(scoring))
    )


def test_posting_lists_are_sorted_by_impact_and_common_terms_are_sharded(spark):
    index = build_impact_index(
        create_documents_df(spark, DOCUMENT_ROWS[:400]), shard_postings=500
    )
    posting_lists = index.table.filter("term = binary('w1')").collect()
    assert len(posting_lists) > 8 and max(row.holders for row in posting_lists) < 100
    assert all(
        (np.diff(np.frombuffer(row.impacts, POSTING_TYPE)) <= 0).all()
        for row in posting_lists
    )


def test_length_normalization_is_exact_for_huge_corpus():
    assert Bm25().dampers(np.array([10**8]), 10**11, 10**14).tolist() == [
        8 * (25 + 75 * 10**5)
    ]


@pytest.mark.parametrize(
    "rows, asked", [([], 3), ([(1, None), (2, "?")], 3), ([(1, "w1")], 0)]
)
def test_empty_index_or_no_queries_returns_no_results(spark, rows, asked):
    queries_df = create_queries_df(spark, QUERY_ROWS).limit(asked)
    ranked_df = ranked_search(
        build_impact_index(create_documents_df(spark, rows)), queries_df
    )
    assert (
        ranked_df.columns == ["item_id", "rank", "doc_id", "score"]
        and ranked_df.isEmpty()
    )
