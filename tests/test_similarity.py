"""Test column similarity when a dense row makes every pair of columns overlap."""

import random

import pytest

from cellweave.operators import similarity
from cellweave.operators.similarity import find_nearest_columns, find_similar_columns
from tests.awkward import write_tables
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def dense_row_dir(tmp_path_factory):
    randint = random.Random(5).randint
    entries = [(0, col, randint(-4, 4)) for col in range(400)]
    entries += [(1, col, randint(-4, 4)) for col in range(0, 400, 9)]
    entries += [(randint(2, 150), randint(30, 430), randint(-4, 4)) for _ in range(500)]
    # Give the lowest-index columns normalized weights that round to 1, creating ties.
    entries += [entry for col in (-1, -2) for entry in ((0, col, 10**6), (col, col, 1))]
    return write_tables(
        tmp_path_factory.mktemp("dense"), {"matrix_a": entries + [(0, None, 1)]}
    )


def test_similarity_avoids_materializing_all_pairs_for_dense_row(spark):
    size = 60_000
    duplicate_columns_df = spark.range(size).selectExpr(
        "stack(2, -1L, 2L, id div 2, 3L) AS (row_idx, val)", "id AS col_idx"
    )
    pairs = find_similar_columns(duplicate_columns_df).select("col_idx", "other_idx")
    assert collect_sorted_rows(pairs) == [(col, col + 1) for col in range(0, size, 2)]
    nearest = find_nearest_columns(duplicate_columns_df, count=3).filter(
        "col_idx = 500"
    )
    assert collect_sorted_rows(nearest.select("place", "neighbor_idx")) == [
        (1, 501),
        (2, 0),
        (3, 1),
    ]
