"""Test solvers and factorisations against dense linear algebra results."""

import itertools
import math

import numpy as np
import pytest

from cellweave.operators import factors, spectral
from cellweave.operators.completion import complete_matrix
from cellweave.sources.schemas import REAL_ENTRY_SCHEMA
from tests.support import (
    entries_to_cells,
    dense,
    create_df,
    random_entries,
    collect_sorted_rows,
    read_table_rows,
)


def read_vector_rows(data_dir, name):
    return [
        (idx, val)
        for idx, vec_name, val in read_table_rows(data_dir, "vector_cells")
        if vec_name == name and None not in (idx, val) and math.isfinite(val)
    ]


def to_dense_matrix(entries):
    cells = entries_to_cells(entries, keep_zeros=True)
    rows, cols = (sorted(set(axis)) for axis in zip(*cells))
    return dense(cells, rows, cols), rows, cols


def test_spectral_norms_handle_close_singular_values_and_zero_product(spark):
    matrices = {
        "close": create_df(spark, [(i, i + 1, 200 - i) for i in range(6)]),
        "row": create_df(spark, [(1, 1, 1), (1, 2, 1)]),
        "col": create_df(spark, [(1, 1, 1), (2, 1, -1)]),
    }
    norms = spectral.compute_spectral_norms(
        matrices, [["close"], ["row", "col"], ["col", "row"]]
    )
    assert norms == pytest.approx([200, 0, 2], rel=1e-3)


def make_block_diagonal_matrix(spark, size, diagonal_expr, blocks):
    """Build a matrix from ``size`` diagonal entries and constant square blocks of (side, value)."""
    cells = [
        (-100 * block_idx - i, -100 * block_idx - j, float(val))
        for block_idx, (side, val) in enumerate(blocks, start=1)
        for i, j in itertools.product(range(side), repeat=2)
    ]
    diagonal = spark.range(size).selectExpr(
        "id AS row_idx", "id AS col_idx", f"{diagonal_expr} AS val"
    )
    return diagonal.union(create_df(spark, cells, REAL_ENTRY_SCHEMA))


@pytest.mark.parametrize(
    "size, level, seed",
    [
        (10**3, "100", 1),
        (10**3, "100 - id / 10", 2),
        (50_000, "100", 3),
        (10**6, "100", 4),
    ],
)
def test_spectral_norm_finds_dominant_block_in_flat_spectrum(spark, size, level, seed):
    matrix = make_block_diagonal_matrix(spark, size, level, [(2, -50.5)])
    norms = spectral.compute_spectral_norms({"m": matrix}, [["m"]], seed=seed)
    assert norms == pytest.approx([101], rel=1e-3)


@pytest.mark.parametrize("size, level, seed", [(10**3, 3.8, 1), (30_000, 3, 2)])
def test_truncated_svd_finds_top_components_in_flat_spectrum(spark, size, level, seed):
    result = spectral.truncated_svd(
        make_block_diagonal_matrix(spark, size, level, [(2, 2)] * 5), seed=seed
    )
    sigmas = [
        sigma
        for _, sigma in collect_sorted_rows(
            result.select("component", "sigma").distinct()
        )
    ]
    assert np.square(sigmas).sum() >= 0.98 * 5 * 4**2


@pytest.mark.parametrize(
    "blocks", [[(3, 5)] * 4, [(2, 7), (5, 3), (8, 2), (17, 1), (3, 4)]]
)
def test_nmf_prefers_dominant_blocks_to_high_norm_rows_and_columns(spark, blocks):
    matrix = make_block_diagonal_matrix(spark, 10_000, 1, [(1, 10)] * 4 + blocks)
    vectors = {
        row[:2]: row[2]
        for row in collect_sorted_rows(factors.factorize_nonnegative(matrix))
    }
    row_factors, col_factors = (
        np.array([vectors[key] for key in vectors if axis in key])
        for axis in ("row", "col")
    )
    inner_product = sum(
        val * np.dot(vectors["row", i], vectors["col", j])
        for i, j, val in collect_sorted_rows(matrix)
    )
    optimal_gain = sum(sorted((side * val) ** 2 for side, val in blocks)[-4:])
    assert (
        2 * inner_product
        - np.sum(row_factors.T @ row_factors * (col_factors.T @ col_factors))
        >= 0.9 * optimal_gain
    )


def test_nmf_warns_when_fit_goal_is_not_met(spark):
    with pytest.warns(UserWarning, match="explain only 100.0%"):
        factors.factorize_nonnegative(
            create_df(spark, [(1, 1, 2.0)], REAL_ENTRY_SCHEMA), rank=1, goal=1.5
        )


def assert_top_singular_vectors(result, entries):
    matrix, _, cols = to_dense_matrix(entries)
    rank = min(5, len(cols))
    actual = collect_sorted_rows(result)
    assert [row[:2] for row in actual] == list(
        itertools.product(range(1, rank + 1), cols)
    )
    vectors = np.reshape([row[2] for row in actual], (rank, -1)).T
    sigmas = [row[3] for row in actual[:: len(cols)]]
    assert vectors.T @ vectors == pytest.approx(np.eye(rank), abs=1e-6)
    assert sigmas == pytest.approx(
        np.linalg.norm(matrix @ vectors, axis=0), rel=1e-6, abs=1e-9
    )
    assert sigmas == sorted(sigmas, reverse=True)
    assert (
        np.square(sigmas).sum()
        >= 0.98 * np.square(np.linalg.svd(matrix)[1][:rank]).sum()
    )


DEGENERATE_MATRICES = {
    "rank one": [(i, j, i * j / 8) for i in range(1, 4) for j in range(1, 15)],
    "two columns": [(1, 1, 3.0), (2, 2, -4.0), (3, 2, 0.5)],
    "all zero": [(1, j, 0.0) for j in range(7)],
}


@pytest.mark.parametrize("case", DEGENERATE_MATRICES)
def test_truncated_svd_of_degenerate_matrices(spark, case):
    result = spectral.truncated_svd(
        create_df(spark, DEGENERATE_MATRICES[case], REAL_ENTRY_SCHEMA)
    )
    assert_top_singular_vectors(result, DEGENERATE_MATRICES[case])


def assert_nonnegative_fit(result, entries):
    matrix, rows, cols = to_dense_matrix(entries)
    vectors = {(axis, idx): values for axis, idx, values in collect_sorted_rows(result)}
    assert len(vectors) == len(rows) + len(cols) and np.min(list(vectors.values())) >= 0
    fitted = np.inner(
        [vectors["row", i] for i in rows], [vectors["col", j] for j in cols]
    )
    gain = np.square(matrix).sum() - np.square(abs(matrix) - fitted).sum()
    assert gain >= 0.9 * np.square(np.linalg.svd(abs(matrix))[1][:4]).sum()


@pytest.mark.parametrize("case", DEGENERATE_MATRICES)
def test_nmf_of_degenerate_matrices(spark, case):
    result = factors.factorize_nonnegative(
        create_df(spark, DEGENERATE_MATRICES[case], REAL_ENTRY_SCHEMA)
    )
    assert_nonnegative_fit(result, DEGENERATE_MATRICES[case])


def test_nmf_factors_do_not_collapse_onto_dominant_row(spark):
    entries = [(0, j, 3.0) for j in range(1000, 1300)]
    entries += [(i, i // 100, 3.0) for i in range(100, 400)]
    assert_nonnegative_fit(
        factors.factorize_nonnegative(create_df(spark, entries, REAL_ENTRY_SCHEMA)),
        entries,
    )


def test_completion_is_robust_to_single_outlier(spark):
    cells = [
        (i, j, 3 + math.sin(i) * math.cos(j)) for i in range(60) for j in range(60)
    ]
    observed = [(0, 0, 1e6), *(cell for cell in cells if (cell[0] + cell[1]) % 10)]
    holdout = [cell for cell in cells[1:] if (cell[0] + cell[1]) % 10 == 0]
    completed = complete_matrix(
        *(create_df(spark, x, REAL_ENTRY_SCHEMA) for x in (observed, holdout))
    )
    expected, predicted = np.array(
        [row[2:] for row in collect_sorted_rows(completed)]
    ).T
    assert np.linalg.norm(expected - predicted) <= 0.3 * np.linalg.norm(expected - 3)


@pytest.mark.parametrize("axis", [0, 1])
def test_completion_fits_row_or_column_with_much_larger_values(spark, axis):
    cells = [
        (i, j, (3 + math.sin(i) * math.cos(j)) * (30 if (i, j)[axis] == 7 else 1))
        for i, j in itertools.product(range(300), range(60))
    ]
    observed, holdout = (
        [x for x in cells if (sum(x[:2]) % 10 == 0) == is_holdout]
        for is_holdout in (False, True)
    )
    completed = complete_matrix(
        *(create_df(spark, x, REAL_ENTRY_SCHEMA) for x in (observed, holdout))
    )
    expected, predicted = np.array(
        [row[2:] for row in collect_sorted_rows(completed)]
    ).T
    mean = np.mean([val for _, _, val in observed])
    assert np.linalg.norm(expected - predicted) <= 0.3 * np.linalg.norm(expected - mean)


@pytest.mark.parametrize("rank", [3, 8, 20])
def test_completion_selects_sufficient_rank(spark, rank):
    rng = np.random.default_rng(rank)
    matrix = 3 + rng.normal(size=(300, rank)) @ rng.normal(size=(rank, 100))
    cells = [(i, j, float(val)) for (i, j), val in np.ndenumerate(matrix)]
    observed, holdout = (
        [x for x in cells if (sum(x[:2]) % 10 == 0) == is_holdout]
        for is_holdout in (False, True)
    )
    completed = complete_matrix(
        *(create_df(spark, x, REAL_ENTRY_SCHEMA) for x in (observed, holdout))
    )
    expected, predicted = np.array(
        [row[2:] for row in collect_sorted_rows(completed)]
    ).T
    assert np.linalg.norm(expected - predicted) <= 0.1 * np.linalg.norm(expected - 3)


def test_completion_falls_back_to_the_mean_for_unseen_indices(spark, tiny_pieces):
    observed = [
        (*cell, float(val))
        for cell, val in entries_to_cells(random_entries(1, 60, 7)).items()
    ]
    targets_df = create_df(
        spark, [(1, 99), (99, 1), (99, 99)], "row_idx long, col_idx long"
    )
    predictions = collect_sorted_rows(
        complete_matrix(create_df(spark, observed, REAL_ENTRY_SCHEMA), targets_df)
    )
    assert len(predictions) == 3 and all(math.isfinite(row[2]) for row in predictions)
    assert predictions[-1][2] == pytest.approx(np.mean([row[2] for row in observed]))
