"""Tests that compare estimates, samples and models with exact results."""

import itertools
import math

import numpy as np
import pytest

from cellweave.operators import models
from cellweave.queries import history
from cellweave.sources.tables import read_table
from tests.support import create_df, collect_sorted_rows, read_table_rows


def operand_rows(data_dir):
    return [read_table_rows(data_dir, name) for name in ("matrix_a", "matrix_b")]


def assert_pruned(retained_rows, cells):
    retained = {(i, j): val for i, j, val in retained_rows}
    squares = sorted(val**2 for val in cells.values())
    squared_norm = sum(squares)
    min_retained = sum(
        100 * dropped > squared_norm for dropped in itertools.accumulate(squares)
    )
    assert retained.items() <= cells.items()
    assert (
        100 * (squared_norm - sum(val**2 for val in retained.values())) <= squared_norm
    )
    assert len(retained_rows) <= min_retained + 1


def test_runtime_model_matches_least_squares_power_law(spark, sample_dir):
    runs = read_table(spark, sample_dir, "run_results")
    training, held_out = models.train_test_split(
        runs, ["n", "nodes", "a_ct", "b_ct", "elap_sec"]
    )
    training, actual = collect_sorted_rows(training), collect_sorted_rows(
        history.runtime_model(spark, sample_dir)
    )
    assert [row[:-1] for row in actual] == collect_sorted_rows(held_out) != []

    def build_features(rows):
        return np.log(
            [(math.e, n, nodes, a_ct + b_ct) for _, n, nodes, a_ct, b_ct, *_ in rows]
        )

    coefficients = np.linalg.lstsq(
        build_features(training), np.log([row[5] for row in training])
    )[0]
    assert [row[-1] for row in actual] == pytest.approx(
        np.exp(build_features(actual) @ coefficients)
    )


def test_models_handle_invalid_constant_and_empty_training_data(spark):
    schema = "time_ms long, n long, nodes long, a_ct long, b_ct long, c_ct long, elap_sec double"
    rows = [
        (1, 4, 1, 8, 8, 99, 2.0),
        (2, 4, 1, 8, 8, 99, 8.0),
        (-5, 4, 2, 9, 9, 1, 1.0),
    ]
    rows += [(3, 4, 1, 8, 8, 1, seconds) for seconds in (None, 0.0, math.nan, math.inf)]
    runs = create_df(spark, rows + rows[:1], schema)
    training, held_out = models.train_test_split(runs, runs.columns[1:])
    for examples, expected in (training, [4, 16]), (training.limit(0), [1, 1]):
        predictions = held_out.select(
            models.fit_runtime(examples), models.fit_fill_in(examples)
        )
        assert collect_sorted_rows(predictions) == [pytest.approx(expected)]


def test_fill_in_model_on_held_out_runs(spark, sample_dir):
    predictions = history.fill_in_model(spark, sample_dir).collect()
    assert all(0 < run.predicted_ct <= run.n**2 for run in predictions)
    assert (
        np.median([abs(run.predicted_ct / run.c_ct - 1) for run in predictions]) <= 0.05
    )
