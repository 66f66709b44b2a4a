"""Cost models for matrix multiplication, trained on run records."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
)

from cellweave.functions.arithmetic import is_finite

# Exponents are clamped to this magnitude so that exp() returns a finite, positive double.
_MAX_EXPONENT = 700.0


def train_test_split(
    runs: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split distinct examples with finite, positive ``fields`` about 80/20 into train and test."""
    examples = runs.select("time_ms", *fields)
    for name in fields:
        examples = examples.filter(is_finite(name) & (col(name) > 0))
    is_test = col("time_ms") % 5 == 0
    return examples.filter(~is_test).distinct(), examples.filter(is_test).distinct()


def fit_runtime(examples: DataFrame) -> Column:
    """Fit a runtime model and return an expression that predicts ``elap_sec``.

    The model is a power law in matrix size, cluster size and operand entry count, fitted by log-log
    least squares from covariances computed in one pass. It predicts 1 if there are no examples.
    """
    num_entries = col("a_ct").cast("double") + col("b_ct")
    features = [log("n"), log("nodes"), log(num_entries)]
    variables = [*features, log("elap_sec")]
    count, means, covariances = examples.agg(
        F.count("*"),
        array(*map(avg, variables)),
        array(*(array(*(covar_pop(x, y) for y in variables)) for x in features)),
    ).first()
    if not count:
        return lit(1.0)
    normal_equations = np.array(covariances)
    coefficients = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-12
    )[0].tolist()
    log_prediction = means[-1] + sum(
        coef * (x - mean) for coef, x, mean in zip(coefficients, features, means)
    )
    return exp(greatest(lit(-_MAX_EXPONENT), least(lit(_MAX_EXPONENT), log_prediction)))


def fit_fill_in(examples: DataFrame) -> Column:
    """Fit a fill-in model and return an expression that predicts ``c_ct``.

    The expected cell count for uniformly random operands is scaled by the examples' median ratio
    of actual to expected count. This accounts for cancellation and skewed operands, and is robust
    to outliers. The model predicts 1 if there are no examples.
    """
    n = col("n").cast("double")
    expected_cells = -n * n * expm1(-(col("a_ct") / n) * (col("b_ct") / n) / n)
    median_ratio = examples.agg(
        percentile_approx(col("c_ct") / expected_cells, 0.5)
    ).first()[0]
    return (
        lit(1.0)
        if median_ratio is None
        else least(n * n, median_ratio * expected_cells)
    )
