"""Low-rank factorization of a sparse matrix using alternating row and column updates."""

import math
import warnings
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, greatest, lit

from cellweave.functions.randomness import DEFAULT_SEED
from cellweave.operators.entries import (
    sum_entries_keeping_zeros,
    union_with_tag,
    transpose,
)
from cellweave.operators.panels import (
    column_names,
    dot,
    inner_products,
    random_columns,
    recombine,
    weighted_sum,
)
from cellweave.operators.spectral import compute_leading_eigenvectors
from cellweave.plans.iteration import (
    MAX_STEPS,
    ConvergenceError,
    PinnedMatrix,
    checkpoint_with_sums,
    iteration,
    with_parameters,
)
from cellweave.plans.scratch import checkpointed, staged_with_count

# Coordinate descent sweeps per matrix multiplication; sweeps are cheap by comparison.
_SWEEPS = 3

# The baseline singular values used to evaluate a fit may be underestimated by this fraction.
_BASELINE_TOLERANCE = 0.015
# The convergence tolerance is divided by this factor while a fit is below its goal.
_PATIENCE = 40


def factorize_nonnegative(
    w: DataFrame,
    rank: int = 4,
    tolerance: float = 0.004,
    goal: float = 0.9,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute non-negative ``factors`` per ``axis`` and ``idx`` whose product approximates |W|.

    Missing cells are treated as 0. Hierarchical alternating least squares (HALS) is initialized
    from the singular vectors and runs until the relative gain in explained sum of squares falls
    below ``tolerance``. If a fit explains less than the fraction ``goal`` of what the truncated SVD
    does, other initializations are tried. Some matrices cannot reach the goal; the best fit is
    then returned with a warning.
    """
    cells, count = staged_with_count(
        sum_entries_keeping_zeros(w).withColumn("val", F.abs("val"))
    )
    if not count:
        return cells.selectExpr(
            "'row' AS axis", "row_idx AS idx", "array(0D) AS factors"
        )
    names, fits = column_names("f", rank), []
    with iteration(w.sparkSession, count) as loop:
        to_rows = loop.pin(cells)
        to_cols = loop.pin(transpose(cells))
        eigenvectors, eigenvalues = compute_leading_eigenvectors(
            to_rows, to_cols, rank, _BASELINE_TOLERANCE, seed
        )
        min_explained = goal * eigenvalues.sum() * (1 + _BASELINE_TOLERANCE)
        for cols in _generate_initial_factors(
            eigenvectors, eigenvalues, names, 1e-3 / math.sqrt(count), seed
        ):
            fits.append(
                _fit_alternating(to_rows, to_cols, cols, tolerance, min_explained)
            )
            if fits[-1][0] >= min_explained:
                break
    explained, factors = max(fits, key=lambda fit: fit[0])
    if explained < min_explained:
        ratio = explained / eigenvalues.sum()
        warnings.warn(
            f"The factors explain only {ratio:.1%} of what signed ones do.",
            stacklevel=2,
        )
    return loop.leave(factors.select("axis", "idx", array(*names).alias("factors")))


def _generate_initial_factors(
    eigenvectors: DataFrame,
    eigenvalues: np.ndarray,
    names: Sequence[str],
    noise_scale: float,
    seed: int,
) -> Iterator[DataFrame]:
    """Yield initial column factors: positive parts of singular vector combinations, plus noise.

    The first candidate anchors each factor to one of the most distinctive columns, which separates
    blocks of equal weight. The other two use the singular vectors directly, with opposite signs.
    """
    vector_names = eigenvectors.columns[1:]
    anchors, projection = [], np.diag(
        np.sqrt(np.maximum(eigenvalues / (eigenvalues[0] or 1), 1e-6))
    )
    for _ in vector_names:
        residuals = [
            weighted_sum(vector_names, coefficients) for coefficients in projection.T
        ]
        anchors.append(
            eigenvectors.orderBy(expr(dot(residuals, residuals)).desc(), "idx").first()[
                1:
            ]
        )
        residual = anchors[-1] @ projection
        projection = projection - np.outer(projection @ residual, residual) / (
            residual @ residual
        )
    signs = np.diag(np.copysign(1, np.diag(anchors)))
    noise = {
        name: noise_scale * value for name, value in random_columns(names, seed).items()
    }
    for weights in (np.linalg.pinv(anchors), signs, -signs):
        weights = (
            weights
            / np.linalg.norm(weights, axis=0)
            @ np.eye(len(vector_names), len(names))
        )
        positive = {name: greatest(name, lit(0.0)) + noise[name] for name in names}
        yield checkpointed(
            recombine(eigenvectors, vector_names, weights, names).withColumns(positive)
        )


def _fit_alternating(
    to_rows: PinnedMatrix,
    to_cols: PinnedMatrix,
    cols: DataFrame,
    tolerance: float,
    min_explained: float,
) -> tuple[float, DataFrame]:
    """Fit from initial column factors; return the explained sum of squares and all factors."""
    names = cols.columns[1:]
    rows = (
        to_cols.links.select("idx")
        .distinct()
        .withColumns(dict.fromkeys(names, lit(0.0)))
    )
    col_gram = inner_products(cols, names)
    explained = 0.0
    for _ in range(MAX_STEPS):
        rows, row_gram, _ = _update_factors(rows, to_rows.times(cols), col_gram)
        cols, col_gram, cross_term = _update_factors(
            cols, to_cols.times(rows), row_gram
        )
        prev_explained = explained
        explained = 2 * cross_term - (row_gram * col_gram).sum()
        tolerance_divisor = 1 if explained >= min_explained else _PATIENCE
        if (explained - prev_explained) * tolerance_divisor <= tolerance * explained:
            return explained, union_with_tag("axis", {"row": rows, "col": cols})
    raise ConvergenceError("The non-negative factors did not settle.")


def _update_factors(
    factors: DataFrame, rhs: DataFrame, fixed_gram: np.ndarray
) -> tuple[DataFrame, np.ndarray, float]:
    """Update one side, given ``rhs`` (the matrix times the fixed side) and the fixed Gram matrix.

    Returns the new factors, their Gram matrix, and their inner product with ``rhs``.
    """
    names = factors.columns[1:]
    rhs_names = column_names("pull", len(names))
    joined = factors.join(rhs.toDF("idx", *rhs_names), "idx")
    state = with_parameters(joined, fixed_gram.ravel())
    for i in [*np.flatnonzero(np.diag(fixed_gram))] * _SWEEPS:
        weights = [f"p[{i * len(names) + j}]" for j in range(len(names))]
        residual = f"{rhs_names[i]} - {dot(names, weights)}"
        update_expr = f"greatest(0D, {names[i]} + ({residual}) / {weights[i]})"
        state = state.withColumn(names[i], expr(update_expr))
    state, (cross_term, *gram) = checkpoint_with_sums(
        state.drop("p"),
        [dot(names, rhs_names), *(f"{x} * {y}" for x in names for y in names)],
    )
    return state.select("idx", *names), np.reshape(gram, fixed_gram.shape), cross_term
