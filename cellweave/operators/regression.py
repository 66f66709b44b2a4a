"""Regularized least squares with a sparse, very wide design matrix."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from cellweave.functions.arithmetic import squared
from cellweave.operators.entries import COORDINATES, sum_entries
from cellweave.operators.packed_products import times
from cellweave.operators.vectors import filter_valid_vector_rows
from cellweave.plans.iteration import MAX_STEPS, ConvergenceError
from cellweave.plans.packing import Packing, Parts, packed, per_part
from cellweave.plans.scratch import write_with_metrics, staged
from cellweave.plans.skew import skew_safe_lookup_join


def fit_ridge_regression(
    a: DataFrame, labels: DataFrame, penalty: float = 10.0, tolerance: float = 0.01
) -> DataFrame:
    """Fit a ``weight`` per column of A that minimizes squared error plus ``penalty`` times |w|^2.

    Each row ``(idx, val)`` of ``labels`` is one example whose features are row ``idx`` of A. The
    final loss is within a relative ``tolerance`` of the optimum.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive.")
    labels = filter_valid_vector_rows(labels)
    label_stats = labels.groupBy(col("idx").alias("row_idx")).agg(
        count("*").alias("examples"), F.sum("val").alias("label_sum")
    )
    cells = staged(sum_entries(a))
    # A row shared by k examples is weighted by sqrt(k).
    design_matrix = staged(
        skew_safe_lookup_join(cells, label_stats, ["row_idx"]).selectExpr(
            *COORDINATES, "val * sqrt(examples) AS val", "val * label_sum AS pull"
        )
    )
    initial_loss = labels.agg(F.sum(squared("val"))).first()[0] or 0.0
    system = design_matrix.groupBy(col("col_idx").alias("idx")).agg(
        F.sum("pull").alias("residual"),
        (F.sum(squared("val")) + penalty).alias("scale"),
    )
    system, metrics = write_with_metrics(staged, system, scale=avg("scale"))
    # Precondition only large-norm columns; scaling all would spread out the many equal eigenvalues.
    min_scale = 4 * (metrics["scale"] or penalty)
    with packed(design_matrix) as packing:
        packed_system = per_part(
            lambda part: (part[0], np.maximum(part[1], min_scale)),
            packing.vectors(system),
        )
        weights = _solve_conjugate_gradient(
            packing, penalty, packed_system, initial_loss, tolerance
        )
        weights = packing.table(weights, "col_idx long, weight double")
    col_indices = cells.select("col_idx").distinct()
    return col_indices.join(weights, "col_idx", "left").fillna(0.0, "weight")


def _solve_conjugate_gradient(
    packing: Packing, penalty: float, system: Parts, loss: float, tolerance: float
) -> Parts:
    """Solve (A'A + penalty) w = ``residual``, preconditioned by the diagonal ``scale``.

    All inner products of an iteration are computed in one pass. The stopping criterion uses
    |residual|^2 / penalty, an upper bound on how far the loss is above its minimum.
    """

    def init_state(system: tuple) -> np.ndarray:
        residual, scale = system
        return np.array([residual, scale, np.zeros_like(scale), residual / scale])

    def append_matvec(state: np.ndarray, gram_product: np.ndarray) -> np.ndarray:
        return np.vstack([state, gram_product + penalty * state[-1]])

    def compute_inner_products(state: np.ndarray) -> list[float]:
        residual, scale, _, direction, matvec = state
        # The updated residual's squared norm is quadratic in the step size, with these coefficients.
        coefficients = np.array(
            [residual * residual, -2 * residual * matvec, matvec * matvec]
        )
        return [
            direction @ matvec,
            *(coefficients / scale).sum(axis=1),
            *coefficients.sum(axis=1),
        ]

    def update_state(alpha: float, beta: float, state: np.ndarray) -> np.ndarray:
        residual, scale, weight, direction, matvec = state
        residual = residual - alpha * matvec
        weight = weight + alpha * direction
        return np.array([residual, scale, weight, residual / scale + beta * direction])

    (features,), state = packing.matrices, per_part(init_state, system)
    for _ in range(MAX_STEPS):
        projected_direction = times(
            packing, features, per_part(lambda part: part[-1:], state)
        )
        state = per_part(
            append_matvec,
            state,
            times(packing, features, projected_direction, transposed=True),
        )
        curvature, *sums = packing.settle(state, compute_inner_products).sum(axis=0)
        if not curvature:
            break
        alpha = sums[0] / curvature
        preconditioned_sq_norm, residual_sq_norm = np.reshape(sums, (2, 3)) @ [
            1.0,
            alpha,
            alpha * alpha,
        ]
        state = per_part(
            partial(update_state, alpha, preconditioned_sq_norm / sums[0]), state
        )
        loss = loss - alpha * sums[0]
        optimality_gap = residual_sq_norm / penalty
        if optimality_gap <= tolerance * (loss - optimality_gap):
            break
    else:
        raise ConvergenceError("The regression weights did not settle.")
    return per_part(lambda part: part[2:3], state)
