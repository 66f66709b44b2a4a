"""Low-rank matrix completion with automatic rank selection.

Row and column factors are updated alternately. Each row or column has a ``factors`` array whose
last element is its bias. Its normal equations are plain sums over its cells, so even a hot key can
be reduced through partial aggregation.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    expr,
    isnull,
    lit,
    percentile_approx,
    stddev_pop,
    when,
)

from cellweave.functions.randomness import DEFAULT_SEED, random_bits
from cellweave.operators.entries import COORDINATES, join_on_axes, transpose
from cellweave.operators.panels import column_names, random_columns
from cellweave.plans.iteration import (
    MAX_STEPS,
    ConvergenceError,
    PinnedMatrix,
    checkpoint_with_sums,
    iteration,
)
from cellweave.plans.scratch import staged_with_count
from cellweave.plans.skew import HotKeys

# One of this many folds of the observed cells is held out for rank selection.
_VALIDATION_FOLDS = 10
# Tripling the rank must reduce validation loss by this fraction of the median baseline's loss.
_MIN_IMPROVEMENT = 0.02
# Floor the loss at this fraction of the median baseline's, so near-exact fits also converge.
_SMALL_LOSS_THRESHOLD = 0.1
# A cell gets half weight at this multiple of the typical residual of the row or column being fit.
_HALF_WEIGHT_RESIDUAL = 3.0
_MIN_PASSES = 3
_MIN_RIDGE_PENALTY = 1e-9
_MAX_VALUES_PER_BATCH = 1 << 21


class _Model(NamedTuple):
    rank: int
    rows: DataFrame
    cols: DataFrame
    validation_loss: float = math.inf


def complete_matrix(
    observed: DataFrame,
    queries: DataFrame,
    initial_rank: int = 3,
    penalty: float = 1.5,
    tolerance: float = 0.03,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a low-rank model to the ``observed`` cells and add a ``predicted`` column to ``queries``.

    The model is the median, plus row and column biases, plus the inner product of the row and
    column factors. The rank starts at ``initial_rank`` and triples while the loss on a 10% holdout
    set keeps improving. The best model is then refit on all observed cells.

    Alternating least squares runs until the relative loss improvement per iteration falls below
    ``tolerance``. Cells with residuals far above the rest of their row or column are downweighted,
    so the fit is robust to outliers but still captures whole rows or columns of large values.

    A row or column with no observed cells has zero bias and factors. If both the row and the
    column are unseen, the prediction is the mean.
    """
    if initial_rank < 1 or penalty <= 0:
        raise ValueError("first_rank and penalty must be positive.")
    observed, count = staged_with_count(observed)
    if not count:
        return queries.withColumn("predicted", lit(0.0))
    mean, median, scale = _estimate_location_and_scale(observed)
    cells = observed.select(
        *COORDINATES,
        ((col("val") - median) / scale).alias("val"),
        (random_bits(seed, "fold", *COORDINATES) % _VALIDATION_FOLDS == 0).alias(
            "aside"
        ),
    )
    loss_exprs = (
        f"sum(if({split}, log1p(val * val), 0))" for split in ("aside", "NOT aside")
    )
    holdout_loss, train_loss = cells.selectExpr(*loss_exprs).first()
    min_gain = _MIN_IMPROVEMENT * holdout_loss
    loss_floor = _SMALL_LOSS_THRESHOLD * train_loss
    with iteration(observed.sparkSession, count) as loop:
        to_rows = loop.pin(cells)
        to_cols = loop.pin(transpose(cells))
        fitter = _ModelFitter(to_rows, to_cols, penalty, tolerance, loss_floor, seed)
        model = fitter.fit(fitter.widen(fitter.blank(), initial_rank))
        while model.validation_loss > min_gain > 0:
            candidate = fitter.fit(fitter.widen(model, 3 * model.rank))
            if candidate.validation_loss > model.validation_loss - min_gain:
                break
            model = candidate
        model = fitter.fit(model, validating=False)

    row_factors = loop.leave(model.rows).selectExpr(
        "idx AS row_idx", "factors AS of_row"
    )
    col_factors = loop.leave(model.cols).selectExpr(
        "idx AS col_idx", "factors AS of_col"
    )
    terms = [
        f"of_row[{model.rank}]",
        f"of_col[{model.rank}]",
        f"aggregate(sequence(0, {model.rank - 1}), 0D, (dot, at) -> dot + of_row[at] * of_col[at])",
    ]
    fitted = expr(" + ".join(f"coalesce({term}, 0)" for term in terms))
    is_unseen = isnull("of_row") & isnull("of_col")
    predicted = (
        when(is_unseen, mean).otherwise(median + scale * fitted).alias("predicted")
    )
    return join_on_axes(queries, row_factors, col_factors, "left").select(
        *queries.columns, predicted
    )


def _estimate_location_and_scale(cells: DataFrame) -> tuple[float, float, float]:
    """Return the mean, median and a quantile-based scale, falling back to the stddev, then 1."""
    quantiles_expr = percentile_approx("val", [0.16, 0.5, 0.84])
    mean, stddev, quantiles = cells.agg(
        avg("val"), stddev_pop("val"), quantiles_expr
    ).first()
    low, median, high = quantiles
    return mean, median, (high - low) / 2 or stddev or 1.0


class _ModelFitter(NamedTuple):
    """Hyperparameters and observed cells, pinned for both row and column updates."""

    to_rows: PinnedMatrix
    to_cols: PinnedMatrix
    penalty: float
    tolerance: float
    small_loss: float
    seed: int

    def blank(self) -> _Model:
        """Return a rank-0, zero-bias model whose ``usual`` residual is the typical magnitude."""
        # Use the geometric mean because it is robust to outliers.
        scale = expr("exp(avg(ln(greatest(abs(val), 1D)))) AS usual")
        sides = (
            matrix.links.groupBy("idx").agg(scale)
            for matrix in (self.to_cols, self.to_rows)
        )
        return _Model(0, *(side.withColumn("factors", lit([0.0])) for side in sides))

    def widen(self, model: _Model, rank: int) -> _Model:
        """Increase the rank by adding zero row and random column factors, keeping predictions."""
        new_names = column_names("f", rank)[model.rank :]
        noise = [value - 0.5 for value in random_columns(new_names, self.seed).values()]
        rows = model.rows.withColumn(
            "factors", concat(lit([0.0] * len(new_names)), "factors")
        )
        cols = model.cols.withColumn("factors", concat(array(*noise), "factors"))
        return _Model(rank, rows, cols)

    def fit(self, model: _Model, validating: bool = True) -> _Model:
        """Train the model to convergence, excluding the holdout cells if ``validating``."""
        rank, rows, cols, loss = *model[:3], math.inf
        for step in range(1, MAX_STEPS):
            prev_loss = loss
            rows, _ = self._refit(
                self.to_rows, self.to_cols.hot, rows, cols, rank, validating
            )
            cols, losses = self._refit(
                self.to_cols, self.to_rows.hot, cols, rows, rank, validating
            )
            loss, validation_loss = losses
            can_stop = step >= _MIN_PASSES or not validating
            if can_stop and prev_loss - loss <= self.tolerance * max(
                loss, self.small_loss
            ):
                return _Model(rank, rows, cols, validation_loss)
        raise ConvergenceError("The completion model did not settle.")

    def _refit(
        self,
        matrix: PinnedMatrix,
        hot_keys: HotKeys,
        current_factors: DataFrame,
        fixed_factors: DataFrame,
        rank: int,
        validating: bool,
    ) -> tuple[DataFrame, list[float]]:
        """Solve for one side's factors; also return pre-update training and validation losses."""
        size, penalty = rank + 1, float(self.penalty)

        def to_ndarray(arrays: pa.ListArray) -> np.ndarray:
            return arrays.flatten().to_numpy().reshape(len(arrays), -1)

        def compute_terms(cells: pa.RecordBatch) -> np.ndarray:
            fixed = to_ndarray(cells["theirs"])
            holdout = cells["aside"].to_numpy(False) & validating
            features = np.column_stack([fixed[:, :-1], np.ones(len(fixed))])
            values = cells["val"].to_numpy()
            target = values - fixed[:, -1]
            error = np.abs(
                target - (features * to_ndarray(cells["factors"])).sum(axis=1)
            )
            weight = ~holdout / (
                1 + (error / cells["usual"].to_numpy() / _HALF_WEIGHT_RESIDUAL) ** 2
            )
            terms = np.einsum(
                "c,ci,cj->cij", weight, features, np.column_stack([features, target])
            )
            loss = np.log1p(error * error)
            log_magnitudes = np.log(np.maximum([abs(values), error], 1))
            stats = [
                np.ones(len(error)),
                *log_magnitudes,
                loss * ~holdout,
                loss * holdout,
            ]
            return np.column_stack([*stats, terms.reshape(len(error), -1)])

        def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in merge_partial_sums(batches):
                stats, systems = np.hsplit(to_ndarray(batch["sums"]), [5])
                counts, log_values, log_errors, loss, validation_loss = stats.T
                gram, rhs = np.dsplit(systems.reshape(-1, size, size + 1), [size])
                # Large values need large factors, so scale the penalty per row or column.
                ridges = np.multiply.outer(
                    penalty * np.exp(-2 * log_values / counts), np.eye(size)
                )
                ridges += _MIN_RIDGE_PENALTY * (1 + gram) * np.eye(size)
                solution = np.linalg.solve(gram + ridges, rhs).ravel()
                factors = pa.ListArray.from_arrays(
                    np.arange(0, solution.size + 1, size), solution
                )
                columns = [
                    batch["idx"],
                    np.exp(log_errors / counts),
                    factors,
                    loss,
                    validation_loss,
                ]
                yield pa.record_batch(
                    columns, ["idx", "usual", "factors", "loss", "aside_loss"]
                )

        batch_size = max(1, _MAX_VALUES_PER_BATCH // size**2)
        merge_partial_sums = _make_partition_aggregator(
            lambda batch: to_ndarray(batch["sums"]), batch_size
        )
        joined = matrix.meet(fixed_factors.select("idx", "factors")).selectExpr(
            "target AS idx", "idx AS at", "val", "aside", "factors AS theirs"
        )
        schema = "idx long, usual double, factors array<double>, loss double, aside_loss double"
        fitted = (
            hot_keys.join(joined, current_factors)
            .mapInArrow(
                _make_partition_aggregator(compute_terms, batch_size),
                "idx long, sums array<double>",
            )
            .repartition("idx")
            .sortWithinPartitions("idx")
            .mapInArrow(solve, schema)
        )
        regularization = (
            f"{penalty}D * log1p(aggregate(factors, 0D, (sum, x) -> sum + x * x))"
        )
        fitted, losses = checkpoint_with_sums(
            fitted, [f"loss + {regularization}", "aside_loss"]
        )
        return fitted.drop("loss", "aside_loss"), losses


def _make_partition_aggregator(
    get_values: Callable[[pa.RecordBatch], np.ndarray], batch_size: int
) -> Callable:
    """Build a partition function that sums value vectors over consecutive rows of equal ``idx``."""

    def to_batch(idx: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        arrays = pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, sums.shape[1]), sums.ravel()
        )
        return pa.record_batch({"idx": idx, "sums": arrays})

    def sum_by_idx(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_run = None
        for chunk in (
            x[i : i + batch_size] for x in batches for i in range(0, len(x), batch_size)
        ):
            idx = chunk["idx"].to_numpy()
            values = get_values(chunk)
            if last_run:
                idx = np.append(last_run[0], idx)
                values = np.vstack([last_run[1], values])
            run_starts = np.flatnonzero(np.append(True, idx[1:] != idx[:-1]))
            idx = idx[run_starts]
            sums = np.add.reduceat(values, run_starts)
            if len(idx) > 1:
                yield to_batch(idx[:-1], sums[:-1])
            last_run = idx[-1:], sums[-1:]
        if last_run:
            yield to_batch(*last_run)

    return sum_by_idx
