"""The largest singular values of a matrix and the corresponding singular vectors."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from cellweave.functions.arithmetic import euclidean_norm
from cellweave.functions.randomness import DEFAULT_SEED, random_bits, random_fraction
from cellweave.operators import packed_products
from cellweave.operators.entries import (
    explode_axes,
    sum_entries_keeping_zeros,
    sum_entries,
    transpose,
)
from cellweave.operators.panels import (
    column_names,
    inner_products,
    orthonormalizer,
    random_columns,
    recombine,
)
from cellweave.plans.iteration import (
    MAX_STEPS,
    ConvergenceError,
    PinnedMatrix,
    checkpoint_with_sums,
    iteration,
    with_parameters,
)
from cellweave.plans.packing import Packing, Parts, packed, per_part
from cellweave.plans.parallelism import run_concurrently
from cellweave.plans.scratch import checkpointed, staged, staged_with_count

# Extra basis vectors that speed up convergence of the requested ones.
_OVERSAMPLING = 5

# Probability, over the random start vector, that a norm's error exceeds its tolerance.
_FAILURE_PROBABILITY = 1e-4
# Cancellation limits a norm derived from a difference of squares to this relative accuracy.
_CANCELLATION_TOLERANCE = 1e-7

# Required amplification of any missed eigenvector relative to a retained one.
_TARGET_AMPLIFICATION = 30
# Maximum degree of one filter, and its maximum amplification of one direction over another.
_MAX_DEGREE, _MAX_STRETCH = 16, 1e4
# Shifts the Chebyshev polynomial away from zero so that filtering preserves the subspace's rank.
_DAMPING_MARGIN = 1.1


def compute_spectral_norms(
    matrices: Mapping[str, DataFrame],
    products: Sequence[Sequence[str]],
    tolerance: float = 9e-4,
    seed: int = DEFAULT_SEED,
) -> list[float]:
    """Estimate the spectral norm of each product of named ``matrices`` without materializing it.

    ``compute_spectral_norms({"a": a, "b": b}, [["a"], ["a", "b"]])`` returns the norms of A and
    A*B. For any spectrum, the relative underestimate is at most ``tolerance``, except for one seed
    in 10,000.
    """
    spark = next(iter(matrices.values())).sparkSession
    staging_actions = [
        partial(staged, sum_entries(matrix)) for matrix in matrices.values()
    ]
    cells_by_name = dict(zip(matrices, run_concurrently(spark, staging_actions)))
    initial_value = random_fraction(random_bits(seed, "start", "idx")) - 0.5
    with packed(*cells_by_name.values()) as packing:
        packed_by_name = dict(zip(cells_by_name, packing.matrices))

        def estimate_norm(factors: Sequence[str]) -> float:
            col_indices = (
                cells_by_name[factors[-1]].selectExpr("col_idx AS idx").distinct()
            )
            initial_vector = col_indices.select(
                "idx", initial_value.alias("current"), lit(1).alias("counted")
            )
            with packing.branch() as loop:
                eigenvalue = _estimate_top_eigenvalue(
                    loop,
                    [*map(packed_by_name.get, factors)],
                    initial_vector,
                    2 * tolerance,
                )
            lower_bound = (
                _max_row_or_column_norm(cells_by_name[factors[0]])
                if len(factors) == 1
                else 0.0
            )
            return max(math.sqrt(eigenvalue), lower_bound)

        return run_concurrently(
            spark, [partial(estimate_norm, factors) for factors in products]
        )


def _max_row_or_column_norm(cells: DataFrame) -> float:
    norms = (
        explode_axes(cells)
        .groupBy("axis", "idx")
        .agg(euclidean_norm("val").alias("norm"))
    )
    return norms.agg(F.max("norm")).first()[0] or 0.0


def _estimate_top_eigenvalue(
    loop: Packing, factors: Sequence[Parts], initial_vector: DataFrame, tolerance: float
) -> float:
    """Estimate the top eigenvalue of M'M by Lanczos iteration, with M the product of ``factors``.

    The state holds the last two basis vectors, and the operator's projection onto the full basis
    is tridiagonal. The next unit basis vector is a known polynomial of the operator applied to the
    initial vector. An eigenvalue is ruled out wherever that polynomial would amplify even a nearly
    orthogonal initial vector beyond unit norm (van Dorsselaer et al., 2000).
    """

    def compute_inner_products(state: np.ndarray) -> list[float]:
        current, _, image = state
        return [current @ current, current @ image, image @ image]

    def lanczos_step(alpha: float, beta: float, state: np.ndarray) -> np.ndarray:
        current, previous, image = state
        next_vector = (image - alpha * current) / beta - beta * previous
        return np.array([next_vector, current / beta])

    state = loop.vectors(initial_vector)
    dimension = loop.settle(state, lambda block: block[1].sum()).sum()
    state = per_part(lambda block: np.array([block[0], np.zeros_like(block[0])]), state)
    alphas, betas, top_eigenvalue = [], [], 0.0
    for _ in range(MAX_STEPS):
        image = per_part(lambda block: block[:1], state)
        for matrix in reversed(factors):
            image = packed_products.times(loop, matrix, image)
        for matrix in factors:
            image = packed_products.times(loop, matrix, image, transposed=True)
        state = per_part(lambda *vectors: np.vstack(vectors), state, image)
        norm_sq, dot_product, image_norm_sq = loop.settle(
            state, compute_inner_products
        ).sum(axis=0)
        if not image_norm_sq:
            return top_eigenvalue
        beta_sq = norm_sq if alphas else 0.0
        alphas.append(dot_product / norm_sq)
        betas.append(math.sqrt(norm_sq))
        ritz_values = np.linalg.eigvalsh(np.diag(alphas) + np.diag(betas[1:], -1))
        if (top_eigenvalue := float(ritz_values[-1])) <= 0:
            return 0.0
        residual_sq = image_norm_sq / norm_sq - alphas[-1] ** 2 - beta_sq
        residual = max(
            math.sqrt(abs(residual_sq)), _CANCELLATION_TOLERANCE * top_eigenvalue
        )
        log_growth = np.log(
            (top_eigenvalue * (1 + tolerance) - ritz_values) / [*betas[1:], residual]
        )
        if log_growth.sum() >= math.log(math.sqrt(dimension) / _FAILURE_PROBABILITY):
            return top_eigenvalue
        state = per_part(partial(lanczos_step, alphas[-1], betas[-1]), state)
    raise ConvergenceError("The largest singular value did not settle.")


def truncated_svd(
    w: DataFrame, rank: int = 5, tolerance: float = 0.015, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the leading right singular vectors as rows ``(component, col_idx, weight, sigma)``.

    The sum of squared sigmas is within the relative ``tolerance`` of the optimum. Fewer than
    ``rank`` components are returned only if the matrix has fewer columns than that.
    """
    cells, num_cells = staged_with_count(sum_entries_keeping_zeros(w))
    if not num_cells:
        return cells.selectExpr(
            "0L AS component", "col_idx", "0D AS weight", "0D AS sigma"
        )
    with iteration(w.sparkSession, num_cells) as loop:
        matrix = loop.pin(cells)
        transposed = loop.pin(transpose(cells))
        vectors, _ = compute_leading_eigenvectors(
            matrix, transposed, rank, tolerance, seed
        )
        vector_cols = vectors.columns[1:]
        sigmas = np.sqrt(np.diag(inner_products(matrix.times(vectors), vector_cols)))
    components = [
        struct(
            lit(component).cast("long").alias("component"),
            col("idx").alias("col_idx"),
            col(vector_cols[position]).alias("weight"),
            lit(float(sigmas[position])).alias("sigma"),
        )
        for component, position in enumerate(np.argsort(-sigmas), start=1)
    ]
    return loop.leave(vectors.select(inline(array(*components))))


def compute_leading_eigenvectors(
    matrix: PinnedMatrix,
    transposed: PinnedMatrix,
    rank: int,
    tolerance: float,
    seed: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return a panel of up to ``rank`` leading orthonormal eigenvectors of W'W, with eigenvalues.

    Uses Chebyshev-filtered subspace iteration from a random subspace. Each eigenvector starts with
    a component of about 1/sqrt(columns) in it, so slow progress does not imply convergence. The
    iteration stops only once any significant missing eigenvector would have been amplified beyond
    the weakest retained one.
    """
    col_indices, (num_cols,) = checkpoint_with_sums(
        matrix.links.select("idx").distinct(), ["1"]
    )
    block_size = min(rank + _OVERSAMPLING, num_cols)
    basis_cols = column_names("v", block_size)
    image_cols = column_names("y", block_size)
    initial_values = {
        name: value - 0.5 for name, value in random_columns(basis_cols, seed).items()
    }
    subspace = col_indices.withColumns(initial_values)
    filters = []
    degree = 0
    gram_eigvals, gram_eigvecs = np.linalg.eigh(inner_products(subspace, basis_cols))

    def apply_operator(panel: DataFrame) -> DataFrame:
        return transposed.times(matrix.times(panel))

    for _ in range(MAX_STEPS):
        weights = gram_eigvecs / np.sqrt(
            np.maximum(gram_eigvals, np.spacing(gram_eigvals[-1]))
        )
        basis = checkpointed(recombine(subspace, basis_cols, weights, basis_cols))
        basis_with_image = checkpointed(
            basis.join(apply_operator(basis).toDF("idx", *image_cols), "idx")
        )
        gram = inner_products(basis_with_image, basis_cols + image_cols)
        ortho_transform = orthonormalizer(gram[:block_size, :block_size])
        ritz_values, rotation = np.linalg.eigh(
            ortho_transform.T @ gram[:block_size, block_size:] @ ortho_transform
        )
        top_values = ritz_values[::-1][:rank]
        target_eigenvalue = top_values[-1] + tolerance * top_values.mean()
        required_gain = (
            _TARGET_AMPLIFICATION
            * math.sqrt(num_cols)
            / math.prod(poly(target_eigenvalue) for poly in filters)
        )
        if required_gain <= 1 or block_size == num_cols or top_values[0] <= 0:
            return (
                recombine(
                    basis_with_image,
                    basis_cols,
                    ortho_transform @ rotation[:, ::-1],
                    basis_cols[:rank],
                ),
                top_values,
            )

        cutoff = max(ritz_values[0], top_values[0] / _MAX_STRETCH)
        degree = _choose_filter_degree(
            cutoff, target_eigenvalue, top_values[0], required_gain, most=2 * degree + 1
        )
        subspace = _apply_chebyshev_filter(
            apply_operator, basis_with_image, cutoff, degree
        )
        gram_eigvals, gram_eigvecs = np.linalg.eigh(
            inner_products(subspace, basis_cols)
        )
        filters.append(
            _build_chebyshev_filter(cutoff, degree)
            / math.sqrt(max(gram_eigvals[0], (_DAMPING_MARGIN - 1) ** 2))
        )
    raise ConvergenceError("The singular vectors did not settle.")


def _build_chebyshev_filter(cutoff: float, degree: int) -> Chebyshev:
    """Build the polynomial that stays small on ``[0, cutoff]`` and grows fastest beyond it."""
    return Chebyshev.basis(degree, domain=[0, cutoff]) + _DAMPING_MARGIN


def _choose_filter_degree(
    cutoff: float,
    target_eigenvalue: float,
    top_eigenvalue: float,
    required_gain: float,
    most: int,
) -> int:
    """Return the lowest degree that reaches ``required_gain``, capped for numerical stability."""
    degree = 1
    while (
        degree < min(most, _MAX_DEGREE)
        and _build_chebyshev_filter(cutoff, degree)(target_eigenvalue)
        < required_gain * (1 + _DAMPING_MARGIN)
        and _build_chebyshev_filter(cutoff, degree + 1)(top_eigenvalue) <= _MAX_STRETCH
    ):
        degree += 1
    return degree


def _apply_chebyshev_filter(
    apply_operator: Callable[[DataFrame], DataFrame],
    basis_with_image: DataFrame,
    cutoff: float,
    degree: int,
) -> DataFrame:
    """Apply the ``_build_chebyshev_filter`` polynomial of the operator to a basis.

    ``basis_with_image`` holds the basis columns and their images under the operator.
    """
    block_size = len(basis_with_image.columns) // 2
    basis_cols, image_cols, previous_cols, current_cols = (
        column_names(prefix, block_size) for prefix in ("v", "y", "b", "c")
    )
    state = with_parameters(basis_with_image, [2 / cutoff]).selectExpr(
        "idx",
        *basis_cols,
        *(f"{v} AS {b}" for v, b in zip(basis_cols, previous_cols)),
        *(
            f"p[0] * {y} - {v} AS {c}"
            for v, y, c in zip(basis_cols, image_cols, current_cols)
        ),
    )
    recurrence_exprs = [
        f"2 * (p[0] * {y} - {c}) - {b}"
        for y, b, c in zip(image_cols, previous_cols, current_cols)
    ]
    for _ in range(degree - 1):
        image = apply_operator(state.select("idx", *current_cols)).toDF(
            "idx", *image_cols
        )
        next_state = with_parameters(state.join(image, "idx"), [2 / cutoff])
        next_state = next_state.selectExpr(
            "idx", *basis_cols, *current_cols, *recurrence_exprs
        )
        state = checkpointed(next_state.toDF(*state.columns))
    shifted_exprs = (
        f"{c} + {_DAMPING_MARGIN}D * {v} AS {v}"
        for v, c in zip(basis_cols, current_cols)
    )
    return state.selectExpr("idx", *shifted_exprs)
