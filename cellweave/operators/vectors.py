"""Multiplication of a sparse matrix by a vector or by a tall dense matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    forall,
    get,
    isnotnull,
    lit,
    size,
)

from cellweave.functions.arithmetic import is_finite
from cellweave.operators.entries import drop_zeros, union_with_tag, sum_entries
from cellweave.plans.iteration import iteration
from cellweave.plans.scratch import checkpointed, staged_with_count
from cellweave.plans.skew import HotKeys


def select_vector(vector_cells: DataFrame, name: str) -> DataFrame:
    """Return the raw ``(idx, val)`` rows of the named vector."""
    return vector_cells.filter(col("vec_name") == name).select("idx", "val")


def filter_valid_vector_rows(df: DataFrame) -> DataFrame:
    """Drop vector rows that contain a null, NaN or infinity."""
    return df.filter(isnotnull("idx") & is_finite("val"))


def sum_vector(df: DataFrame) -> DataFrame:
    """Sum the valid rows of a vector by index."""
    return filter_valid_vector_rows(df).groupBy("idx").agg(F.sum("val").alias("val"))


def multiply_vector(a: DataFrame, x: DataFrame) -> DataFrame:
    """Compute A*x, returning a ``val`` for every non-empty row of A, even if the result is 0."""
    return _multiply_columns(a, sum_vector(x).toDF("col_idx", "x")).toDF(
        "row_idx", "val"
    )


def multiply_dense(a: DataFrame, dense: DataFrame, width: int) -> DataFrame:
    """Compute A*X for a dense X with rows ``(row_idx, vals)``.

    Rows of X are ignored unless ``vals`` holds exactly ``width`` finite numbers.
    """
    value_cols = [f"x{position}" for position in range(width)]
    is_valid = (size("vals") == width) & forall("vals", lambda value: is_finite(value))
    x = (
        dense.filter(isnotnull("row_idx") & is_valid)
        .groupBy(col("row_idx").alias("col_idx"))
        .agg(
            *(
                F.sum(get("vals", position)).alias(name)
                for position, name in enumerate(value_cols)
            )
        )
    )
    return _multiply_columns(a, x).select("row_idx", array(*value_cols).alias("vals"))


def _multiply_columns(a: DataFrame, x: DataFrame) -> DataFrame:
    sums = [
        F.sum(col("val") * coalesce(name, lit(0.0))).alias(name)
        for name in x.columns[1:]
    ]
    terms = HotKeys.find(["col_idx"], a).join(sum_entries(a), x, "left")
    return terms.groupBy("row_idx").agg(*sums)


def compute_power_row_sums(a: DataFrame, powers: int) -> DataFrame:
    """Compute the non-zero row sums of A, A^2, ..., A^powers without materializing any power."""
    cells, num_cells = staged_with_count(sum_entries(a))
    with iteration(a.sparkSession, num_cells) as loop:
        matrix = loop.pin(cells)
        row_sums = (
            loop.enter(cells)
            .groupBy(expr("row_idx AS idx"))
            .agg(F.sum("val").alias("total"))
        )
        sums_by_power = {}
        for power in range(1, powers + 1):
            sums_by_power[power] = checkpointed(row_sums)
            row_sums = matrix.times(sums_by_power[power])
    all_sums = loop.leave(union_with_tag("power_no", sums_by_power))
    return drop_zeros(
        all_sums.selectExpr("CAST(power_no AS long)", "idx", "total AS val")
    )
