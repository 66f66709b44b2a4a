"""Exact profiling statistics for matrices and their products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from cellweave.functions.arithmetic import ceil_div, euclidean_norm
from cellweave.operators.entries import (
    COORDINATES,
    explode_axes,
    combine_elementwise,
    repartition_entries,
    union_with_tag,
    sum_entries,
    transpose,
    usable,
)
from cellweave.operators.products import (
    count_cells_per_inner_index,
    multiply,
    compute_product_terms,
    terms_to_entries,
)
from cellweave.plans.ordering import with_running_totals


def matrix_profile(entries: DataFrame, n: int) -> DataFrame:
    """Profile an n-by-n matrix as one row of ``entries``, ``zero_count``, ``density``, ``norm``."""
    total_cells = lit(n).cast("long") * n
    num_entries = count("*")
    return entries.agg(
        num_entries.alias("entries"),
        (total_cells - num_entries).alias("zero_count"),
        (num_entries / total_cells).alias("density"),
        euclidean_norm("val").alias("norm"),
    )


def profile_sparsity(entries: DataFrame, n: int) -> DataFrame:
    """Return ``matrix_profile`` without the ``norm`` column."""
    return matrix_profile(entries, n).drop("norm")


def frobenius_norm(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``norm``, the square root of the sum of the squared values."""
    return entries.groupBy(*by).agg(euclidean_norm("val").alias("norm"))


def profile_rows_and_columns(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the cell count, min, max, and L1 and L2 norms of every row and column."""
    return (
        explode_axes(repartition_entries(cells, by))
        .groupBy(*by, "axis", "idx")
        .agg(
            count("*").alias("cells"),
            F.min("val").alias("min_val"),
            F.max("val").alias("max_val"),
            F.sum(F.abs("val")).alias("abs_sum"),
            euclidean_norm("val").alias("norm"),
        )
    )


def build_density_map(
    cells: DataFrame, n: int, tiles: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Bin an n-by-n matrix into ``tiles`` by ``tiles``: count, sum and norm per non-empty tile."""
    return cells.groupBy(
        *by,
        ceil_div(tiles * col("row_idx"), n).alias("tile_row"),
        ceil_div(tiles * col("col_idx"), n).alias("tile_col"),
    ).agg(
        count("*").alias("cells"),
        F.sum("val").alias("val_sum"),
        euclidean_norm("val").alias("norm"),
    )


def compute_product_cost(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rank inner indices by their number of multiplications (``pairs``), with a running total."""
    counts = count_cells_per_inner_index(sum_entries(a), sum_entries(b))
    return with_running_totals(
        counts.withColumn("pairs", col("a_cells") * col("b_cells")),
        by=[],
        order=[desc("pairs"), "idx"],
        place=lit(1),
        running_pairs=col("pairs"),
    )


def build_product_fill_report(a: DataFrame, b: DataFrame) -> DataFrame:
    """Report fill-in per row of A: its terms, its output cells, and how many cancel to zero."""
    product_row_stats = (
        terms_to_entries(compute_product_terms(a, b))
        .groupBy(*COORDINATES)
        .agg(count("*").alias("pairs"), F.sum("val").alias("val"))
        .groupBy("row_idx")
        .agg(
            F.sum("pairs").alias("pairs"),
            count("*").alias("reached"),
            count_if(col("val") != 0).alias("c_cells"),
        )
    )
    a_row_counts = sum_entries(a).groupBy("row_idx").agg(count("*").alias("a_cells"))
    return (
        a_row_counts.join(product_row_stats, "row_idx", "left")
        .fillna(0, ["pairs", "reached", "c_cells"])
        .selectExpr("*", "reached - c_cells AS cancelled", "c_cells / a_cells AS fill")
    )


def compute_product_checksums(a: DataFrame, b: DataFrame) -> DataFrame:
    """Compute the non-zero row sums, column sums and diagonal of A*B in time linear in the inputs.

    The row sums are A times the row sums of B, the column sums are the column sums of A times B,
    and the diagonal is the row sums of the element-wise product of A and the transpose of B.
    """
    a, b = usable(a), usable(b)
    row_sums = multiply(a, b.withColumn("col_idx", lit(1)))
    col_sums = multiply(a.withColumn("row_idx", lit(1)), b)
    diagonal = (
        combine_elementwise(a, transpose(b))
        .groupBy("row_idx")
        .agg(F.sum("val_product"))
    )
    checksums = {
        "row": row_sums.selectExpr("row_idx AS idx", "val AS total"),
        "col": col_sums.selectExpr("col_idx AS idx", "val AS total"),
        "diagonal": diagonal.toDF("idx", "total").filter("total != 0"),
    }
    return union_with_tag("kind", checksums)
