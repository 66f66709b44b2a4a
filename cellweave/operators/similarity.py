"""Cosine similarity between the columns of a matrix.

Columns are joined on their shared rows, so a row with L entries costs L^2 multiplications. Both
operators are exact, and both avoid the full self-join on rows where that is too expensive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    rint,
    struct,
    when,
)

from cellweave.functions.arithmetic import squared
from cellweave.operators.entries import (
    COORDINATES,
    join_on_axes,
    sum_entries,
    transpose,
)
from cellweave.operators.inner_search import find_top_k_candidates
from cellweave.operators.masked import multiply_masked
from cellweave.operators.panels import column_names, dot
from cellweave.operators.products import (
    count_terms,
    find_hot_inner_indices,
    join_cells,
    group_terms_by_cell,
    terms_to_entries,
)
from cellweave.operators.tile_search import find_top_k_candidates_by_tiles
from cellweave.plans.ordering import top_n_per_group, with_running_totals
from cellweave.plans.scratch import staged, staged_with_count
from cellweave.plans.skew import skew_safe_lookup_join

# Maximum multiplications per cell for which all inner products are computed directly.
_TERM_BUDGET_FACTOR = 32

# Tree pruning is ineffective in higher dimensions, so more dense rows than this use tiled search.
_MAX_TREE_DIMENSIONS = 12

# A row is wide if it covers over 1/N of the columns. Many wide rows produce all column pairs,
# just as a single dense row does.
_WIDE_ROW_THRESHOLD = 8

# Cosines that are equal when rounded to this many decimals are treated as ties.
_DECIMALS = 9


def find_nearest_columns(a: DataFrame, count: int = 5) -> DataFrame:
    """Return each column's ``count`` nearest neighbors with a positive ``cosine``.

    Ties are broken by the lower index.
    """
    cells, num_cells = staged_with_count(_sum_entries_as_double(a))
    num_cols = cells.select(count_distinct("col_idx")).first()[0]
    is_dense = squared("count") > _TERM_BUDGET_FACTOR * num_cells
    is_wide = col("count") > max(num_cols / _WIDE_ROW_THRESHOLD, _TERM_BUDGET_FACTOR)
    has_many_pairs = lit(num_cols * num_cols > _WIDE_ROW_THRESHOLD * num_cells)
    row_lengths = cells.groupBy("row_idx").count()
    long_rows, num_long_rows = staged_with_count(
        row_lengths.filter(is_dense | is_wide & has_many_pairs)
    )
    if num_long_rows > _MAX_TREE_DIMENSIONS:
        dot_products, column_stats = _find_candidates_by_tiles(
            cells, long_rows.select("row_idx"), count
        )
    else:
        dense_rows = (
            [row[0] for row in long_rows.filter(is_dense).collect()]
            if num_long_rows
            else []
        )
        dot_products, column_stats = _find_candidates_by_tree(
            cells, sorted(dense_rows), count
        )
    similar_pairs = _compute_cosine_similarities(
        staged(dot_products), column_stats
    ).filter("cosine > 0")
    symmetric_pairs = similar_pairs.selectExpr(
        "stack(2, row_idx, col_idx, col_idx, row_idx) AS (col_idx, neighbor_idx)",
        "cosine",
    )
    nearest_first = [rint(col("cosine") * 10**_DECIMALS).desc(), "neighbor_idx"]
    nearest = top_n_per_group(symmetric_pairs, ["col_idx"], nearest_first, count)
    return nearest.select("col_idx", "place", "neighbor_idx", "cosine")


def _find_candidates_by_tree(
    cells: DataFrame, dense_rows: list[int], count: int
) -> tuple[DataFrame, DataFrame]:
    """Find candidate pairs using a tree search over the dense rows.

    Returns the candidates' inner products excluding the dense rows, and each column's sum of
    squares together with its values in the dense rows.
    """
    dense_cols = column_names("dense", len(dense_rows))
    column_stats = cells.groupBy("col_idx").agg(
        F.sum(squared("val")).alias("squares"),
        *(
            F.sum(when(col("row_idx") == row, col("val")).otherwise(0)).alias(name)
            for row, name in zip(dense_rows, dense_cols)
        ),
    )
    dot_products = _compute_inner_products(
        cells.filter(~col("row_idx").isin(dense_rows))
    )
    if not dense_rows:
        # No rows were excluded, so each inner product has the same sign as its cosine.
        return dot_products.filter("val > 0"), staged(column_stats)
    column_stats = staged(column_stats)
    dot_products = staged(dot_products)
    vectors = _with_search_depths(
        column_stats.filter(f"{dot(dense_cols, dense_cols)} > 0"), dot_products, count
    ).selectExpr(
        "idx", "depth", *(f"{name} / sqrt(squares) AS {name}" for name in dense_cols)
    )
    return (
        _add_missing_pairs(
            dot_products, find_top_k_candidates(vectors, dense_cols, _DECIMALS)
        ),
        column_stats,
    )


def _find_candidates_by_tiles(
    cells: DataFrame, dense_rows: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Find candidate pairs using a tiled search over the dense rows.

    Returns the candidates' full inner products and each column's sum of squares.
    """
    column_stats = staged(
        cells.groupBy("col_idx").agg(F.sum(squared("val")).alias("squares"))
    )
    dense_cells = staged(
        skew_safe_lookup_join(cells, dense_rows, ["row_idx"], "left_semi")
    )
    dot_products = staged(
        _compute_inner_products(
            staged(skew_safe_lookup_join(cells, dense_rows, ["row_idx"], "left_anti"))
        )
    )
    cells_by_column = dense_cells.groupBy("col_idx").agg(
        collect_list(struct("row_idx", "val")).alias("own")
    )
    vectors = _with_search_depths(
        cells_by_column.join(column_stats, "col_idx"), dot_products, count
    ).selectExpr(
        "idx",
        "depth",
        "transform(own, x -> (x.row_idx, x.val / sqrt(squares) AS val)) AS cells",
    )
    candidates = _add_missing_pairs(
        dot_products, find_top_k_candidates_by_tiles(vectors, _DECIMALS)
    )
    partial_products = multiply_masked(
        transpose(dense_cells), dense_cells, candidates.withColumnRenamed("val", "rest")
    )
    return partial_products.selectExpr(*COORDINATES, "val + rest AS val"), column_stats


def _with_search_depths(
    column_stats: DataFrame, dot_products: DataFrame, count: int
) -> DataFrame:
    """Add each column's ``idx`` and ``depth``, the number of candidates to find in the dense rows.

    A column needs its top ``count`` matches over those rows, plus one for the self-match and one
    for each neighbor whose inner product over the remaining rows is negative.
    """
    negative_pair_indices = dot_products.filter("val < 0").select(
        explode(array(*COORDINATES)).alias("col_idx")
    )
    with_counts = column_stats.join(
        negative_pair_indices.groupBy("col_idx").count(), "col_idx", "left"
    )
    return with_counts.selectExpr(
        "*", "col_idx AS idx", f"coalesce(count, 0) + {count + 1} AS depth"
    )


def _add_missing_pairs(dot_products: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add a zero inner product for each candidate pair missing from ``dot_products``."""
    pairs = candidates.filter("idx != partner")
    pairs = pairs.selectExpr("least(idx, partner)", "greatest(idx, partner)", "0D")
    return (
        dot_products.union(pairs).groupBy(*COORDINATES).agg(F.sum("val").alias("val"))
    )


def find_similar_columns(a: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all pairs ``col_idx < other_idx`` with ``cosine`` at least ``threshold`` (> 0)."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    # Rounding error can put a cosine that equals the threshold just below it.
    threshold *= 1 - 1e-12
    cells, num_cells = staged_with_count(_sum_entries_as_double(a))
    column_stats = cells.groupBy("col_idx").agg(F.sum(squared("val")).alias("squares"))
    if count_terms(transpose(cells), cells) <= _TERM_BUDGET_FACTOR * num_cells:
        dot_products = _compute_inner_products(cells)
    else:
        candidates = _find_prefix_candidates(cells, column_stats, threshold)
        dot_products = multiply_masked(transpose(cells), cells, candidates)
    cosines = _compute_cosine_similarities(
        staged(dot_products.filter("val > 0")), column_stats
    )
    return cosines.filter(col("cosine") >= threshold).toDF(
        "col_idx", "other_idx", "cosine"
    )


def _find_prefix_candidates(
    cells: DataFrame, column_stats: DataFrame, threshold: float
) -> DataFrame:
    """Find column pairs that can reach the threshold, by prefix filtering (Bayardo et al., 2007).

    With rows ordered from shortest to longest, a cosine is bounded by the product of the two
    normalized columns' suffix norms at the first row where their signs agree. Most suffix norms
    are small at the long rows, so those cells are pruned before the join.
    """
    cells_with_stats = join_on_axes(
        cells, cells.groupBy("row_idx").count(), column_stats
    )
    longest_first = [desc("count"), "row_idx"]
    squared_norm_fraction = squared("val") / col("squares")
    prefixes = staged(
        with_running_totals(
            cells_with_stats,
            ["col_idx"],
            longest_first,
            left_over=squared_norm_fraction,
        )
        .selectExpr(*COORDINATES, "val > 0 AS positive", "sqrt(left_over) AS val")
        .filter(col("val") >= threshold)
    )
    high_norm_prefixes = prefixes.filter(squared("val") >= threshold)
    return (
        join_cells(transpose(high_norm_prefixes), prefixes, ["positive"])
        .filter((col("a_val") * col("b_val") >= threshold) & expr("row_idx != col_idx"))
        .select(
            least(*COORDINATES).alias("row_idx"),
            greatest(*COORDINATES).alias("col_idx"),
        )
        .distinct()
    )


def _sum_entries_as_double(a: DataFrame) -> DataFrame:
    return sum_entries(a).withColumn("val", col("val").cast("double"))


def _compute_inner_products(cells: DataFrame) -> DataFrame:
    """Compute the inner product of each column pair sharing a row, lower index first.

    Zero inner products are kept.
    """
    hot_keys = find_hot_inner_indices(transpose(cells), cells)
    terms = terms_to_entries(
        join_cells(transpose(cells), cells, hot=hot_keys).filter("row_idx < col_idx")
    )
    return group_terms_by_cell(terms, hot=hot_keys).agg(F.sum("val").alias("val"))


def _compute_cosine_similarities(
    dot_products: DataFrame, column_stats: DataFrame
) -> DataFrame:
    """Add any dense-row terms to the inner products and divide by the column norms."""
    x_cols, y_cols = (
        column_names(side, len(column_stats.columns) - 2) for side in "xy"
    )
    left_stats = column_stats.toDF("row_idx", "s1", *x_cols)
    right_stats = column_stats.toDF("col_idx", "s2", *y_cols)
    cosine_expr = (
        f"{dot(['val', *x_cols], ['1', *y_cols])} / (sqrt(s1) * sqrt(s2)) AS cosine"
    )
    return join_on_axes(dot_products, left_stats, right_stats).selectExpr(
        *COORDINATES, cosine_expr
    )
