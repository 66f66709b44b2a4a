"""Sparse matrix products.

A product is a join on the inner index followed by a sum per output cell. Duplicate entries are
summed first, and skewed inner indices are split across tasks.
"""

import math
import warnings
from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    struct,
)

from cellweave.functions.segments import cut_into_pieces, sum_segments, to_segments
from cellweave.operators.entries import (
    COORDINATES,
    ENTRY_COLUMNS,
    drop_zeros,
    has_integral_values,
    union_with_tag,
    sum_entries,
    transpose,
    usable,
)
from cellweave.plans.ordering import top_n_per_group
from cellweave.plans.parallelism import (
    get_shuffle_partitions,
    repartition_by_keys,
    get_max_rows_per_task,
    estimate_num_tasks,
)
from cellweave.plans.scratch import staged
from cellweave.plans.skew import HotKeys, skew_safe_lookup_join, get_min_split_rows


def as_left_operand(a: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select a left operand, renaming ``col_idx`` to ``inner_idx`` and ``val`` to ``a_val``."""
    return a.selectExpr(*by, "row_idx", "col_idx AS inner_idx", "val AS a_val")


def as_right_operand(b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select a right operand, renaming ``row_idx`` to ``inner_idx`` and ``val`` to ``b_val``."""
    return b.selectExpr(*by, "row_idx AS inner_idx", "col_idx", "val AS b_val")


def find_hot_inner_indices(
    a: DataFrame, b: DataFrame, by: Sequence[str] = ()
) -> HotKeys:
    """Find the skewed inner indices that would overload a task when multiplying ``a`` by ``b``."""
    return HotKeys.find(
        [*by, "inner_idx"], as_left_operand(a, by), as_right_operand(b, by)
    )


def join_cells(
    a: DataFrame, b: DataFrame, by: Sequence[str] = (), hot: HotKeys | None = None
) -> DataFrame:
    """Join cells on the inner index into terms ``(row_idx, inner_idx, col_idx, a_val, b_val)``."""
    hot = hot or find_hot_inner_indices(a, b, by)
    return hot.join(as_left_operand(a, by), as_right_operand(b, by))


def compute_product_terms(
    a: DataFrame, b: DataFrame, by: Sequence[str] = (), hot: HotKeys | None = None
) -> DataFrame:
    """Like ``join_cells``, but for raw entries, whose duplicates are summed first.

    When there is no risk of skew, one shuffle is reused across several steps.
    """
    hot, spark = hot or find_hot_inner_indices(a, b, by), a.sparkSession
    if hot.small_left and hot.small_right:
        # A row has at most as many terms as B has cells, and they all stay in the row's partition.
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        left = as_left_operand(
            sum_entries(a.repartition(num_partitions, *by, "row_idx"), by), by
        )
        return hot.join_split(left, broadcast(as_right_operand(sum_entries(b, by), by)))
    if hot.splits is None and not hot.small_right:
        a, b = (
            repartition_by_keys(
                entries.repartition(*by, join_key), [*by, join_key], hot.sized_work
            )
            for entries, join_key in ((a, "col_idx"), (b, "row_idx"))
        )
    return join_cells(sum_entries(a, by), sum_entries(b, by), by, hot)


def terms_to_entries(terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Multiply each term's factors to get the unaggregated entries of the product."""
    return terms.selectExpr(*by, *COORDINATES, "a_val * b_val AS val")


def group_terms_by_cell(
    terms: DataFrame, by: Sequence[str] = (), hot: HotKeys | None = None
) -> GroupedData:
    """Group terms by output cell, using the size estimate in ``hot`` from the upstream join.

    Few terms of a sparse product share a cell, so they are shuffled directly into partitions of
    bounded size. Terms of a dense product go through map-side aggregation first.
    """
    keys = [*by, *COORDINATES]
    is_sparse = hot and hot.sized_work == hot.work
    return (repartition_by_keys(terms, keys, hot.work) if is_sparse else terms).groupBy(
        *keys
    )


def sum_terms(
    terms: DataFrame,
    by: Sequence[str] = (),
    hot: HotKeys | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Sum terms per cell and drop zeros. ``extra_aggs`` adds further named aggregates per cell."""
    if terms.sparkSession.conf.get("spark.sql.ansi.enabled").lower() != "true":
        warnings.warn(
            "spark.sql.ansi.enabled is off, so overflow will go unnoticed.",
            stacklevel=1,
        )
    aliased_aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    cells = group_terms_by_cell(terms_to_entries(terms, by), by, hot)
    return drop_zeros(cells.agg(F.sum("val").alias("val"), *aliased_aggs))


def multiply(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the non-zero cells of A*B. Integers are exact, and 64-bit overflow raises an error."""
    hot = find_hot_inner_indices(a, b, by)
    return sum_terms(compute_product_terms(a, b, by, hot), by, hot)


def infer_product_type(a: DataFrame, b: DataFrame) -> str:
    """Return the data type used to store the values of A*B: 'long' or 'double'."""
    return "long" if has_integral_values(a) and has_integral_values(b) else "double"


def multiply_cells(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like ``multiply``, but for operands already aggregated to cells, saving a shuffle of each."""
    hot = find_hot_inner_indices(a, b, by)
    return sum_terms(join_cells(a, b, by, hot), by, hot)


def square_matrix(a: DataFrame) -> DataFrame:
    """Return the cells of A*A, each with the number of two-step ``walks`` that contribute to it."""
    hot = find_hot_inner_indices(a, a)
    return sum_terms(compute_product_terms(a, a, hot=hot), hot=hot, walks=count("*"))


def compute_gram_matrix(a: DataFrame) -> DataFrame:
    """Return the upper triangle of A'*A: the non-zero inner products of A's columns."""
    hot = find_hot_inner_indices(transpose(a), a)
    return sum_terms(
        compute_product_terms(transpose(a), a, hot=hot).filter("row_idx <= col_idx"),
        hot=hot,
    )


def multiply_min_plus(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the minimum A[i,j] + B[j,k] per cell, with the smallest such j as ``via_idx``."""
    route = struct(
        (col("a_val") + col("b_val")).alias("val"), col("inner_idx").alias("via_idx")
    )
    hot = find_hot_inner_indices(a, b)
    shortest_routes = group_terms_by_cell(
        compute_product_terms(a, b, hot=hot), hot=hot
    ).agg(F.min(route).alias("route"))
    return shortest_routes.select(*COORDINATES, "route.*")


def top_k_per_row(cells: DataFrame, k: int) -> DataFrame:
    """Return each row's ``k`` largest values, ranked in ``place``; lower ``col_idx`` wins ties."""
    top_cells = top_n_per_group(cells, ["row_idx"], [desc("val"), "col_idx"], k)
    return top_cells.select("row_idx", "place", "col_idx", "val")


def count_cells_per_inner_index(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the counts ``a_cells`` and ``b_cells`` for each inner ``idx`` in both operands."""
    inner_indices = union_with_tag(
        "side",
        {"A": a.selectExpr("col_idx AS idx"), "B": b.selectExpr("row_idx AS idx")},
    )
    is_left = col("side") == "A"
    return (
        inner_indices.groupBy("idx")
        .agg(count_if(is_left).alias("a_cells"), count_if(~is_left).alias("b_cells"))
        .filter("a_cells > 0 AND b_cells > 0")
    )


def count_terms(a: DataFrame, b: DataFrame) -> float:
    """Count the terms that joining ``a`` and ``b`` would produce, without running the join."""
    terms_per_index = col("a_cells").cast("double") * col("b_cells")
    return (
        count_cells_per_inner_index(a, b).agg(F.sum(terms_per_index)).first()[0] or 0.0
    )


def multiply_chain(*matrices: DataFrame) -> DataFrame:
    """Multiply two or more matrices, greedily choosing a cheap adjacent pair at each step.

    The rightmost pair with at most twice the multiplications of the cheapest is chosen, because a
    product has longer rows than its factors, and long rows are cheapest in the right operand.
    """
    if len(matrices) < 2:
        raise ValueError("A chain needs at least two matrices.")
    materialized = {
        matrix: _materialize_sorted_by_row(matrix) for matrix in dict.fromkeys(matrices)
    }
    chain = [materialized[matrix] for matrix in matrices]
    while len(chain) > 2:
        costs = [count_terms(a, b) for a, b in pairwise(chain)]
        pair_idx = max(i for i, cost in enumerate(costs) if cost <= 2 * min(costs))
        chain[pair_idx : pair_idx + 2] = [
            staged(usable(multiply_row_wise(chain[pair_idx], chain[pair_idx + 1])))
        ]
    return multiply_row_wise(*chain)


def multiply_row_wise(a: DataFrame, b: DataFrame) -> DataFrame:
    """Like ``multiply_cells``, but shuffles far less data for materialized cells sorted by row.

    Each cell of A is joined to its row of B as packed segments, and terms are computed only in the
    task that sums them. If B is small or the product is dense, map-side aggregation is used instead.
    """
    hot = find_hot_inner_indices(a, b)
    value_type = infer_product_type(a, b)
    spark = a.sparkSession
    if not 0 < hot.work == hot.sized_work or not all(
        map(_has_segment_compatible_schema, (a, b))
    ):
        return sum_terms(join_cells(a, b, hot=hot), hot=hot)
    a, b = (
        cells.selectExpr(*COORDINATES, f"CAST(val AS {value_type}) AS val")
        for cells in (a, b)
    )
    left = skew_safe_lookup_join(
        as_left_operand(a), _find_heavy_rows(a, b), ["row_idx"], "left"
    )
    right = b.mapInArrow(to_segments, "inner_idx long, first_col long, segment binary")
    # Adjacent rows often join to the same segments, so co-locating them improves shuffle compression.
    # A bucket fills at most a third of a task, and tasks are sized half full to allow for skew.
    row_bucket = expr(
        f"row_idx div {max(1, get_max_rows_per_task(spark) // (3 * get_min_split_rows(spark)))}"
    )
    # Terms stay packed during the join, so size it by the operands' cell count, not the term count.
    weighted_segments = (
        replace(hot, work=hot.rows)
        .join(left, right)
        .selectExpr(
            "row_idx", "coalesce(pieces, 1) AS pieces", "a_val AS factor", "segment"
        )
        .mapInArrow(
            cut_into_pieces,
            f"row_idx long, piece long, factor {value_type}, segment binary",
        )
        .repartition(estimate_num_tasks(spark, 2 * hot.work), row_bucket, "piece")
        .sortWithinPartitions("row_idx", "piece")
    )
    return drop_zeros(weighted_segments.mapInArrow(sum_segments, a.schema))


def _materialize_sorted_by_row(entries: DataFrame) -> DataFrame:
    """Write a matrix's cells to a sorted scratch table. A long row may span several partitions."""
    entries = usable(entries).select(*ENTRY_COLUMNS)
    num_partitions = estimate_num_tasks(entries.sparkSession, entries.count())
    cells = sum_entries(entries.repartitionByRange(num_partitions, *COORDINATES))
    return staged(cells.sortWithinPartitions(*COORDINATES))


def _has_segment_compatible_schema(cells: DataFrame) -> bool:
    row_type, col_type, value_type = (
        dtype for _, dtype in cells.select(*ENTRY_COLUMNS).dtypes
    )
    return row_type == col_type == "bigint" and value_type in ("bigint", "double")


def _find_heavy_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Find the rows of A*B that may have enough terms to need splitting, with their ``pieces`` count.

    Only the long rows of B are looked up. The long-row threshold is an upper bound for the rest.
    """
    max_terms_per_piece = get_min_split_rows(a.sparkSession)
    long_row_threshold = math.isqrt(max_terms_per_piece)
    long_rows = staged(
        as_right_operand(b)
        .groupBy("inner_idx")
        .count()
        .filter(col("count") > long_row_threshold)
    )
    estimated_terms = F.sum(coalesce("count", lit(long_row_threshold)))
    grouped_by_row = skew_safe_lookup_join(
        as_left_operand(a), long_rows, ["inner_idx"], "left"
    ).groupBy("row_idx")
    return staged(
        grouped_by_row.agg(
            ceil(estimated_terms / max_terms_per_piece).alias("pieces")
        ).filter("pieces > 1")
    )
