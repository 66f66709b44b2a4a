"""Masked matrix multiplication: compute a product only at the requested cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnull, lit, when

from cellweave.operators.entries import (
    COORDINATES,
    join_on_axes,
    union_operands,
    sum_entries,
    transpose,
)
from cellweave.operators.products import (
    count_terms,
    compute_product_terms,
    terms_to_entries,
)
from cellweave.plans.parallelism import repartition_by_keys
from cellweave.plans.scratch import staged, staged_with_count
from cellweave.plans.skew import HotKeys, skew_safe_lookup_join

# Up to this many terms per mask cell, computing the full product is cheaper than per-cell lookups.
_MAX_FULL_PRODUCT_TERM_RATIO = 16


def multiply_masked(a: DataFrame, b: DataFrame, mask: DataFrame) -> DataFrame:
    """Return ``mask`` with the ``val`` of A*B at each cell, even if 0, and its count of ``terms``.

    ``mask`` has one row per requested ``(row_idx, col_idx)`` and may have extra columns. An
    existing ``val`` column is dropped, so any matrix's cells can be used as a mask.
    """
    mask, num_mask_cells = staged_with_count(mask.drop("val"))
    num_terms = count_terms(a, b)
    if num_terms <= _MAX_FULL_PRODUCT_TERM_RATIO * num_mask_cells:
        combined = terms_to_entries(compute_product_terms(a, b)).unionByName(
            mask, allowMissingColumns=True
        )
        combined = repartition_by_keys(
            combined, COORDINATES, num_terms + num_mask_cells
        )
    else:
        terms = _compute_masked_terms(a, b, mask.select(*COORDINATES))
        combined = terms.unionByName(mask, allowMissingColumns=True)
    passthrough_aggs = [
        F.max(name).alias(name) for name in mask.columns if name not in COORDINATES
    ]
    return (
        combined.groupBy(*COORDINATES)
        .agg(
            *passthrough_aggs,
            coalesce(F.sum("val"), lit(0)).alias("val"),
            count("val").alias("terms"),
            bool_or(isnull("val")).alias("_wanted"),
        )
        .filter("_wanted")
        .drop("_wanted")
    )


def _compute_masked_terms(a: DataFrame, b: DataFrame, mask: DataFrame) -> DataFrame:
    """Return the product terms for the cells in ``mask`` only, as entries.

    Each mask cell scans the shorter of its row in A and its column in B and looks up the other
    factor, so the cost is bounded by the sparser side even when the other is dense.
    """
    # The ``line`` column holds the row index for A and the column index for B.
    operand_cells = staged(
        sum_entries(union_operands(a, transpose(b)), ["side"]).toDF(
            "side", "line", "inner_idx", "val"
        )
    )

    def count_cells(side: str, index_col: str, count_col: str) -> DataFrame:
        return (
            operand_cells.filter(col("side") == side)
            .groupBy("line")
            .count()
            .toDF(index_col, count_col)
        )

    should_scan_row = col("row_length") <= col("col_length")
    scan_keys = staged(
        join_on_axes(
            mask,
            count_cells("A", "row_idx", "row_length"),
            count_cells("B", "col_idx", "col_length"),
        ).select(
            *COORDINATES,
            when(should_scan_row, "A").otherwise("B").alias("side"),
            when(should_scan_row, col("row_idx"))
            .otherwise(col("col_idx"))
            .alias("line"),
        )
    )
    scanned_cells = HotKeys.find(["side", "line"], scan_keys, operand_cells).join(
        scan_keys, operand_cells
    )
    is_from_a = col("side") == "A"
    probes = scanned_cells.select(
        *COORDINATES,
        when(is_from_a, "B").otherwise("A").alias("side"),
        when(is_from_a, col("col_idx")).otherwise(col("row_idx")).alias("line"),
        "inner_idx",
        col("val").alias("walked_val"),
    )
    matched = skew_safe_lookup_join(
        staged(probes), operand_cells, ["side", "line", "inner_idx"]
    )
    return matched.select(*COORDINATES, (col("walked_val") * col("val")).alias("val"))
