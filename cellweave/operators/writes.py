"""Cell write logs and the incremental changes they cause in stored matrices and their product.

A write is an entry with a sequence number ``seq``. A higher ``seq`` is more recent, and rows with
equal ``seq`` are duplicates. A write with a null or a 0 is ignored and does not delete the cell.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by

from cellweave.operators.entries import (
    COORDINATES,
    ENTRY_COLUMNS,
    drop_zeros,
    repartition_entries,
    union_with_tag,
    sum_entries,
    usable,
)
from cellweave.operators.masked import multiply_masked
from cellweave.operators.products import join_cells, sum_terms
from cellweave.plans.parallelism import repartition_by_keys, get_max_rows_per_task
from cellweave.plans.scratch import staged
from cellweave.plans.sizes import estimate_stored_rows
from cellweave.plans.skew import skew_safe_lookup_join
from cellweave.sources.schemas import LEFT_MATRIX, RIGHT_MATRIX

NAMED_CELL_KEYS = ("matrix_name", *COORDINATES)

# SQL expression for the inner index, the join key between cells of the two operands.
INNER_INDEX = f"if(matrix_name = '{LEFT_MATRIX}', col_idx, row_idx)"

# Sort order that clusters each operand's cells by inner index, so join matches are contiguous.
CELL_ORDER = ("matrix_name", INNER_INDEX, *COORDINATES)


def get_latest_entries(
    log: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Return the ``val`` and ``seq`` of each cell's latest write, plus any ``extra_aggs``."""
    aliased_aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return (
        drop_zeros(usable(log))
        .groupBy(*by, *COORDINATES)
        .agg(
            max_by("val", "seq").alias("val"), F.max("seq").alias("seq"), *aliased_aggs
        )
    )


def to_named_operands(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union both operands' cells, tagged by ``matrix_name``. A null ``seq`` marks initial cells."""
    operands = {
        LEFT_MATRIX: a.select(*ENTRY_COLUMNS),
        RIGHT_MATRIX: b.select(*ENTRY_COLUMNS),
    }
    entries = repartition_entries(
        union_with_tag("matrix_name", operands), ["matrix_name"]
    )
    cells = sum_entries(entries, ["matrix_name"])
    return cells.withColumn("seq", lit(None).cast("long"))


def operand_rows(df: DataFrame) -> DataFrame:
    """Keep only rows whose ``matrix_name`` is the left or right operand."""
    return df.filter(col("matrix_name").isin(LEFT_MATRIX, RIGHT_MATRIX))


def select_matrix(cells: DataFrame, name: str) -> DataFrame:
    """Return the entries with the given ``matrix_name``."""
    return cells.filter(col("matrix_name") == name).select(*ENTRY_COLUMNS)


def current_cells(versions: DataFrame) -> DataFrame:
    """Return each named cell's latest version by ``seq``, falling back to its initial version."""
    latest_val = coalesce(max_by("val", "seq"), F.max("val"))
    return versions.groupBy(*NAMED_CELL_KEYS).agg(
        latest_val.alias("val"), F.max("seq").alias("seq")
    )


def cell_keys(cells: DataFrame) -> DataFrame:
    """Return the ``CELL_ORDER`` sort keys of the named cells."""
    return cells.selectExpr(*CELL_ORDER)


def partner_keys(cells: DataFrame) -> DataFrame:
    """Return the ``CELL_ORDER`` key prefixes of the other operand's matching rows or columns."""
    other_matrix_expr = (
        f"if(matrix_name = '{LEFT_MATRIX}', '{RIGHT_MATRIX}', '{LEFT_MATRIX}')"
    )
    return cells.selectExpr(other_matrix_expr, INNER_INDEX)


def get_effective_writes(versions: DataFrame, latest_writes: DataFrame) -> DataFrame:
    """Return the ``latest_writes`` that are newer than all stored ``versions`` of their cell.

    Each row includes ``old_val``, the value it replaces, or 0 for a new cell. Stored rows are
    first filtered to the written cells, so a small log does not shuffle a large table.
    """
    if (num_writes := estimate_stored_rows(latest_writes)) > get_max_rows_per_task(
        latest_writes.sparkSession
    ):
        num_rows = num_writes + estimate_stored_rows(versions)
        versions, latest_writes = (
            repartition_by_keys(df, NAMED_CELL_KEYS, num_rows)
            for df in (versions, latest_writes)
        )
    affected_versions = versions.join(
        latest_writes.select(*NAMED_CELL_KEYS), list(NAMED_CELL_KEYS), "left_semi"
    )
    old_cells = current_cells(affected_versions).withColumnsRenamed(
        {"val": "old_val", "seq": "old_seq"}
    )
    return (
        latest_writes.join(old_cells, list(NAMED_CELL_KEYS), "left")
        .filter("old_seq IS NULL OR seq > old_seq")
        .select(
            *NAMED_CELL_KEYS, "val", "seq", coalesce("old_val", lit(0)).alias("old_val")
        )
    )


def compute_product_increment(
    versions: DataFrame, effective_writes: DataFrame
) -> DataFrame:
    """Compute the cells to add to A*B when ``effective_writes`` are applied to ``versions``.

    ``effective_writes`` comes from ``get_effective_writes``. For operand deltas dA and dB, the
    increment is dA*B + (A + dA)*dB. Only cells that multiply with a delta are merged and joined,
    so the cost scales with the writes rather than with the full product.
    """
    deltas = drop_zeros(effective_writes.withColumn("val", col("val") - col("old_val")))
    is_left = col("matrix_name") == LEFT_MATRIX
    inner_idx = expr(INNER_INDEX)
    lookup_keys = deltas.select(
        (~is_left).alias("is_left"), inner_idx.alias("inner_idx")
    ).distinct()
    keyed_versions = versions.withColumns({"is_left": is_left, "inner_idx": inner_idx})
    matched_cells = staged(
        current_cells(
            skew_safe_lookup_join(
                keyed_versions, lookup_keys, lookup_keys.columns, "left_semi"
            )
        )
    )

    a, a_delta = (
        select_matrix(cells, LEFT_MATRIX) for cells in (matched_cells, deltas)
    )
    b, b_delta = (
        select_matrix(cells, RIGHT_MATRIX) for cells in (matched_cells, deltas)
    )
    return sum_terms(
        join_cells(a_delta, b).unionByName(join_cells(a.unionByName(a_delta), b_delta))
    )


def compute_product_delta(a: DataFrame, b: DataFrame, writes: DataFrame) -> DataFrame:
    """Return ``old_val`` and ``new_val`` for each cell of A*B changed by a log of named writes."""
    operands = staged(to_named_operands(a, b))
    latest_writes = get_latest_entries(operand_rows(writes), ["matrix_name"])
    increment = compute_product_increment(
        operands, staged(get_effective_writes(operands, latest_writes))
    )
    old_product = multiply_masked(a, b, increment.withColumnRenamed("val", "step"))
    return old_product.selectExpr(
        *COORDINATES, "val AS old_val", "val + step AS new_val"
    )
