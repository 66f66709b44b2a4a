"""Matrix layout conversions: dense rows, compressed columns and contiguous indices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
)

from cellweave.functions.arithmetic import ceil_div
from cellweave.operators.entries import join_on_axes, indices, sum_entries
from cellweave.plans.ordering import with_row_number
from cellweave.plans.scratch import staged

# Each dense row must fit in a single task, and the output grows quadratically with matrix size.
MAX_DENSE_SIZE = 10_000


def to_dense_rows(
    cells: DataFrame,
    shapes: DataFrame,
    by: Sequence[str] = (),
    max_size: int = MAX_DENSE_SIZE,
) -> DataFrame:
    """Convert small matrices to dense rows, as an array ``vals`` and comma-terminated ``line``.

    ``shapes`` gives the size ``n`` of each matrix. The query fails if one exceeds ``max_size``.
    """
    n = when(col("n") <= max_size, col("n")).otherwise(
        raise_error(f"A dense view needs a side length of at most {max_size}.")
    )
    all_rows = shapes.select(*by, "n", explode(sequence(lit(1), n)).alias("row_idx"))
    stored_cells = cells.filter(col("col_idx").between(1, max_size)).select(
        *by, "row_idx", struct("col_idx", "val").alias("cell")
    )
    # Left-pad each cell with zeros, so the transform iterates over stored cells, not all n columns.
    num_leading_zeros = (
        "CAST(cell.col_idx - coalesce(get(cells, at - 1).col_idx, 0) - 1 AS int)"
    )
    num_trailing_zeros = "CAST(n - coalesce(array_max(cells.col_idx), 0) AS int)"
    vals = f"flatten(transform(cells, (cell, at) -> array_repeat(0L, {num_leading_zeros}) || array(cell.val)))"
    return (
        all_rows.unionByName(stored_cells, allowMissingColumns=True)
        .groupBy(*by, "row_idx")
        .agg(F.max("n").alias("n"), sort_array(collect_list("cell")).alias("cells"))
        .filter(isnotnull("n"))
        .withColumn(
            "cells", F.filter("cells", lambda cell: cell["col_idx"] <= col("n"))
        )
        .selectExpr(
            *by, "row_idx", f"{vals} || array_repeat(0L, {num_trailing_zeros}) AS vals"
        )
        .withColumn("line", expr("array_join(CAST(vals AS array<string>), ',') || ','"))
    )


def compress_columns(entries: DataFrame, segment_length: int = 256) -> DataFrame:
    """Pack each column into numbered segments of ``row_indices`` and ``vals``, sorted by row."""
    numbered_cells = with_row_number(
        sum_entries(entries), ["col_idx"], ["row_idx"], "place"
    )
    return (
        numbered_cells.groupBy(
            "col_idx", ceil_div(col("place"), segment_length).alias("segment_no")
        )
        .agg(sort_array(collect_list(struct("row_idx", "val"))).alias("cells"))
        .selectExpr(
            "col_idx", "segment_no", "cells.row_idx AS row_indices", "cells.val AS vals"
        )
    )


def expand_columns(segments: DataFrame) -> DataFrame:
    """Explode the output of ``compress_columns`` back into one row per cell."""
    unpacked = segments.select("col_idx", inline(arrays_zip("row_indices", "vals")))
    return unpacked.selectExpr("row_indices AS row_idx", "col_idx", "vals AS val")


def renumber(cells: DataFrame, index_mapping: DataFrame) -> DataFrame:
    """Add ``new_row`` and ``new_col`` from an ``index_mapping`` of ``idx`` to ``new_idx``."""
    renumbered = join_on_axes(
        cells,
        index_mapping.selectExpr("idx AS row_idx", "new_idx AS new_row"),
        index_mapping.selectExpr("idx AS col_idx", "new_idx AS new_col"),
    )
    return renumbered.select(*cells.columns, "new_row", "new_col")


def compact_indices(cells: DataFrame) -> DataFrame:
    """Renumber the indices in use as 1..M, with one order-preserving mapping for both axes."""
    cells = staged(cells)
    return renumber(cells, with_row_number(indices(cells), [], ["idx"], "new_idx"))
