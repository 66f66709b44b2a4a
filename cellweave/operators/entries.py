"""Convert raw records to matrix entries and aggregate entries into cells."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit, when
from pyspark.sql.types import IntegralType

from cellweave.functions.arithmetic import is_finite
from cellweave.plans.parallelism import repartition_by_keys
from cellweave.plans.sizes import estimate_stored_rows
from cellweave.plans.skew import HotKeys

COORDINATES = ("row_idx", "col_idx")
ENTRY_COLUMNS = (*COORDINATES, "val")


def is_complete() -> Column:
    """Check that an entry's coordinates and value are all non-null."""
    return expr("row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL")


def is_in_bounds(n: Column | int) -> Column:
    """Check that both coordinates are in 1..n."""
    return F.col("row_idx").between(1, n) & F.col("col_idx").between(1, n)


def to_entries(
    records: DataFrame, row: Column | str, col: Column | str, val: Column | str
) -> DataFrame:
    """Convert a table to matrix entries, casting integral values to long and others to double."""
    selected = records.select(row, col, val).toDF(*ENTRY_COLUMNS)
    dtypes = ("long", "long", "long" if has_integral_values(selected) else "double")
    return selected.select(
        *(F.col(name).cast(dtype) for name, dtype in zip(ENTRY_COLUMNS, dtypes))
    )


def usable(entries: DataFrame) -> DataFrame:
    """Drop entries containing a null, NaN or infinity."""
    complete = entries.filter(is_complete())
    return (
        complete if has_integral_values(entries) else complete.filter(is_finite("val"))
    )


def filter_in_bounds(entries: DataFrame, n: int) -> DataFrame:
    """Return the valid entries within the bounds of an n-by-n matrix."""
    return usable(entries).filter(is_in_bounds(n))


def drop_zeros(entries: DataFrame) -> DataFrame:
    """Drop entries whose value is null or exactly 0."""
    return entries.filter("val != 0")


def sum_entries(
    entries: DataFrame, by: Sequence[str] = (), **also: Column
) -> DataFrame:
    """Sum valid entries into one cell per coordinate pair, dropping cells that sum to 0.

    ``also`` specifies additional named aggregates to compute per cell.
    """
    return drop_zeros(sum_entries_keeping_zeros(entries, by, **also))


def sum_entries_keeping_zeros(
    entries: DataFrame, by: Sequence[str] = (), **also: Column
) -> DataFrame:
    """Like ``sum_entries``, for matrices where an explicit 0 differs from a missing cell."""
    extra_aggs = [aggregate.alias(name) for name, aggregate in also.items()]
    return (
        usable(entries)
        .groupBy(*by, *COORDINATES)
        .agg(F.sum("val").alias("val"), *extra_aggs)
    )


def repartition_entries(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repartition large stored tables to bound partition size, colocating each cell's entries."""
    return repartition_by_keys(
        entries, [*by, *COORDINATES], estimate_stored_rows(entries)
    )


def transpose(entries: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return entries.withColumns(
        {"row_idx": F.col("col_idx"), "col_idx": F.col("row_idx")}
    )


def indices(cells: DataFrame) -> DataFrame:
    """Return the distinct row and column indices as a single ``idx`` column."""
    return cells.select(explode(array(*COORDINATES)).alias("idx")).distinct()


def explode_axes(entries: DataFrame) -> DataFrame:
    """Unpivot each entry's coordinates into two rows with ``axis`` ('row' or 'col') and ``idx``."""
    id_columns = [name for name in entries.columns if name not in COORDINATES]
    axes = [F.col("row_idx").alias("row"), F.col("col_idx").alias("col")]
    return entries.unpivot(id_columns, axes, "axis", "idx")


def join_on_axes(
    cells: DataFrame, row_lookup: DataFrame, col_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join cells to one table keyed by ``row_idx`` and one keyed by ``col_idx``."""
    hot_rows, hot_cols = (HotKeys.find([axis], cells) for axis in COORDINATES)
    return hot_cols.join(hot_rows.join(cells, row_lookup, how), col_lookup, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_tag(tag_column: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``tag_column`` that holds each one's key."""
    return union_all(
        df.select(lit(key).alias(tag_column), "*") for key, df in dfs.items()
    )


def union_operands(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union both operands, tagging each row with ``side`` 'A' or 'B'."""
    return union_with_tag(
        "side", {"A": a.select(*ENTRY_COLUMNS), "B": b.select(*ENTRY_COLUMNS)}
    )


def select_side(operands: DataFrame, side: str) -> DataFrame:
    """Filter to the given ``side`` and drop that column."""
    return operands.filter(F.col("side") == side).drop("side")


def combine_elementwise(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return both values and their sum, difference and product for each cell of either matrix."""

    def sum_side(side: str) -> Column:
        return F.sum(when(F.col("side") == side, F.col("val")).otherwise(0))

    a_val, b_val = F.col("a_val"), F.col("b_val")
    return (
        usable(union_operands(a, b))
        .groupBy(*COORDINATES)
        .agg(sum_side("A").alias("a_val"), sum_side("B").alias("b_val"))
        .filter((a_val != 0) | (b_val != 0))
        .withColumns(
            {
                "val_sum": a_val + b_val,
                "val_diff": a_val - b_val,
                "val_product": a_val * b_val,
            }
        )
    )


def has_integral_values(entries: DataFrame) -> bool:
    return isinstance(entries.schema["val"].dataType, IntegralType)
