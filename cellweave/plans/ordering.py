"""Row numbers, running totals and top-N rows for groups of any size.

A plain window sorts an entire group in one task. Here rows are range-partitioned evenly, each
partition is summed independently, and an offset is added for groups that span partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from cellweave.plans.scratch import write_with_metrics, staged


def with_running_totals(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add each named amount's cumulative sum within its group, including the current row.

    ``order`` must be unique within a group. An empty ``by`` treats all rows as one group.
    """
    # Range boundaries vary between evaluations, so materialize the rows to keep them stable.
    partitioned = rows.repartitionByRange(*by, *order).withColumns(
        {**amounts, "_range": spark_partition_id(), "_group": struct(lit(0), *by)}
    )
    materialized, metrics = write_with_metrics(
        staged, partitioned, ranges=F.max("_range") + 1
    )
    partition_keys = ["_range", "_group"]

    preceding_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_struct = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in amounts)
    )
    # Only a range's first group can start in an earlier range, so there is at most one row per range.
    offsets = (
        materialized.groupBy(*partition_keys)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *partition_keys,
            F.count("*").over(preceding_window).alias("_earlier"),
            offset_struct.alias("_carried"),
        )
        .filter("_earlier > 0")
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (F.sum(name).over(running_window) + coalesce(f"_carried.{name}", lit(0))).alias(
            name
        )
        for name in amounts
    ]
    return (
        materialized.repartitionById(metrics["ranges"] or 1, col("_range"))
        .join(broadcast(offsets), partition_keys, "left")
        .select(*rows.columns, *totals)
    )


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group."""
    return with_running_totals(rows, by, order, **{name: lit(1)})


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their row number in ``place``.

    Spark also applies this limit in each task before the shuffle (for counts up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives an entire large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return (
        rows.withColumn("place", row_number)
        .filter(col("place") <= count)
        .withColumn("place", col("place").cast("long"))
    )
