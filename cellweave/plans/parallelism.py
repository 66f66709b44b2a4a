"""Helpers that parallelize work on small inputs and independent actions across the cluster."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence

TASK_ROWS_SETTING = "spark.cellweave.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

_SLICE_LENGTH = 8192
_MAX_SLICES = 65536


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for small but compute-heavy shuffles that must not coalesce."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows that one task should sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_num_tasks(spark: SparkSession, num_rows: float) -> int:
    """Return a task count that keeps all cores busy and respects ``get_max_rows_per_task``."""
    num_cores = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(num_cores, math.ceil(num_rows / get_max_rows_per_task(spark)))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_rows: float
) -> DataFrame:
    """Repartition about ``num_rows`` rows for an aggregation or join on non-skewed keys.

    Spark sizes tasks by compressed bytes and caps the number of tasks, so memory per task would
    grow with the input. This scales the task count instead. Small inputs are returned unchanged.
    """
    spark = df.sparkSession
    return (
        df.repartition(estimate_num_tasks(spark, num_rows), *keys)
        if num_rows > get_max_rows_per_task(spark)
        else df
    )


def replicate_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times, numbering the copies from 0 in ``index_col``.

    A large count is split into slices that are shuffled before being exploded, so no single array
    or task holds all copies of a row.
    """
    stride = _SLICE_LENGTH * _MAX_SLICES

    def explode_range(start: Column, stop: Column, step: int) -> Column:
        return explode(sequence(start, stop - 1, lit(step).cast("long")))

    count = count.cast("long")
    run_start = col("_run")
    return (
        df.filter(count > 0)
        .withColumn(
            "_slice", explode_range(lit(0), least(count, lit(stride)), _SLICE_LENGTH)
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_slice")
        .withColumn("_run", explode_range(col("_slice"), count, stride))
        .withColumn(
            index_col,
            explode_range(run_start, least(count, run_start + _SLICE_LENGTH), 1),
        )
        .drop("_slice", "_run")
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], at_once: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The first failure is raised after running actions finish; pending actions are cancelled.
    """
    # Each action needs its own copy of the job properties and inherits the caller's scratch scope.
    wrapped_actions = [
        partial(copy_context().run, inheritable_thread_target(spark)(action))
        for action in actions
    ]
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(lambda action: action(), wrapped_actions))
