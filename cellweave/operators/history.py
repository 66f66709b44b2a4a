"""Queries and reports over the parameter and run records of past multiplications.

A parameter record ``(n, time_ms, d)`` describes a planned run; a run record a completed one.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cellweave.functions.arithmetic import ceil_div, floor_div, is_finite
from cellweave.functions.grid import blocks_per_axis
from cellweave.operators.blocks import with_grid_sizing
from cellweave.plans.ordering import with_row_number
from cellweave.plans.scratch import staged
from cellweave.plans.skew import skew_safe_lookup_join, get_min_split_rows
from cellweave.sources.schemas import RUN_STATISTICS_SCHEMA


def get_latest_params_per_size(params: DataFrame) -> DataFrame:
    """Return the latest parameter record for each ``n``, breaking ties by the largest ``d``."""
    latest = params.groupBy("n").agg(F.max(struct("time_ms", "d")).alias("record"))
    return latest.select("n", "record.*")


def get_latest_params(params: DataFrame) -> DataFrame:
    """Return the latest parameter record, if any, breaking ties by largest ``n``, then ``d``."""
    return params.orderBy(desc("time_ms"), desc("n"), desc("d")).limit(1)


def get_latest_size(params: DataFrame) -> int:
    """Return the matrix size ``n`` to use for the next multiplication."""
    record = get_latest_params(params).first()
    if record is None:
        raise LookupError(
            "There is no parameter record, so the size of the matrices is unknown."
        )
    return record["n"]


def compute_run_statistics(
    metrics: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the statistics columns of a run record.

    ``metrics`` must have ``n``, ``grp_cnt_avg``, and ``x_ct`` and ``x_norm`` for x in a, b and c.
    """
    return (
        with_grid_sizing(metrics)
        .withColumns(
            {f"{matrix}_den": col(f"{matrix}_ct") / col("nn") for matrix in "abc"}
        )
        .withColumn("rel_den", try_divide("c_den", "d"))
        .withColumn("ab_norm", sqrt(col("a_norm") * col("b_norm")))
        .select(*passthrough_cols, *StructType.fromDDL(RUN_STATISTICS_SCHEMA).names)
    )


def audit_run_records(runs: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Recompute the derived fields of each distinct run record and return one row per mismatch.

    A check is skipped if it would use a null, NaN or infinity, or if its formula is undefined.
    """
    fields = {name: col(name).cast("double") for name in runs.columns}
    total_cells = fields["n"] * fields["n"]
    num_entries = fields["a_ct"] + fields["b_ct"]

    def build_check(name: str, expected: Column, *input_cols: str) -> Column:
        all_finite = reduce(
            and_, (is_finite(fields[col_name]) for col_name in (name, *input_cols))
        )
        return struct(
            lit(name).alias("field_name"),
            fields[name].alias("stored_val"),
            when(all_finite, expected).alias("expected_val"),
        )

    checks = array(
        build_check("nn", total_cells),
        build_check("gg", fields["g"] * fields["g"]),
        build_check("g", blocks_per_axis(num_entries), "a_ct", "b_ct"),
        build_check("d", try_divide(num_entries, 2 * total_cells)),
        *(
            build_check(
                f"{matrix}_den", try_divide(fields[f"{matrix}_ct"], total_cells)
            )
            for matrix in "abc"
        ),
        build_check("rel_den", try_divide(fields["c_den"], fields["d"]), "c_den", "d"),
        build_check(
            "ab_norm", sqrt(fields["a_norm"] * fields["b_norm"]), "a_norm", "b_norm"
        ),
    )
    stored = col("stored_val")
    expected = col("expected_val")
    return (
        runs.distinct()
        .select("time_ms", "n", inline(checks))
        .filter(
            is_finite(expected)
            & (F.abs(stored - expected) > tolerance * F.abs(expected))
        )
    )


def build_scaling_report(runs: DataFrame) -> DataFrame:
    """Report run count, median and max runtime, fill-in and speedup per matrix and cluster size.

    Speedup is relative to the single-node median for the same matrix size.
    """
    group_cols = ["n", "nodes"]
    timed_runs = (
        _filter_timed_runs(runs)
        .distinct()
        .select(
            *group_cols,
            "elap_sec",
            "rel_den",
            xxhash64(*runs.columns).alias("tie_break"),
        )
        .fillna(1, ["nodes"])
    )
    summary = timed_runs.groupBy(*group_cols).agg(
        F.count("*").alias("runs"),
        F.max("elap_sec").alias("max_sec"),
        avg(when(is_finite("rel_den"), col("rel_den"))).alias("mean_rel_den"),
    )
    # Look up the median by row number to avoid collecting a group's runtimes in a single task.
    median_positions = array(ceil_div(col("runs"), 2), floor_div(col("runs"), 2) + 1)
    report = staged(
        summary.withColumn("place", explode(median_positions))
        .join(
            with_row_number(timed_runs, group_cols, ["elap_sec", "tie_break"], "place"),
            [*group_cols, "place"],
        )
        .groupBy(*summary.columns)
        .agg(avg("elap_sec").alias("median_sec"))
    )
    single_node_baseline = report.filter("nodes = 1").selectExpr(
        "n", "median_sec AS one_node_sec"
    )
    return (
        skew_safe_lookup_join(report, single_node_baseline, ["n"], "left")
        .withColumn("speedup", col("one_node_sec") / col("median_sec"))
        .select(*group_cols, "runs", "median_sec", "max_sec", "mean_rel_den", "speedup")
    )


def detect_slowdowns(
    runs: DataFrame, lookback: int = 10, factor: float = 2.0
) -> DataFrame:
    """Flag runs that exceed ``factor`` times the median runtime of the previous ``lookback`` runs.

    Runs are grouped by matrix, grid and cluster size. A long history is split into chunks, each
    with a copy of its preceding ``lookback`` runs, so no task has to process a whole group.
    """
    group_cols = ["n", "g", "nodes"]
    order_cols = ["time_ms", "elap_sec"]
    distinct_runs = (
        _filter_timed_runs(runs).select(*group_cols, *order_cols).dropna().distinct()
    )
    chunk_size = max(lookback, get_min_split_rows(runs.sparkSession))
    home_chunk, last_chunk = (
        ceil_div(col("place") + offset, chunk_size) for offset in (0, lookback)
    )
    lookback_window = (
        Window.partitionBy(*group_cols, "stretch")
        .orderBy("place")
        .rowsBetween(-lookback, -1)
    )
    recent, count = col("recent"), size("recent")
    median_low, median_high = (
        get(recent, shiftright(end, 1)) for end in (count - 1, count)
    )
    is_slow = col("elap_sec") > factor * col("baseline_sec")
    return (
        with_row_number(distinct_runs, group_cols, order_cols, "place")
        .withColumn("stretch", explode(sequence(home_chunk, last_chunk)))
        .withColumn(
            "recent", sort_array(collect_list("elap_sec").over(lookback_window))
        )
        .filter(col("stretch") == home_chunk)
        .select(
            *group_cols,
            *order_cols,
            ((median_low + median_high) / 2).alias("baseline_sec"),
        )
        .withColumn("is_slow", coalesce(is_slow, lit(False)))
    )


def _filter_timed_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(is_finite("elap_sec") & (col("elap_sec") > 0))
