"""Match parameter records to subsequent run records within a time window.

A result matches a record if ``n`` and ``d`` are equal and it arrived at most one window later. Many
records and results may share ``n`` and ``d``, so a many-to-many join on those keys is avoided.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, pmod, when

from cellweave.functions.arithmetic import is_finite
from cellweave.operators.entries import union_with_tag
from cellweave.plans.ordering import with_running_totals
from cellweave.plans.scratch import staged
from cellweave.plans.skew import HotKeys

MATCH_WINDOW_MS = 86_400_000

RECORD_KEYS = ("n", "time_ms", "d")

# Timeline event types, ordered so that both window bounds are inclusive.
_OPENS, _RESULT, _CLOSES = 0, 1, 2


def filter_matchable_records(records: DataFrame) -> DataFrame:
    """Keep the parameter or run records whose ``d`` is finite and so usable as a join key."""
    return records.filter(is_finite("d"))


def period(window_ms: int) -> Column:
    """Return the start of the ``window_ms``-long time bucket that contains ``time_ms``.

    A record's matches fall in its own bucket or the next.
    """
    return col("time_ms") - pmod("time_ms", lit(window_ms))


def find_unfinished_runs(
    params: DataFrame, results: DataFrame, window_ms: int = MATCH_WINDOW_MS
) -> DataFrame:
    """Return the distinct parameter records that have no matching result.

    Only two results need checking: the last in the record's time bucket and the first in the next.
    """
    bucket_start = period(window_ms)
    in_same_bucket = col("period") == bucket_start
    event_time = col("time_ms")
    boundary_times = (
        filter_matchable_records(results)
        .withColumn("period", explode(array(bucket_start, bucket_start - window_ms)))
        .groupBy("n", "d", "period")
        .agg(
            F.max(when(in_same_bucket, event_time)).alias("last_own"),
            F.min(when(~in_same_bucket, event_time)).alias("first_next"),
        )
    )
    records = filter_matchable_records(params).select(
        *RECORD_KEYS, bucket_start.alias("period")
    )
    has_match = (col("last_own") >= event_time) | (
        col("first_next") - event_time <= window_ms
    )
    return (
        HotKeys.find(["n", "d", "period"], records)
        .join(records.distinct(), boundary_times, "left")
        .filter(~coalesce(has_match, lit(False)))
        .select(*RECORD_KEYS)
    )


def match_runs(
    params: DataFrame, results: DataFrame, window_ms: int = MATCH_WINDOW_MS
) -> DataFrame:
    """Return each distinct matched record with its ``results`` count and ``wait_ms`` to the first.

    A running count of results is computed per ``n`` and ``d`` in time order. A record's number of
    matches is the difference in that count between the start and end of its window.
    """
    records = filter_matchable_records(params).select(*RECORD_KEYS).distinct()
    event_time = col("time_ms")
    events_by_kind = {
        _OPENS: records.withColumn("at", event_time),
        _RESULT: filter_matchable_records(results)
        .select(*RECORD_KEYS)
        .withColumn("at", event_time),
        _CLOSES: records.withColumn("at", event_time + window_ms),
    }
    kind = col("kind")
    timeline = staged(
        with_running_totals(
            union_with_tag("kind", events_by_kind)
            .groupBy(*RECORD_KEYS, "at", "kind")
            .count(),
            by=["n", "d"],
            order=["at", "kind"],
            seen=when(kind == _RESULT, col("count")).otherwise(0),
        )
    )
    window_bounds = timeline.filter(kind != _RESULT)
    matched = (
        window_bounds.groupBy(*RECORD_KEYS)
        .agg(
            F.min("seen").alias("seen"),
            (F.max("seen") - F.min("seen")).alias("results"),
        )
        .filter("results > 0")
    )
    next_results = timeline.filter(kind == _RESULT).selectExpr(
        "n", "d", "seen - count AS seen", "at"
    )
    return (
        HotKeys.find(["n", "d", "seen"], window_bounds)
        .join(matched, next_results)
        .select(*RECORD_KEYS, "results", (col("at") - event_time).alias("wait_ms"))
    )
