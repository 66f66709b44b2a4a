"""Streaming matching of multiplication parameter records to their run records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from cellweave.operators.matching import (
    MATCH_WINDOW_MS,
    RECORD_KEYS,
    filter_matchable_records,
    match_runs,
    period,
)
from cellweave.plans.scratch import write_with_metrics, staged
from cellweave.plans.skew import skew_safe_lookup_join
from cellweave.sources.schemas import PARAMS_SCHEMA
from cellweave.sources.stored import StoredTable
from cellweave.sources.workspace import Workspace
from cellweave.streaming.batches import (
    sum_by_key,
    deduplicate_stream,
    start_foreach_batch,
)


def _get_matches_table(workspace: Workspace) -> StoredTable:
    # New results can only increase a record's count and decrease its wait time.
    merge = sum_by_key(*RECORD_KEYS, results=F.max("results"), wait_ms=F.min("wait_ms"))
    return workspace.table(
        "run_matches", f"{PARAMS_SCHEMA}, results long, wait_ms long", merge=merge
    )


def start_run_matching(
    workspace: Workspace,
    params: DataFrame,
    results: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``run_matches`` from streams of parameter records and run records.

    Either side may arrive first. A stream-stream join would pair all rows with the same ``n`` and
    ``d``; instead, each batch only recomputes matches for records close in time to its own rows.
    """
    arrivals_table = workspace.table("run_arrivals", f"kind string, {PARAMS_SCHEMA}")
    matches_table = _get_matches_table(workspace)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        event_time = col("time_ms")
        margin_ms = 2 * MATCH_WINDOW_MS
        batch_df, bounds = write_with_metrics(
            staged,
            batch_df,
            start=F.min(event_time) - margin_ms,
            end=F.max(event_time) + margin_ms,
        )
        if bounds["start"] is None:
            return
        arrivals_table.append(batch_df, label)
        candidates_df = arrivals_table.read().filter(
            event_time.between(bounds["start"], bounds["end"])
        )
        params_df = _filter_by_period_offset(
            candidates_df.filter("kind = 'params'"), batch_df, periods=[-1, 0]
        )
        results_df = _filter_by_period_offset(
            candidates_df.filter("kind = 'result'"), batch_df, periods=[-1, 0, 1]
        )
        matches_table.append(match_runs(params_df, results_df), label)

    combined_df = params.withColumn("kind", lit("params")).unionByName(
        results.withColumn("kind", lit("result")), allowMissingColumns=True
    )
    stream_df = deduplicate_stream(filter_matchable_records(combined_df)).select(
        "kind", *RECORD_KEYS
    )
    return start_foreach_batch(
        workspace,
        "run-matching",
        stream_df,
        process_batch,
        [arrivals_table, matches_table],
        interval,
    )


def _filter_by_period_offset(
    df: DataFrame, batch_df: DataFrame, periods: list[int]
) -> DataFrame:
    """Keep rows that match a batch row on ``n`` and ``d`` at one of the given period offsets."""
    row_period = period(MATCH_WINDOW_MS)
    shifted_periods = array(
        *(row_period + offset * MATCH_WINDOW_MS for offset in periods)
    )
    join_keys_df = batch_df.select(
        "n", "d", explode(shifted_periods).alias("period")
    ).distinct()
    return skew_safe_lookup_join(
        df.withColumn("period", row_period),
        join_keys_df,
        join_keys_df.columns,
        "left_semi",
    )


def run_matches(workspace: Workspace) -> DataFrame:
    """Return the ``results`` count and time to first result for each matched parameter record."""
    return _get_matches_table(workspace).read()
