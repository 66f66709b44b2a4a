"""Streaming metrics for matrix writes and running sweeps.

Rows may be duplicated or arrive days late, and the metrics must still be exact. No watermark is
used, so late data is never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    least,
    lit,
    sqrt,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cellweave.jobs.loading import get_cells_table, get_pending_changes
from cellweave.operators.entries import is_complete
from cellweave.operators.matching import period
from cellweave.operators.trials import planned_draws
from cellweave.plans.scratch import staged
from cellweave.sources.stored import StoredTable
from cellweave.sources.workspace import Workspace
from cellweave.streaming.batches import (
    sum_by_key,
    deduplicate_stream,
    start_foreach_batch,
)

HOUR_MS = 3_600_000


def _get_profile_table(workspace: Workspace) -> StoredTable:
    # Squares are exact decimals, so retracting an overwritten value causes no rounding error.
    schema = "matrix_name string, cells long, val_sum long, squares decimal(38, 0), last_seq long"
    merge = sum_by_key("matrix_name", last_seq=F.max("last_seq"))
    return workspace.table("matrix_profiles", schema, merge=merge)


def start_matrix_profiles(
    workspace: Workspace, writes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update ``matrix_profiles`` from a stream of writes to initially empty matrices."""
    cells_table = get_cells_table(workspace, "profiled_cells")
    profiles_table = _get_profile_table(workspace)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        changes_df = staged(get_pending_changes(cells_table, batch_df))
        new_val, old_val = (
            col(name).cast("decimal(19, 0)") for name in ("val", "old_val")
        )
        deltas_df = changes_df.groupBy("matrix_name").agg(
            count_if(col("old_val") == 0).alias("cells"),
            F.sum(new_val - old_val).cast("long").alias("val_sum"),
            F.sum(new_val * new_val - old_val * old_val).alias("squares"),
            F.max("seq").alias("last_seq"),
        )
        # Write the cells last so that a retry after a partial failure computes the same changes.
        profiles_table.append(deltas_df, label)
        cells_table.append(changes_df, label)

    return start_foreach_batch(
        workspace,
        "matrix-profiles",
        writes,
        process_batch,
        [cells_table, profiles_table],
        interval,
    )


def matrix_profiles(workspace: Workspace) -> DataFrame:
    """Return the count, sum, norm and maximum ``seq`` of each matrix's current cells."""
    profiles_df = _get_profile_table(workspace).read()
    return profiles_df.withColumn("squares", sqrt("squares")).withColumnRenamed(
        "squares", "norm"
    )


def _get_windows_table(workspace: Workspace) -> StoredTable:
    schema = (
        "matrix_name string, hour_ms long, "
        "writes long, null_writes long, zero_writes long, cells long"
    )
    return workspace.table(
        "write_windows", schema, merge=sum_by_key("matrix_name", "hour_ms")
    )


def start_write_windows(
    workspace: Workspace, writes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``write_windows`` from a stream of writes."""
    table = _get_windows_table(workspace)
    quality = (
        when(~is_complete(), "null").when(col("val") == 0, "zero").otherwise("sound")
    )
    classified_df = writes.withColumns({"hour_ms": period(HOUR_MS), "kind": quality})
    # Emit separate deduplication keys to count distinct writes and distinct cells per hour.
    write_key = struct(
        "kind", col("seq").alias("id"), lit(0).cast("long").alias("sub_id")
    )
    cell_key = struct(
        lit("cell").alias("kind"),
        col("row_idx").alias("id"),
        col("col_idx").alias("sub_id"),
    )
    dedup_keys = when(col("kind") == "sound", array(write_key, cell_key))
    stream_df = classified_df.select(
        "matrix_name", "hour_ms", inline(dedup_keys.otherwise(array(write_key)))
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        kind = col("kind")
        counts_df = batch_df.groupBy("matrix_name", "hour_ms").agg(
            count_if(kind != "cell").alias("writes"),
            count_if(kind == "null").alias("null_writes"),
            count_if(kind == "zero").alias("zero_writes"),
            count_if(kind == "cell").alias("cells"),
        )
        table.append(staged(counts_df), label)

    return start_foreach_batch(
        workspace,
        "write-windows",
        deduplicate_stream(stream_df),
        process_batch,
        [table],
        interval,
    )


def write_windows(workspace: Workspace) -> DataFrame:
    """Return total, null and zero write counts and distinct cells written, per matrix and hour."""
    return _get_windows_table(workspace).read()


def _get_progress_table(workspace: Workspace) -> StoredTable:
    schema = "trial_id long, planned long, a_draws long, b_draws long"
    return workspace.table(
        "sweep_progress", schema, merge=sum_by_key("trial_id", "planned")
    )


def start_sweep_progress(
    workspace: Workspace,
    draws: DataFrame,
    trials: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``sweep_progress`` from a stream of draws for a static set of trials."""
    table = _get_progress_table(workspace)
    planned_df = trials.select("trial_id", planned_draws().alias("planned"))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        counts_df = batch_df.groupBy("trial_id").agg(
            *(
                count_if(col("side") == side).alias(f"{side.lower()}_draws")
                for side in "AB"
            )
        )
        table.append(staged(counts_df).join(planned_df, "trial_id"), label)

    unique_draws_df = deduplicate_stream(draws.select("trial_id", "side", "seq"))
    return start_foreach_batch(
        workspace, "sweep-progress", unique_draws_df, process_batch, [table], interval
    )


def sweep_progress(workspace: Workspace) -> DataFrame:
    """Return planned and received draw counts and readiness to multiply for each started trial."""
    is_ready = least("a_draws", "b_draws") >= col("planned")
    return _get_progress_table(workspace).read().withColumn("is_ready", is_ready)
