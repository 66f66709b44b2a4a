"""Helpers for processing streams in micro-batches.

Spark retries interrupted batches. To keep retries idempotent, each batch writes with a unique
label, and a stored table commits each label only once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from cellweave.plans.scratch import scratch_scope
from cellweave.sources.stored import TIER_WIDTH, Transform, StoredTable
from cellweave.sources.workspace import Workspace

BatchHandler = Callable[[DataFrame, str], None]


def start_foreach_batch(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    tables: Sequence[StoredTable],
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler(batch_df, label)`` per batch, then run size-tiered compaction on ``tables``.

    With an ``interval`` such as '1 minute', the query keeps running; without one, it processes the
    available data and stops. In both cases it resumes from the checkpoint for ``name``.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(workspace.spark):
            handler(batch_df, f"{name}-{batch_id}")
        for table in tables:
            table.compact_tiers(TIER_WIDTH)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", workspace.checkpoint_location(name))
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row only in its first batch, no matter how late duplicates arrive.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not skew one task. A row is new if all its occurrences have the same batch
    timestamp.

    Spark commits state when a batch is evaluated, so the handler must evaluate it exactly once by
    staging it, even on a retry where all writes are skipped.
    """
    return (
        stream_df.withColumn("_arrival", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_arrival") == F.max("_arrival")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def sum_by_key(*keys: str, **agg_overrides: Column) -> Transform:
    """Return a merge function that sums each column by key, except those in ``agg_overrides``."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(
            *(agg_overrides.get(c, F.sum(c)).alias(c) for c in value_cols)
        )

    return merge
