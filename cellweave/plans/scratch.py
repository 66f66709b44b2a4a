"""Intermediate results materialized in the cluster's shared storage.

Nothing is stored on an individual executor, so losing one only requires retrying its running tasks.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cellweave.sources.folders import TemporaryFolder

Result = TypeVar("Result")

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cellweave-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder.

    It is removed when the enclosing ``scratch_scope`` exits, or otherwise when the Spark
    application ends.
    """
    if scope_dir := _scope_folder.get():
        return f"{scope_dir}/{uuid.uuid4().hex}"
    return TemporaryFolder(spark, shared_folder(spark)).location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _scope_folder.set(folder.location)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize an expensive, reused DataFrame as a scratch Parquet table and read it back."""
    spark = rows.sparkSession
    location = f"{new_scratch_location(spark)}/rows"
    rows.write.partitionBy(*partition_by).parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate lineage. Unlike ``staged``, this preserves partitioning."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_with_metrics(
    write: Callable[[DataFrame], Result], rows: DataFrame, **aggregates: Column
) -> tuple[Result, dict[str, Any]]:
    """Call ``write(rows)``, which must run an action, and observe aggregates in the same pass."""
    observation = Observation()
    aliased_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return write(rows.observe(observation, *aliased_aggs)), observation.get


def staged_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` like ``staged`` and also return the row count."""
    staged_df, metrics = write_with_metrics(staged, rows, count=count("*"))
    return staged_df, metrics["count"]
