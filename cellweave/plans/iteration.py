"""Support for iterative algorithms that repeatedly multiply one matrix by a changing vector.

The matrix is shuffled and sorted once. Vectors are keyed by ``idx`` and keep their partitioning
across iterations and checkpoints, so each iteration shuffles only its partial sums.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.plans.scratch import checkpointed, write_with_metrics
from cellweave.plans.skew import HotKeys, get_min_split_rows
from cellweave.session import bind_to_session, get_derived_session
from cellweave.sources.tables import create_local_df

# Maximum number of iterations for loops that run until convergence.
MAX_STEPS = 500

_MIN_CELLS_PER_TASK = 20_000
_MAX_CELLS_PER_TASK = 20_000_000

# Adaptive coalescing and broadcasts would change the vector's partitioning and add shuffles.
FIXED_PARTITIONING_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Let identical iterations reuse one generated class, and speed up optimization of long plans.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    # Building a Bloom filter from a frontier would recompute the iterations that produced it.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
}


class ConvergenceError(RuntimeError):
    """Raised when the iteration limit is reached before the requested tolerance."""


@dataclass(frozen=True)
class PinnedMatrix:
    """A cached matrix partitioned for vector joins, with column ``idx`` and row ``target``."""

    links: DataFrame
    hot: HotKeys

    def meet(self, vector: DataFrame) -> DataFrame:
        """Join each cell to the vector row that matches its column index."""
        return self.hot.join_split(self.links, vector)

    def gather(self, vector: DataFrame, *aggregates: Column) -> DataFrame:
        """Join with ``vector`` and aggregate by matrix row to produce a new vector."""
        return self.meet(vector).groupBy(F.expr("target AS idx")).agg(*aggregates)

    def times(self, vectors: DataFrame) -> DataFrame:
        """Multiply the matrix by each column of ``vectors``, preserving the column names."""
        sums = [
            F.expr(f"sum(val * {name}) AS {name}")
            for name in vectors.columns
            if name != "idx"
        ]
        return self.gather(vectors, *sums)


def with_parameters(df: DataFrame, values: Sequence[float]) -> DataFrame:
    """Add an array column ``p`` of values that change between iterations.

    Literals would be inlined into the generated code and prevent its reuse.
    """
    return df.withColumn(
        "p", create_local_df(df.sparkSession, p=[list(values)]).scalar()
    )


def checkpoint_with_sums(
    state: DataFrame, exprs: Sequence[str]
) -> tuple[DataFrame, list[float]]:
    """Checkpoint ``state`` and sum each SQL expression over its rows in the same pass."""
    sums = F.expr(
        "array({})".format(", ".join(f"coalesce(sum({expr}), 0)" for expr in exprs))
    )
    state, metrics = write_with_metrics(checkpointed, state, sums=sums)
    return state, list(metrics["sums"])


class IterationContext:
    """Holds the session and cached matrices of one ``iteration`` block."""

    def __init__(
        self, caller_session: SparkSession, loop_session: SparkSession, can_be_hot: bool
    ):
        self._caller = caller_session
        self._own = loop_session
        self._can_be_hot = can_be_hot
        self._cached: list[DataFrame] = []

    def enter(self, df: DataFrame) -> DataFrame:
        """Bind ``df`` to the loop's session, so derived DataFrames use the loop's settings."""
        return bind_to_session(self._own, df)

    def leave(self, df: DataFrame) -> DataFrame:
        """Bind a result back to the caller's session."""
        return bind_to_session(self._caller, df)

    def pin(self, cells: DataFrame) -> PinnedMatrix:
        """Partition, sort and cache a matrix for repeated joins, splitting skewed columns.

        Lost partitions are recomputed from ``cells``, which should be read from a stored table.
        """
        matrix = self.enter(cells).withColumnsRenamed(
            {"col_idx": "idx", "row_idx": "target"}
        )
        hot_keys = (
            HotKeys.find(["idx"], matrix) if self._can_be_hot else HotKeys(("idx",))
        )
        matrix = (
            hot_keys.split(matrix)
            .repartition(*hot_keys.join_keys)
            .sortWithinPartitions(*hot_keys.join_keys)
        )
        self._cached.append(matrix.persist())
        return PinnedMatrix(matrix, hot_keys)

    def release(self) -> None:
        """Unpersist all pinned matrices."""
        for matrix in self._cached:
            matrix.unpersist()


@contextmanager
def iteration(spark: SparkSession, cells: int) -> Iterator[IterationContext]:
    """Yield a loop context with its own session and fixed partitioning for ``cells`` entries."""
    num_partitions = max(
        2,
        min(
            spark.sparkContext.defaultParallelism,
            math.ceil(cells / _MIN_CELLS_PER_TASK),
        ),
        math.ceil(cells / _MAX_CELLS_PER_TASK),
    )
    loop_session = get_derived_session(
        spark,
        {
            **FIXED_PARTITIONING_SETTINGS,
            "spark.sql.shuffle.partitions": str(num_partitions),
        },
    )
    loop = IterationContext(
        spark, loop_session, can_be_hot=cells > get_min_split_rows(spark)
    )
    try:
        yield loop
    finally:
        loop.release()
