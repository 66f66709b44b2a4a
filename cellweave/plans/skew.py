"""Skew-safe joins that salt hot keys, so that no task gets a large share of the work.

Adaptive query execution (AQE) splits a join partition by its input size in bytes. That misses a key
with moderate input on both sides but a large join output, and AQE is disabled within iterations.
Here a hot key's left rows are hashed into L salt buckets and its right rows into R, and each of the
L*R splits joins on its own salted key. Every matching pair of rows is still produced exactly once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from cellweave.plans.parallelism import (
    get_shuffle_partitions,
    repartition_by_keys,
    get_max_rows_per_task,
    estimate_num_tasks,
)
from cellweave.plans.scratch import write_with_metrics
from cellweave.plans.sizes import (
    broadcast_limit,
    estimate_size_from_row_counts,
    estimate_size_from_plan,
)
from cellweave.sources.tables import create_local_df

SPLIT_ROWS_SETTING = "spark.cellweave.pieceRows"
DEFAULT_SPLIT_ROWS = 20_000

# Caps the size of the broadcast hot key list. A key beyond the cap accounts for less than
# 1 / MAX_HOT_KEYS of the total work, and is joined without salting.
MAX_HOT_KEYS = 10_000

# Splits are hash-partitioned, so the load is balanced only if each task gets several small ones.
_SPLITS_PER_TASK = 10

# A join with more output pairs per input row than this is dense. Partitioning it further would
# only leave each task with too little input.
_SPARSE_PAIRS_THRESHOLD = 16

_BYTES_PER_ROW = 32


def get_min_split_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows that justifies a separate split."""
    return int(spark.conf.get(SPLIT_ROWS_SETTING, str(DEFAULT_SPLIT_ROWS)))


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect a key with enough work to fill one split."""
    return min(1.0, 6 / math.sqrt(get_min_split_rows(spark)))


def choose_salt_counts(
    num_splits: int, left_rows: float, right_rows: float
) -> tuple[int, int]:
    """Return the left and right salt counts that give ``num_splits`` with the least replication."""
    right_salts = min(
        num_splits, max(1, int(math.sqrt(num_splits * right_rows / max(left_rows, 1))))
    )
    return math.ceil(num_splits / right_salts), right_salts


@dataclass(frozen=True)
class HotKeys:
    """Salting strategy for one join's hot keys. It affects the query plan but never the result."""

    keys: tuple[str, ...]
    many_to_many: bool = False
    splits: DataFrame | None = None
    small_left: bool = False
    small_right: bool = False
    # Whether the left side spans few files, and whether the planner underestimates a large side
    # as small enough to broadcast.
    compact_left: bool = False
    misjudged: bool = False
    # Estimated input rows and total work (joined rows); 0 if the inputs were not sampled.
    rows: float = 0
    work: float = 0

    @classmethod
    def find(
        cls, keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
    ) -> "HotKeys":
        """Estimate the work per join key. Omit ``right`` if it has only one or a few rows per key.

        Only the key columns are read, so any cheap superset of the join inputs works. Sampling is
        skipped if size estimates rule out skew: a side is small if its row-count-based size fits
        the session's broadcast threshold, and a small right side is broadcast.
        """
        spark = left.sparkSession
        many_to_many = right is not None
        inputs = [left, right] if many_to_many else [left]
        broadcast_threshold = broadcast_limit(spark)
        min_split_bytes = get_min_split_rows(spark) * _BYTES_PER_ROW
        plan_sizes = [estimate_size_from_plan(df) for df in inputs]
        sizes = [
            (
                size
                if size > max(broadcast_threshold, min_split_bytes)
                else max(size, estimate_size_from_row_counts(df))
            )
            for size, df in zip(plan_sizes, inputs)
        ]
        skip_sampling = (
            sizes[-1] <= broadcast_threshold or max(sizes) <= min_split_bytes
        )
        splits, input_rows, total_work = (
            (None, 0, 0) if skip_sampling else _plan_hot_key_splits(keys, inputs)
        )
        return cls(
            tuple(keys),
            many_to_many,
            splits=splits,
            small_left=sizes[0] <= broadcast_threshold,
            small_right=many_to_many and sizes[1] <= broadcast_threshold,
            compact_left=plan_sizes[0] <= broadcast_threshold,
            misjudged=many_to_many
            and any(
                plan_size <= broadcast_threshold < size
                for plan_size, size in zip(plan_sizes, sizes)
            ),
            rows=input_rows,
            work=total_work,
        )

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt column if there are hot keys."""
        return [*self.keys] if self.splits is None else [*self.keys, "_piece"]

    @property
    def sized_work(self) -> float:
        """The work estimate used to size tasks, capped for dense joins at a multiple of the input."""
        return min(self.work, _SPARSE_PAIRS_THRESHOLD * self.rows)

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Run a skew-safe ``left.join(right, keys, how)``: inner, left, left-semi or left-anti."""
        spark, left = left.sparkSession, self.split(left)
        # A small input can produce a large output, so AQE must not coalesce these shuffles.
        if self.many_to_many and self.splits is not None:
            num_partitions = max(
                get_shuffle_partitions(spark),
                estimate_num_tasks(spark, self.sized_work),
            )
            left = left.repartition(num_partitions, *self.join_keys)
        elif self.compact_left and self.small_right:
            num_partitions = min(
                get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
            )
            left = left.repartition(num_partitions, expr(_deterministic_row_hash(left)))
        elif self.small_left and self.misjudged:
            left = broadcast(left)
        elif self.work > get_max_rows_per_task(spark) and not self.small_left:
            if self.misjudged or estimate_size_from_plan(right) > broadcast_limit(
                spark
            ):
                left = repartition_by_keys(left, self.join_keys, self.sized_work)
        return self.join_split(
            left, broadcast(right) if self.small_right else right, how
        )

    def split(self, left: DataFrame) -> DataFrame:
        """Salt the left side, replicating each hot-key row to every split of its salt bucket."""
        first_split = (
            f"pmod({_deterministic_row_hash(left)}, _left_groups) * _right_groups"
        )
        return self._with_pieces(
            left, f"sequence({first_split}, {first_split} + _right_groups - 1)"
        )

    def join_split(
        self, salted_left: DataFrame, right: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Salt the right side and join it to a left side already salted by ``split``."""
        if self.many_to_many and how != "inner":
            raise ValueError(
                "A many-to-many join copies left rows, so it must be an inner join."
            )
        first_split = f"pmod({_deterministic_row_hash(right)}, _right_groups)"
        last_split = "_left_groups * _right_groups - 1"
        right = self._with_pieces(
            right, f"sequence({first_split}, {last_split}, _right_groups)"
        )
        if self.misjudged and not self.small_right:
            # The merge hint overrides automatic broadcasts, but not the explicit broadcast of a
            # left side that was verified to be small.
            right = right.hint("merge")
        joined = salted_left.join(right, self.join_keys, how)
        return joined if self.splits is None else joined.drop("_piece")

    def _with_pieces(self, rows: DataFrame, split_ids_expr: str) -> DataFrame:
        if self.splits is None:
            return rows
        with_salt_counts = rows.join(broadcast(self.splits), list(self.keys), "left")
        return with_salt_counts.selectExpr(
            *rows.columns, f"explode(coalesce({split_ids_expr}, array(0L))) AS _piece"
        )


def skew_safe_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with possibly skewed keys to a lookup table with only one or a few rows per key."""
    broadcast_threshold = broadcast_limit(rows.sparkSession)
    if estimate_size_from_plan(lookup_df) <= broadcast_threshold:
        if estimate_size_from_row_counts(lookup_df) <= broadcast_threshold:
            return rows.join(broadcast(lookup_df), list(keys), how)
        lookup_df = lookup_df.hint("merge")
    return HotKeys.find(keys, rows).join(rows, lookup_df, how)


def _deterministic_row_hash(rows: DataFrame) -> str:
    """Return SQL for a row hash that is stable across task retries.

    Floating-point columns are excluded because a sum of doubles can differ between attempts.
    """
    exact_columns = (
        name
        for name, dtype in rows.dtypes
        if dtype in ("bigint", "int", "string", "boolean")
    )
    return f"xxhash64({', '.join(['0', *exact_columns])})"


def _plan_hot_key_splits(
    keys: Sequence[str], inputs: Sequence[DataFrame]
) -> tuple[DataFrame | None, float, float]:
    """Return the hot keys with their salt counts, the total input rows and the total work.

    A key is hot if its joined rows exceed one split and also either the average per task or
    ``_SPLITS_PER_TASK`` splits. The DataFrame is None if no key is hot. Both totals are estimates
    over all keys.
    """
    spark = inputs[0].sparkSession
    min_split_rows = get_min_split_rows(spark)
    num_tasks = get_shuffle_partitions(spark)
    top_keys, metrics = write_with_metrics(
        lambda key_stats: key_stats.filter(f"work > {min_split_rows}")
        .orderBy(desc("work"))
        .take(MAX_HOT_KEYS),
        _estimate_rows_per_key(keys, inputs, get_sample_fraction(spark)),
        entering=expr("sum(left_rows + right_rows)"),
        work=F.sum("work"),
    )
    input_rows = metrics["entering"] or 0
    total_work = metrics["work"] or 0
    skew_threshold = min(total_work / num_tasks, _SPLITS_PER_TASK * min_split_rows)
    hot_keys = [key for key in top_keys if key.work > skew_threshold]
    if not hot_keys:
        return None, input_rows, total_work

    def get_salt_counts(key: Row) -> tuple[int, int]:
        num_splits = min(
            math.ceil(key.work / min_split_rows), _SPLITS_PER_TASK * num_tasks
        )
        return choose_salt_counts(num_splits, key.left_rows, key.right_rows)

    left_salts, right_salts = zip(*map(get_salt_counts, hot_keys))
    key_columns = {name: [key[name] for key in hot_keys] for name in keys}
    splits = create_local_df(
        spark, **key_columns, _left_groups=left_salts, _right_groups=right_salts
    )
    return splits, input_rows, total_work


def _estimate_rows_per_key(
    keys: Sequence[str], inputs: Sequence[DataFrame], fraction: float
) -> DataFrame:
    """Estimate each side's row count per key by scaling up a sample, with a minimum of 1."""
    tagged_inputs = [
        df.selectExpr(*keys, f"{side} AS _side") for side, df in enumerate(inputs)
    ]
    return (
        reduce(DataFrame.union, tagged_inputs)
        .dropna()
        .sample(fraction=fraction, seed=0)
        .groupBy(*keys)
        .agg(
            expr(f"greatest(1, count_if(_side = 0) / {fraction}D) AS left_rows"),
            expr(f"greatest(1, count_if(_side = 1) / {fraction}D) AS right_rows"),
        )
        .selectExpr("*", "left_rows * right_rows AS work")
    )
