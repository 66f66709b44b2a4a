"""Sorted tables that use Parquet page skipping for efficient key lookups.

Each write is range-partitioned and sorted, so the file count scales with the row count and a hot
key spans several files. Parquet stores min/max statistics for each row group and page. With small
pages, a point lookup reads about one page per write, regardless of table size.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, expr

from cellweave.plans.parallelism import get_max_rows_per_task, estimate_num_tasks
from cellweave.plans.sizes import estimate_stored_rows
from cellweave.session import bind_to_session, get_derived_session
from cellweave.sources.key_ranges import build_key_range_filter
from cellweave.sources.stored import StoredTable

# Parquet only skips pages on individual values when they are pushed down as an OR chain. It
# evaluates the chain recursively, so these limits bound the recursion depth.
_KEYS_PER_RANGE = 128
_MAX_KEY_RANGES = 64

_PARQUET_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "500",
    "parquet.block.size": str(8 << 20),
    # A dictionary must be read in full, and delta encoding is just as compact for sorted integers.
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v2",
}


@dataclass(frozen=True)
class SortedTable(StoredTable):
    """A Parquet table sorted by ``order``, a tuple of integer or string SQL expressions.

    Each file has at most ``file_rows`` rows. Up to ``most_keys`` lookup keys are collected to the
    driver and pushed down individually; larger key sets use a min/max range filter. For tables
    larger than ``small_bytes``, it is also worth finding and skipping large gaps in that range.
    """

    order: tuple[str, ...] = ()
    file_rows: int = 16_000_000
    most_keys: int = 4096
    small_bytes: int = 16 << 20

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Return the unmerged rows matching the given keys, possibly with false positives.

        The columns of ``keys_df`` map by position to the leading expressions of ``order``. Keys
        containing a null match nothing.
        """
        key_cols = list(self._order_columns())[: len(keys_df.columns)]
        keys_df = keys_df.toDF(*key_cols).dropna()
        collected_keys = keys_df.distinct().take(self.most_keys + 1)
        if not collected_keys:
            return self._scan([])
        chunks = _runs(collected_keys)
        if len(collected_keys) > self.most_keys or len(chunks) > _MAX_KEY_RANGES:
            predicate = self._around(keys_df)
        else:
            predicate = reduce(
                or_,
                (
                    reduce(and_, map(_build_in_predicate, key_cols, zip(*chunk)))
                    for chunk in chunks
                ),
            )

        # A scan uses the Parquet config of the session that created it.
        pushdown_conf = {
            "spark.sql.parquet.pushdown.inFilterThreshold": str(_KEYS_PER_RANGE)
        }
        empty_df = self._scan([])
        physical_table = replace(
            self,
            spark=get_derived_session(self.spark, pushdown_conf),
            schema=empty_df.withColumns(self._order_columns()).schema.toDDL(),
        )
        matched_df = (
            physical_table.read_unmerged().filter(predicate).select(*empty_df.columns)
        )
        return bind_to_session(self.spark, matched_df)

    def _around(self, keys_df: DataFrame) -> Column:
        """Build a bounded-size range predicate that covers all of the given keys."""
        key_cols = keys_df.columns
        listing = self._listing()
        bounds = keys_df.selectExpr(
            *(f"array(min({x}), max({x})) AS {x}" for x in key_cols)
        ).first()
        in_bounds = reduce(
            and_, (col(name).between(*bounds[name]) for name in key_cols)
        )
        if sum(map(listing.size, listing.current())) <= self.small_bytes:
            return in_bounds
        return in_bounds & build_key_range_filter(keys_df, _MAX_KEY_RANGES)

    def _order_columns(self) -> dict[str, Column]:
        """Return the sort columns by name. Derived ones are stored too, so they get statistics."""
        return {
            sort_expr if sort_expr.isidentifier() else f"order_{level}": expr(sort_expr)
            for level, sort_expr in enumerate(self.order)
        }

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sort_cols = self._order_columns()
        num_rows = estimate_stored_rows(df)
        partition_args = (
            [estimate_num_tasks(self.spark, num_rows)]
            if num_rows > get_max_rows_per_task(self.spark)
            else []
        )
        partitioned_df = df.withColumns(sort_cols).repartitionByRange(
            *partition_args, *sort_cols
        )
        partitioned_df = partitioned_df.sortWithinPartitions(*sort_cols)
        return partitioned_df.write.options(
            maxRecordsPerFile=self.file_rows, **_PARQUET_WRITE_OPTIONS
        )


def _runs(keys: Sequence[tuple]) -> list[list[tuple]]:
    """Group keys by their non-integer fields and split each group into small sorted chunks."""
    groups = defaultdict(list)
    for key in sorted(keys):
        groups[tuple(value for value in key if not isinstance(value, int))].append(key)
    return [
        group[start : start + _KEYS_PER_RANGE]
        for group in groups.values()
        for start in range(0, len(group), _KEYS_PER_RANGE)
    ]


def _build_in_predicate(name: str, values: tuple) -> Column:
    if not isinstance(values[0], int):
        return col(name) == values[0]
    # Building the IN list as a SQL string takes one JVM call instead of several per value.
    return expr(f"{name} IN ({', '.join(f'{value}L' for value in set(values))})")
