"""Range filters for data skipping that cover any number of keys with a few ranges.

Keys in large batches tend to be clustered, for example in blocks of rows or bands of columns. Spark
aggregates them into a bounded number of buckets, and only the buckets are collected to the driver.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import groupby, pairwise, takewhile
from operator import and_, attrgetter, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr, lit, xxhash64

_MAX_BUCKETS = 4096


class KeyRange(NamedTuple):
    """Keys whose string prefix is ``texts`` and whose next column is an integer in ``low..high``."""

    texts: tuple[str, ...]
    low: int
    high: int


def build_key_range_filter(keys: DataFrame, max_ranges: int) -> Column:
    """Build a predicate for Parquet page skipping that matches all of the given non-null keys.

    For each prefix (the values of the leading string columns), it excludes wide gaps in the first
    integer column. If there is no such column, or there are too many prefixes, it is always true.
    """
    prefix_cols = [
        name for name, _ in takewhile(lambda column: column[1] == "string", keys.dtypes)
    ]
    if prefix_cols == keys.columns:
        return lit(True)
    range_col = keys.columns[len(prefix_cols)]
    buckets = _bucket_keys(keys, prefix_cols, range_col)
    if not 0 < len({bucket.texts for bucket in buckets}) <= max_ranges:
        return lit(True)

    predicates = []
    for prefix, ranges in groupby(
        merge_ranges(buckets, max_ranges), attrgetter("texts")
    ):
        range_sql = " OR ".join(
            f"{range_col} >= {x.low}L AND {range_col} <= {x.high}L" for x in ranges
        )
        prefix_filters = (
            col(name) == value for name, value in zip(prefix_cols, prefix)
        )
        predicates.append(reduce(and_, [*prefix_filters, expr(range_sql)]))
    return reduce(or_, predicates)


def merge_ranges(buckets: Sequence[KeyRange], max_ranges: int) -> list[KeyRange]:
    """Merge disjoint ranges with at most ``max_ranges`` prefixes into at most that many ranges.

    The widest gaps are preserved, but only if they exceed the covered width divided by
    ``max_ranges``. Uniformly distributed keys therefore produce one range per prefix, which is the
    cheapest to evaluate.
    """
    buckets = sorted(buckets)
    gaps = [
        b.low - a.high - 1 if a.texts == b.texts else math.inf
        for a, b in pairwise(buckets)
    ]
    gap_order = sorted(range(len(gaps)), key=gaps.__getitem__, reverse=True)
    covered_width = sum(x.high - x.low + 1 for x in buckets) + sum(
        gaps[i] for i in gap_order[max_ranges - 1 :]
    )
    split_points = sorted(
        i + 1
        for i in gap_order[: max_ranges - 1]
        if gaps[i] * max_ranges > covered_width
    )
    bounds = pairwise([0, *split_points, len(buckets)])
    return [
        buckets[start]._replace(high=buckets[end - 1].high) for start, end in bounds
    ]


def _bucket_keys(
    keys: DataFrame, prefix_cols: list[str], range_col: str
) -> list[KeyRange]:
    """Bucket the keys and return the key range of each non-empty bucket.

    Uses the smallest bucket width whose approximate bucket count is at most ``_MAX_BUCKETS``.
    Returns an empty list if no width qualifies.
    """
    bucket = expr(f"shiftright(bigint({range_col}), _shift)")
    (shift,) = (
        keys.withColumn("_shift", expr("explode(sequence(0, 63, 3))"))
        .groupBy("_shift")
        .agg(approx_count_distinct(xxhash64(*prefix_cols, bucket)).alias("filled"))
        .filter(col("filled") <= _MAX_BUCKETS)
        .select(F.min("_shift"))
        .first()
    )
    if shift is None:
        return []
    bucket_bounds = (
        keys.withColumn("_shift", lit(shift))
        .groupBy(*prefix_cols, bucket)
        .agg(F.min(range_col), F.max(range_col))
    )
    return [
        KeyRange(row[: len(prefix_cols)], *row[-2:]) for row in bucket_bounds.collect()
    ]
