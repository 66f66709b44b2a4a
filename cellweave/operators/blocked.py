"""Block matrix multiplication that aggregates terms in the task that produces them.

``operands`` holds the entries of both matrices, tagged with ``side`` and indexed within 1..n. A
plain product shuffles roughly one row per term. Here the entries are shuffled to their blocks,
and after that only each block's non-zero partial sums are shuffled. This pays off when many terms
contribute to each output cell, as with dense or banded operands.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit, pmod

from cellweave.functions.grid import band, outer_block
from cellweave.operators.blocks import Grid, estimate_block_tasks
from cellweave.operators.entries import (
    ENTRY_COLUMNS,
    select_side,
    union_with_tag,
    sum_entries,
)
from cellweave.operators.products import as_left_operand, as_right_operand, sum_terms
from cellweave.plans.parallelism import get_shuffle_partitions
from cellweave.plans.scratch import write_with_metrics, staged
from cellweave.plans.skew import (
    choose_salt_counts,
    skew_safe_lookup_join,
    get_min_split_rows,
    get_sample_fraction,
)
from cellweave.sources.tables import create_local_df

BLOCK_KEYS = ("bi", "bj", "bk")

# Blocks are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_BLOCKS_PER_TASK = 4


def compute_block_partial_sums(block_inputs: DataFrame) -> DataFrame:
    """Compute each block's non-zero partial sums from rows in the ``replicate_to_blocks`` format.

    Both sides of a block are co-partitioned, so the join and aggregation need no further shuffle.
    """
    num_tasks = estimate_block_tasks(block_inputs)
    keys = [*BLOCK_KEYS, "task"]
    assigned = block_inputs.withColumn(
        "task", pmod(F.hash(*BLOCK_KEYS), lit(num_tasks))
    )
    a, b = (
        select_side(assigned, side).repartitionById(num_tasks, col("task"))
        for side in "AB"
    )
    # The leading join key does most of the sorting, and a broadcast could lose the partitioning.
    terms = as_left_operand(a, keys).join(
        as_right_operand(b, keys).hint("merge"), ["inner_idx", *keys]
    )
    return sum_terms(terms, keys).drop("task")


def filter_matched_replicas(block_inputs: DataFrame) -> DataFrame:
    """Keep the replicas from ``replicate_to_blocks`` that produce a term, summing duplicates.

    A finer grid creates more replicas per entry, but in sparse operands few of them have a join
    match. Replicas are therefore shuffled as bitmaps, 64 blocks per word, and expanded back into
    rows only where the other side has the same inner index.
    """
    replicas = block_inputs.selectExpr(
        "side = 'A' AS is_left",
        "if(side = 'A', bi, bk) AS own",
        "if(side = 'A', bk, bi) AS free",
        "bj",
        *ENTRY_COLUMNS,
    )

    def word_index(block_col: str) -> Column:
        return expr(f"shiftright({block_col}, 6) AS word")

    def bitmap_agg(block_col: str) -> Column:
        return expr(f"bit_or(shiftleft(1L, int({block_col} & 63)))")

    entries = replicas.groupBy(
        "is_left", "own", "bj", *ENTRY_COLUMNS, word_index("free")
    )
    entries = staged(
        entries.agg(bitmap_agg("free").alias("blocks"), count("*").alias("copies"))
    )
    entries = entries.selectExpr("*", "if(is_left, col_idx, row_idx) AS inner_idx")
    match_bitmaps = entries.groupBy(
        expr("NOT is_left AS is_left"), "inner_idx", word_index("own")
    )
    match_bitmaps = match_bitmaps.agg(bitmap_agg("own").alias("partners"))
    return (
        skew_safe_lookup_join(entries, match_bitmaps, ["inner_idx", "word", "is_left"])
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(blocks & partners, bit) = 1")
        .selectExpr(
            "if(is_left, own, 64 * word + bit) AS bi",
            "bj",
            "if(is_left, 64 * word + bit, own) AS bk",
            "if(is_left, 'A', 'B') AS side",
            "row_idx",
            "col_idx",
            "val * (copies div bit_count(blocks)) AS val",
        )
    )


def build_balanced_block_inputs(operands: DataFrame, grid: Grid) -> DataFrame:
    """Like ``replicate_to_blocks``, but sum duplicates and split each band according to its load.

    A light band is a single block, so its entries are not replicated. A heavy band is split by
    row and column hashes, which also spreads out skew within a single block of the grid.
    """
    band_splits = _plan_band_splits(operands, grid)

    def replicate_side(side: str, inner_col: str, bi: Column, bk: Column) -> DataFrame:
        cells = sum_entries(select_side(operands, side))
        cells = cells.withColumn("bj", band(col(inner_col), grid.block_side))
        cells = cells.join(broadcast(band_splits), "bj", "left").fillna(
            1, ["row_groups", "col_groups"]
        )
        return cells.select(bi.alias("bi"), "bj", bk.alias("bk"), *ENTRY_COLUMNS)

    def hash_to_group(axis: str) -> Column:
        return expr(f"1 + pmod(xxhash64({axis}_idx), {axis}_groups)")

    def explode_groups(axis: str) -> Column:
        return expr(f"explode(sequence(1L, {axis}_groups))")

    a = replicate_side("A", "col_idx", hash_to_group("row"), explode_groups("col"))
    return union_with_tag(
        "side",
        {
            "A": a,
            "B": replicate_side(
                "B", "row_idx", explode_groups("row"), hash_to_group("col")
            ),
        },
    )


def compute_block_products(operands: DataFrame, grid: Grid) -> DataFrame:
    """Compute non-zero partial sums per grid block, deriving ``bi`` and ``bk`` from coordinates."""
    return compute_block_partial_sums(
        build_balanced_block_inputs(operands, grid)
    ).withColumns(
        {
            "bi": outer_block(col("row_idx"), grid.block_side),
            "bk": outer_block(col("col_idx"), grid.block_side),
        }
    )


def multiply_blocked(operands: DataFrame, grid: Grid) -> DataFrame:
    """Compute the matrix product by aggregating the partial sums of all blocks."""
    return sum_entries(
        compute_block_partial_sums(build_balanced_block_inputs(operands, grid))
    )


def _plan_band_splits(operands: DataFrame, grid: Grid) -> DataFrame:
    """Choose ``row_groups`` and ``col_groups`` for the heaviest bands, at most a few per task.

    The load is estimated from a sample of the entries. It affects only the plan, not the result.
    """
    spark = operands.sparkSession
    target_blocks = _BLOCKS_PER_TASK * get_shuffle_partitions(spark)
    fraction = get_sample_fraction(spark)
    band_stats = (
        operands.sample(fraction=fraction, seed=0)
        .groupBy(expr("if(side = 'A', col_idx, row_idx) AS idx"))
        .agg(
            *(
                expr(f"count_if(side = '{side.upper()}') / {fraction}D AS {side}")
                for side in "ab"
            )
        )
        .groupBy(band(col("idx"), grid.block_side).alias("bj"))
        .agg(
            expr("sum(a) AS a"), expr("sum(b) AS b"), expr("sum(a * b + a + b) AS work")
        )
    )
    heaviest_bands, metrics = write_with_metrics(
        lambda df: df.orderBy(desc("work")).take(target_blocks),
        band_stats,
        work=F.sum("work"),
    )
    work_per_block = max(
        (metrics["work"] or 0) / target_blocks, get_min_split_rows(spark)
    )
    splits = [
        (
            row.bj,
            *choose_salt_counts(math.ceil(row.work / work_per_block), row.a, row.b),
        )
        for row in heaviest_bands
    ]
    band_ids, row_groups, col_groups = zip(*splits or [(1, 1, 1)])
    return create_local_df(
        spark, bj=band_ids, row_groups=row_groups, col_groups=col_groups
    )
