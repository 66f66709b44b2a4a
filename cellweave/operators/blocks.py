"""Partition a pair of operands into a block grid and measure the load per block.

``operands`` holds the entries of both matrices, tagged with ``side`` and indexed within 1..n. Block
``(bi, bj, bk)`` multiplies the tile of A in row block ``bi`` and band ``bj`` by the tile of B in
band ``bj`` and column block ``bk``.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    when,
)

from cellweave.functions.arithmetic import ceil_div, round_div, sqrt_sum, squared
from cellweave.functions.grid import (
    band,
    blocks_per_axis,
    loader_blocks_per_axis,
    outer_block,
)
from cellweave.operators.entries import ENTRY_COLUMNS
from cellweave.plans.parallelism import get_shuffle_partitions, estimate_num_tasks
from cellweave.plans.sizes import estimate_stored_rows

# The largest matrix dimension whose square fits in a signed 64-bit integer.
MAX_SIZE = 3_037_000_499


@dataclass(frozen=True)
class Grid:
    """A grid with ``g`` blocks per outer axis over ``n`` x ``n`` matrices."""

    n: int
    g: int

    def __post_init__(self):
        if not 1 <= self.n <= MAX_SIZE or self.g < 1:
            raise ValueError(
                f"A grid needs n in 1..{MAX_SIZE} and g of at least 1, not {self}."
            )

    @property
    def block_side(self) -> int:
        """The number of indices along each side of a block."""
        return -(-self.n // self.g)

    @classmethod
    def fit(cls, operands: DataFrame, n: int) -> "Grid":
        """Create a grid sized for the number of entries in the operands."""
        return cls(n, int(operands.agg(blocks_per_axis(count("*"))).first()[0]))


def side_count_aggs(condition: str = "true") -> list[Column]:
    """Return aggregates ``a_ct`` and ``b_ct``, the count of matching entries on each side."""
    return [
        count_if(_side_condition(side, condition)).alias(f"{side.lower()}_ct")
        for side in "AB"
    ]


def side_norm_aggs(condition: str = "true") -> list[Column]:
    """Return aggregates ``a_norm`` and ``b_norm``, the Frobenius norms of the matching entries."""
    return [
        sqrt_sum(when(_side_condition(side, condition), squared("val"))).alias(
            f"{side.lower()}_norm"
        )
        for side in "AB"
    ]


def _side_condition(side: str, condition: str) -> Column:
    return F.expr(f"side = '{side}' AND ({condition})")


def with_grid_sizing(counts: DataFrame) -> DataFrame:
    """Add density, grid size and entries per block, derived from ``n``, ``a_ct`` and ``b_ct``."""
    return counts.withColumns(_build_sizing_columns())


@cache
def _build_sizing_columns() -> dict[str, Column]:
    """Build the sizing columns.

    Cached because this takes hundreds of JVM calls and a sweep needs the columns for every run.
    """
    n = F.col("n")
    num_entries = F.col("a_ct") + F.col("b_ct")
    g = blocks_per_axis(num_entries).cast("long")
    loader_g = loader_blocks_per_axis(num_entries).cast("long")
    return {
        "nn": n * n,
        "d": num_entries / (2.0 * (n * n)),
        "g": g,
        "grp_size": ceil_div(n, g),
        "gg": g * g,
        "dnn": round_div(num_entries, 2),
        "dnn_gg": round_div(num_entries, 2 * g * g),
        "gen_g": loader_g,
        "gen_grp_size": ceil_div(n, loader_g),
    }


def profile_operand_pair(operands: DataFrame, n: int) -> DataFrame:
    """Return a single row with both entry counts and the grid sizing derived from them."""
    return with_grid_sizing(
        operands.agg(lit(n).cast("long").alias("n"), *side_count_aggs())
    )


def assign_blocks(operands: DataFrame, block_side: Column | int) -> DataFrame:
    """Add ``outer_block`` and ``band`` columns. Entries multiplied together share a band."""
    is_left = F.col("side") == "A"
    row = F.col("row_idx")
    col = F.col("col_idx")
    return operands.withColumns(
        {
            "outer_block": outer_block(when(is_left, row).otherwise(col), block_side),
            "band": band(when(is_left, col).otherwise(row), block_side),
        }
    )


def estimate_block_tasks(entries: DataFrame, replication_factor: int = 1) -> int:
    """Estimate the number of tasks needed for the entries at the given replication factor."""
    spark = entries.sparkSession
    return max(
        get_shuffle_partitions(spark),
        estimate_num_tasks(spark, estimate_stored_rows(entries) * replication_factor),
    )


def replicate_to_blocks(
    operands: DataFrame, grid: Grid, num_tasks: int | None = None
) -> DataFrame:
    """Replicate each entry to every block that needs it.

    The layout has g+1 replicas along the free axis. The last one has no join match, but it counts
    towards the block load reported in run records.

    By default ``num_tasks`` scales with the number of replicas, so a finer grid produces more
    tasks rather than longer ones.
    """
    replication_factor = grid.g + 1
    is_left = F.col("side") == "A"
    own_block = F.col("outer_block")
    free_block = F.col("free_block")
    # Repartitioning first is cheap compared with running the explode in only a few scan tasks.
    repartitioned = operands.repartition(
        num_tasks or estimate_block_tasks(operands, replication_factor)
    )
    return (
        assign_blocks(repartitioned, grid.block_side)
        .withColumn(
            "free_block",
            explode(sequence(lit(1), lit(replication_factor).cast("long"))),
        )
        .select(
            when(is_left, own_block).otherwise(free_block).alias("bi"),
            F.col("band").alias("bj"),
            when(is_left, free_block).otherwise(own_block).alias("bk"),
            "side",
            *ENTRY_COLUMNS,
        )
    )


def compute_block_load(
    tiled: DataFrame, g: Column | int, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute the load ``replicate_to_blocks`` would produce, from ``assign_blocks`` output.

    Returns ``records``, non-empty ``blocks``, the floored mean ``grp_cnt_avg`` and ``max_records``.
    No rows are replicated: p tiles of A and q tiles of B in one band occupy (g+1)(p+q) - pq blocks,
    and the largest block joins the largest tile of each side. A column ``g`` must be one of ``by``.

    ``extra_aggs`` are additional counts or sums. Rows with a null ``side`` count only in those.
    """
    replication_factor = lit(g) + 1
    p, q = (f"count_if(side = '{side}')" for side in "AB")
    max_records_sql = " + ".join(
        f"max(if(side = '{side}', entries, 0))" for side in "AB"
    )
    band_stats = (
        tiled.groupBy(*by, "band", "side", "outer_block")
        .agg(
            F.expr("count(side) AS entries"),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
        .groupBy(*by, "band")
        .agg(
            (F.sum("entries") * replication_factor).alias("records"),
            (replication_factor * F.expr(f"{p} + {q}") - F.expr(f"{p} * {q}")).alias(
                "blocks"
            ),
            F.expr(f"{max_records_sql} AS max_records"),
            *(F.expr(f"sum({name}) AS {name}") for name in extra_aggs),
        )
    )
    total_exprs = {
        "records": "sum(records)",
        "blocks": "sum(blocks)",
        "grp_cnt_avg": "sum(records) div nullif(sum(blocks), 0)",
        "max_records": "max(max_records)",
        **{name: f"sum({name})" for name in extra_aggs},
    }
    return band_stats.groupBy(*by).agg(
        *(
            F.expr(f"coalesce({expr}, 0) AS {name}")
            for name, expr in total_exprs.items()
        )
    )


def count_block_replicas(operands: DataFrame, grid: Grid) -> int:
    """Count the replicas shuffled if each entry goes only to blocks where it produces a term."""
    inner_idx = when(F.col("side") == "A", F.col("col_idx")).otherwise(F.col("row_idx"))
    tiled = assign_blocks(operands, grid.block_side)
    grouped = tiled.groupBy(inner_idx.alias("idx"), "side", "outer_block")
    replica_count_sql = " + ".join(
        f"sum(if(side = '{side}', count, 0)) * count_if(side != '{side}')"
        for side in "AB"
    )
    per_index = (
        grouped.count().groupBy("idx").agg(F.expr(replica_count_sql).alias("copies"))
    )
    return per_index.agg(F.sum("copies")).first()[0] or 0


def compare_grids(operands: DataFrame, grids: Iterable[Grid]) -> DataFrame:
    """Compute each distinct grid's block load in one scan, keyed by ``g`` and ``grp_size``."""
    grid_structs = [
        F.expr(f"struct({grid.g}L AS g, {grid.block_side}L AS grp_size)")
        for grid in grids
    ]
    exploded = operands.select("*", inline(array_distinct(array(*grid_structs))))
    tiled = assign_blocks(exploded, F.col("grp_size"))
    return compute_block_load(tiled, F.col("g"), ["g", "grp_size"])
