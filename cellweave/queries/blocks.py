"""Queries on the block partitioning of the two operands."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from cellweave.operators import blocked, blocks
from cellweave.operators.entries import ENTRY_COLUMNS, union_operands, sum_entries
from cellweave.queries.inputs import SIZED_OPERANDS_CTES, load_sized_operands


def _load_operands_and_grid(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, blocks.Grid]:
    a, b, n = load_sized_operands(spark, data_dir)
    operand_entries = union_operands(a, b)
    return operand_entries, blocks.Grid.fit(operand_entries, n)


_GRID_CTES = f"""{SIZED_OPERANDS_CTES},
grid AS (
    SELECT n, t, greatest(1, round(pow(t / 4, 0.25)))::BIGINT AS g, (n + g - 1) // g AS s
    FROM size, (SELECT count(*) AS t FROM entries)),
tiled AS (
    SELECT side, (if(side = 'A', row_idx, col_idx) + s - 1) // s AS outer_block,
           (2 * if(side = 'A', col_idx, row_idx) + s - 1) // s AS band, row_idx, col_idx, val
    FROM entries, grid),
copies AS (
    SELECT if(side = 'A', outer_block, k) AS bi, band AS bj, if(side = 'A', k, outer_block) AS bk,
           side, row_idx, col_idx, val
    FROM tiled, (SELECT unnest(range(1, g + 2)) AS k FROM grid))"""


def pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block grid parameters derived from the operands' entry counts."""
    a, b, n = load_sized_operands(spark, data_dir)
    return blocks.profile_operand_pair(union_operands(a, b), n)


PAIR_PROFILE_SQL = f"""
WITH {_GRID_CTES}
SELECT n, a_ct, t - a_ct AS b_ct, n * n AS nn, t / (2 * n * n) AS d, g, s AS grp_size, g * g AS gg,
       round(t / 2)::BIGINT AS dnn, round(t / (2 * g * g))::BIGINT AS dnn_gg,
       greatest(1, round(pow(t / 2, 0.25)))::BIGINT AS gen_g,
       ceil(n / gen_g)::BIGINT AS gen_grp_size
FROM grid, (SELECT count(*) AS a_ct FROM entries WHERE side = 'A')"""


def assign_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each entry an outer block and a band; entries multiplied together share a band."""
    operand_entries, grid = _load_operands_and_grid(spark, data_dir)
    assigned_entries = blocks.assign_blocks(operand_entries, grid.block_side)
    return assigned_entries.select("side", "outer_block", "band", *ENTRY_COLUMNS)


ASSIGN_BLOCKS_SQL = f"WITH {_GRID_CTES} SELECT * FROM tiled"


def block_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate and tag the entries per block, so that blocks can be multiplied independently."""
    replicas = blocks.replicate_to_blocks(*_load_operands_and_grid(spark, data_dir))
    # Entries contain no nulls. Making the columns non-nullable saves the writer from encoding a
    # null indicator for every value.
    numeric_columns = (*blocked.BLOCK_KEYS, *ENTRY_COLUMNS)
    return replicas.withColumns(
        {name: coalesce(name, lit(0)) for name in numeric_columns}
    )


BLOCK_INPUTS_SQL = f"WITH {_GRID_CTES} SELECT * FROM copies"


def block_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's non-zero partial sums of the product."""
    return blocked.compute_block_products(*_load_operands_and_grid(spark, data_dir))


BLOCK_PRODUCTS_SQL = f"""
WITH {_GRID_CTES}
SELECT bi, bj, bk, x.row_idx, y.col_idx, sum(x.val * y.val)::BIGINT AS val
FROM copies AS x JOIN copies AS y USING (bi, bj, bk)
WHERE x.side = 'A' AND y.side = 'B' AND x.col_idx = y.row_idx
GROUP BY ALL HAVING sum(x.val * y.val) <> 0"""


def multiply_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the entries within the registered size by summing the per-block products."""
    return blocked.multiply_blocked(*_load_operands_and_grid(spark, data_dir))


def multiply_block_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product at the registered size, multiplying each block from its own replicas."""
    operand_entries, grid = _load_operands_and_grid(spark, data_dir)
    # Replicas are aggregated into bitmasks map-side, so size the tasks by the unreplicated entries.
    replicas = blocks.replicate_to_blocks(
        operand_entries, grid, blocks.estimate_block_tasks(operand_entries)
    )
    return sum_entries(
        blocked.compute_block_partial_sums(blocked.filter_matched_replicas(replicas))
    )


MULTIPLY_BLOCKED_SQL = f"WITH {SIZED_OPERANDS_CTES} SELECT * FROM c"


def block_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid's record count, non-empty block count, and mean and max records per block."""
    operand_entries, grid = _load_operands_and_grid(spark, data_dir)
    return blocks.compute_block_load(
        blocks.assign_blocks(operand_entries, grid.block_side), grid.g
    )


BLOCK_LOAD_SQL = f"""
WITH {_GRID_CTES}
SELECT coalesce(sum(held), 0)::BIGINT AS records, count(*) AS blocks,
       coalesce(sum(held) // count(*), 0)::BIGINT AS grp_cnt_avg,
       coalesce(max(held), 0) AS max_records
FROM (SELECT count(*) AS held FROM copies GROUP BY bi, bj, bk)"""


def compare_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare block load from 0.25x to 2x the fitted g, trading replication against block size."""
    operand_entries, fitted_grid = _load_operands_and_grid(spark, data_dir)
    grids = [
        blocks.Grid(fitted_grid.n, math.ceil(fitted_grid.g * scale))
        for scale in (0.25, 0.5, 1, 2)
    ]
    return blocks.compare_grids(operand_entries, grids)


COMPARE_GRIDS_SQL = f"""
WITH {_GRID_CTES},
options AS (
    SELECT DISTINCT ceil(grid.g * scale)::BIGINT AS g, ceil(n / ceil(grid.g * scale))::BIGINT AS s
    FROM grid, (SELECT unnest([0.25, 0.5, 1, 2]) AS scale)),
blocks AS (
    SELECT g, s, count(*) AS held,
           if(side = 'A', [ceil(row_idx / s), ceil(2 * col_idx / s), k],
              [k, ceil(2 * row_idx / s), ceil(col_idx / s)]) AS block
    FROM entries, (SELECT *, unnest(range(1, g + 2)) AS k FROM options) GROUP BY ALL)
SELECT g, s AS grp_size, sum(held)::BIGINT AS records, count(*) AS blocks,
       (sum(held) // count(*))::BIGINT AS grp_cnt_avg, max(held) AS max_records
FROM blocks GROUP BY g, s"""
