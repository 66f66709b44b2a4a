"""Shared query inputs, as DataFrames and as SQL common table expressions (CTEs)."""

from pyspark.sql import DataFrame, SparkSession

from cellweave.operators.entries import filter_in_bounds
from cellweave.operators.history import get_latest_size
from cellweave.plans.scratch import new_scratch_location
from cellweave.sources.tables import read_table, read_tables
from cellweave.sources.workspace import Workspace


def operands(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw entries of A and B."""
    return read_tables(spark, data_dir, "matrix_a", "matrix_b")


def read_registered_size(spark: SparkSession, data_dir: str) -> int:
    """Read the matrix dimension from the latest parameter record."""
    return get_latest_size(read_table(spark, data_dir, "run_params"))


def load_sized_operands(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return the entries of A and B within the registered size, along with that size."""
    n = read_registered_size(spark, data_dir)
    a, b = operands(spark, data_dir)
    return filter_in_bounds(a, n), filter_in_bounds(b, n), n


def create_scratch_workspace(spark: SparkSession) -> Workspace:
    """Create an empty workspace that lasts for the lifetime of the Spark application."""
    return Workspace(spark, new_scratch_location(spark))


IS_COMPLETE_PREDICATE = (
    "row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL"
)

OPERAND_ROWS_CTE = """operand_rows AS (
    SELECT 'A' AS side, row_idx, col_idx, val FROM matrix_a
    UNION ALL SELECT 'B', row_idx, col_idx, val FROM matrix_b)"""

# Defines the CTEs `cells`, `a`, `b`, `terms` and `c`. Requires a preceding `entries` CTE.
_PRODUCT_CTES = """cells AS (
    SELECT side, row_idx, col_idx, sum(val)::BIGINT AS val
    FROM entries GROUP BY ALL HAVING sum(val) <> 0),
a AS (SELECT row_idx, col_idx, val FROM cells WHERE side = 'A'),
b AS (SELECT row_idx, col_idx, val FROM cells WHERE side = 'B'),
terms AS (
    SELECT a.row_idx, a.col_idx AS inner_idx, b.col_idx, a.val AS a_val, b.val AS b_val
    FROM a JOIN b ON a.col_idx = b.row_idx),
c AS (
    SELECT row_idx, col_idx, sum(a_val * b_val)::BIGINT AS val
    FROM terms GROUP BY ALL HAVING sum(a_val * b_val) <> 0)"""

OPERANDS_CTES = f"{OPERAND_ROWS_CTE}, entries AS (FROM operand_rows WHERE {IS_COMPLETE_PREDICATE}), {_PRODUCT_CTES}"

SIZE_CTE = "size AS (SELECT n FROM run_params ORDER BY time_ms DESC, n DESC LIMIT 1)"

IN_RANGE_PREDICATE = "row_idx BETWEEN 1 AND n AND col_idx BETWEEN 1 AND n"

SIZED_OPERANDS_CTES = f"""{SIZE_CTE}, {OPERAND_ROWS_CTE},
entries AS (SELECT operand_rows.* FROM operand_rows, size WHERE {IS_COMPLETE_PREDICATE} AND {IN_RANGE_PREDICATE}),
{_PRODUCT_CTES}"""

LATEST_WRITES_CTE = f"""latest AS (
    SELECT matrix_name, row_idx, col_idx, arg_max(val, seq) AS val, max(seq) AS seq,
           count(DISTINCT seq) AS writes
    FROM (FROM cell_writes WHERE {IS_COMPLETE_PREDICATE} AND val <> 0) GROUP BY ALL)"""

WRITTEN_OPERANDS_CTES = f"""{OPERANDS_CTES}, {LATEST_WRITES_CTE},
written AS (
    SELECT matrix_name, row_idx, col_idx, coalesce(latest.val, start.val) AS val, seq
    FROM (SELECT 'matrix-' || lower(side) AS matrix_name, * FROM cells) AS start
    FULL JOIN latest USING (matrix_name, row_idx, col_idx)
    WHERE matrix_name IN ('matrix-a', 'matrix-b')),
written_product AS (
    SELECT x.row_idx, y.col_idx, sum(x.val * y.val)::BIGINT AS val
    FROM written AS x JOIN written AS y ON x.col_idx = y.row_idx
    WHERE x.matrix_name = 'matrix-a' AND y.matrix_name = 'matrix-b'
    GROUP BY ALL HAVING sum(x.val * y.val) <> 0)"""

TRIAL_CELLS_CTE = f"""trial_cells AS (
    SELECT trial_id, side, row_idx, col_idx, arg_max(val, seq) AS val
    FROM (FROM sweep_draws JOIN sweep_trials USING (trial_id) WHERE val <> 0 AND {IN_RANGE_PREDICATE})
    GROUP BY ALL),
trial_products AS (
    SELECT x.trial_id, x.row_idx, y.col_idx, sum(x.val * y.val)::BIGINT AS val
    FROM trial_cells AS x JOIN trial_cells AS y ON x.trial_id = y.trial_id AND x.col_idx = y.row_idx
    WHERE x.side = 'A' AND y.side = 'B'
    GROUP BY ALL HAVING sum(x.val * y.val) <> 0),
trial_matrices AS (FROM trial_cells UNION ALL BY NAME SELECT 'C' AS side, * FROM trial_products)"""
