"""Accumulator tables: matrices stored as running sums, where updates append only their deltas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cellweave.operators.entries import (
    COORDINATES,
    select_side,
    union_operands,
    sum_entries,
)
from cellweave.operators.products import multiply, multiply_cells, infer_product_type
from cellweave.plans.scratch import scratch_scope, staged
from cellweave.sources.stored import StoredTable
from cellweave.sources.workspace import Workspace


def get_accumulator_table(
    workspace: Workspace, name: str, value_type: str = "long"
) -> StoredTable:
    """Return a matrix table that sums appended values per cell and drops cells that sum to 0."""
    schema = f"row_idx long, col_idx long, val {value_type}"
    return workspace.table(name, schema, merge=sum_entries, key=COORDINATES)


def accumulate_product(
    accumulator: StoredTable, a: DataFrame, b: DataFrame, update_id: str
) -> None:
    """Add A*B to a table from ``get_accumulator_table``. Idempotent per ``update_id``."""
    label = f"update-{update_id}"
    if not accumulator.has_write(label):
        accumulator.append(multiply(a, b), label)
    accumulator.compact_tiers()


def multiply_in_stages(
    workspace: Workspace, a: DataFrame, b: DataFrame, run_id: str, num_stages: int = 8
) -> DataFrame:
    """Compute A*B in resumable stages, for products too large to shuffle at once or to recompute.

    Each stage multiplies one hash partition of the inner indices and persists its partial sums.
    Rerunning with the same ``run_id`` computes only the missing stages, so the operands must not
    change between runs.
    """
    if num_stages < 1:
        raise ValueError("stages must be at least 1.")
    table_name = f"product-{run_id}-in-{num_stages}"
    accumulator = get_accumulator_table(
        workspace.listed_once(), table_name, infer_product_type(a, b)
    )
    pending_stages = [
        stage
        for stage in range(num_stages)
        if not accumulator.has_write(f"stage-{stage}")
    ]
    if pending_stages:
        stage_expr = expr(
            f"pmod(xxhash64(if(side = 'A', col_idx, row_idx)), {num_stages})"
        )
        with scratch_scope(workspace.spark):
            cells_df = sum_entries(union_operands(a, b), ["side"]).withColumn(
                "stage", stage_expr
            )
            cells_df = staged(cells_df, partition_by=["stage", "side"])
            for stage in pending_stages:
                stage_df = cells_df.filter(col("stage") == stage)
                sums_df = multiply_cells(
                    select_side(stage_df, "A"), select_side(stage_df, "B")
                )
                accumulator.append(sums_df, f"stage-{stage}")
                accumulator.compact_tiers()
    return accumulator.read()
