"""Incremental maintenance of a stored matrix product as its operands change.

A product is linear in each operand, so each batch only appends its delta. It reads just the stored
rows and columns that its cells multiply with, and does not rewrite the rest of the product.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellweave.jobs.accumulating import get_accumulator_table
from cellweave.jobs.loading import get_cells_table, get_pending_changes
from cellweave.operators.entries import COORDINATES, sum_entries
from cellweave.operators.products import (
    find_hot_inner_indices,
    multiply_cells,
    join_cells,
    sum_terms,
)
from cellweave.operators.writes import (
    select_matrix,
    to_named_operands,
    operand_rows,
    partner_keys,
    compute_product_increment,
)
from cellweave.plans.scratch import staged
from cellweave.sources.schemas import ENTRY_SCHEMA, LEFT_MATRIX, RIGHT_MATRIX
from cellweave.sources.sorted_tables import SortedTable
from cellweave.sources.stored import StoredTable
from cellweave.sources.workspace import Workspace
from cellweave.streaming.batches import start_foreach_batch


def accumulated_product(workspace: Workspace) -> StoredTable:
    """Return the product table maintained by ``start_static_multiply``."""
    return get_accumulator_table(workspace, "accumulated_product")


def start_static_multiply(
    workspace: Workspace,
    a_entries: DataFrame,
    b: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Multiply a stream of A entries by a static B, snapshotted when the stream first starts."""
    product_table = accumulated_product(workspace)
    b_table = workspace.sorted_table("static_operand", ENTRY_SCHEMA, order=COORDINATES)
    b_table.initialize(sum_entries(b))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        b_cells_df = b_table.read_near(batch_df.select("col_idx"))
        terms_df = join_cells(
            sum_entries(batch_df),
            b_cells_df,
            hot=find_hot_inner_indices(batch_df, b_cells_df),
        )
        product_table.append(sum_terms(terms_df), label)

    return start_foreach_batch(
        workspace,
        "static-multiply",
        a_entries,
        process_batch,
        [product_table],
        interval,
    )


def refreshed_operands(workspace: Workspace) -> SortedTable:
    """Return the operands table maintained by ``start_product_refresh``."""
    return get_cells_table(workspace, "refreshed_operands")


def refreshed_product(workspace: Workspace) -> StoredTable:
    """Return the product table maintained by ``start_product_refresh``."""
    return get_accumulator_table(workspace, "refreshed_product")


def start_product_refresh(
    workspace: Workspace,
    a: DataFrame,
    b: DataFrame,
    writes: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert streamed writes into operands seeded from ``a`` and ``b`` and update their product."""
    operands_table = refreshed_operands(workspace)
    product_table = refreshed_product(workspace)
    operands_table.initialize(to_named_operands(a, b))
    if not product_table.exists():
        operand_dfs = (
            select_matrix(operands_table.read(), name)
            for name in (LEFT_MATRIX, RIGHT_MATRIX)
        )
        product_table.replace(multiply_cells(*operand_dfs))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        changes_df = staged(get_pending_changes(operands_table, batch_df))
        matching_cells_df = operands_table.read_near(partner_keys(changes_df))
        # Write the operands last so that a retry after a partial failure computes the same changes.
        product_table.append(
            compute_product_increment(matching_cells_df, changes_df), label
        )
        operands_table.append(changes_df, label)

    return start_foreach_batch(
        workspace,
        "product-refresh",
        operand_rows(writes),
        process_batch,
        [operands_table, product_table],
        interval,
    )
