"""Jobs that load, upsert and export the cells of stored matrices."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sha2, when

from cellweave.operators.documents import (
    get_latest_documents,
    parse_bulk_requests,
    to_bulk_requests,
)
from cellweave.operators.entries import is_complete
from cellweave.operators.writes import (
    CELL_ORDER,
    INNER_INDEX,
    NAMED_CELL_KEYS,
    cell_keys,
    current_cells,
    get_effective_writes,
    get_latest_entries,
    to_named_operands,
    operand_rows,
)
from cellweave.plans.parallelism import run_concurrently
from cellweave.plans.scratch import staged, staged_with_count
from cellweave.plans.skew import skew_safe_lookup_join
from cellweave.sources.matrices import MatrixStore
from cellweave.sources.schemas import (
    CELL_WRITE_SCHEMA,
    ENTRY_SCHEMA,
    LEFT_MATRIX,
    RIGHT_MATRIX,
)
from cellweave.sources.sorted_tables import SortedTable
from cellweave.sources.stored import StoredTable
from cellweave.sources.workspace import Workspace

BAD_ITEM_SCHEMA = "request_id long, position long, status string, raw string"


def get_cells_table(workspace: Workspace, name: str = "operands") -> SortedTable:
    """Return the table of named matrix cells, each with the ``seq`` of the write that set it.

    The sort order allows efficient lookups of single cells, whole columns of 'matrix-a' and whole
    rows of other matrices.
    """
    schema = f"matrix_name string, {ENTRY_SCHEMA}, seq long"
    return workspace.sorted_table(
        name, schema, merge=current_cells, key=NAMED_CELL_KEYS, order=CELL_ORDER
    )


def lookup_cells(table: SortedTable, keys_df: DataFrame) -> DataFrame:
    """Return the current ``val`` and ``seq`` of the stored cells that match ``keys_df``."""
    keys_df = keys_df.select(*NAMED_CELL_KEYS).distinct()
    versions_df = table.read_near(cell_keys(keys_df))
    return current_cells(versions_df.join(keys_df, list(NAMED_CELL_KEYS), "left_semi"))


def lookup_rows_and_columns(table: SortedTable, indices_df: DataFrame) -> DataFrame:
    """Return the current cells in the 'matrix-a' column and 'matrix-b' row at each ``idx``."""
    matrix_names = explode(lit([LEFT_MATRIX, RIGHT_MATRIX])).alias("matrix_name")
    keys_df = staged(indices_df.select(matrix_names, "idx").distinct())
    versions_df = table.read_near(keys_df).withColumn("idx", expr(INNER_INDEX))
    return current_cells(
        skew_safe_lookup_join(versions_df, keys_df, keys_df.columns, "left_semi")
    )


def get_pending_changes(table: SortedTable, writes_df: DataFrame) -> DataFrame:
    """Apply ``get_effective_writes`` to a log, reading only pages that may contain its cells."""
    latest_df = staged(get_latest_entries(writes_df, ["matrix_name"]))
    return get_effective_writes(table.read_near(cell_keys(latest_df)), latest_df)


def get_bad_writes_table(workspace: Workspace) -> StoredTable:
    """Return the quarantine table of writes containing nulls, deduplicated across applied logs."""
    return workspace.table(
        "quarantined_writes", CELL_WRITE_SCHEMA, merge=lambda df: df.distinct()
    )


def apply_writes_job(
    workspace: Workspace, a: DataFrame, b: DataFrame, writes_df: DataFrame
) -> DataFrame:
    """Upsert a write log into the stored operands, which are initialized from ``a`` and ``b``.

    Logs can be replayed and applied in any order. Writes containing nulls are quarantined; see
    ``get_bad_writes_table``.
    """
    cells_table = get_cells_table(workspace)
    quarantine_table = get_bad_writes_table(workspace)
    run_concurrently(
        workspace.spark,
        [
            partial(cells_table.initialize, to_named_operands(a, b)),
            partial(
                quarantine_table.append, writes_df.filter(~is_complete()).distinct()
            ),
        ],
    )
    changes_df, num_changes = staged_with_count(
        get_pending_changes(cells_table, operand_rows(writes_df))
    )
    if num_changes:
        cells_table.append(changes_df)
    for table in (cells_table, quarantine_table):
        table.compact_tiers()
    return cells_table.read()


def bulk_export_job(workspace: Workspace, writes_df: DataFrame) -> DataFrame:
    """Export named writes as bulk requests, overwriting the previous export, and return them."""
    table = workspace.table(
        "bulk_export", "matrix_name string, request_id long, payload string"
    )
    table.replace(to_bulk_requests(writes_df))
    return table.read()


def _safe_partition_name(matrix_name: Column) -> Column:
    """Replace a matrix name with its hash unless it is path-safe, as names come from input data."""
    is_path_safe = matrix_name.rlike(r"\A[a-z][a-z0-9_-]{0,62}\z")
    return when(is_path_safe, matrix_name).otherwise(sha2(matrix_name, 256))


def winning_documents(items: DataFrame) -> DataFrame:
    """Return the latest valid item per matrix and id, in the ``get_documents_table`` schema."""
    return get_latest_documents(items).withColumn(
        "matrix", _safe_partition_name(col("matrix_name"))
    )


def get_documents_table(workspace: Workspace) -> StoredTable:
    """Return the table of loaded documents, partitioned by matrix."""
    schema = f"matrix_name string, doc_id string, {ENTRY_SCHEMA}, request_id long, position long, matrix string"
    return workspace.table(
        "documents", schema, partition_by=("matrix",), merge=winning_documents
    )


def read_loaded_documents(
    workspace: Workspace, matrix_name: str | None = None
) -> DataFrame:
    """Read the documents of all loaded matrices, or of one matrix using partition pruning."""

    def filter_by_matrix(df: DataFrame) -> DataFrame:
        return df.filter(col("matrix") == _safe_partition_name(lit(matrix_name)))

    documents_df = get_documents_table(workspace).read(
        None if matrix_name is None else filter_by_matrix
    )
    return documents_df.drop("position", "matrix")


def store_loaded_operands(workspace: Workspace, store: MatrixStore) -> None:
    """Overwrite the store's operands with the loaded 'matrix-a' and 'matrix-b', preserving ids."""
    run_concurrently(
        workspace.spark,
        [
            partial(
                store.replace_documents, name, read_loaded_documents(workspace, name)
            )
            for name in (LEFT_MATRIX, RIGHT_MATRIX)
        ],
    )


def parse_and_split_items(requests_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse bulk requests once and return the valid items and the deduplicated invalid items."""
    items_df = parse_bulk_requests(requests_df)
    is_valid = col("status") == "ok"
    items_df = staged(items_df.withColumn("raw", when(~is_valid, col("raw"))))
    invalid_df = items_df.filter(~is_valid).select(
        "request_id", "position", "status", "raw"
    )
    return items_df.filter(is_valid), invalid_df.distinct()


def bulk_load_job(workspace: Workspace, requests_df: DataFrame) -> DataFrame:
    """Overwrite the loaded matrices from bulk requests in a single step and return the result.

    Invalid items are written to the 'items' quarantine.
    """
    valid_df, invalid_df = parse_and_split_items(requests_df)
    run_concurrently(
        workspace.spark,
        [
            partial(
                get_documents_table(workspace).replace, winning_documents(valid_df)
            ),
            partial(workspace.quarantine, "items", invalid_df),
        ],
    )
    return read_loaded_documents(workspace)
