"""Streaming ingestion of bulk requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellweave.jobs.loading import (
    BAD_ITEM_SCHEMA,
    get_documents_table,
    parse_and_split_items,
    winning_documents,
)
from cellweave.sources.stored import StoredTable
from cellweave.sources.workspace import Workspace
from cellweave.streaming.batches import start_foreach_batch


def get_quarantine_table(workspace: Workspace) -> StoredTable:
    """Return the stream's quarantine table, which deduplicates items from resent requests."""
    return workspace.table(
        "quarantined_stream_items", BAD_ITEM_SCHEMA, merge=lambda df: df.distinct()
    )


def start_bulk_load(
    workspace: Workspace, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of bulk requests into the loaded matrices.

    Each document records its source request and position, so a late or resent request cannot
    overwrite a newer one.
    """
    documents_table = get_documents_table(workspace)
    quarantine_table = get_quarantine_table(workspace)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        valid_df, invalid_df = parse_and_split_items(batch_df)
        quarantine_table.append(invalid_df, label)
        documents_table.append(winning_documents(valid_df), label)

    return start_foreach_batch(
        workspace,
        "bulk-load",
        requests,
        process_batch,
        [documents_table, quarantine_table],
        interval,
    )
