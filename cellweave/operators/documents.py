"""Convert between matrix entries and a document store's raw documents and bulk requests.

A bulk request's ``payload`` is newline-delimited JSON. Each item is a pair of lines: an action
with the target matrix and document ID, followed by the cell document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split_part,
    struct,
    to_json,
    unhex,
    when,
)

from cellweave.functions.arithmetic import ceil_div
from cellweave.functions.documents import (
    CELL_TYPE,
    cell_document,
    cell_id,
    get_entry_fields,
    parse_document,
    get_string_field,
)
from cellweave.operators.entries import ENTRY_COLUMNS, drop_zeros, is_complete, usable
from cellweave.plans.ordering import with_row_number
from cellweave.plans.parallelism import get_shuffle_partitions

# The loader flushes a request as soon as it exceeds 10,000 lines.
ITEMS_PER_REQUEST = 5001

# Matches a pair of lines, or an incomplete item at the end of a payload.
_BULK_ITEM_PATTERN = r"[^\n]*\n[^\n]*\n?|[^\n]+"


def _document_status() -> Column:
    return (
        when(isnull("_document"), "not_object")
        .when(~is_complete(), "bad_field")
        .otherwise("ok")
    )


def parse_cell_documents(
    documents: DataFrame, keep_text: Column | bool = False
) -> DataFrame:
    """Parse distinct cell documents into entries with a ``status``: ok, bad_field or not_object.

    Documents are deduplicated by digest, so ``doc_json`` is only shuffled and returned for parsed
    rows that satisfy ``keep_text``.
    """
    return (
        documents.filter(col("doc_type") == CELL_TYPE)
        .withColumn("_document", parse_document(col("doc_json")))
        .withColumns(get_entry_fields(col("_document")))
        .withColumns(
            {"status": _document_status(), "_digest": unhex(sha2("doc_json", 256))}
        )
        .withColumn("doc_json", when(lit(keep_text), col("doc_json")))
        .select(
            "matrix_name", "doc_id", *ENTRY_COLUMNS, "status", "doc_json", "_digest"
        )
        .distinct()
        .drop("_digest")
    )


def parse_bulk_requests(requests: DataFrame) -> DataFrame:
    """Parse bulk requests into one row per item, with its 1-based ``position`` and ``raw`` text.

    ``status`` is the cell document's status, or bad_action if the action line has no ID.
    """
    # Parsing costs far more than shuffling, so spread even one huge request across all tasks.
    items = requests.select(
        "request_id",
        "matrix_name",
        posexplode(regexp_extract_all("payload", lit(_BULK_ITEM_PATTERN), 0)).alias(
            "offset", "raw"
        ),
    ).repartition(get_shuffle_partitions(requests.sparkSession))
    action, document = (split_part("raw", lit("\n"), lit(line)) for line in (1, 2))
    target_matrix = get_string_field(col("_action"), "index._index")
    status = when(isnull("doc_id"), "bad_action").otherwise(_document_status())
    return (
        items.withColumn("_action", parse_document(action))
        .withColumn("_document", parse_document(document))
        .withColumns(
            {
                "matrix_name": coalesce(target_matrix, "matrix_name"),
                "doc_id": get_string_field(col("_action"), "index._id"),
                "position": col("offset").cast("long") + 1,
                **get_entry_fields(col("_document")),
            }
        )
        .withColumn("status", status)
        .select(
            "matrix_name",
            "doc_id",
            *ENTRY_COLUMNS,
            "request_id",
            "position",
            "status",
            "raw"
        )
    )


def get_latest_documents(items: DataFrame) -> DataFrame:
    """Return the latest item per matrix and document ID, by ``request_id`` then ``position``."""
    version = struct("request_id", "position", *ENTRY_COLUMNS)
    latest = items.groupBy("matrix_name", "doc_id").agg(F.max(version).alias("version"))
    return latest.select("matrix_name", "doc_id", "version.*")


def to_bulk_requests(
    writes: DataFrame, items_per_request: int = ITEMS_PER_REQUEST
) -> DataFrame:
    """Batch writes into bulk requests in ``seq`` order; ``request_id`` starts at 1 per matrix."""
    valid_writes = (
        drop_zeros(usable(writes))
        .select("matrix_name", "seq", *ENTRY_COLUMNS)
        .distinct()
    )
    metadata = struct(
        col("matrix_name").alias("_index"),
        lit(CELL_TYPE).alias("_type"),
        cell_id(0).alias("_id"),
    )
    newline = lit("\n")
    text = concat(
        to_json(struct(metadata.alias("index"))), newline, cell_document(), newline
    )
    return (
        with_row_number(valid_writes, ["matrix_name"], ["seq"], "place")
        .groupBy(
            "matrix_name", ceil_div(col("place"), items_per_request).alias("request_id")
        )
        .agg(
            sort_array(collect_list(struct("place", text.alias("text")))).alias("items")
        )
        .select(
            "matrix_name", "request_id", array_join("items.text", "").alias("payload")
        )
    )
