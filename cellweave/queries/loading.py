"""Queries that load matrices from documents, bulk requests and write logs, or export them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cellweave.jobs import loading, multiply
from cellweave.operators import documents, writes
from cellweave.operators.entries import ENTRY_COLUMNS
from cellweave.operators.vectors import select_vector
from cellweave.queries.inputs import (
    IS_COMPLETE_PREDICATE,
    IN_RANGE_PREDICATE,
    LATEST_WRITES_CTE,
    OPERANDS_CTES,
    SIZE_CTE,
    WRITTEN_OPERANDS_CTES,
    operands,
    read_registered_size,
    create_scratch_workspace,
)
from cellweave.sources.schemas import PRODUCT_MATRIX
from cellweave.sources.sorted_tables import SortedTable
from cellweave.sources.tables import read_table, read_tables

# Extracts the entry fields from a JSON column named `doc`.
_ENTRY_FIELDS_SQL = ", ".join(
    f"""CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(doc ->> '$.{field}' AS BIGINT) END AS {column}"""
    for column, field in (("row_idx", "row"), ("col_idx", "col"), ("val", "val"))
)

# Computes the product's documents from an `entries` CTE of cells tagged with `matrix_name`.
_NAMED_PRODUCT_SQL = """
SELECT a.row_idx || '-' || b.col_idx AS doc_id, a.row_idx, b.col_idx,
       sum(a.val * b.val)::BIGINT AS val
FROM entries AS a JOIN entries AS b ON a.col_idx = b.row_idx
WHERE a.matrix_name = 'matrix-a' AND b.matrix_name = 'matrix-b'
GROUP BY ALL HAVING sum(a.val * b.val) <> 0"""


def read_matrix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse schemaless cell documents into typed entries, each with a validation status."""
    parsed_docs = documents.parse_cell_documents(
        read_table(spark, data_dir, "matrix_docs")
    )
    return parsed_docs.drop("doc_json")


READ_MATRIX_DOCUMENTS_SQL = f"""
SELECT matrix_name, doc_id, {_ENTRY_FIELDS_SQL},
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN {IS_COMPLETE_PREDICATE} THEN 'ok' ELSE 'bad_field' END AS status
FROM (SELECT DISTINCT matrix_name, doc_id, if(json_valid(doc_json), doc_json, NULL) AS doc
      FROM matrix_docs WHERE doc_type = 'elem')"""


def multiply_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply two matrices given as raw documents, store the product as JSON, and read it back."""
    raw_docs = read_table(spark, data_dir, "matrix_docs")
    n = read_registered_size(spark, data_dir)
    return multiply.multiply_documents_job(create_scratch_workspace(spark), raw_docs, n)


MULTIPLY_DOCUMENTS_SQL = f"""
WITH {SIZE_CTE},
entries AS (FROM ({READ_MATRIX_DOCUMENTS_SQL}), size WHERE status = 'ok' AND {IN_RANGE_PREDICATE})
{_NAMED_PRODUCT_SQL}"""


def bulk_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw bulk requests into named matrices, keeping the latest document for each ID."""
    requests = read_table(spark, data_dir, "bulk_requests")
    return loading.bulk_load_job(create_scratch_workspace(spark), requests)


BULK_LOAD_SQL = f"""
WITH lines AS (
    SELECT request_id, matrix_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT DISTINCT request_id, matrix_name, split(payload, chr(10)) AS parts
          FROM bulk_requests)),
valid AS MATERIALIZED (FROM lines WHERE json_valid(line)),
items AS (
    SELECT if(json_type(action, '$.index._index') = 'VARCHAR', action ->> '$.index._index',
              default_name) AS matrix_name,
           action ->> '$.index._id' AS doc_id, {_ENTRY_FIELDS_SQL}, request_id, line_no
    FROM (SELECT x.request_id, x.matrix_name AS default_name, x.line_no, x.line AS action,
                 y.line AS doc
          FROM valid AS x
          JOIN valid AS y ON x.request_id = y.request_id AND y.line_no = x.line_no + 1
          WHERE x.line_no % 2 = 1)
    WHERE json_type(action, '$.index._id') = 'VARCHAR')
SELECT * EXCLUDE (line_no) FROM items WHERE {IS_COMPLETE_PREDICATE}
QUALIFY row_number() OVER (
    PARTITION BY matrix_name, doc_id ORDER BY request_id DESC, line_no DESC) = 1"""


def load_multiply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two operands from bulk requests, multiply the stored matrices and read the product."""
    workspace = create_scratch_workspace(spark)
    requests, params = read_tables(spark, data_dir, "bulk_requests", "run_params")
    multiply.load_multiply_job(workspace, requests, params)
    return workspace.matrices().read(PRODUCT_MATRIX)


def load_multiply_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and multiply the operands, storing both them and the product as gzipped JSON."""
    workspace = create_scratch_workspace(spark)
    storage_config = {"format": "json", "options": {"compression": "gzip"}}
    requests, params = read_tables(spark, data_dir, "bulk_requests", "run_params")
    multiply.load_multiply_job(workspace, requests, params, **storage_config)
    return workspace.matrices(**storage_config).read(PRODUCT_MATRIX)


LOADED_PRODUCT_SQL = f"""
WITH {SIZE_CTE}, entries AS (FROM ({BULK_LOAD_SQL}), size WHERE {IN_RANGE_PREDICATE}) {_NAMED_PRODUCT_SQL}"""


def bulk_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the write log as bulk requests of 5,001 items, and parse the items back from them."""
    write_log = read_table(spark, data_dir, "cell_writes")
    items = documents.parse_bulk_requests(
        loading.bulk_export_job(create_scratch_workspace(spark), write_log)
    )
    return items.selectExpr(
        "matrix_name",
        "request_id AS request_no",
        "position AS item_no",
        "doc_id",
        *ENTRY_COLUMNS,
    )


BULK_EXPORT_SQL = f"""
SELECT matrix_name, ahead // 5001 + 1 AS request_no, ahead % 5001 + 1 AS item_no,
       (row_idx - 1) || '-' || (col_idx - 1) AS doc_id, row_idx, col_idx, val
FROM (SELECT *, row_number() OVER (PARTITION BY matrix_name ORDER BY seq) - 1 AS ahead
      FROM (SELECT DISTINCT * FROM cell_writes WHERE {IS_COMPLETE_PREDICATE} AND val <> 0))"""


def latest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's latest non-zero write from the write log, along with its write count."""
    write_log = read_table(spark, data_dir, "cell_writes").drop("time_ms").distinct()
    return writes.get_latest_entries(write_log, ["matrix_name"], writes=count("*"))


LATEST_ENTRIES_SQL = f"WITH {LATEST_WRITES_CTE} SELECT * FROM latest"


def apply_writes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store A and B, upsert the write log into them, and read them back."""
    inputs = read_tables(spark, data_dir, "matrix_a", "matrix_b", "cell_writes")
    return loading.apply_writes_job(create_scratch_workspace(spark), *inputs)


APPLY_WRITES_SQL = f"WITH {WRITTEN_OPERANDS_CTES} SELECT * FROM written"


def look_up_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store A and B, and look up the stored cells whose keys appear in the write log."""
    table = _store_operands(spark, data_dir)
    write_log = read_table(spark, data_dir, "cell_writes")
    return loading.lookup_cells(table, write_log).drop("seq")


NAMED_CELLS_SQL = f"""
WITH {OPERANDS_CTES}
SELECT * FROM (SELECT 'matrix-' || lower(side) AS matrix_name, row_idx, col_idx, val FROM cells)
SEMI JOIN cell_writes USING (matrix_name, row_idx, col_idx)"""


def look_up_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store A and B, and look up the columns of A and rows of B at the 'start' vector's indices."""
    start_vector = select_vector(read_table(spark, data_dir, "vector_cells"), "start")
    return loading.lookup_rows_and_columns(
        _store_operands(spark, data_dir), start_vector
    ).drop("seq")


START_LINES_SQL = f"""
WITH {OPERANDS_CTES}
SELECT 'matrix-' || lower(side) AS matrix_name, row_idx, col_idx, val FROM cells
WHERE if(side = 'A', col_idx, row_idx) IN (SELECT idx FROM vector_cells WHERE vec_name = 'start')"""


def _store_operands(spark: SparkSession, data_dir: str) -> SortedTable:
    table = loading.get_cells_table(create_scratch_workspace(spark))
    table.initialize(writes.to_named_operands(*operands(spark, data_dir)))
    return table
