"""Queries that clean, validate, store and reshape the cells of a matrix."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cellweave.jobs.multiply import validate_operands_job
from cellweave.operators import entries, layouts
from cellweave.plans.parallelism import run_concurrently
from cellweave.queries.inputs import (
    IS_COMPLETE_PREDICATE,
    IN_RANGE_PREDICATE,
    OPERAND_ROWS_CTE,
    OPERANDS_CTES,
    SIZE_CTE,
    operands,
    read_registered_size,
    create_scratch_workspace,
)
from cellweave.sources import matrices
from cellweave.sources.schemas import LEFT_MATRIX, PRODUCT_MATRIX, RIGHT_MATRIX
from cellweave.sources.tables import read_table


def to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read line items as the entries of an order-by-part matrix of quantities."""
    line_items = read_table(spark, data_dir, "lineitem")
    return entries.to_entries(line_items, "l_orderkey", "l_partkey", "l_quantity")


TO_ENTRIES_SQL = "SELECT l_orderkey AS row_idx, l_partkey AS col_idx, l_quantity AS val FROM lineitem"


def drop_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid entries of A, excluding explicit zeros."""
    return entries.drop_zeros(entries.usable(read_table(spark, data_dir, "matrix_a")))


DROP_ZEROS_SQL = f"SELECT row_idx, col_idx, val FROM matrix_a WHERE {IS_COMPLETE_PREDICATE} AND val <> 0"


def sum_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return A in canonical form, with the number of input rows summed into each cell."""
    return entries.sum_entries(
        read_table(spark, data_dir, "matrix_a"), contributions=count("*")
    )


SUM_ENTRIES_SQL = f"""
SELECT row_idx, col_idx, sum(val)::BIGINT AS val, count(*) AS contributions
FROM (FROM matrix_a WHERE {IS_COMPLETE_PREDICATE}) GROUP BY ALL HAVING sum(val) <> 0"""


def to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of A with their 1-based document store IDs."""
    return matrices.to_documents(
        entries.sum_entries(read_table(spark, data_dir, "matrix_a"))
    )


TO_DOCUMENTS_SQL = (
    f"WITH {OPERANDS_CTES} SELECT row_idx || '-' || col_idx AS doc_id, * FROM a"
)


def export_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the real-valued matrix with a standard Spark data source and read it back."""
    location = f"{create_scratch_workspace(spark).location}/export"
    cells = entries.sum_entries(read_table(spark, data_dir, "matrix_real"))
    matrices.write_matrix(cells, location, "json", compression="gzip")
    return matrices.read_matrix(spark, location, "json", value_type="double")


EXPORT_MATRIX_SQL = f"""
SELECT row_idx || '-' || col_idx AS doc_id, row_idx, col_idx, sum(val) AS val
FROM (FROM matrix_real WHERE {IS_COMPLETE_PREDICATE} AND isfinite(val)) GROUP BY ALL HAVING sum(val) <> 0"""


def replace_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store A under three names, overwrite the second with B, reset the third and read all back."""
    a, b = map(entries.usable, operands(spark, data_dir))
    store = create_scratch_workspace(spark).matrices("json")
    matrix_names = (LEFT_MATRIX, RIGHT_MATRIX, PRODUCT_MATRIX)
    run_concurrently(spark, [partial(store.replace, name, a) for name in matrix_names])
    store.replace(RIGHT_MATRIX, b)
    store.reset(PRODUCT_MATRIX)
    return entries.union_with_tag(
        "matrix_name", {name: store.read(name) for name in matrix_names}
    )


REPLACE_MATRIX_SQL = f"""
WITH {OPERANDS_CTES}
SELECT 'matrix-' || lower(side) AS matrix_name, (row_idx - 1) || '-' || (col_idx - 1) AS doc_id,
       row_idx, col_idx, val
FROM entries"""


def validate_operands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of A and B that violate the sparse format, with the first failed check."""
    a, b = operands(spark, data_dir)
    n = read_registered_size(spark, data_dir)
    return validate_operands_job(create_scratch_workspace(spark), a, b, n).faulty


VALIDATE_OPERANDS_SQL = f"""
WITH {SIZE_CTE}, {OPERAND_ROWS_CTE},
checked AS (
    SELECT operand_rows.*,
           CASE WHEN NOT ({IS_COMPLETE_PREDICATE}) THEN 'null_field' WHEN NOT ({IN_RANGE_PREDICATE}) THEN 'out_of_range'
                WHEN val = 0 THEN 'stored_zero' END AS fault
    FROM operand_rows, size)
SELECT side, row_idx, col_idx, val, coalesce(fault, 'repeated_cell') AS reason FROM checked
QUALIFY fault IS NOT NULL OR count(*) OVER (PARTITION BY side, row_idx, col_idx, fault) > 1"""


def elementwise_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align A and B by cell and compute their element-wise sum, difference and product."""
    return entries.combine_elementwise(*operands(spark, data_dir))


ELEMENTWISE_COMBINE_SQL = f"""
WITH {OPERANDS_CTES}
SELECT row_idx, col_idx, coalesce(a.val, 0) AS a_val, coalesce(b.val, 0) AS b_val,
       a_val + b_val AS val_sum, a_val - b_val AS val_diff, a_val * b_val AS val_product
FROM a FULL JOIN b USING (row_idx, col_idx)"""


def transpose_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store A by column as sorted index and value arrays of up to 256 cells, and read it back."""
    segments = layouts.compress_columns(read_table(spark, data_dir, "matrix_a"))
    table = create_scratch_workspace(spark).table(
        "columns",
        "col_idx long, segment_no long, row_indices array<long>, vals array<long>",
    )
    table.replace(segments)
    return table.read()


TRANSPOSE_COMPRESSED_SQL = f"""
WITH {OPERANDS_CTES}
SELECT col_idx, (place + 255) // 256 AS segment_no,
       list(row_idx ORDER BY row_idx) AS row_indices, list(val ORDER BY row_idx) AS vals
FROM (SELECT *, row_number() OVER (PARTITION BY col_idx ORDER BY row_idx) AS place FROM a)
GROUP BY ALL"""


def compact_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of A and B with indices renumbered 1..M, which preserves the product."""
    operand_entries = entries.union_operands(*operands(spark, data_dir))
    return layouts.compact_indices(entries.sum_entries(operand_entries, ["side"]))


COMPACT_INDICES_SQL = f"""
WITH {OPERANDS_CTES},
numbering AS (
    SELECT idx, row_number() OVER (ORDER BY idx) AS new_idx
    FROM (SELECT row_idx AS idx FROM cells UNION SELECT col_idx FROM cells))
SELECT cells.*, r.new_idx AS new_row, k.new_idx AS new_col
FROM cells JOIN numbering AS r ON r.idx = row_idx JOIN numbering AS k ON k.idx = col_idx"""
