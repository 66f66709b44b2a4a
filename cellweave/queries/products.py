"""Matrix multiplication queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cellweave.jobs import accumulating
from cellweave.jobs import multiply as jobs
from cellweave.operators import masked, products, vectors, writes
from cellweave.operators.entries import sum_entries, to_entries
from cellweave.queries.inputs import (
    IS_COMPLETE_PREDICATE,
    OPERANDS_CTES,
    WRITTEN_OPERANDS_CTES,
    operands,
    create_scratch_workspace,
)
from cellweave.sources.schemas import PRODUCT_MATRIX
from cellweave.sources.tables import read_table, read_tables, table_location


def multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero cells of A*B."""
    return products.multiply(*operands(spark, data_dir))


MULTIPLY_SQL = f"WITH {OPERANDS_CTES} SELECT * FROM c"


def multiply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the size, multiply A by B, store the product, and return the appended run record."""
    input_paths = (
        table_location(data_dir, name)
        for name in ("matrix_a", "matrix_b", "run_params")
    )
    return jobs.multiply_job(
        spark, *input_paths, create_scratch_workspace(spark).location
    )


def multiply_in_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute A*B in persisted stages.

    An interruption loses at most one stage, and no single shuffle contains all terms.
    """
    a, b = operands(spark, data_dir)
    return accumulating.multiply_in_stages(
        create_scratch_workspace(spark), a, b, run_id="a-times-b"
    )


def multiply_real(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the real-valued matrix by B, dropping only cells that are exactly 0."""
    return products.multiply(*read_tables(spark, data_dir, "matrix_real", "matrix_b"))


MULTIPLY_REAL_SQL = f"""
WITH {OPERANDS_CTES}, w AS (FROM matrix_real WHERE {IS_COMPLETE_PREDICATE} AND isfinite(val))
SELECT w.row_idx, b.col_idx, sum(w.val * b.val) AS val FROM w JOIN b ON w.col_idx = b.row_idx
GROUP BY ALL HAVING sum(w.val * b.val) <> 0"""


def matrix_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute A*A, giving the total weight and count of two-step walks between indices."""
    return products.square_matrix(read_table(spark, data_dir, "matrix_a"))


MATRIX_SQUARE_SQL = f"""
WITH {OPERANDS_CTES}
SELECT x.row_idx, y.col_idx, sum(x.val * y.val)::BIGINT AS val, count(*) AS walks
FROM a AS x JOIN a AS y ON x.col_idx = y.row_idx GROUP BY ALL HAVING sum(x.val * y.val) <> 0"""


def chain_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute A*B*A, evaluating B*A first unless A*B needs far fewer multiplications."""
    a, b = operands(spark, data_dir)
    return products.multiply_chain(a, b, a)


CHAIN_PRODUCT_SQL = f"""
WITH {OPERANDS_CTES}
SELECT c.row_idx, a.col_idx, sum(c.val * a.val)::BIGINT AS val
FROM c JOIN a ON c.col_idx = a.row_idx GROUP BY ALL HAVING sum(c.val * a.val) <> 0"""


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero inner products of the columns of A, once per column pair."""
    return products.compute_gram_matrix(read_table(spark, data_dir, "matrix_a"))


GRAM_MATRIX_SQL = f"""
WITH {OPERANDS_CTES}
SELECT x.col_idx AS row_idx, y.col_idx, sum(x.val * y.val)::BIGINT AS val
FROM a AS x JOIN a AS y ON x.row_idx = y.row_idx AND x.col_idx <= y.col_idx
GROUP BY ALL HAVING sum(x.val * y.val) <> 0"""


def masked_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute A*B masked by the sparsity pattern of A, which avoids fill-in."""
    a, b = operands(spark, data_dir)
    return masked.multiply_masked(a, b, sum_entries(a))


MASKED_PRODUCT_SQL = f"""
WITH {OPERANDS_CTES}
SELECT row_idx, col_idx, coalesce(sum(a_val * b_val), 0)::BIGINT AS val, count(a_val) AS terms
FROM a LEFT JOIN terms USING (row_idx, col_idx) GROUP BY ALL"""


def multiply_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an accumulator table with A, add A*B to it once, and return its contents."""
    a, b = operands(spark, data_dir)
    accumulator = accumulating.get_accumulator_table(
        create_scratch_workspace(spark), PRODUCT_MATRIX
    )
    accumulator.initialize(sum_entries(a))
    accumulating.accumulate_product(accumulator, a, b, update_id="a-times-b")
    return accumulator.read()


MULTIPLY_ACCUMULATE_SQL = f"""
WITH {OPERANDS_CTES}
SELECT row_idx, col_idx, sum(val)::BIGINT AS val FROM (FROM a UNION ALL FROM c)
GROUP BY ALL HAVING sum(val) <> 0"""


def product_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of A*B changed by the write log, with their old and new values."""
    return writes.compute_product_delta(
        *read_tables(spark, data_dir, "matrix_a", "matrix_b", "cell_writes")
    )


PRODUCT_DELTA_SQL = f"""
WITH {WRITTEN_OPERANDS_CTES}
SELECT row_idx, col_idx, coalesce(c.val, 0) AS old_val, coalesce(written_product.val, 0) AS new_val
FROM c FULL JOIN written_product USING (row_idx, col_idx) WHERE old_val <> new_val"""


def product_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest values in each row of A*B."""
    return products.top_k_per_row(multiply(spark, data_dir), 5)


PRODUCT_TOP_K_SQL = f"""
WITH {OPERANDS_CTES}
SELECT row_idx, row_number() OVER (PARTITION BY row_idx ORDER BY val DESC, col_idx) AS place,
       col_idx, val
FROM c QUALIFY place <= 5"""


def min_plus_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and intermediate index of each shortest two-step path through A, then B."""
    return products.multiply_min_plus(*operands(spark, data_dir))


MIN_PLUS_PRODUCT_SQL = f"""
WITH {OPERANDS_CTES}
SELECT row_idx, col_idx, a_val + b_val AS val, inner_idx AS via_idx FROM terms
QUALIFY row_number() OVER (PARTITION BY row_idx, col_idx ORDER BY a_val + b_val, inner_idx) = 1"""


def matrix_vector_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply A by the vector 'x'."""
    a, vector_cells = read_tables(spark, data_dir, "matrix_a", "vector_cells")
    return vectors.multiply_vector(a, vectors.select_vector(vector_cells, "x"))


MATRIX_VECTOR_PRODUCT_SQL = f"""
WITH {OPERANDS_CTES}, x AS (FROM vector_cells WHERE vec_name = 'x' AND isfinite(val))
SELECT row_idx, coalesce(sum(a.val * x.val), 0) AS val
FROM a LEFT JOIN x ON x.idx = a.col_idx GROUP BY ALL"""


def sparse_dense_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply A by the 8-column dense matrix."""
    return vectors.multiply_dense(
        *read_tables(spark, data_dir, "matrix_a", "dense_operand"), width=8
    )


SPARSE_DENSE_PRODUCT_SQL = f"""
WITH {OPERANDS_CTES},
x AS (
    FROM dense_operand
    WHERE len(vals) = 8 AND len(list_filter(vals, lambda v: isfinite(v))) = 8),
sums AS (
    SELECT a.row_idx, k, coalesce(sum(a.val * x.vals[k]), 0) AS val
    FROM a LEFT JOIN x ON x.row_idx = a.col_idx, range(1, 9) AS positions(k) GROUP BY ALL)
SELECT row_idx, list(val ORDER BY k) AS vals FROM sums GROUP BY ALL"""


def matrix_power_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero row sums of the first five powers of A."""
    return vectors.compute_power_row_sums(
        read_table(spark, data_dir, "matrix_a"), powers=5
    )


MATRIX_POWER_VECTOR_SQL = f"""
WITH RECURSIVE {OPERANDS_CTES},
powers(power_no, idx, val) AS (
    SELECT 1::BIGINT, row_idx, sum(val)::BIGINT FROM a GROUP BY row_idx
    UNION ALL
    SELECT power_no + 1, a.row_idx, sum(a.val * powers.val)::BIGINT
    FROM powers JOIN a ON a.col_idx = powers.idx WHERE power_no < 5 GROUP BY ALL)
SELECT * FROM powers WHERE val <> 0"""


def customer_part_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the customer-order and order-part matrices to get quantity per customer and part."""
    orders, line_items = read_tables(spark, data_dir, "orders", "lineitem")
    return products.multiply(
        to_entries(orders, "o_custkey", "o_orderkey", lit(1)),
        to_entries(line_items, "l_orderkey", "l_partkey", "l_quantity"),
    )


CUSTOMER_PART_PRODUCT_SQL = """
SELECT o_custkey AS row_idx, l_partkey AS col_idx, sum(l_quantity) AS val
FROM orders JOIN lineitem ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity)
GROUP BY ALL HAVING sum(l_quantity) <> 0"""
