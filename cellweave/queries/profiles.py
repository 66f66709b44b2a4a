"""Queries that compute exact statistics for the operands and their product."""

from pyspark.sql import DataFrame, SparkSession

from cellweave.operators import profiles
from cellweave.operators.entries import (
    union_operands,
    repartition_entries,
    union_with_tag,
    sum_entries,
)
from cellweave.operators.products import multiply
from cellweave.queries.inputs import (
    IS_COMPLETE_PREDICATE,
    OPERANDS_CTES,
    SIZED_OPERANDS_CTES,
    operands,
    load_sized_operands,
)
from cellweave.sources.tables import read_table


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry count, zero count, density and Frobenius norm of A, B and C = A*B."""
    a, b, n = load_sized_operands(spark, data_dir)
    matrices = {"A": a, "B": b, "C": multiply(a, b)}
    return union_with_tag(
        "side", {side: profiles.matrix_profile(m, n) for side, m in matrices.items()}
    )


MATRIX_PROFILE_SQL = f"""
WITH {SIZED_OPERANDS_CTES}
SELECT side, count(val) AS entries, n * n - count(val) AS zero_count,
       count(val) / (n * n) AS density, sqrt(coalesce(sum(pow(val, 2)), 0)) AS norm
FROM (SELECT unnest(['A', 'B', 'C']) AS side, n FROM size)
LEFT JOIN (FROM entries UNION ALL SELECT 'C', * FROM c) USING (side) GROUP BY side, n"""


def sparsity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry count, zero count and density of A and B without computing their product."""
    a, b, n = load_sized_operands(spark, data_dir)
    matrices = {"A": a, "B": b}
    return union_with_tag(
        "side", {side: profiles.profile_sparsity(m, n) for side, m in matrices.items()}
    )


SPARSITY_PROFILE_SQL = (
    f"SELECT * EXCLUDE (norm) FROM ({MATRIX_PROFILE_SQL}) WHERE side <> 'C'"
)


def frobenius_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Frobenius norm of the real-valued matrix after summing duplicate entries."""
    return profiles.frobenius_norm(
        sum_entries(read_table(spark, data_dir, "matrix_real"))
    )


FROBENIUS_NORM_SQL = f"""
SELECT sqrt(coalesce(sum(total * total), 0)) AS norm
FROM (SELECT sum(val) AS total FROM matrix_real WHERE {IS_COMPLETE_PREDICATE} AND isfinite(val)
      GROUP BY row_idx, col_idx)"""


def row_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, range and norms per row and column of A and B, for scaling and skew checks."""
    entries = repartition_entries(union_operands(*operands(spark, data_dir)), ["side"])
    cells = sum_entries(entries, ["side"])
    return profiles.profile_rows_and_columns(cells, ["side"])


ROW_COLUMN_PROFILE_SQL = f"""
WITH {OPERANDS_CTES}
SELECT side, axis, if(axis = 'row', row_idx, col_idx) AS idx, count(*) AS cells,
       min(val) AS min_val, max(val) AS max_val, sum(abs(val))::BIGINT AS abs_sum,
       sqrt(sum(pow(val, 2))) AS norm
FROM cells, (SELECT unnest(['row', 'col']) AS axis) GROUP BY ALL"""


def density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each of A, B and their product C into a 100 x 100 grid of tiles."""
    a, b, n = load_sized_operands(spark, data_dir)
    cells = union_with_tag(
        "side", {"A": sum_entries(a), "B": sum_entries(b), "C": multiply(a, b)}
    )
    return profiles.build_density_map(cells, n, tiles=100, by=["side"])


DENSITY_MAP_SQL = f"""
WITH {SIZED_OPERANDS_CTES}
SELECT side, (100 * row_idx + n - 1) // n AS tile_row, (100 * col_idx + n - 1) // n AS tile_col,
       count(*) AS cells, sum(val)::BIGINT AS val_sum, sqrt(sum(pow(val, 2))) AS norm
FROM (FROM cells UNION ALL SELECT 'C', * FROM c), size GROUP BY ALL"""


def product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank inner indices by multiplication count to show the cost and join key skew of A*B."""
    return profiles.compute_product_cost(*operands(spark, data_dir))


PRODUCT_COST_SQL = f"""
WITH {OPERANDS_CTES}
SELECT *, row_number() OVER ranking AS place, (sum(pairs) OVER ranking)::BIGINT AS running_pairs
FROM (SELECT inner_idx AS idx, count(DISTINCT row_idx) AS a_cells,
             count(DISTINCT col_idx) AS b_cells, count(*) AS pairs
      FROM terms GROUP BY ALL)
WINDOW ranking AS (ORDER BY pairs DESC, idx)"""


def product_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fill-in and cancellation for each row of A*B."""
    return profiles.build_product_fill_report(*operands(spark, data_dir))


PRODUCT_FILL_REPORT_SQL = f"""
WITH {OPERANDS_CTES}
SELECT row_idx, a_cells, coalesce(t.pairs, 0) AS pairs, coalesce(t.reached, 0) AS reached,
       coalesce(kept, 0) AS c_cells, coalesce(t.reached, 0) - c_cells AS cancelled,
       c_cells / a_cells AS fill
FROM (SELECT row_idx, count(*) AS a_cells FROM a GROUP BY ALL)
LEFT JOIN (SELECT row_idx, count(*) AS pairs, count(DISTINCT col_idx) AS reached
           FROM terms GROUP BY ALL) AS t USING (row_idx)
LEFT JOIN (SELECT row_idx, count(*) AS kept FROM c GROUP BY ALL) USING (row_idx)"""


def product_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row sums, column sums and diagonal of A*B directly from the operands.

    These can be used to validate a stored product.
    """
    return profiles.compute_product_checksums(*operands(spark, data_dir))


PRODUCT_CHECKSUMS_SQL = f"""
WITH {OPERANDS_CTES}
SELECT kind, if(kind = 'col', col_idx, row_idx) AS idx, sum(val)::BIGINT AS total
FROM c, (SELECT unnest(['row', 'col', 'diagonal']) AS kind)
WHERE kind <> 'diagonal' OR row_idx = col_idx GROUP BY ALL HAVING sum(val) <> 0"""
