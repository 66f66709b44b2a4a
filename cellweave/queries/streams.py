"""Queries that run a file stream over a table to completion and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from cellweave.jobs.loading import read_loaded_documents
from cellweave.queries.inputs import (
    IS_COMPLETE_PREDICATE,
    LATEST_WRITES_CTE,
    WRITTEN_OPERANDS_CTES,
    operands,
    create_scratch_workspace,
)
from cellweave.sources.tables import read_table, stream_table
from cellweave.streaming import loading, matching, monitoring, products


def stream_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load matrices from a stream of bulk requests that includes late and duplicate requests."""
    workspace = create_scratch_workspace(spark)
    requests = stream_table(spark, data_dir, "bulk_requests")
    loading.start_bulk_load(workspace, requests).awaitTermination()
    return read_loaded_documents(workspace)


def stream_multiply_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute A*B incrementally from a stream of A's entries and a static B."""
    workspace = create_scratch_workspace(spark)
    a = stream_table(spark, data_dir, "matrix_a")
    b = read_table(spark, data_dir, "matrix_b")
    products.start_static_multiply(workspace, a, b).awaitTermination()
    return products.accumulated_product(workspace).read()


def stream_product_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep A*B up to date while a stream of writes upserts cells in both operands."""
    workspace = create_scratch_workspace(spark)
    writes = stream_table(spark, data_dir, "cell_writes")
    products.start_product_refresh(
        workspace, *operands(spark, data_dir), writes
    ).awaitTermination()
    return products.refreshed_product(workspace).read()


REFRESHED_PRODUCT_SQL = f"WITH {WRITTEN_OPERANDS_CTES} SELECT * FROM written_product"


def stream_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the cell count, sum and norm of each matrix from a stream of cell writes."""
    workspace = create_scratch_workspace(spark)
    writes = stream_table(spark, data_dir, "cell_writes")
    monitoring.start_matrix_profiles(workspace, writes).awaitTermination()
    return monitoring.matrix_profiles(workspace)


MATRIX_PROFILES_SQL = f"""
WITH {LATEST_WRITES_CTE}
SELECT matrix_name, count(*) AS cells, sum(val)::BIGINT AS val_sum, sqrt(sum(pow(val, 2))) AS norm,
       max(seq) AS last_seq
FROM latest GROUP BY ALL"""


def stream_write_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell write counts and data quality metrics per matrix and hourly window."""
    workspace = create_scratch_workspace(spark)
    writes = stream_table(spark, data_dir, "cell_writes")
    monitoring.start_write_windows(workspace, writes).awaitTermination()
    return monitoring.write_windows(workspace)


WRITE_WINDOWS_SQL = f"""
SELECT matrix_name, 3600000 * floor(time_ms / 3600000)::BIGINT AS hour_ms, count(*) AS writes,
       count(*) FILTER (NOT complete) AS null_writes,
       count(*) FILTER (complete AND val = 0) AS zero_writes,
       count(DISTINCT [row_idx, col_idx]) FILTER (complete AND val <> 0) AS cells
FROM (SELECT DISTINCT *, {IS_COMPLETE_PREDICATE} AS complete FROM cell_writes) GROUP BY ALL"""


def stream_sweep_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare received and planned draw counts, and flag the trials that are ready to multiply."""
    workspace = create_scratch_workspace(spark)
    draws = stream_table(spark, data_dir, "sweep_draws")
    trials = read_table(spark, data_dir, "sweep_trials")
    monitoring.start_sweep_progress(workspace, draws, trials).awaitTermination()
    return monitoring.sweep_progress(workspace)


SWEEP_PROGRESS_SQL = """
SELECT *, least(a_draws, b_draws) >= planned AS is_ready
FROM (SELECT trial_id, round(density * (n * n))::BIGINT AS planned,
             count(DISTINCT seq) FILTER (side = 'A') AS a_draws,
             count(DISTINCT seq) FILTER (side = 'B') AS b_draws
      FROM sweep_draws JOIN sweep_trials USING (trial_id) GROUP BY ALL)"""


def stream_run_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the parameter and run record streams to find when each registered multiply finished."""
    workspace = create_scratch_workspace(spark)
    streams = (
        stream_table(spark, data_dir, name) for name in ("run_params", "run_results")
    )
    matching.start_run_matching(workspace, *streams).awaitTermination()
    return matching.run_matches(workspace)


RUN_MATCHES_SQL = """
SELECT n, p.time_ms, d, count(*) AS results, min(r.time_ms - p.time_ms) AS wait_ms
FROM (SELECT DISTINCT * FROM run_params) AS p
JOIN (SELECT DISTINCT * FROM run_results) AS r USING (n, d)
WHERE isfinite(d) AND r.time_ms - p.time_ms BETWEEN 0 AND 86400000 GROUP BY ALL"""
