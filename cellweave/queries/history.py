"""Queries over the parameter log and run history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cellweave.jobs import records
from cellweave.operators import history, matching, models
from cellweave.queries.inputs import create_scratch_workspace
from cellweave.sources.tables import read_table, read_tables


def register_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the parameter log by size and flag the latest record, used by the next multiply."""
    workspace = create_scratch_workspace(spark)
    records.register_params(workspace, read_table(spark, data_dir, "run_params"))
    stored_params = records.params_table(workspace).read()
    latest_n = history.get_latest_params(stored_params).select("n").scalar()
    return stored_params.withColumn("is_latest", col("n") == latest_n)


REGISTER_PARAMS_SQL = """
SELECT *, row_number() OVER (ORDER BY time_ms DESC, n DESC) = 1 AS is_latest
FROM (SELECT DISTINCT ON (n) n, time_ms, d FROM run_params
      ORDER BY time_ms DESC, d DESC NULLS LAST)"""


def latest_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest parameter record."""
    return history.get_latest_params(read_table(spark, data_dir, "run_params"))


LATEST_PARAMS_SQL = "SELECT n, time_ms, d FROM run_params ORDER BY time_ms DESC, n DESC, d DESC NULLS LAST LIMIT 1"


def append_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the single-node runs and then all others to an empty run table, and read it back."""
    workspace = create_scratch_workspace(spark)
    runs = read_table(spark, data_dir, "run_results")
    is_single_node = col("nodes").eqNullSafe(1)
    records.append_runs(workspace, runs.filter(is_single_node))
    records.append_runs(workspace, runs.filter(~is_single_node))
    return records.runs_table(workspace).read()


APPEND_RUNS_SQL = """
SELECT elap_sec, time_ms, nodes, g, n, d, nn, gg, dnn, dnn_gg, a_den, b_den, c_den, rel_den,
       ab_norm, a_norm, b_norm, c_norm, a_ct, b_ct, c_ct, grp_cnt_avg
FROM run_results"""


def import_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import both logs in concurrent 30-day batches and count runs by period and matrix size."""
    workspace = create_scratch_workspace(spark)
    logs = read_tables(spark, data_dir, "run_params", "run_results")
    imported_runs = records.import_history_job(workspace, *logs)
    run_counts = imported_runs.groupBy("write_label", "n").agg(count("*").alias("runs"))
    registration_times = (
        records.params_table(workspace)
        .read()
        .selectExpr("n", "time_ms AS registered_ms")
    )
    return run_counts.join(registration_times, "n", "left")


IMPORTED_RUNS_SQL = f"""
SELECT n, 'history-' || start || '-' || (start + {records.IMPORT_PERIOD_MS}) AS write_label,
       count(*) AS runs, registered_ms
FROM (SELECT n, {records.IMPORT_PERIOD_MS} * floor(time_ms / {records.IMPORT_PERIOD_MS})::BIGINT
                AS start FROM run_results)
LEFT JOIN (SELECT n, max(time_ms) AS registered_ms FROM run_params GROUP BY n) USING (n)
GROUP BY ALL"""


def run_scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runtime, fill-in and speedup over a single node, by matrix size and cluster size."""
    return history.build_scaling_report(read_table(spark, data_dir, "run_results"))


RUN_SCALING_REPORT_SQL = """
SELECT *, max(if(nodes = 1, median_sec, NULL)) OVER (PARTITION BY n) / median_sec AS speedup
FROM (SELECT n, coalesce(nodes, 1) AS nodes, count(*) AS runs, median(elap_sec) AS median_sec,
             max(elap_sec) AS max_sec, avg(rel_den) FILTER (isfinite(rel_den)) AS mean_rel_den
      FROM (SELECT DISTINCT * FROM run_results WHERE isfinite(elap_sec) AND elap_sec > 0)
      GROUP BY ALL)"""


def run_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived fields of stored run records that differ from their recomputed values."""
    return history.audit_run_records(read_table(spark, data_dir, "run_results"))


RUN_RECORD_AUDIT_SQL = """
WITH checks AS (
    SELECT time_ms, n,
           unnest(['nn', 'gg', 'g', 'd', 'a_den', 'b_den', 'c_den', 'rel_den', 'ab_norm'])
               AS field_name,
           unnest([nn, gg, g, d, a_den, b_den, c_den, rel_den, ab_norm]) AS stored_val,
           unnest([area, pow(g, 2), if(t >= 0, greatest(1, round(pow(t / 4, 0.25))), NULL),
                   t / (2 * area), a_ct / area, b_ct / area, c_ct / area,
                   if(isfinite(d), c_den / d, NULL),
                   if(a_norm * b_norm >= 0, sqrt(a_norm * b_norm), NULL)]) AS expected_val
    FROM (SELECT DISTINCT *, pow(n, 2) AS area, a_ct + b_ct AS t FROM run_results))
SELECT * FROM checks
WHERE isfinite(stored_val) AND isfinite(expected_val)
  AND abs(stored_val - expected_val) > 1e-9 * abs(expected_val)"""


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered multiplications that have no matching run record within a day."""
    return matching.find_unfinished_runs(
        *read_tables(spark, data_dir, "run_params", "run_results")
    )


UNFINISHED_RUNS_SQL = """
SELECT DISTINCT n, time_ms, d FROM run_params AS p
WHERE isfinite(d) AND NOT EXISTS (
    FROM run_results AS r
    WHERE r.n = p.n AND r.d = p.d AND r.time_ms - p.time_ms BETWEEN 0 AND 86400000)"""


def run_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs that take over twice the median of the previous ten with the same configuration."""
    return history.detect_slowdowns(read_table(spark, data_dir, "run_results"))


RUN_SLOWDOWNS_SQL = """
SELECT *, median(elap_sec) OVER before AS baseline_sec,
       coalesce(elap_sec > 2 * baseline_sec, false) AS is_slow
FROM (SELECT DISTINCT n, g, nodes, time_ms, elap_sec FROM run_results
      WHERE g IS NOT NULL AND nodes IS NOT NULL AND isfinite(elap_sec) AND elap_sec > 0)
WINDOW before AS (
    PARTITION BY n, g, nodes ORDER BY time_ms, elap_sec
    ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""


def runtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of multiplication runtime on 80% of the runs and predict on the rest."""
    runs = read_table(spark, data_dir, "run_results")
    train_df, test_df = models.train_test_split(
        runs, ["n", "nodes", "a_ct", "b_ct", "elap_sec"]
    )
    return test_df.withColumn("predicted_sec", models.fit_runtime(train_df))


def fill_in_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of the product's cell count on 80% of the runs and predict on the rest."""
    runs = read_table(spark, data_dir, "run_results")
    train_df, test_df = models.train_test_split(runs, ["n", "a_ct", "b_ct", "c_ct"])
    return test_df.withColumn("predicted_ct", models.fit_fill_in(train_df))
