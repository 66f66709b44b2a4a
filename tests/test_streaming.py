"""Test that streaming queries recover from a mid-batch failure and process further input.

The edge-case tables are unordered and contain many duplicates, so late and duplicate rows span
micro-batches.
"""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cellweave.jobs.loading import read_loaded_documents, parse_and_split_items
from cellweave.queries import streams
from cellweave.queries.inputs import operands
from cellweave.queries.loading import APPLY_WRITES_SQL, BULK_LOAD_SQL
from cellweave.queries.products import MULTIPLY_SQL
from cellweave.sources.tables import read_table, stream_table
from cellweave.streaming import batches, loading, matching, monitoring, products
from tests.support import assert_matches_sql, collect_sorted_rows

NUM_PARTS = 3


@pytest.fixture
def run_interrupted(spark, awkward_dir, tmp_path, stop_before, monkeypatch):
    """Return a runner that streams the source tables, failing once before a write to ``table``."""
    monkeypatch.setattr(batches, "TIER_WIDTH", 2)

    def run(start_query, source_names, table, skip=0):
        def write_input_part(part):
            for name in source_names:
                rows = pq.read_table(f"{awkward_dir}/{name}.parquet")
                (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
                pq.write_table(
                    rows[part::NUM_PARTS],
                    tmp_path / f"{name}.parquet" / f"{part}.parquet",
                )

        def process_available_input():
            start_query(
                *(stream_table(spark, str(tmp_path), name) for name in source_names)
            ).awaitTermination()

        for part in range(NUM_PARTS):
            write_input_part(part)
            if part == 1:
                stop_before(table, skip)
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    process_available_input()
            else:
                process_available_input()

    return run


def test_bulk_load(spark, workspace, awkward_dir, run_interrupted):
    run_interrupted(
        lambda stream: loading.start_bulk_load(workspace, stream),
        ["bulk_requests"],
        "documents",
    )
    assert_matches_sql(read_loaded_documents(workspace), BULK_LOAD_SQL, awkward_dir)
    _, invalid_df = parse_and_split_items(
        read_table(spark, awkward_dir, "bulk_requests")
    )
    assert (
        collect_sorted_rows(loading.get_quarantine_table(workspace).read())
        == collect_sorted_rows(invalid_df)
        != []
    )


def test_static_multiply(spark, workspace, awkward_dir, run_interrupted):
    def start_query(entries):
        b = read_table(spark, awkward_dir, "matrix_b")
        return products.start_static_multiply(workspace, entries, b)

    run_interrupted(start_query, ["matrix_a"], "accumulated_product")
    assert_matches_sql(
        products.accumulated_product(workspace).read(), MULTIPLY_SQL, awkward_dir
    )


def test_product_refresh(spark, workspace, awkward_dir, run_interrupted):
    def start_query(writes):
        return products.start_product_refresh(
            workspace, *operands(spark, awkward_dir), writes
        )

    run_interrupted(start_query, ["cell_writes"], "refreshed_operands", skip=1)
    product = products.refreshed_product(workspace).read()
    assert_matches_sql(product, streams.REFRESHED_PRODUCT_SQL, awkward_dir)
    assert_matches_sql(
        products.refreshed_operands(workspace).read(), APPLY_WRITES_SQL, awkward_dir
    )


def test_matrix_profiles(workspace, awkward_dir, run_interrupted):
    def start_query(writes):
        return monitoring.start_matrix_profiles(workspace, writes)

    run_interrupted(start_query, ["cell_writes"], "profiled_cells")
    profiles = monitoring.matrix_profiles(workspace)
    assert_matches_sql(profiles, streams.MATRIX_PROFILES_SQL, awkward_dir)


def test_write_windows(workspace, awkward_dir, run_interrupted):
    def start_query(writes):
        return monitoring.start_write_windows(workspace, writes)

    run_interrupted(start_query, ["cell_writes"], "write_windows")
    assert_matches_sql(
        monitoring.write_windows(workspace), streams.WRITE_WINDOWS_SQL, awkward_dir
    )


def test_sweep_progress(spark, workspace, awkward_dir, run_interrupted):
    def start_query(draws):
        trials = read_table(spark, awkward_dir, "sweep_trials")
        return monitoring.start_sweep_progress(workspace, draws, trials)

    run_interrupted(start_query, ["sweep_draws"], "sweep_progress")
    progress = monitoring.sweep_progress(workspace)
    assert_matches_sql(progress, streams.SWEEP_PROGRESS_SQL, awkward_dir)


def test_run_matching(workspace, awkward_dir, run_interrupted):
    def start_query(params, results):
        return matching.start_run_matching(workspace, params, results)

    run_interrupted(start_query, ["run_params", "run_results"], "run_matches")
    assert_matches_sql(
        matching.run_matches(workspace), streams.RUN_MATCHES_SQL, awkward_dir
    )
