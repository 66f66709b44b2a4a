"""Tests for how shuffle volume, disk usage and partition size scale with input size."""

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql.functions import lit, spark_partition_id
from cellweave.jobs.accumulating import get_accumulator_table
from cellweave.jobs.loading import get_cells_table
from cellweave.operators import components, graphs
from cellweave.operators.blocked import (
    compute_block_products,
    compute_block_partial_sums,
    filter_matched_replicas,
)
from cellweave.operators.blocks import Grid, replicate_to_blocks
from cellweave.operators.entries import union_operands
from cellweave.operators.products import multiply_chain
from cellweave.operators.regression import fit_ridge_regression
from cellweave.operators.spectral import compute_spectral_norms
from cellweave.operators.writes import get_effective_writes, to_named_operands
from cellweave.plans.scratch import staged
from cellweave.queries import blocks, loading, products, profiles, streams
from cellweave.session import session_settings
from tests.awkward import write_tables
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    create_df,
    random_entries,
    collect_sorted_rows,
    count_shuffled_rows,
)


def test_unmatched_replicas_are_not_shuffled(spark, tmp_path):
    diagonal = [(i, i, 2) for i in range(1, 1001)]
    tables = {
        "matrix_a": diagonal,
        "matrix_b": diagonal,
        "run_params": [(1000, 1, None)],
    }
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        product = blocks.multiply_block_inputs(spark, write_tables(tmp_path, tables))
        assert max(count_shuffled_rows(product)) <= 2 * len(diagonal)
        assert collect_sorted_rows(product) == [(i, i, 4) for i, _, _ in diagonal]


def test_matched_replicas_yield_all_partial_sums_with_multiword_bitmask(
    spark, tiny_pieces
):
    a, b = (random_entries(seed, 300, 140)[:300] + [(64, 64, 3)] * 2 for seed in (1, 2))
    operands = union_operands(create_df(spark, a), create_df(spark, b))
    grid = Grid(140, 140)
    result = compute_block_partial_sums(
        filter_matched_replicas(replicate_to_blocks(operands, grid))
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        compute_block_products(operands, grid)
    )


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle file currently on disk, keyed by path."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    sizes = {}
    for path in (
        file
        for local_dir in local_dirs
        for file in Path(str(local_dir)).glob("*/shuffle_*.data")
    ):
        try:
            sizes[path] = path.stat().st_size
        except FileNotFoundError:
            continue
    return sizes


@pytest.fixture
def new_shuffle_bytes(spark):
    """Return a function that totals the size of the shuffle files the test has left on disk."""
    existing_files = get_shuffle_file_sizes(spark)
    return lambda: sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in existing_files
    )


def band(spark, size=3000):
    """Create a staged band matrix with five cells per row, all near the diagonal."""
    rng = random.Random(1)
    offsets = (
        (i, offset) for i in range(size) for offset in rng.sample(range(-6, 7), 5)
    )
    return staged(
        create_df(
            spark,
            [(i, (i + offset) % size, rng.randint(1, 9)) for i, offset in offsets],
        )
    )


@pytest.fixture
def shuffled_bytes(monkeypatch, new_shuffle_bytes):
    """Disable shuffle cleanup in loops and return a function that totals the bytes shuffled."""
    monkeypatch.setattr(RDD, "cleanShuffleDependencies", lambda *_, **__: None)
    return new_shuffle_bytes


def test_long_tail_does_not_reactivate_giant_component(spark, monkeypatch):
    original_leap = components._leap
    active_counts = []

    def record_active_count(state):
        active_counts.append(original_leap(state).filter("fresh").count())
        return original_leap(state)

    monkeypatch.setattr(components, "_leap", record_active_count)
    monkeypatch.setattr(graphs, "_STEPS_PER_CHECKPOINT", 1)
    star = [edge for i in range(1, 500) for edge in ((0, i, 1), (i, 0, 1))]
    tail = [(i, i + 1, 1) for i in range(499, 509)]
    actual = collect_sorted_rows(
        components.find_strongly_connected_components(create_df(spark, star + tail))
    )
    assert actual == [(i, 0, 500) if i < 500 else (i, i, 1) for i in range(510)]
    assert 0 < max(active_counts) <= len(tail)


@pytest.fixture
def small_tasks(spark):
    settings = {
        "spark.cellweave.taskRows": "500",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, {**settings, "spark.cellweave.pieceRows": "100"}):
        yield


def assert_matches_sql_with_small_tasks(result, sql, data_dir):
    assert_matches_sql(result, sql, data_dir)
    partition_sizes = Counter(collect_sorted_rows(result.select(spark_partition_id())))
    assert len(partition_sizes) > 8 and max(partition_sizes.values()) < 600


@pytest.mark.parametrize("g", [3, 40])
def test_replicas_per_partition_stay_bounded_on_finer_grid(spark, small_tasks, g):
    operands = staged(union_operands(band(spark, 200), band(spark, 200)))
    replicas = replicate_to_blocks(operands, Grid(300, g))
    partition_sizes = Counter(
        collect_sorted_rows(replicas.select(spark_partition_id()))
    )
    assert (
        partition_sizes.total() == operands.count() * (g + 1)
        and max(partition_sizes.values()) < 1000
    )


def test_block_inputs_have_small_partitions_and_non_nullable_schema(
    spark, tmp_path, small_tasks
):
    a, b = (random_entries(seed, 600, 90) for seed in (1, 2))
    data_dir = write_tables(
        tmp_path, {"matrix_a": a, "matrix_b": b, "run_params": [(80, 1, None)]}
    )
    result = blocks.block_inputs(spark, data_dir)
    assert not any(field.nullable for field in result.schema)
    assert_matches_sql_with_small_tasks(result, blocks.BLOCK_INPUTS_SQL, data_dir)


def test_gram_matrix_uses_small_partitions(spark, sample_dir, small_tasks):
    result = products.gram_matrix(spark, sample_dir)
    assert_matches_sql_with_small_tasks(result, products.GRAM_MATRIX_SQL, sample_dir)


def test_regression_iterations_avoid_shuffle_on_band_matrix(spark, shuffled_bytes):
    cells = band(spark)
    labels = spark.range(3000).selectExpr("id AS idx", "sin(id * id) AS val")
    assert fit_ridge_regression(cells, labels).filter("weight != 0").count() > 2900
    assert shuffled_bytes() < 50 * cells.count()


def test_row_column_profile_uses_small_partitions(spark, sample_dir, small_tasks):
    result = profiles.row_column_profile(spark, sample_dir)
    partition_counts = re.findall(
        r"hashpartitioning\(.*col_idx\S+ (\d+)\)", get_executed_plan(result)
    )
    assert partition_counts and min(map(int, partition_counts)) > 8
    assert_matches_sql(result, profiles.ROW_COLUMN_PROFILE_SQL, sample_dir)


def test_chain_product_uses_small_partitions(spark, sample_dir, small_tasks):
    result = products.chain_product(spark, sample_dir)
    assert_matches_sql_with_small_tasks(result, products.CHAIN_PRODUCT_SQL, sample_dir)


def test_chain_product_shuffles_few_bytes_per_output_cell(spark, shuffled_bytes):
    cells = staged(create_df(spark, random_entries(1, 24_000, 3000)))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        product = multiply_chain(cells, cells, cells)
        count = product.toArrow().num_rows
    assert count > 1_000_000 and shuffled_bytes() < 7 * count


def test_masked_product_uses_small_partitions(spark, sample_dir, small_tasks):
    result = products.masked_product(spark, sample_dir)
    assert_matches_sql_with_small_tasks(result, products.MASKED_PRODUCT_SQL, sample_dir)


def test_large_write_log_joins_stored_cells_in_small_partitions(spark, small_tasks):
    stored = staged(to_named_operands(band(spark, 500), band(spark, 500)))
    effective_writes = get_effective_writes(
        stored, staged(stored.withColumn("seq", lit(1)))
    )
    partition_sizes = Counter(
        collect_sorted_rows(
            effective_writes.filter("val = old_val").select(spark_partition_id())
        )
    )
    assert partition_sizes.total() == 5000 and max(partition_sizes.values()) < 600


def test_accumulator_table_is_merged_in_small_partitions(spark, workspace, small_tasks):
    table = get_accumulator_table(workspace, "total")
    cells = band(spark, 1000)
    table.initialize(cells)
    table.append(cells)
    assert collect_sorted_rows(table.read()) == [
        (i, j, 2 * val) for i, j, val in collect_sorted_rows(cells)
    ]
    assert (
        max(
            Counter(
                collect_sorted_rows(table.read().select(spark_partition_id()))
            ).values()
        )
        < 600
    )


def test_refreshed_product_is_read_in_small_partitions(spark, sample_dir, small_tasks):
    result = streams.stream_product_refresh(spark, sample_dir)
    assert_matches_sql_with_small_tasks(
        result, streams.REFRESHED_PRODUCT_SQL, sample_dir
    )


def test_spectral_norm_iterations_avoid_shuffle_on_band_matrix(spark, shuffled_bytes):
    cells = band(spark)
    assert compute_spectral_norms({"band": cells}, [["band"]])[0] > 25
    assert shuffled_bytes() < 50 * cells.count()


def test_customer_part_product_uses_small_partitions(spark, sample_dir, small_tasks):
    result = products.customer_part_product(spark, sample_dir)
    assert_matches_sql_with_small_tasks(
        result, products.CUSTOMER_PART_PRODUCT_SQL, sample_dir
    )


def test_updated_operands_are_read_in_small_partitions(spark, sample_dir, small_tasks):
    result = loading.apply_writes_job(spark, sample_dir)
    assert_matches_sql_with_small_tasks(result, loading.APPLY_WRITES_SQL, sample_dir)


def test_stored_cells_are_sorted_in_small_partitions(spark, workspace, small_tasks):
    table = get_cells_table(workspace)
    table.initialize(to_named_operands(band(spark, 600), band(spark, 600)))
    assert len(table.read().inputFiles()) == 12
