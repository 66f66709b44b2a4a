"""Tests for block matrix multiplication: shuffle volume and load balancing."""

import itertools
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from cellweave.operators.blocked import (
    build_balanced_block_inputs,
    compute_block_products,
    compute_block_partial_sums,
    multiply_blocked,
)
from cellweave.operators.blocks import Grid, replicate_to_blocks
from cellweave.operators.entries import union_operands, sum_entries
from cellweave.plans.skew import SPLIT_ROWS_SETTING
from cellweave.session import session_settings
from tests.support import (
    cells_to_rows,
    create_df,
    multiply_entries,
    random_entries,
    collect_sorted_rows,
    count_shuffled_rows,
)

GRID = Grid(24, 2)
CELLS = list(itertools.product(range(1, 25), repeat=2))
# Dense matrices with values in {-1, 0, 1}, so many partial sums cancel to zero.
A, B = ([(i, j, (i * j + i // step) % 3 - 1) for i, j in CELLS] for step in (2, 5))


def compute_partial_sums(a, b, block_side):
    sums = Counter()
    for (i, j, x), (b_row, k, y) in itertools.product(a, b):
        if j == b_row:
            sums[
                -(-i // block_side), -(-2 * j // block_side), -(-k // block_side), i, k
            ] += (x * y)
    return cells_to_rows({key: total for key, total in sums.items() if total})


@pytest.mark.parametrize("g", [1, 3, 24])
def test_replicated_and_balanced_blocks_produce_same_partial_sums(
    spark, tiny_pieces, g
):
    a, b = (random_entries(seed, 300, 24)[:300] for seed in (1, 2))
    operands_df = union_operands(create_df(spark, a), create_df(spark, b))
    grid = Grid(24, g)
    expected = compute_partial_sums(a, b, grid.block_side)
    assert (
        collect_sorted_rows(
            compute_block_partial_sums(replicate_to_blocks(operands_df, grid))
        )
        == expected
    )
    assert collect_sorted_rows(compute_block_products(operands_df, grid)) == expected


@pytest.mark.parametrize("from_copies", [False, True])
def test_final_shuffle_writes_only_non_zero_partial_sums(spark, from_copies):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        operands_df = union_operands(create_df(spark, A), create_df(spark, B))
        product_df = multiply_blocked(operands_df, GRID)
        if from_copies:
            product_df = sum_entries(
                compute_block_partial_sums(replicate_to_blocks(operands_df, GRID))
            )
        final_shuffle_count, *upstream_shuffle_counts = count_shuffled_rows(product_df)
        assert collect_sorted_rows(product_df) == cells_to_rows(multiply_entries(A, B))
    assert (
        final_shuffle_count
        <= len(compute_partial_sums(A, B, GRID.block_side))
        < 4 * len(CELLS)
    )
    assert max(upstream_shuffle_counts) <= len(CELLS) * (
        GRID.g + 1 if from_copies else 1
    )


def test_sums_that_cancel_within_a_block_are_not_shuffled(spark):
    a = [(i, j, 1) for i, j in CELLS]
    b = [(j, k, (-1) ** j) for j, k in CELLS]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        product_df = multiply_blocked(
            union_operands(create_df(spark, a), create_df(spark, b)), GRID
        )
        assert count_shuffled_rows(product_df) == [0] + [len(CELLS)] * 4


def test_skewed_block_is_split_across_partitions(spark):
    a_df = spark.range(1, 401).selectExpr("id AS row_idx", "7L AS col_idx", "id AS val")
    b_df = spark.range(1, 401).selectExpr("7L AS row_idx", "id AS col_idx", "2L AS val")
    with session_settings(spark, {SPLIT_ROWS_SETTING: "100"}):
        inputs_df = build_balanced_block_inputs(
            union_operands(a_df, b_df), Grid(10**6, 3)
        )
        rows_per_partition = Counter(
            collect_sorted_rows(
                compute_block_partial_sums(inputs_df).select(spark_partition_id())
            )
        )
    assert (
        rows_per_partition.total() == 400**2
        and max(rows_per_partition.values()) < 0.5 * 400**2
    )
    assert inputs_df.count() < 8 * 800
