"""Test matrix products and the block grid against hand-computed and brute-force results."""

import itertools
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException, PythonException

from cellweave.operators import blocked, blocks
from cellweave.operators.entries import union_operands
from cellweave.operators.masked import multiply_masked
from cellweave.operators.products import multiply, multiply_chain
from cellweave.operators.profiles import matrix_profile
from cellweave.operators.writes import compute_product_delta
from cellweave.queries import products as queries
from cellweave.session import session_settings
from cellweave.sources.schemas import CELL_WRITE_SCHEMA
from tests.support import (
    cells_to_rows,
    get_executed_plan,
    create_df,
    multiply_entries,
    random_entries,
    collect_sorted_rows,
)

HUGE = 300_000_000

# Each case: n, A, B, product, non-zero partial sum count, (records, blocks, mean records per block).
WORKED_EXAMPLES = {
    "cancels across bands": (
        3,
        [(1, 1, 1), (1, 2, 2), (2, 3, 3), (3, 1, 4), (3, 3, -1)],
        [(1, 1, 2), (1, 3, 1), (2, 1, -1), (2, 2, 5), (3, 3, 4)],
        [(1, 2, 10), (1, 3, 1), (2, 3, 12), (3, 1, 8)],
        8,
        (20, 6, 3),
    ),
    "cancels within a band": (
        4,
        [(1, 1, 2), (1, 2, 1), (1, 3, 5)],
        [(1, 1, 1), (2, 1, -2), (3, 1, 1)],
        [(1, 1, 5)],
        1,
        (12, 6, 2),
    ),
    "nothing meets": (2, [(1, 1, 3)], [(2, 2, 5)], [], 0, (4, 4, 1)),
    "repeated cell": (
        2,
        [(1, 1, 2), (1, 1, 3)],
        [(1, 1, 4)],
        [(1, 1, 20)],
        1,
        (6, 3, 2),
    ),
    "huge size": (
        HUGE,
        [(HUGE, HUGE, -10)],
        [(HUGE, 1, 9)],
        [(HUGE, 1, -90)],
        1,
        (4, 3, 1),
    ),
}

small_entries_strategy = st.lists(
    st.tuples(st.integers(1, 7), st.integers(1, 7), st.integers(-3, 3)), max_size=40
)


@pytest.mark.parametrize("case", WORKED_EXAMPLES)
def test_products_match_worked_examples(spark, case):
    n, a, b, expected_product, partial_count, expected_load = WORKED_EXAMPLES[case]
    a, b = create_df(spark, a), create_df(spark, b)
    operands_df = union_operands(a, b)
    grid = blocks.Grid.fit(operands_df, n)
    assert (grid.g, grid.block_side) == (1, n)
    assert collect_sorted_rows(multiply(a, b)) == expected_product
    assert blocked.compute_block_products(operands_df, grid).count() == partial_count
    assert (
        blocks.compute_block_load(blocks.assign_blocks(operands_df, n), 1).first()[:3]
        == expected_load
    )


@settings(max_examples=12, deadline=None, derandomize=True)
@given(a=small_entries_strategy, b=small_entries_strategy, g=st.integers(1, 8))
def test_blocked_product_and_load_are_correct_for_any_grid(spark, a, b, g):
    operands_df = union_operands(create_df(spark, a), create_df(spark, b))
    grid = blocks.Grid(7, g)
    assert collect_sorted_rows(
        blocked.multiply_blocked(operands_df, grid)
    ) == cells_to_rows(multiply_entries(a, b))
    block_counts = Counter(
        row[:3]
        for row in collect_sorted_rows(blocks.replicate_to_blocks(operands_df, grid))
    )
    load = blocks.compute_block_load(
        blocks.assign_blocks(operands_df, grid.block_side), g
    ).first()
    assert (load.records, load.blocks) == (block_counts.total(), len(block_counts))
    assert load.max_records == max(block_counts.values(), default=0)


def test_multiply_handles_hot_key_in_both_operands(spark, tiny_pieces):
    a = random_entries(1, 60, 30) + [(i, 4, i) for i in range(30)]
    b = random_entries(2, 60, 30) + [(4, k, k - 9) for k in range(30)]
    assert collect_sorted_rows(
        multiply(create_df(spark, a), create_df(spark, b))
    ) == cells_to_rows(multiply_entries(a, b))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_multiply_without_hot_keys_shuffles_each_operand_once(spark, broadcast_limit):
    a = random_entries(1, 200, 30)
    b = random_entries(2, 200, 30)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        product = multiply(create_df(spark, a), create_df(spark, b))
        shuffles_terms = broadcast_limit == "-1"
        assert (
            get_executed_plan(product).count("Exchange hashpartitioning")
            == 2 + shuffles_terms
        )
        assert collect_sorted_rows(product) == cells_to_rows(multiply_entries(a, b))


def test_integer_product_is_exact_and_raises_on_overflow(spark):
    max_safe_df, overflow_df = (
        create_df(spark, [(1, 1, val)]) for val in (3_037_000_499, 4_000_000_000)
    )
    assert collect_sorted_rows(multiply(max_safe_df, max_safe_df)) == [
        (1, 1, 3_037_000_499**2)
    ]
    with pytest.raises(ArithmeticException, match="ARITHMETIC_OVERFLOW"):
        multiply(overflow_df, overflow_df).collect()


def test_multiply_warns_when_ansi_mode_is_disabled(spark):
    df = create_df(spark, [(1, 1, 1)])
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.warns(UserWarning, match="overflow"):
            multiply(df, df)


def test_matrix_profile_avoids_precision_loss_and_overflow(spark):
    profile = matrix_profile(create_df(spark, [(HUGE, 1, -(2**62))]), HUGE).first()
    assert (profile.zero_count, profile.norm) == (89_999_999_999_999_999, 2.0**62)


def test_grid_rejects_size_whose_square_overflows():
    with pytest.raises(ValueError, match="A grid needs"):
        blocks.Grid(blocks.MAX_SIZE + 1, 1)


def test_multiply_chain_of_four_matrices(spark):
    chain = [
        random_entries(seed, count, 9) for seed, count in enumerate((40, 12, 8, 40))
    ]
    expected = chain[0]
    for entries in chain[1:]:
        expected = cells_to_rows(multiply_entries(expected, entries))
    assert (
        collect_sorted_rows(
            multiply_chain(*(create_df(spark, entries) for entries in chain))
        )
        == expected
        != []
    )


@pytest.mark.parametrize("scale", [1, 0.25])
def test_multiply_chain_handles_long_rows_and_extreme_coordinates(spark, scale):
    extreme_entries = [
        (-(2**63), 3, 2),
        (3, 2**63 - 1, -5),
        (3, -(2**63), 7),
        (2**63 - 1, 7, 1),
    ]
    a = random_entries(1, 300, 120) + extreme_entries + [(i, 17, 1) for i in range(60)]
    b = (
        random_entries(2, 300, 120)
        + extreme_entries
        + [(7, j, j % 5 - 2) for j in range(2500)]
    )
    b = [(i, j, val and val * scale) for i, j, val in b]
    val_type = "long" if scale == 1 else "double"
    a_df = create_df(spark, a)
    b_df = create_df(spark, b, f"row_idx long, col_idx long, val {val_type}")
    conf = {
        "spark.cellweave.pieceRows": "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(
        spark, conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        actual = collect_sorted_rows(multiply_chain(b_df, a_df, b_df))
    assert actual == cells_to_rows(
        multiply_entries(b, cells_to_rows(multiply_entries(a, b)))
    )


def test_multiply_chain_is_exact_and_raises_on_term_or_sum_overflow(spark, tiny_pieces):
    def inner_product(*pairs):
        a = create_df(spark, [(1, j, x) for j, (x, _) in enumerate(pairs)])
        b = create_df(spark, [(j, 1, y) for j, (_, y) in enumerate(pairs)])
        return collect_sorted_rows(multiply_chain(a, b))

    assert inner_product((2**31, 2**31), (1, 2**62 - 1)) == [(1, 1, 2**63 - 1)]
    for pairs in ([(2**32, 2**31)], [(2**31, 2**31)] * 2):
        with pytest.raises(PythonException, match="overflows 64 bits"):
            inner_product(*pairs)


def test_masked_product_avoids_materializing_large_outer_product(spark):
    size = 200_000
    a = spark.range(size).selectExpr("id AS row_idx", "0L AS col_idx", "id + 1 AS val")
    b = spark.range(size).selectExpr("0L AS row_idx", "id AS col_idx", "2L AS val")
    mask = create_df(
        spark, [(0, 0), (9, 77), (size, 1), (5, -1)], "row_idx long, col_idx long"
    )
    expected = [(0, 0, 2, 1), (5, -1, 0, 0), (9, 77, 20, 1), (size, 1, 0, 0)]
    assert collect_sorted_rows(multiply_masked(a, b, mask)) == expected


def test_product_with_sparse_mask_matches_brute_force(spark, tiny_pieces):
    a = random_entries(1, 300, 20)
    b = random_entries(2, 300, 20)
    mask_cells = list(itertools.product((1, 2, 3, 30), (4, 5, 6)))
    mask = create_df(spark, mask_cells, "row_idx long, col_idx long")
    product = multiply_entries(a, b)
    actual = multiply_masked(create_df(spark, a), create_df(spark, b), mask).drop(
        "terms"
    )
    assert collect_sorted_rows(actual) == [
        (*cell, product.get(cell, 0)) for cell in mask_cells
    ]


def test_product_delta_reports_added_and_removed_cells_and_ignores_noop_writes(spark):
    a = create_df(spark, [(1, 1, 2), (1, 2, 1), (2, 2, 3)])
    b = create_df(spark, [(1, 1, 1), (2, 1, 4)])
    write_log = [
        (1, 0, "matrix-a", 1, 1, -4),
        (2, 0, "matrix-a", 2, 2, 3),
        (3, 0, "matrix-a", 2, 2, 0),
        (4, 0, "matrix-b", 1, 9, 5),
    ]
    assert collect_sorted_rows(
        compute_product_delta(a, b, create_df(spark, write_log, CELL_WRITE_SCHEMA))
    ) == [
        (1, 1, 6, 0),
        (1, 9, 0, -20),
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(queries.customer_part_product(spark, sample_dir))
    assert "ReadSchema: struct<o_orderkey:bigint,o_custkey:bigint>" in plan
    assert "PushedFilters: [IsNotNull(" in plan
