"""Tests for data skipping in sorted-table lookups, measured by the number of rows scanned."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, input_file_name, lit

from cellweave.jobs.loading import (
    get_cells_table,
    lookup_cells,
    lookup_rows_and_columns,
    get_pending_changes,
)
from cellweave.operators.writes import cell_keys, partner_keys
from cellweave.sources.key_ranges import KeyRange, merge_ranges
from cellweave.sources.schemas import ENTRY_SCHEMA
from cellweave.sources.workspace import Workspace
from tests.support import create_df, collect_sorted_rows, count_scanned_rows

STORED_CELL_COUNT = 12_000_000


def cells(ids_df):
    """Generate one cell per ID at scattered positions, with a third in column 17 of 'matrix-a'."""
    return ids_df.selectExpr(
        "if(id % 3 = 2, 'matrix-b', 'matrix-a') AS matrix_name",
        "if(id % 3 = 2, pmod(hash(id), 1000000), id) AS row_idx",
        "CASE id % 3 WHEN 0 THEN 17 WHEN 1 THEN pmod(hash(id), 1000000) ELSE id END AS col_idx",
        "1 + id % 9 AS val",
        "bigint(NULL) AS seq",
    )


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    table = get_cells_table(Workspace(spark, str(tmp_path_factory.mktemp("large"))))
    table.replace(cells(spark.range(STORED_CELL_COUNT)))
    return table


def test_scattered_writes_scan_small_fraction_of_table(spark, large, record_property):
    target_cells = cells(spark.range(0, STORED_CELL_COUNT, 12_001))
    log = target_cells.withColumns({"val": -col("val"), "seq": lit(1)})
    changes = get_pending_changes(large, log).collect()
    assert len(changes) == 1000 and all(
        change.old_val == -change.val for change in changes
    )
    for key_fn in (cell_keys, partner_keys):
        scanned_fraction = (
            count_scanned_rows(large.read_near(key_fn(log))) / STORED_CELL_COUNT
        )
        record_property(key_fn.__name__, scanned_fraction)
        assert 0 < scanned_fraction < 0.05


def test_hot_column_spans_files_and_point_lookup_scans_one_page(spark, large):
    target_cell = cells(spark.range(6_000_000, 6_000_001))
    assert collect_sorted_rows(lookup_cells(large, target_cell)) == collect_sorted_rows(
        target_cell
    )
    assert count_scanned_rows(large.read_near(cell_keys(target_cell))) < 2000
    hot_column = large.read_unmerged().filter(
        "matrix_name = 'matrix-a' AND col_idx = 17"
    )
    assert hot_column.select(input_file_name()).distinct().count() > 1


def test_lookup_returns_complete_rows_and_columns(spark, large):
    result = lookup_rows_and_columns(
        large, create_df(spark, [(5,), (5,), (999_999,), (None,), (-1,)], "idx long")
    )
    index_filter = "if(matrix_name = 'matrix-a', col_idx, row_idx) IN (5, 999999)"
    assert (
        collect_sorted_rows(result)
        == collect_sorted_rows(large.read().filter(index_filter))
        != []
    )


@pytest.mark.parametrize("lines", [4096, 20_000])
def test_large_key_set_uses_range_scan(spark, large, lines):
    result = large.read_near(spark.range(lines).selectExpr("'matrix-b'", "500000 + id"))
    range_filter = (
        f"matrix_name = 'matrix-b' AND row_idx BETWEEN 500000 AND {499_999 + lines}"
    )
    assert (
        result.count()
        == large.read().filter(range_filter).count()
        > count_scanned_rows(result) - 2000
    )


def test_large_batch_lookup_skips_gaps_between_key_clusters(
    spark, large, record_property
):
    cluster_filter = (
        "if(matrix_name = 'matrix-a', col_idx, row_idx) % 50000 BETWEEN 100 AND 599"
    )
    target_cells = cells(spark.range(STORED_CELL_COUNT)).filter(cluster_filter)
    result = large.read_near(cell_keys(target_cells))
    assert (
        result.filter(cluster_filter).count()
        == target_cells.count()
        > 10 * large.most_keys
    )
    scanned_fraction = count_scanned_rows(result) / STORED_CELL_COUNT
    record_property("clusters", scanned_fraction)
    assert 0 < scanned_fraction < 0.02


@settings(deadline=None, database=None)
@given(
    keys=st.sets(
        st.tuples(st.sampled_from("abc"), st.integers(-(2**63), 2**63 - 1)), min_size=1
    ),
    most=st.integers(3, 8),
)
def test_merged_ranges_respect_limit_and_cover_each_key_once(keys, most):
    ranges = merge_ranges([KeyRange((prefix,), idx, idx) for prefix, idx in keys], most)
    assert len(ranges) <= most
    for prefix, idx in keys:
        assert sum(r.texts == (prefix,) and r.low <= idx <= r.high for r in ranges) == 1


def test_evenly_spaced_keys_merge_into_one_range():
    buckets = [KeyRange((), 1000 * i, 1000 * i + 1) for i in range(4000)]
    assert merge_ranges(buckets, 64) == [KeyRange((), 0, 3_999_001)]


def test_file_count_scales_with_rows_and_lookup_handles_edge_case_keys(
    spark, workspace
):
    table = workspace.sorted_table(
        "cells", f"name string, {ENTRY_SCHEMA}", order=("name", "row_idx")
    )
    edge_case_rows = [
        ("it's \\ é", -(2**63), 1, 1),
        ("it's \\ é", 2**63 - 1, 1, 1),
        ("", 0, 0, 0),
    ]
    df = create_df(
        spark, [*edge_case_rows, (None, 1, 1, 1), ("", None, 1, 1)], table.schema
    )
    assert table.read_near(df.select("name")).isEmpty()
    replace(table, file_rows=2).append(df)
    assert len(table.read().inputFiles()) == 3
    for limits in (
        {"most_keys": 1},
        {"most_keys": 1, "small_bytes": 0},
        {"most_keys": 10},
    ):
        result = replace(table, **limits).read_near(df.select("name", "row_idx"))
        assert collect_sorted_rows(result) == sorted(edge_case_rows)
    assert table.read_near(df.select("name").limit(0)).isEmpty()
