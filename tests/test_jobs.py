"""Tests for batch job output and for recovery after an interruption."""

import itertools
import math
import time

import pyarrow.parquet as pq
import pytest

from cellweave.jobs import accumulating, loading
from cellweave.operators.writes import cell_keys
from cellweave.queries import blocks, products, profiles
from cellweave.sources.schemas import (
    BULK_REQUEST_SCHEMA,
    CELL_WRITE_SCHEMA,
    REAL_ENTRY_SCHEMA,
)
from tests.awkward import make_index_action, make_document_json
from tests.support import (
    Stopped,
    cells_to_rows,
    get_executed_plan,
    create_df,
    multiply_entries,
    random_entries,
    collect_sorted_rows,
    count_scanned_rows,
)

A = [(1, 1, 1), (1, 2, 2), (2, 3, 3), (3, 1, 4), (3, 3, -1)]
B = [(1, 1, 2), (1, 3, 1), (2, 1, -1), (2, 2, 5), (3, 3, 4)]
EXPECTED_PRODUCT = [
    ("1-2", 1, 2, 10),
    ("1-3", 1, 3, 1),
    ("2-3", 2, 3, 12),
    ("3-1", 3, 1, 8),
]


def read_stored_entries(store, name):
    return collect_sorted_rows(store.read(name).drop("doc_id"))


def test_multiply_job_on_empty_operands(spark, empty_dir):
    record = products.multiply_job(spark, empty_dir).first()
    assert (record.g, record.c_ct, record.c_norm, record.grp_cnt_avg) == (1, 0, 0.0, 0)
    assert record.rel_den is None


def test_run_record_matches_individual_reports(spark, sample_dir):
    record = products.multiply_job(spark, sample_dir).first().asDict()
    expected = {}
    for report in (blocks.pair_profile, blocks.block_load):
        expected |= report(spark, sample_dir).first().asDict()
    for side, entry_count, _, density, norm in collect_sorted_rows(
        profiles.matrix_profile(spark, sample_dir)
    ):
        prefix = side.lower()
        expected |= {
            f"{prefix}_ct": entry_count,
            f"{prefix}_den": density,
            f"{prefix}_norm": norm,
        }
    common_fields = record.keys() & expected.keys()
    assert len(common_fields) == 17
    assert {name: record[name] for name in common_fields} == {
        name: expected[name] for name in common_fields
    }


def test_accumulate_product_is_idempotent_per_update(spark, workspace, stop_before):
    table = accumulating.get_accumulator_table(workspace, "total")
    a = create_df(spark, A)
    b = create_df(spark, B)
    table.replace(create_df(spark, [(1, 2, -10), (3, 1, 1), (9, 9, 9)]))
    stop_before("total")
    with pytest.raises(Stopped):
        accumulating.accumulate_product(table, a, b, "first")
    for _ in range(2):
        accumulating.accumulate_product(table, a, b, "first")
    assert collect_sorted_rows(table.read()) == [
        (1, 3, 1),
        (2, 3, 12),
        (3, 1, 9),
        (9, 9, 9),
    ]


def test_interrupted_multiply_resumes_from_incomplete_stages(
    spark, workspace, stop_before
):
    a = random_entries(1, 80, 12)
    b = [(*cell, val / 2) for *cell, val in B]
    inputs = (
        workspace,
        create_df(spark, a),
        create_df(spark, b, REAL_ENTRY_SCHEMA),
        "monday",
        3,
    )
    stop_before("product-monday-in-3", skip=2)
    with pytest.raises(Stopped):
        accumulating.multiply_in_stages(*inputs)
    table = accumulating.get_accumulator_table(workspace, "product-monday-in-3")
    committed_folders = table.current_folders()
    for _ in range(2):
        assert collect_sorted_rows(
            accumulating.multiply_in_stages(*inputs)
        ) == cells_to_rows(multiply_entries(a, b))
    assert (
        len(committed_folders) == 2
        and table.current_folders()[:-1] == committed_folders
    )


def test_single_upsert_appends_one_row_and_scans_few_rows(spark, workspace):
    a = spark.range(50_000).selectExpr(
        "id AS row_idx", "id AS col_idx", "xxhash64(id) AS val"
    )
    for seq in (1, 2):
        write = create_df(
            spark, [(seq, 0, "matrix-a", 7, 7, 10 * seq)], CELL_WRITE_SCHEMA
        )
        stored = loading.apply_writes_job(workspace, a, a, write)
    table = loading.get_cells_table(workspace)
    base_folder, *append_folders = table.current_folders()
    assert [spark.read.parquet(folder).count() for folder in append_folders] == [1, 1]
    assert count_scanned_rows(table.read_near(cell_keys(write))) < 2000

    table.compact_tiers(crowd=2)
    retained_folder, compacted_folder = table.current_folders()
    assert (
        retained_folder == base_folder
        and spark.read.parquet(compacted_folder).count() == 1
    )
    assert table.retired_folders() == append_folders
    assert table.read().exceptAll(stored).isEmpty() and table.read().count() == 100_000
    assert collect_sorted_rows(loading.lookup_cells(table, write)) == [
        ("matrix-a", 7, 7, 20, 2)
    ]


def test_applying_write_logs_is_idempotent_and_order_independent(spark, workspace):
    a = create_df(spark, [(1, 1, 2), (1, 1, 2), (2, 2, 1)])
    b = create_df(spark, [(1, 1, 3)])
    older_log = [(1, 0, "matrix-a", 2, 2, 5), (2, 0, "matrix-b", 4, 4, 6)]
    newer_log = [
        (3, 0, "matrix-a", 2, 2, 7),
        (4, 0, "matrix-b", 1, 1, 0),
        (5, 0, "x", 1, None, 1),
    ]
    for log in (newer_log, older_log, newer_log, older_log):
        stored = loading.apply_writes_job(
            workspace, a, b, create_df(spark, log, CELL_WRITE_SCHEMA)
        )
    assert collect_sorted_rows(stored) == [
        ("matrix-a", 1, 1, 4, None),
        ("matrix-a", 2, 2, 7, 3),
        ("matrix-b", 1, 1, 3, None),
        ("matrix-b", 4, 4, 6, 2),
    ]
    assert (
        collect_sorted_rows(loading.get_bad_writes_table(workspace).read())
        == newer_log[-1:]
    )


def test_bulk_load_overwrites_and_partitions_by_matrix(spark, workspace):
    def load(*lines):
        request = (1, 0, "matrix-a", "\n".join(lines))
        return loading.bulk_load_job(
            workspace, create_df(spark, [request, request], BULK_REQUEST_SCHEMA)
        )

    load(make_index_action("old"), make_document_json(9, 9, 9))
    # The items are synthetic, and the last one is intentionally truncated.
    load(
        make_index_action("x"),
        make_document_json(1, 1, 0),
        make_index_action("x", _index="../A b"),
        make_document_json(2, 2, 2),
        "{",
    )
    single_matrix = loading.read_loaded_documents(workspace, "../A b")
    assert collect_sorted_rows(single_matrix) == [("../A b", "x", 2, 2, 2, 1)]
    assert "PartitionFilters: [isnotnull(matrix" in get_executed_plan(single_matrix)
    assert collect_sorted_rows(
        loading.read_loaded_documents(workspace, "matrix-a").select("doc_id")
    ) == [("x",)]
    assert collect_sorted_rows(
        workspace.quarantined("items", loading.BAD_ITEM_SCHEMA)
    ) == [(1, 3, "bad_action", "{")]


def test_bulk_export_overwrites_previous_export_and_round_trips(spark, workspace):
    loading.bulk_export_job(
        workspace, create_df(spark, [(1, 0, "old", 1, 1, 1)], CELL_WRITE_SCHEMA)
    )
    log = [(1, 1, 4), (1, 1, -7), (1, 1, 0), (2, 3, 0), (3, 2, 9)]
    writes = create_df(
        spark,
        [(seq, 0, "m", *entry) for seq, entry in enumerate(log)],
        CELL_WRITE_SCHEMA,
    )
    loaded = loading.bulk_load_job(
        workspace, loading.bulk_export_job(workspace, writes)
    )
    assert collect_sorted_rows(loaded) == [
        ("m", "0-0", 1, 1, -7, 1),
        ("m", "2-1", 3, 2, 9, 1),
    ]
