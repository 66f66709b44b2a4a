"""Tests for dense rows, compressed columns, contiguous indices and bulk requests."""

import json

import pytest
from pyspark.errors import PySparkException

from cellweave.operators import documents, layouts
from cellweave.sources.schemas import CELL_WRITE_SCHEMA, RAW_DOCUMENT_SCHEMA
from tests.support import (
    cells_to_rows,
    entries_to_cells,
    create_df,
    random_entries,
    collect_sorted_rows,
)


def test_dense_rows_zero_fill_missing_cells_and_rows(spark):
    cells = create_df(spark, [(1, 2, 10), (1, 3, -1), (3, 1, 8), (4, 1, 9), (1, 4, 9)])
    assert collect_sorted_rows(
        layouts.to_dense_rows(cells, create_df(spark, [(3,)], "n long"))
    ) == [
        (1, [0, 10, -1], "0,10,-1,"),
        (2, [0, 0, 0], "0,0,0,"),
        (3, [8, 0, 0], "8,0,0,"),
    ]


def test_dense_rows_reject_oversized_matrix(spark):
    with pytest.raises(PySparkException, match="at most 10000"):
        layouts.to_dense_rows(
            create_df(spark, []), create_df(spark, [(10_001,)], "n long")
        ).collect()


def test_compressed_columns_round_trip(spark, tiny_pieces):
    entries = random_entries(1, 80, 12) + [(i, 3, 1) for i in range(20, 70)]
    segments = layouts.compress_columns(create_df(spark, entries), segment_length=4)
    assert collect_sorted_rows(layouts.expand_columns(segments)) == cells_to_rows(
        entries_to_cells(entries)
    )
    hot_column_segments = [
        rows for col, _, rows, _ in collect_sorted_rows(segments) if col == 3
    ]
    assert sum(hot_column_segments, []) == sorted(
        row for row, col in entries_to_cells(entries) if col == 3
    )
    assert {len(rows) for rows in hot_column_segments[:-1]} == {4}


def test_bulk_requests_preserve_write_order(spark):
    log = [(seq, 0, 'say "hi"', seq, 1, -seq) for seq in (5, 3, 0, 1, 2, 4, 4)]
    requests = documents.to_bulk_requests(
        create_df(spark, log, CELL_WRITE_SCHEMA), items_per_request=2
    )
    last_request_lines = collect_sorted_rows(requests)[-1][2].splitlines()
    assert list(map(json.loads, last_request_lines)) == [
        {"index": {"_index": 'say "hi"', "_type": "elem", "_id": "4-0"}},
        {"row": 5, "col": 1, "val": -5},
    ]
    items = documents.parse_bulk_requests(requests).select(
        "request_id", "position", "val"
    )
    assert collect_sorted_rows(items) == [
        (1, 1, -1),
        (1, 2, -2),
        (2, 1, -3),
        (2, 2, -4),
        (3, 1, -5),
    ]


def test_documents_are_parsed_strictly(spark):
    # These documents are synthetic, and most are intentionally malformed.
    not_object_result = (None, None, None, "not_object")
    expected = {
        '{"row": -9223372036854775808, "col": -0, "val": 9223372036854775807}': (
            -(2**63),
            0,
            2**63 - 1,
            "ok",
        ),
        '\n {"val": 3, "x": {"row": 9}, "col": 2, "r\\u006fw": 1} ': (1, 2, 3, "ok"),
        '{"row": 1.0, "col": 1e0, "val": 3}': (None, None, 3, "bad_field"),
        '{"row": "1", "COL": 2, "val": 9223372036854775808}': (
            None,
            None,
            None,
            "bad_field",
        ),
        '{"row": 01, "col": 2, "val": 3}': not_object_result,
        '{"row": 1, "col": 2, "val": NaN}': not_object_result,
        '{"row": 1, "col": 2, "val": 3,}': not_object_result,
        '{"row": 1, "col": 2, "val": 3}{}': not_object_result,
        '{"row": 1, "col": 2, "val": 3}, {}': not_object_result,
        '[{"row": 1, "col": 2, "val": 3}]': not_object_result,
        "null": not_object_result,
    }
    raw_df = create_df(
        spark, [(text, "m", "elem", text) for text in expected], RAW_DOCUMENT_SCHEMA
    )
    assert {
        row[1]: row[2:6]
        for row in collect_sorted_rows(documents.parse_cell_documents(raw_df))
    } == expected
