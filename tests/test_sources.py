"""Test reading and writing stored tables and named matrices."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from cellweave.operators.entries import sum_entries
from cellweave.sources.matrices import read_matrix, write_matrix
from cellweave.sources.schemas import ENTRY_SCHEMA
from tests.support import create_df, collect_sorted_rows


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, workspace):
    table = workspace.table("cells", ENTRY_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.append(create_df(spark, [(1, 1, 1)]))
    table.replace(create_df(spark, [(2, 2, 2)]))
    table.append(create_df(spark, [(3, 3, 3)]))
    table.append(create_df(spark, [(3, 3, 3)]))
    assert collect_sorted_rows(table.read()) == [(2, 2, 2), (3, 3, 3), (3, 3, 3)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, workspace):
    table = workspace.table("cells", ENTRY_SCHEMA)
    table.replace(create_df(spark, [(1, 1, 1)]))
    failing_df = spark.range(4).selectExpr(
        "id AS row_idx", "id AS col_idx", "1 div (id - 3) AS val"
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df, "second")
    assert collect_sorted_rows(table.read()) == [(1, 1, 1)]
    table.replace(create_df(spark, [(2, 2, 2)]), "second")
    assert collect_sorted_rows(table.read()) == [(2, 2, 2)]


def test_labeled_append_is_idempotent_after_compaction(spark, workspace):
    table = workspace.table("cells", ENTRY_SCHEMA, merge=sum_entries)
    table.append(create_df(spark, [(1, 1, 5), (2, 2, 1)]), "first")
    table.append(create_df(spark, [(1, 1, -5), (2, 2, 1)]), "second")
    table.compact()
    table.append(create_df(spark, [(1, 1, -5), (2, 2, 1)]), "second")
    assert len(table.current_folders()) == 1
    assert collect_sorted_rows(table.read()) == [(2, 2, 2)]


def test_replace_and_reset_do_not_affect_other_matrices(spark, workspace):
    store = workspace.matrices("json")
    for name in ("x", "y", "z"):
        store.replace(name, create_df(spark, [(1, 1, -7), (3, 2, 9)]))
    store.replace("y", create_df(spark, [(4, 5, 0)]), id_base=1)
    store.reset("z")
    assert collect_sorted_rows(store.read("x")) == [("0-0", 1, 1, -7), ("2-1", 3, 2, 9)]
    assert collect_sorted_rows(store.read("y")) == [("4-5", 4, 5, 0)]
    assert collect_sorted_rows(store.read("z")) == []
    (folder,) = store.table("y").current_folders()
    text = "".join(file.read_text() for file in Path(folder).glob("*.json"))
    assert text == '{"id":"4-5","row":4,"col":5,"val":0}\n'


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "a*"])
def test_store_rejects_unsafe_matrix_names(workspace, name):
    with pytest.raises(ValueError, match="must consist of"):
        workspace.matrices().reset(name)


@pytest.mark.parametrize("format", ["json", "parquet", "orc", "csv"])
def test_matrix_round_trips_in_each_format(spark, tmp_path, format):
    location = str(tmp_path / "matrix")
    entries = create_df(spark, [(1, 2, 2**63 - 1), (0, -1, 0)])
    write_matrix(entries, location, format, id_base=0)
    expected = [("-1--2", 0, -1, 0), ("0-1", 1, 2, 2**63 - 1)]
    assert collect_sorted_rows(read_matrix(spark, location, format)) == expected
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_matrix(entries, location, format)
