"""Tests for the command-line interface."""

import pytest

from cellweave.cli import main
from cellweave.queries.loading import LOADED_PRODUCT_SQL
from cellweave.queries.products import MULTIPLY_SQL
from cellweave.streaming.products import accumulated_product
from tests.support import assert_matches_sql, collect_sorted_rows


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("multiply ") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_query_writes_parquet_output(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "product")
    main(["query", "multiply", "--data", awkward_dir, "--output", output_path])
    assert_matches_sql(spark.read.parquet(output_path), MULTIPLY_SQL, awkward_dir)


def test_multiply_stored_reads_bulk_loaded_matrices_from_workspace(
    workspace, awkward_dir
):
    for job in ("register", "bulk-load"):
        main([job, "--data", awkward_dir, "--workspace", workspace.location])
    main(["multiply-stored", "--workspace", workspace.location])
    assert_matches_sql(
        workspace.matrices().read("matrix-c"), LOADED_PRODUCT_SQL, awkward_dir
    )


def test_multiply_supports_custom_formats_and_value_types(
    workspace, awkward_dir, tmp_path
):
    (tmp_path / "m.csv").write_text("col;val;row\n2;0.5;1\n3;3;2\n")
    source_args = (
        "--format csv --option header=true --option sep=; --value-type double".split()
    )
    source_args += ["--operands", *[str(tmp_path / "m.csv")] * 2]
    main(
        [
            "multiply",
            "--data",
            awkward_dir,
            "--workspace",
            workspace.location,
            *source_args,
        ]
    )
    store = workspace.matrices("csv", "double", {"header": "true", "sep": ";"})
    assert collect_sorted_rows(store.read("matrix-c")) == [("1-3", 1, 3, 1.5)]

    sink_args = f"--product {tmp_path}/c --product-format json --product-option lineSep=;".split()
    main(
        [
            "multiply",
            "--data",
            awkward_dir,
            "--workspace",
            workspace.location,
            *source_args,
            *sink_args,
        ]
    )
    output_json = "".join(file.read_text() for file in tmp_path.glob("c/*/*.json"))
    assert output_json == '{"id":"1-3","row":1,"col":3,"val":1.5};'


@pytest.mark.parametrize(
    "job, shown",
    [
        ("multiply-documents", "doc_id"),
        ("validate", "reason"),
        ("generate", "gen_grp_size"),
        ("replay", "grp_cnt_avg"),
        ("bulk-load", "request_id"),
        ("bulk-export", "payload"),
        ("apply-writes", "seq"),
        ("import-history", "write_label"),
        ("multiply-in-stages --run-id once --stages 2", "col_idx"),
    ],
)
def test_jobs_print_results(workspace, awkward_dir, capsys, job, shown):
    main([*job.split(), "--data", awkward_dir, "--workspace", workspace.location])
    assert shown in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(workspace, awkward_dir):
    path_args = ["--data", awkward_dir, "--workspace", workspace.location]
    for _ in range(2):
        main(["stream", "static-multiply", *path_args])
    assert_matches_sql(accumulated_product(workspace).read(), MULTIPLY_SQL, awkward_dir)
