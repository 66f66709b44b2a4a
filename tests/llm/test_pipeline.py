import os

import pyarrow as pa
import pytest

import corpus_pipeline
from cellweave.llm.corpus import materialize_and_count
from cellweave.session import get_derived_session
from cellweave.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    create_documents_df,
    random_text,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
QUESTION = random_text(99, 20)


@pytest.fixture(scope="module")
def folder(spark, tokenizer_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    create_local_df(spark, item_id=[1], text=[QUESTION]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir


def test_pipeline_applies_every_stage(spark, folder, monkeypatch):
    rows = [
        *((i, f"home about contact\n{random_text(i, 150)}", "site") for i in range(6)),
        (10, "too short", "other"),
        (11, f"{random_text(0, 150)}\n{random_text(11, 60)}", "other"),
        (12, replace_random_words(random_text(1, 150), 0, 1), "other"),
        (13, f"{random_text(13, 60)} {QUESTION}", "other"),
        (14, random_text(14, 30_000), None),
        *((i, random_text(20, 900, 30), "other") for i in (20, 21)),
        *(
            (
                22 + edits,
                replace_random_words(random_text(20, 900, 30), edits, edits),
                "other",
            )
            for edits in (1, 5)
        ),
        *EDGE_CASE_ROWS,
    ]
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    *upstream_stages, (stage_name, packing_stage) = corpus_pipeline.STAGES
    packing_input = {}

    def packing_spy(spark, docs_df, sf_dir):
        assert (
            docs_df.columns == COLUMNS
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        packing_input.update(docs_df.select("doc_id", "text").collect())
        return packing_stage(spark, docs_df, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*upstream_stages, (stage_name, packing_spy)]
    )
    chunks = corpus_pipeline.run(spark, folder).collect()
    bodies = {i: random_text(i, 150) for i in range(6)}
    assert packing_input == {
        **bodies,
        11: random_text(11, 60),
        14: random_text(14, 30_000),
        20: random_text(20, 900, 30),
    }
    assert {chunk.doc_id for chunk in chunks} == set(packing_input)


@pytest.mark.parametrize(
    "name, odd_rows_left",
    [
        ("quality_rules", 0),
        ("line_dedup", 12),
        ("near_duplicates", 11),
        ("decontamination", 14),
        ("packing", 14),
    ],
)
def test_stages_handle_edge_case_and_empty_input(spark, folder, name, odd_rows_left):
    for rows, expected_count in [(EDGE_CASE_ROWS, odd_rows_left), ([], 0)]:
        result_df = dict(corpus_pipeline.STAGES)[name](
            spark, create_documents_df(spark, rows), folder
        )
        assert len(result_df.collect()) == expected_count and (
            name == "packing" or result_df.columns == COLUMNS
        )


def test_stages_and_materialized_tables_share_one_worker_pool(spark, folder):
    def emit_parent_pid(batches):
        for _ in batches:
            yield pa.record_batch({"pool": [os.getppid()]})

    isolated_session = get_derived_session(
        spark, {"spark.sql.artifact.isolation.enabled": "true"}
    )
    pool_pids = set()
    for _, stage in corpus_pipeline.STAGES[-2:]:
        pids_df = stage(
            isolated_session,
            create_documents_df(isolated_session, EDGE_CASE_ROWS),
            folder,
        ).mapInArrow(emit_parent_pid, "pool long")
        pool_pids.update(pids_df.collect(), materialize_and_count(pids_df)[0].collect())
    assert len(pool_pids) == 1
    assert isolated_session.conf.get("spark.sql.artifact.isolation.enabled") == "true"
