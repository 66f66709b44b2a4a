import pytest
from pyspark.sql.functions import lit

from cellweave.llm import corpus
from cellweave.llm.decontamination import decontaminate
from cellweave.llm.licenses import scan_licenses
from cellweave.llm.line_dedup import drop_shared_lines
from cellweave.llm.near_duplicates import drop_near_duplicates
from cellweave.llm.personal_data import redact_personal_data, train_default_model
from cellweave.llm.quality_rules import apply_quality_rules
from cellweave.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import create_documents_df, random_text

EXTRA_COLUMNS = [
    "row_key",
    "host",
    "page",
    "Score",
    "spans",
    "kept",
    "n_lines",
    "_copy",
    "a.b `c`",
]


def search(docs, keep):
    return decontaminate(docs, docs.selectExpr("doc_id AS item_id", "text"), 10, keep)


def redact(docs, keep):
    return redact_personal_data(docs, train_default_model(docs.sparkSession), keep=keep)


@pytest.mark.parametrize(
    "operator, taken",
    [
        (scan_licenses, ["Score"]),
        (apply_quality_rules, ["kept"]),
        (search, ["spans"]),
        (drop_shared_lines, ["n_lines"]),
        (drop_near_duplicates, []),
        (remove_repeated_passages, ["spans", "kept"]),
        (redact, ["spans"]),
    ],
)
def test_passes_through_columns_and_prefixes_conflicting_names(spark, operator, taken):
    docs_df = create_documents_df(spark, [(1, random_text(1, 60))]).select(
        "doc_id", "text", "source"
    )
    docs_df = docs_df.select("*", *(lit(name).alias(name) for name in EXTRA_COLUMNS))
    row = operator(docs_df, keep=[*EXTRA_COLUMNS, "doc_id"]).first()
    assert [
        row[f"input_{name}" if name in taken else name] for name in EXTRA_COLUMNS
    ] == EXTRA_COLUMNS
    assert row.doc_id == row.input_doc_id == 1


def test_materialize_does_not_modify_session_config(spark, monkeypatch):
    original_conf = spark.conf.getAll
    original_write = corpus.staged_with_count

    def check_conf_and_write(df):
        assert spark.conf.getAll == original_conf
        return original_write(df)

    monkeypatch.setattr(corpus, "staged_with_count", check_conf_and_write)
    materialized_df, count = corpus.materialize_and_count(spark.range(3))
    assert materialized_df.sparkSession is spark and count == 3
