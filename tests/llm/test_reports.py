"""Validate reports on the sample corpus against SQL, brute-force results and held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cellweave.llm import queries
from tests.llm import plain
from tests.llm.corpora import assert_rows_equal
from tests.support import simulate_executor_loss


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_table_rows(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "report, sql",
    [
        (queries.near_duplicate_report, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.contamination_report, queries.CONTAMINATION_SQL),
        (queries.shared_line_report, queries.SHARED_LINES_SQL),
        (queries.benchmark_search, queries.BEST_MATCHES_SQL),
    ],
    ids=["near duplicates", "contamination", "shared lines", "best matches"],
)
def test_report_matches_sql_before_and_after_executor_loss(
    spark, larger_sample_dir, report, sql
):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{larger_sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).fetchall()
    report_df = report(spark, larger_sample_dir)
    for _ in range(2):
        assert_rows_equal(report_df, expected)
        simulate_executor_loss(spark)


def test_license_report(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts:
        mentions = plain.find_license_mentions(text)
        starts = [start for start, _ in mentions] or [None]
        labels = ",".join(sorted({label for _, label in mentions}))
        expected.append((doc_id, len(mentions), starts[0], starts[-1], labels))
    report_df = queries.license_report(spark, sample_dir)
    assert_rows_equal(report_df.drop("n_words", "labels", "score"), expected)


def test_packing_plan(spark, sample_dir, tokenizer_dir, texts):
    tokenizer = Tokenizer.from_file(queries.get_word_tokenizer_path())
    text_by_doc_id = dict(texts)
    chunks = queries.packing_plan(spark, sample_dir).collect()
    for chunk in chunks:
        ids = [
            *tokenizer.encode(
                text_by_doc_id[chunk.doc_id], add_special_tokens=False
            ).ids,
            1,
        ]
        chunk_token_ids = np.array(ids[chunk.start : chunk.start + chunk.length], "<u4")
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(chunk_token_ids),
            len(ids),
        )
    total_tokens = sum(chunk.length for chunk in chunks)
    assert len({chunk.sequence_id for chunk in chunks}) <= total_tokens / 2048 + 2


def test_repeated_passage_report(spark, sample_dir, texts):
    expected = [
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in plain.remove_repeated_spans(texts, 200)
    ]
    assert_rows_equal(queries.repeated_passage_report(spark, sample_dir), expected)


def test_quality_rule_report(spark, sample_dir, texts):
    report_df = queries.quality_rule_report(spark, sample_dir)
    expected = [(doc_id, *plain.compute_text_metrics(text)) for doc_id, text in texts]
    assert_rows_equal(report_df.select(report_df.columns[:7]), expected)


def test_personal_data_report(spark, sample_dir, texts):
    rows_by_doc_id = {
        row.doc_id: row
        for row in queries.personal_data_report(spark, sample_dir).collect()
    }
    for doc_id, text in texts:
        row, spans = rows_by_doc_id[doc_id], plain.find_high_confidence_pii(text)
        kinds, span_keys = [span[0] for span in spans], [
            "{}:{}:{}".format(*span) for span in spans
        ]
        assert list(row[1:5]) == [
            kinds.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert row.base_sha256 == sha256(",".join(span_keys).encode())
        assert [key for key in row.spans.split(",") if key in span_keys] == span_keys


@pytest.mark.parametrize(
    "report, label, folds, fold",
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_held_out_accuracy(spark, larger_sample_dir, report, label, folds, fold):
    labels = dict(read_table_rows(larger_sample_dir, "labels", "doc_id", label))
    predictions = report(spark, larger_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in predictions
    )
    eval_rows = [row for row in predictions if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.95


def test_held_out_language_accuracy(spark, larger_sample_dir):
    languages = dict(read_table_rows(larger_sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.language_predictions(spark, larger_sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in predictions if row.held_out
    ]
    assert np.mean(is_correct) > 0.98
