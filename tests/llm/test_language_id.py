import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cellweave.llm import string_kernels
from cellweave.llm.language_id import identify_languages, train_language_model
from cellweave.llm.queries import language_predictions
from cellweave.llm.string_kernels import Landmarks
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows_equal, create_documents_df

# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {
    "forth": "ka lo mi ren sto ba".split(),
    "back": "ak ol im ner ots ab".split(),
    "script": "ру сс ки язы ко ва".split(),
    "signs": "語 言 文 字 日 本".split(),
}


def make_language_text(lang, seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def make_multilingual_rows(num_rows):
    """Generate (doc_id, text, lang) rows, skewed towards one language."""
    languages = ["forth"] * 6 + list(SYLLABLES)
    return [
        (i, make_language_text(languages[i % 10], i, 2 + i % 23), languages[i % 10])
        for i in range(num_rows)
    ]


def create_labelled_df(spark, rows):
    return (
        create_documents_df(spark, rows)
        .drop("lang")
        .withColumnRenamed("source", "lang")
    )


@pytest.mark.parametrize("longest", [1, 3, 5])
def test_kernel_counts_shared_ngrams(monkeypatch, longest):
    monkeypatch.setattr(string_kernels, "_CELLS_AT_ONCE", 500)
    texts = [text for _, text, _ in make_multilingual_rows(20)] + [
        "",
        "a",
        "A\x00b 1É",
        "😀",
        "aaaaaaaa",
    ]
    expected = [
        [plain.presence_kernel(x, y, longest) for y in texts[::2]] for x in texts
    ]
    landmarks = Landmarks.of(pa.array(texts[::2]), longest)
    assert landmarks.kernel(pa.array(texts)) == pytest.approx(np.array(expected))


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows, test_texts = make_multilingual_rows(30), [
        text for _, text, _ in make_multilingual_rows(50)[30:]
    ]
    rows += [rows[1], (99, rows[2][1], "back")]
    model = train_language_model(
        create_labelled_df(spark, rows), landmarks=128, penalty=0.5
    )
    targets = np.array(
        [[lang == name for name in sorted(SYLLABLES)] for *_, lang in rows]
    )

    def kernel_matrix(texts):
        return np.array(
            [[plain.presence_kernel(text, row[1]) for row in rows] for text in texts]
        )

    dual_coefs = np.linalg.solve(
        kernel_matrix(row[1] for row in rows) + 0.5 * np.eye(len(rows)), targets
    )
    outputs = model.landmarks.kernel(pa.array(test_texts)) @ model.weights
    assert outputs == pytest.approx(kernel_matrix(test_texts) @ dual_coefs, abs=1e-4)


def test_identifies_language_of_unseen_long_and_edge_case_texts(spark):
    rows = make_multilingual_rows(600)
    invalid_rows = [
        (700, None, "ghost"),
        (701, "12 - 34", "ghost"),
        (702, "kalomi", None),
    ]
    model = train_language_model(
        create_labelled_df(spark, rows[:400] + invalid_rows), landmarks=32
    )
    assert model.languages.to_pylist() == sorted(SYLLABLES) and len(model.weights) == 32

    test_rows = [
        *rows[400:],
        (800, "0 " * 700_000 + make_language_text("script", 0, 30), "script"),
    ]
    test_rows += [(801, "12 - 34 😀 ²", "und")]
    predictions = identify_languages(
        create_documents_df(spark, [*test_rows, *EDGE_CASE_ROWS]), model
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(test_rows) + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [by_id[doc_id].lang_pred for doc_id, *_ in test_rows] == [
        lang for *_, lang in test_rows
    ]
    assert [by_id[doc_id][1:] for doc_id in (801, 900, 901, 902)] == [("und", 0.0)] * 4
    assert {by_id[doc_id].lang_pred for doc_id in range(903, 908)} <= SYLLABLES.keys()


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    def write_and_predict(name, rows):
        create_labelled_df(spark, rows).coalesce(1).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        return language_predictions(spark, f"{tmp_path}/{name}")

    rows = make_multilingual_rows(80)
    flipped_rows = [
        (i, text, "other" if zlib.crc32(b"%d" % i) % 4 == 2 else lang)
        for i, text, lang in rows
    ]
    assert_rows_equal(
        write_and_predict("flipped", flipped_rows),
        write_and_predict("true", rows).collect(),
    )


def test_handles_empty_or_minimal_training_data(spark):
    assert train_language_model(create_labelled_df(spark, [])) is None
    assert_rows_equal(
        identify_languages(create_documents_df(spark, [(1, "text")]), None),
        [(1, "und", 0.0)],
    )
    model = train_language_model(create_labelled_df(spark, [(1, "a", "only")]))
    assert_rows_equal(
        identify_languages(create_documents_df(spark, [(2, "語")]), model),
        [(2, "only", 1.0)],
    )
    assert_rows_equal(identify_languages(create_documents_df(spark, []), model), [])


def test_training_enforces_landmark_limits(spark):
    train_df = create_labelled_df(
        spark,
        [
            *make_multilingual_rows(40),
            (50, make_language_text("back", 0, 50_000), "long"),
        ],
    )
    model = train_language_model(train_df, landmark_bytes=400)
    assert (
        "long" in model.languages.to_pylist() and len(model.landmarks.grams) < 4 * 400
    )
    with pytest.raises(ValueError, match="more languages"):
        train_language_model(train_df, landmarks=4)
