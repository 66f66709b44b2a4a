import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cellweave.llm import positive_unlabelled, queries, recurrent
from cellweave.llm.quality_classifier import make_mean_loss_fn, score_quality
from cellweave.llm.toxicity import score_toxicity, train_toxicity
from cellweave.llm.toxicity_model import WINDOW_WORDS, fit, build_sliding_windows
from cellweave.llm.words import ALPHANUMERIC, split_words
from cellweave.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    create_documents_df,
    random_text,
)

# Made-up placeholders for toxic words.
TOXIC_WORDS = ["zorblax", "quibwit", "grumpf"]


def junk(seed):
    """Generate low-quality text: symbol-heavy, repetitive or uppercase, depending on the seed."""
    words = random_text(seed, 80).split()
    return [" ### ".join(words), " ".join(words[:4] * 20), "!! ".join(words).upper()][
        seed % 3
    ]


def insulting(seed):
    rng = random.Random(seed)
    words = random_text(seed, 100).split()
    for _ in range(2):
        words[rng.randrange(100)] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def test_quality_classifier_learns_from_positive_labels_only(spark):
    rows = [(i, random_text(i, 30 + i % 90) if i % 4 else junk(i)) for i in range(800)]
    positive_ids = [i for i in range(400) if i % 4]
    docs_df = create_documents_df(
        spark, [*rows, (801, random_text(1, 50_000)), *EDGE_CASE_ROWS]
    )
    scored = score_quality(
        docs_df, create_local_df(spark, doc_id=[*positive_ids, 1, None, 10**9])
    ).collect()
    assert len(scored) == docs_df.count() and all(0 <= row.score <= 1 for row in scored)
    assert scored[0].prior == pytest.approx(0.75, abs=0.07)
    scores = {row.doc_id: row.score for row in scored}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 > 0) for i in range(400, 800)]) > 0.97


@pytest.mark.parametrize("prior, is_held_at_zero", [(0.3, False), (0.95, True)])
def test_risk_and_gradient_use_all_unlabelled_rows(spark, prior, is_held_at_zero):
    rng = np.random.default_rng(0)
    shapes = {"inner": (2, 3), "inner_bias": 3, "outer": 3, "outer_bias": 1}
    weights = {name: rng.random(shape) for name, shape in shapes.items()}
    positives = rng.normal(1, size=(20, 2))
    unlabelled = rng.normal(-1, size=(500, 2))

    def score(row):
        hidden_units = zip(weights["inner"].T, weights["inner_bias"], weights["outer"])
        logit = sum(
            outer * math.tanh(row @ inner + bias) for inner, bias, outer in hidden_units
        )
        return 1 / (1 + math.exp(-logit - weights["outer_bias"][0]))

    def reference_risk():
        """Return the non-negative PU risk and the objective that gradient descent minimizes."""
        pos_risk = prior * np.mean([1 - score(row) for row in positives])
        neg_risk = np.mean([*map(score, unlabelled)]) - prior * np.mean(
            [*map(score, positives)]
        )
        assert (neg_risk < 0) == is_held_at_zero
        return pos_risk + max(neg_risk, 0), (
            -neg_risk if neg_risk < 0 else pos_risk + neg_risk
        )

    expected = [reference_risk()[0]]
    base_objective = reference_risk()[1]
    for values in weights.values():
        for idx in np.ndindex(values.shape):
            values[idx] += 1e-6
            expected.append((reference_risk()[1] - base_objective) / 1e-6)
            values[idx] -= 1e-6
    loss = positive_unlabelled.sigmoid_loss
    features_df = create_local_df(spark, features=list(unlabelled))
    positive_loss = positive_unlabelled.mean_loss(weights, positives, loss)
    unlabelled_loss = make_mean_loss_fn(
        features_df.repartition(3), np.zeros(2), np.ones(2)
    )(weights, loss)
    actual = positive_unlabelled.non_negative_risk(
        positive_loss, unlabelled_loss, prior
    )
    assert actual == pytest.approx(expected, abs=1e-5)


def test_classifier_learns_negatives_missing_from_sample():
    rng = np.random.default_rng(0)
    positives, unlabelled_positives, sampled_negatives, unsampled_negatives = (
        rng.normal(centre, 0.2, (300, 2))
        for centre in ([0, 0], [0, 0], [3, 0], [1.2, 3])
    )
    corpus = np.vstack([unlabelled_positives, sampled_negatives, unsampled_negatives])
    unlabelled = positive_unlabelled.UnlabelledData(
        lambda weights, loss: positive_unlabelled.mean_loss(weights, corpus, loss),
        sample=np.vstack([unlabelled_positives, sampled_negatives, sampled_negatives]),
    )
    initial_model = positive_unlabelled.fit_separator(positives, unlabelled)
    model = positive_unlabelled.fit_classifier(
        initial_model, positives, unlabelled, prior=1 / 3
    )
    positive_rates = [
        np.mean(positive_unlabelled.predict(model, x) > 0.5)
        for x in (unlabelled_positives, unsampled_negatives)
    ]
    assert positive_rates[0] > 0.95 and positive_rates[1] < 0.05


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows = [
        (i, [junk, insulting, lambda i: random_text(i, 60)][i % 3](i))
        for i in range(90)
    ]
    for name, flip in (("true", 0), ("flipped", 1)):
        id_hashes = np.array([zlib.crc32(b"%d" % i) for i in range(90)])
        quality = (np.arange(90) % 3 > 0) ^ flip * (id_hashes % 3 == 1)
        toxic = (np.arange(90) % 3 == 1) ^ flip * (id_hashes % 5 == 0)
        labels_df = create_local_df(
            spark, doc_id=range(90), quality=quality, toxic=toxic
        )
        for table, df in (
            ("labels", labels_df),
            ("documents", create_documents_df(spark, rows)),
        ):
            df.coalesce(1).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
    for query in (queries.quality_scores, queries.toxicity_scores):
        expected = query(spark, f"{tmp_path}/true").collect()
        assert_rows_equal(query(spark, f"{tmp_path}/flipped"), expected)


def test_quality_scoring_handles_empty_or_minimal_training_data(spark):
    positives_df = create_local_df(spark, doc_id=[1])
    assert_rows_equal(score_quality(create_documents_df(spark, []), positives_df), [])
    assert_rows_equal(
        score_quality(create_documents_df(spark, [(2, "text")]), positives_df),
        [(2, 0.5, None)],
    )
    assert (
        score_quality(create_documents_df(spark, [(1, None)]), positives_df)
        .first()
        .score
        >= 0.5
    )


def test_detects_toxicity_in_held_out_and_very_long_texts(spark):
    rows = [(i, random_text(i, 100) if i % 5 else insulting(i)) for i in range(600)]
    rows += [
        (700, f"{random_text(700, 20_000)} {' '.join(TOXIC_WORDS)}"),
        *EDGE_CASE_ROWS,
    ]
    label_rows = [
        *((i, int(i % 5 == 0)) for i in range(400)),
        (1, 0),
        (2, 1),
        (3, None),
        (None, 1),
    ]
    labels_df = create_local_df(
        spark, **dict(zip(["doc_id", "toxic"], zip(*label_rows)))
    )
    docs_df = create_documents_df(spark, rows)
    scored = score_toxicity(docs_df, train_toxicity(docs_df, labels_df)).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert (
        np.mean([(by_id[i].score >= 0.5) == (i % 5 == 0) for i in range(400, 600)])
        > 0.97
    )
    assert by_id[700].score >= 0.5 and by_id[700].window_start > 20_000 - WINDOW_WORDS
    assert [by_id[i][1:] for i in (900, 901, 902)] == [(0.0, None)] * 3


def test_learns_toxic_word_and_toxic_phrase_of_benign_words():
    def make_text(seed):
        rng = random.Random(seed)
        words = random_text(seed, 100).split()
        replacements = [
            TOXIC_WORDS[0],
            "you stink",
            *[rng.choice(["you", "stink"])] * 8,
        ]
        words[rng.randrange(100)] = replacements[seed % 10]
        return " ".join(words)

    texts = pa.array(map(make_text, range(1500)))
    categories = np.minimum(np.arange(1500) % 10, 2)
    flagged = fit(texts[:1000], categories[:1000] < 2).score(texts[1000:])[0] >= 0.5
    word_recall, phrase_recall, false_positive_rate = (
        flagged[categories[1000:] == category].mean() for category in range(3)
    )
    assert min(word_recall, phrase_recall) >= 0.95 and false_positive_rate < 0.02


def test_forward_pass_matches_per_token_reference():
    rng = np.random.default_rng(0)
    weights = recurrent.init_weights(rng, 3, 2)
    weights = {name: rng.normal(size=values.shape) for name, values in weights.items()}
    embeddings = rng.normal(size=(4, 3))
    tokens = np.array([[0, 2], [1, 3], [1, -1], [3, -1]])

    def run_gru(direction, window):
        state = np.zeros(2)
        for token in window:
            embedding = embeddings[token] * (token != recurrent.PADDING)
            input_proj = (
                embedding @ weights["input"][direction]
                + weights["gate_bias"][direction, :, 0]
            )
            hidden_proj = state @ weights["recurrent"][direction]
            reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state @ weights["heads"][direction, 0]

    def reference_logit(window):
        head_outputs = np.add([*run_gru(0, window)], [*run_gru(1, window[::-1])][::-1])
        attention_scores, token_logits = head_outputs[window != recurrent.PADDING].T
        return (
            np.average(token_logits, weights=np.exp(attention_scores))
            + weights["bias"][0]
        )

    actual = recurrent.forward(
        weights, recurrent.compute_gate_inputs(weights, embeddings), tokens
    )
    assert actual == pytest.approx([reference_logit(window) for window in tokens.T])


def test_windows_overlap_and_cover_every_word():
    texts = [
        " ".join(f"w{size}x{i}" for i in range(size)) for size in (0, 1, 32, 33, 57)
    ]
    words = split_words(pa.array(texts), ALPHANUMERIC)
    tokens, rows, starts = build_sliding_windows(words)
    assert list(zip(rows, starts)) == [
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, 0),
        (4, 24),
        (4, 25),
    ]
    assert set(tokens.ravel()) == {-1, *words.ids}


def test_minimal_model_scores_texts_without_words_as_zero():
    model = fit(pa.array(["fine", TOXIC_WORDS[0]]), np.array([False, True]))
    assert model.score(pa.array(["", "?"]))[0].tolist() == [0, 0]


def test_toxicity_scoring_handles_empty_or_single_class_training_data(spark):
    labels_df = create_local_df(spark, doc_id=[1], toxic=[0])
    for rows, expected in [([], []), ([(1, "fine")], [(1, 0.0, None)])]:
        docs_df = create_documents_df(spark, rows)
        assert_rows_equal(
            score_toxicity(docs_df, train_toxicity(docs_df, labels_df)), expected
        )
