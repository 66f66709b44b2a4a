"""Document quality scoring with positive-unlabelled learning, using only known good examples."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    xxhash64,
)

from cellweave.llm import positive_unlabelled as learner
from cellweave.llm.corpus import documents, map_texts, materialize_and_count
from cellweave.llm.text_features import extract_text_features

# Maximum number of trusted rows used for training. Also caps the unlabelled sample used for
# gradient steps between full passes over the corpus.
SAMPLE_ROWS = 20_000

_EXTRA_SAMPLE_ROWS = 100
_SCORE_BINS = 200
_MIN_STD = 0.05
# Tasks emit partial sums as fixed-point integers, so totals do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-20

# Maps feature rows and their fold ids (0 or 1) to scores.
Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def score_quality(
    docs: DataFrame,
    trusted_df: DataFrame,
    prior: float | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, a quality ``score`` between 0 and 1, and the ``prior`` used for each row.

    ``trusted_df`` holds the ``doc_id`` of known good documents, which should be a representative
    sample of all good documents. The whole corpus is used as unlabelled data, and features come
    only from the text. The prior is the fraction of good documents in the corpus, and is estimated
    from all rows if not given.

    Null or empty texts are scored as having no words. Null and duplicate trusted ids are ignored,
    and every row of ``docs`` is scored. If the corpus contains no trusted documents, training is
    skipped: all scores are 0.5 and the prior is null.
    """
    extracted_df = map_texts(
        documents(docs), _extract_features, "features array<float>", ["doc_id"]
    )
    features_df, num_rows = materialize_and_count(extracted_df)
    features_df = features_df.withColumn("half", pmod(xxhash64("features"), lit(2)))
    positives_df, num_positives = materialize_and_count(
        features_df.join(trusted_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    if not num_positives:
        return features_df.selectExpr(
            "doc_id", "0.5D AS score", "CAST(NULL AS double) AS prior"
        )

    mean, std = _compute_mean_and_std(features_df)
    positives, positive_folds = _sample_features(
        positives_df, num_positives, sample_rows
    )
    unlabelled, unlabelled_folds = _sample_features(features_df, num_rows, sample_rows)
    positives, unlabelled = (positives - mean) / std, (unlabelled - mean) / std

    def make_scorer(*models: learner.Weights) -> Scorer:
        return lambda x, folds: np.choose(
            folds,
            [learner.predict(model, (x - mean) / std) for model in models],
            mode="clip",
        )

    def fit_fold_separator(holdout_fold: int) -> learner.Weights:
        train_df = (
            features_df
            if (unlabelled_folds == holdout_fold).all()
            else features_df.filter(col("half") != holdout_fold)
        )
        mean_loss_fn = make_mean_loss_fn(train_df, mean, std)
        train_unlabelled = learner.UnlabelledData(
            mean_loss_fn, _exclude_rows(unlabelled, unlabelled_folds == holdout_fold)
        )
        return learner.fit_separator(
            _exclude_rows(positives, positive_folds == holdout_fold), train_unlabelled
        )

    # Separators overestimate their training positives, so score each fold with the other's model.
    separators = [fit_fold_separator(fold) for fold in (0, 1)]
    if prior is None:
        prior = learner.estimate_prior(
            *(
                _compute_score_histogram(df, make_scorer(*separators))
                for df in (positives_df, features_df)
            )
        )
    all_unlabelled = learner.UnlabelledData(
        make_mean_loss_fn(features_df, mean, std), unlabelled
    )
    classifier = learner.fit_classifier(separators[0], positives, all_unlabelled, prior)
    return _score_rows(features_df, make_scorer(classifier)).withColumn(
        "prior", lit(float(prior))
    )


def make_mean_loss_fn(
    df: DataFrame, mean: np.ndarray, std: np.ndarray
) -> Callable[[learner.Weights, learner.Loss], np.ndarray]:
    """Return a function computing the mean loss and gradient over the ``features`` of all rows."""

    def compute_mean_loss(weights: learner.Weights, loss: learner.Loss) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = (_to_feature_matrix(batch["features"]) - mean) / std
                sums = len(features) * np.append(
                    1, learner.mean_loss(weights, features, loss)
                )
                fixed_point_sums = np.rint(sums / _FIXED_POINT_UNIT).astype(np.int64)
                yield pa.record_batch(
                    {
                        "place": np.arange(len(fixed_point_sums)),
                        "units": fixed_point_sums,
                    }
                )

        partial_sums_df = df.select("features").mapInArrow(
            compute_partial_sums, "place long, units long"
        )
        _, totals = np.array(
            sorted(partial_sums_df.groupBy("place").sum("units").collect())
        ).T
        return totals[1:] / totals[0]

    return compute_mean_loss


def _exclude_rows(sample: np.ndarray, exclude_mask: np.ndarray) -> np.ndarray:
    return sample if exclude_mask.all() else sample[~exclude_mask]


def _extract_features(batch: pa.RecordBatch) -> list[pa.Array]:
    features = extract_text_features(batch["text"])
    offsets = np.arange(0, features.size + 1, features.shape[1], dtype=np.int32)
    return [pa.ListArray.from_arrays(offsets, features.astype(np.float32).ravel())]


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _compute_mean_and_std(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's mean and standard deviation, rounded to hide summation-order noise."""
    per_feature = df.select(posexplode("features")).groupBy("pos")
    moments = per_feature.agg(avg("col"), stddev_pop("col")).collect()
    _, mean, std = np.array(sorted(moments)).round(5).T
    return mean, np.maximum(std, _MIN_STD)


def _sample_features(
    df: DataFrame, num_rows: int, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    # Filter first, or every task would return its own top ``sample_size`` rows.
    row_hash = xxhash64("doc_id", "features")
    rows = (
        df.filter(pmod(row_hash, lit(num_rows)) < sample_size + _EXTRA_SAMPLE_ROWS)
        .orderBy(row_hash)
        .take(sample_size)
    )
    return np.array([row["features"] for row in rows]), np.array(
        [row["half"] for row in rows]
    )


def _compute_score_histogram(df: DataFrame, scorer: Scorer) -> np.ndarray:
    counts = np.zeros(_SCORE_BINS + 1)
    bins_df = _score_rows(df, scorer).groupBy(floor(col("score") * _SCORE_BINS)).count()
    for bin_index, count in bins_df.collect():
        counts[bin_index] = count
    return counts


def _score_rows(df: DataFrame, scorer: Scorer) -> DataFrame:
    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = scorer(
                _to_feature_matrix(batch["features"]), batch["half"].to_numpy()
            ).astype(np.float64)
            yield pa.record_batch([batch["doc_id"], scores], names=["doc_id", "score"])

    return df.mapInArrow(score_batches, "doc_id long, score double")
