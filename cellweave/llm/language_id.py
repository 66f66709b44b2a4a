"""Language identification by one-vs-rest kernel ridge regression with a string kernel.

A few training texts serve as landmarks. A text's kernel with them, whitened by the landmark kernel
matrix, gives features whose inner products approximate the full kernel (the Nyström method;
Williams and Seeger, 2001). The regression uses every labelled text: tasks aggregate its normal
equations, whose size depends only on the landmarks. Neither that step nor scoring shuffles text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from cellweave.llm.corpus import (
    SLICE_BYTES,
    documents,
    map_texts,
    materialize_and_count,
    iter_text_slices,
)
from cellweave.llm.string_kernels import Landmarks
from cellweave.plans.ordering import top_n_per_group
from cellweave.sources.tables import create_local_df

UNDETERMINED = "und"

# Maximum number of landmarks and maximum total size of their text. Both bound the model's size.
LANDMARKS = 256
LANDMARK_BYTES = 2 << 20

_LETTER_PATTERN = r"\p{L}"
_CANDIDATES_PER_LANDMARK = 4
_EIGENVALUE_TOLERANCE = 1e-6
# Tasks emit partial sums as integer multiples of this unit, so the total is order-independent.
_FIXED_POINT_UNIT = 2.0**-22


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier, with ``weights`` for each landmark and each of its ``languages``."""

    languages: pa.Array
    landmarks: Landmarks
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's top-scoring language and that language's share of the positive scores."""
        scores = self.landmarks.kernel(texts) @ self.weights
        clipped = np.maximum(scores, np.finfo(float).tiny)
        return self.languages.take(scores.argmax(axis=1)), clipped.max(
            axis=1
        ) / clipped.sum(axis=1)


def train_language_model(
    examples: DataFrame,
    landmarks: int = LANDMARKS,
    landmark_bytes: int = LANDMARK_BYTES,
    ngram_bytes: int = 4,
    penalty: float = 0.01,
) -> LanguageModel | None:
    """Fit a model to the ``text`` and ``lang`` of all examples.

    Rows with a null language or no letters are filtered out. All other rows are used, including
    duplicates and conflicting labels. Return None if no rows remain. Raise ValueError if there are
    more languages than ``landmarks``, or if no text fits within ``landmark_bytes``.
    """
    labelled_df = examples.select(
        col("text").cast("string"), col("lang").cast("string")
    )
    labelled_df = labelled_df.filter(
        isnotnull("lang") & col("text").rlike(_LETTER_PATTERN)
    )
    labelled_df = labelled_df.withColumn("turn", xxhash64("text"))
    metadata_df = labelled_df.select(
        "lang", "turn", octet_length("text").alias("size")
    ).distinct()
    metadata_df, _ = materialize_and_count(metadata_df)
    lang_counts = (
        metadata_df.groupBy("lang")
        .count()
        .limit(landmarks + 1)
        .toArrow()
        .sort_by("lang")
    )
    if not lang_counts.num_rows:
        return None
    if lang_counts.num_rows > landmarks:
        raise ValueError(f"There are more languages than the {landmarks} landmarks.")

    landmark_hashes = _select_landmarks(
        metadata_df, lang_counts, landmarks, landmark_bytes
    )
    hashes_df = broadcast(create_local_df(examples.sparkSession, turn=landmark_hashes))
    texts = (
        labelled_df.join(hashes_df, "turn", "left_semi")
        .select("text")
        .distinct()
        .toArrow()
    )
    texts = texts.sort_by("text")["text"].combine_chunks()
    basis = Landmarks.of(texts, ngram_bytes)
    languages = lang_counts["lang"].combine_chunks()

    eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel(texts))
    is_significant = eigenvalues > _EIGENVALUE_TOLERANCE
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    xtx, xty = _compute_normal_equations(labelled_df, basis, whitening, languages)
    coefficients = np.linalg.solve(xtx + penalty * np.eye(len(xtx)), xty)
    return LanguageModel(languages, basis, whitening @ coefficients)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred``, and a ``score`` of at most 1.

    Predictions use the whole text and nothing else, and ties go to the language that sorts first.
    A null text or one without letters gets 'und' with a score of 0, as does every text if ``model``
    is None. Rows are scored independently, so null ids and duplicate rows need no special handling.
    """
    docs = documents(docs)
    undetermined = lit(UNDETERMINED)
    if model is None:
        return docs.select(
            "doc_id", undetermined.alias("lang_pred"), lit(0.0).alias("score")
        )
    scored_df = map_texts(
        docs.withColumn("has_letter", col("text").rlike(_LETTER_PATTERN)),
        lambda batch: model.predict(batch["text"]),
        "best string, share double",
        ["doc_id", "has_letter"],
    )
    return scored_df.select(
        "doc_id",
        when(col("has_letter"), col("best")).otherwise(undetermined).alias("lang_pred"),
        when(col("has_letter"), col("share")).otherwise(0.0).alias("score"),
    )


def _select_landmarks(
    metadata_df: DataFrame, lang_counts: pa.Table, max_landmarks: int, byte_budget: int
) -> list[int]:
    """Select whole texts round-robin across languages within the byte budget; return their hashes.

    Languages have equal quotas. Each is first downsampled by hash, so that no single task receives
    all of its rows. Candidates within an equal share of the budget rank first, ordered by hash so
    that their order depends only on their content.
    """
    quota = max_landmarks // lang_counts.num_rows
    with_counts_df = metadata_df.join(
        broadcast(metadata_df.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    sampled_df = with_counts_df.filter(
        pmod("turn", "count") < _CANDIDATES_PER_LANDMARK * max(quota, 8)
    )
    sort_keys = [greatest("size", lit(byte_budget // max_landmarks)), "turn"]
    candidates_df = top_n_per_group(sampled_df, ["lang"], sort_keys, quota)
    selected_hashes = []
    for _, size, text_hash in sorted(
        candidates_df.select("place", "size", "turn").collect()
    ):
        if size <= byte_budget:
            selected_hashes.append(text_hash)
            byte_budget -= size
    if not selected_hashes:
        raise ValueError("Every labelled text is longer than landmark_bytes.")
    return selected_hashes


def _compute_normal_equations(
    labelled_df: DataFrame, basis: Landmarks, whitening: np.ndarray, languages: pa.Array
) -> list[np.ndarray]:
    """Compute ``X.T @ X`` and ``X.T @ Y`` over all rows, for features X and one-hot languages Y."""
    rank = whitening.shape[1]
    one_hot = np.eye(len(languages))

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((rank, rank + len(languages)))
        for batch in iter_text_slices(batches, SLICE_BYTES):
            features = basis.kernel(batch["text"]) @ whitening
            targets = one_hot[pc.index_in(batch["lang"], languages).to_numpy()]
            sums += features.T @ np.hstack([features, targets])
        fixed_point = (
            np.rint(np.triu(sums) / _FIXED_POINT_UNIT).astype(np.int64).ravel()
        )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(fixed_point),
                "units": fixed_point[fixed_point != 0],
            }
        )

    partial_sums_df = labelled_df.select("text", "lang").mapInArrow(
        aggregate_partition, "cell long, units long"
    )
    flat_indices, fixed_point = (
        partial_sums_df.groupBy("cell").sum("units").toArrow().columns
    )
    totals = np.zeros((rank, rank + len(languages)))
    totals.flat[flat_indices.to_numpy()] = fixed_point.to_numpy() * _FIXED_POINT_UNIT
    xtx_upper, xty = np.hsplit(totals, [rank])
    return [xtx_upper + np.triu(xtx_upper, 1).T, xty]
