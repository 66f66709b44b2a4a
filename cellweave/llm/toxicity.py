"""Score toxicity by running a recurrent network over all overlapping windows of each text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    broadcast,
    col,
    octet_length,
    xxhash64,
)

from cellweave.llm.corpus import documents, map_texts, materialize_and_count
from cellweave.llm.toxicity_model import ToxicityModel, fit
from cellweave.sources.tables import create_local_df

# Row and byte limits for the training sample, each split evenly between the two classes.
SAMPLE_ROWS = 4000
SAMPLE_BYTES = 8 << 20


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel | None:
    """Fit a model on a sample of the documents that have a 0/1 ``toxic`` label in ``labels``.

    Null ids and labels are ignored, duplicate labels count once, and ids with conflicting labels
    are excluded. Return None unless both classes have at least one text containing words.
    """
    valid_labels_df, _ = materialize_and_count(
        labels.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(bool_and("toxic").alias("toxic"), bool_or("toxic").alias("ever"))
        .filter("toxic = ever")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_filters = ("toxic", "NOT toxic")
    max_rows = sample_rows // 2
    toxic_df, non_toxic_df = (
        valid_labels_df.filter(cond).orderBy(xxhash64("doc_id")).limit(max_rows)
        for cond in class_filters
    )
    candidates_df = documents(docs).join(
        broadcast(toxic_df.union(non_toxic_df)), "doc_id"
    )
    texts_df, _ = materialize_and_count(
        candidates_df.select("toxic", "text", xxhash64("text").alias("turn")).distinct()
    )
    text_hashes = [
        h
        for cond in class_filters
        for h in _select_within_budget(
            texts_df.filter(cond), max_rows, sample_bytes // 2
        )
    ]
    if not text_hashes:
        return None
    hashes_df = broadcast(create_local_df(docs.sparkSession, turn=text_hashes))
    sample = (
        texts_df.join(hashes_df, "turn", "left_semi")
        .toArrow()
        .sort_by("toxic")
        .sort_by("turn")
    )
    prevalence = valid_labels_df.select(avg(col("toxic").cast("int"))).first()[0]
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), prevalence)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``window_start`` for each row.

    ``window_start`` is the position of the first word of the most toxic window. Scores depend only
    on the text. Null texts and texts without words score 0 with a null ``window_start``, as do all
    texts if ``model`` is None. Rows are scored independently and without a shuffle, so null ids
    and duplicate rows are scored like any other row.
    """
    if model is None:
        return documents(docs).selectExpr(
            "doc_id", "0D AS score", "bigint(NULL) AS window_start"
        )

    def score_batch(batch: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
        scores, window_starts = model.score(batch["text"])
        return [scores, pa.array(window_starts, mask=window_starts < 0)]

    return map_texts(
        documents(docs), score_batch, "score double, window_start long", ["doc_id"]
    )


def _select_within_budget(
    texts_df: DataFrame, max_rows: int, byte_budget: int
) -> list[int]:
    """Greedily select texts in hash order and return their hashes (the ``turn`` column).

    Texts that exceed the remaining byte budget are skipped, never truncated.
    """
    selected_hashes = []
    for text_hash, num_bytes in (
        texts_df.select("turn", octet_length("text")).orderBy("turn").take(max_rows)
    ):
        if num_bytes <= byte_budget:
            selected_hashes.append(text_hash)
            byte_budget -= num_bytes
    return selected_hashes
