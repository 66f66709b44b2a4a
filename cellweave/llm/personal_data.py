"""PII detection and redaction: regexes extract candidate spans, and boosted trees classify them.

The trees are compiled into one SQL expression, so no Python runs on the executors.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    expr,
    from_json,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from cellweave.llm import boosting
from cellweave.llm.corpus import (
    skew_join,
    carrying,
    with_row_key,
    let,
    materialize_and_count,
)
from cellweave.llm.personal_data_candidates import FEATURES, KINDS, extract_candidates
from cellweave.llm.personal_data_examples import generate_synthetic_examples
from cellweave.llm.training import fit_platt_scaling

# Maximum number of candidate spans used for training and calibration.
SAMPLE_ROWS = 20_000

# Cost of a false negative relative to a false positive. Unlisted kinds default to 1.
FALSE_NEGATIVE_COSTS = {"card": 2.0, "national_id": 2.0, "iban": 2.0, "secret": 2.0}

_TREES, _DEPTH = 30, 5
_NUM_SYNTHETIC_TEXTS = 4000
_CALIBRATION_FOLDS = 4
_ANNOTATED_TYPE = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees over candidate features, with Platt scaling parameters for calibration."""

    forest: list
    scale: float
    shift: float

    def probability(self) -> Column:
        """Return the calibrated probability that a candidate is PII of its proposed kind."""
        logit = (
            self.scale * expr(boosting.trees_to_sql(self.forest, FEATURES)) + self.shift
        )
        return 1 / (1 + exp(-logit))


def train_span_model(
    annotated_df: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> SpanModel:
    """Train a model on rows with ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it exactly matches a labelled span. A quarter of the texts are held
    out for calibration.
    """
    texts_df = annotated_df.select(
        xxhash64("text", "spans").alias("row_key"), "text", "spans"
    )
    label_sql = (
        "exists(spans, span -> (span.kind, span.start, span.end) = (kind, start, end))"
    )
    rows = (
        extract_candidates(texts_df.dropna(), carry=["spans"])
        .orderBy("row_key", "start", *FEATURES)
        .selectExpr(
            f"row_key % {_CALIBRATION_FOLDS} = 0", f"({label_sql}) IS TRUE", *FEATURES
        )
        .take(sample_rows)
    )
    matrix = np.array(rows, float).reshape(-1, 2 + len(FEATURES))
    is_holdout = matrix[:, 0] == 1
    labels = matrix[:, 1]
    features = matrix[:, 2:]
    if is_holdout.all() or not is_holdout.any():
        raise ValueError(
            "The annotated texts have too few candidate spans to learn from."
        )
    forest = boosting.fit_trees(
        features[~is_holdout], labels[~is_holdout], _TREES, _DEPTH
    )
    logits = boosting.predict(forest, features[is_holdout])
    return SpanModel(forest, *fit_platt_scaling(logits, labels[is_holdout]).tolist())


def train_default_model(spark: SparkSession) -> SpanModel:
    """Train a model on synthetic sentences, for use when the corpus has no annotations."""
    examples_json = json.dumps(list(generate_synthetic_examples(_NUM_SYNTHETIC_TEXTS)))
    single_row_df = spark.range(1, numPartitions=1)
    annotated_df, _ = materialize_and_count(
        single_row_df.select(inline(from_json(lit(examples_json), _ANNOTATED_TYPE)))
    )
    return train_span_model(annotated_df)


@carrying
def redact_personal_data(
    docs: DataFrame,
    model: SpanModel,
    miss_costs: Mapping[str, float] = FALSE_NEGATIVE_COSTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Replace PII with tags such as [EMAIL], returning ``doc_id``, ``text`` and ``spans`` per row.

    Each span has a ``start`` and an exclusive ``end`` (code point offsets into the input), a
    ``kind`` and a ``probability``. Plain email addresses, IPv4 addresses, Luhn-valid numbers of 16
    to 19 digits and international phone numbers are marked ``certain`` and always included. Other
    candidates are included if the expected cost of a false negative exceeds that of a false
    positive, unless contained in another span. Spans are sorted by position and may overlap.

    Null or empty texts have no spans. Null ids and duplicate rows are processed like any other row.
    """
    docs = with_row_key(docs, keep)
    thresholds = [1 / (1 + miss_costs.get(kind, 1.0)) for kind in KINDS]
    threshold = map_from_arrays(lit(list(KINDS)), lit(thresholds))[col("kind")]
    # Materialize so that each feature is computed once, however often the trees reference it.
    candidates_df, _ = materialize_and_count(extract_candidates(docs))
    probability = when(col("certain"), 1).otherwise(model.probability())
    preceding_window = (
        Window.partitionBy("row_key")
        .orderBy("start", desc("end"), desc("certain"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span_fields = ("start", "end", "kind", "certain", "probability")
    spans_df = (
        candidates_df.withColumn("probability", probability)
        .filter(col("probability") >= threshold)
        .withColumn(
            "covered", coalesce(F.max("byte_end").over(preceding_window), lit(0))
        )
        .filter("certain OR byte_end > covered")
        .groupBy("row_key")
        .agg(
            sort_array(collect_list(struct(*span_fields))).alias("spans"),
            collect_list(struct("covered", "byte_start", "byte_end", "kind")).alias(
                "cuts"
            ),
        )
    )
    return skew_join(docs, spans_df, "row_key", how="left").select(
        "doc_id",
        coalesce(_redact_spans(col("text"), col("cuts")), "text").alias("text"),
        *keep,
        coalesce("spans", array()).alias("spans"),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags. Slices bytes, as slicing a string also scans its whole prefix."""

    def build_redacted_text(text_bytes: Column) -> Column:
        def build_segment(span: Column) -> Column:
            gap = substr(
                text_bytes, span["covered"] + 1, span["byte_start"] - span["covered"]
            )
            return concat(gap.cast("string"), lit("["), upper(span["kind"]), lit("]"))

        outer_spans = sort_array(
            F.filter(spans, lambda span: span["byte_end"] > span["covered"])
        )
        suffix = substr(text_bytes, array_max(spans["byte_end"]) + 1).cast("string")
        return concat(array_join(transform(outer_spans, build_segment), ""), suffix)

    return let(text.cast("binary"), build_redacted_text)
