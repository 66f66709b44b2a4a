"""Reports that run the corpus operators on a data directory, replacing long values with hashes."""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from cellweave.llm.decontamination import decontaminate
from cellweave.llm.impact_index import build_impact_index
from cellweave.llm.language_id import identify_languages, train_language_model
from cellweave.llm.licenses import scan_licenses
from cellweave.llm.line_dedup import drop_shared_lines
from cellweave.llm.near_duplicates import near_duplicate_groups
from cellweave.llm.packing import (
    estimate_group_count,
    place_pieces,
    tokenize_into_pieces,
)
from cellweave.llm.personal_data import redact_personal_data, train_default_model
from cellweave.llm.personal_data_candidates import KINDS
from cellweave.llm.quality_classifier import score_quality
from cellweave.llm.quality_rules import apply_quality_rules
from cellweave.llm.repeated_passages import remove_repeated_passages
from cellweave.llm.search import ranked_search
from cellweave.llm.toxicity import score_toxicity, train_toxicity
from cellweave.sources.tables import table_location

END_OF_DOCUMENT = 1

# SQL fragments for the DuckDB reference queries that the tests compare some reports against.
_LOWERCASE_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_LOWERCASE_TEXT = f"translate(coalesce(text, ''), {_LOWERCASE_ARGS})"
_WHITESPACE_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORD_NGRAMS = (
    "[array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]"
)


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_location(sf_dir, name))


def get_word_tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the packing tokenizer in ``directory`` (default: TOKENIZER_DIR)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's license name positions, detected licenses and confidence score."""
    name_matches = F.filter("matches", lambda match: match["evidence"] == "name")
    return scan_licenses(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        _size_as_long(name_matches).alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        _listing(name_matches["label"]).alias("base_labels"),
        _listing(col("matches.label")).alias("labels"),
        "score",
    )


def packing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document piece's token ID checksum and position in a 2,048-token sequence."""
    docs = read_corpus_table(spark, sf_dir)
    pieces = tokenize_into_pieces(
        docs, get_word_tokenizer_path(), END_OF_DOCUMENT
    ).select("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens")
    return place_pieces(pieces, estimate_group_count(docs))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels for a third of the IDs."""
    held_out = _assign_fold(3) == 1
    positives = read_corpus_table(spark, sf_dir, "labels").filter(
        ~held_out & (col("quality") == 1)
    )
    return _format_predictions(
        score_quality(read_corpus_table(spark, sf_dir), positives), held_out
    )


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its number of five-word shingles, and its group of near duplicates."""
    return near_duplicate_groups(read_corpus_table(spark, sf_dir))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2)) IF len(w) > 0]
    ) AS shingles
    FROM (SELECT doc_id, {_WHITESPACE_WORDS} AS w FROM documents)),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, len(shingles) AS n_shingles, min(one) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL"""


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report bytes removed per document as repeats of 200+ bytes, and a hash of the remainder."""
    return remove_repeated_passages(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _size_as_long(col("spans")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rule_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, boilerplate and filter result."""
    return apply_quality_rules(read_corpus_table(spark, sf_dir)).drop("text")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark n-grams and a hash of matched items."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontaminate(read_corpus_table(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_long(col("items")).alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
phrases AS (
    SELECT item_id::VARCHAR AS item, n, unnest({_WORD_NGRAMS}) AS phrase
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS w, least(len(w), 10) AS n FROM benchmark)
    WHERE n > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS start, unnest({_WORD_NGRAMS}) AS phrase
    FROM texts, (SELECT DISTINCT n FROM phrases)),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS place
    FROM runs JOIN phrases USING (phrase))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY ALL"""


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels for a fifth of the IDs."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = _assign_fold(5) == 0
    model = train_toxicity(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return _format_predictions(score_toxicity(docs, model), held_out)


def shared_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's lines that occur in an earlier document, and hash the other lines."""
    return drop_shared_lines(read_corpus_table(spark, sf_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


SHARED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
judged AS (
    SELECT *, length(key) < 10 OR doc_id = min(doc_id) OVER (PARTITION BY key) AS stays
    FROM (SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                              {_LOWERCASE_ARGS}) AS key FROM lines))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY ALL"""


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report counts and a hash of each document's definite PII matches, and all spans to redact."""
    redacted = redact_personal_data(
        read_corpus_table(spark, sf_dir), train_default_model(spark)
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return _size_as_long(
            F.filter(certain_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    return redacted.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    index = build_impact_index(read_corpus_table(spark, sf_dir))
    return ranked_search(index, read_corpus_table(spark, sf_dir, "benchmark"))


BEST_MATCHES_SQL = f"""
WITH texts AS (
    SELECT doc_id, w, len(w) AS n FROM (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents)
    WHERE n > 0),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM texts),
postings AS (
    SELECT doc_id, n, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, n, unnest(w) AS term FROM texts) GROUP BY doc_id, n, term),
asked AS (SELECT item_id, unnest({_ALPHANUMERIC_WORDS}) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * docs // terms))))::BIGINT AS score
    FROM asked JOIN postings USING (term), corpus GROUP BY ALL HAVING score > 0)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10"""


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out the labels for a quarter of the IDs."""
    docs = read_corpus_table(spark, sf_dir)
    held_out = coalesce(_assign_fold(4) == 2, lit(False))
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _format_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    """Add ``held_out`` and ``predicted``. Rows with a null ID have no label to hold out."""
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, *scored.columns[2:])


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated kind:start:end entries, sorted by kind and then start."""

    def to_sortable_struct(span: Column) -> Column:
        name = concat_ws(":", span["kind"], span["start"], span["end"])
        rank = array_position(lit(list(KINDS)), span["kind"])
        return struct(
            rank.alias("rank"), span["start"].alias("start"), name.alias("name")
        )

    return array_join(sort_array(transform(spans, to_sortable_struct))["name"], ",")


def _size_as_long(values: Column) -> Column:
    return size(values).cast("long")


def _listing(names: Column) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")
