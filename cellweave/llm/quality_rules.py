"""Rule-based quality filters for short or repetitive texts and per-host boilerplate lines.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cellweave.llm.corpus import (
    skew_join,
    carrying,
    documents,
    let,
    materialize_and_count,
    remove_lines,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 3
_PAGE_KEYS = ["host", "page"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document-level checks, boilerplate detection and minimum remaining content."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is boilerplate if it appears in more than this fraction of a host's documents. The
    # resulting document count is clamped to the two limits below.
    line_share: float = 0.01
    lowest_line_limit: int = 4
    highest_line_limit: int = 1000
    min_words_left: int = 20
    min_share_left: float = 0.25


@carrying
def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``text`` with boilerplate removed, statistics and filter flags per row.

    The statistics describe the input text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by repeated trigrams). ``base_failed`` flags texts that are too short or too repetitive.
    ``n_removed_lines`` and ``n_removed_words`` count the removed boilerplate, and ``depleted``
    flags texts left too short by its removal. A row is ``kept`` if neither flag is set.

    Lines are compared after normalising case, whitespace and numbers. Identical texts, including
    duplicate rows, count as one document, so duplication alone never makes a text ``depleted``.
    Rows with a null host are grouped as one host, and ids do not affect the result. Null or empty
    texts have no words and fail.
    """
    pages_df = documents(docs, [xxhash64(host).alias("host"), *keep])
    pages_df = pages_df.withColumn("page", xxhash64("text"))
    # The generator blocks predicate pushdown, which would re-evaluate these expressions in filters.
    stats_df = pages_df.select("*", inline(array(_compute_text_stats(col("text")))))
    joined_df = skew_join(
        stats_df, _find_boilerplate(pages_df, limits), *_PAGE_KEYS, how="left"
    )

    num_words = col("n_words")
    num_removed = coalesce("removed_words", lit(0))
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * num_words
    base_failed = (num_words < limits.min_words) | is_repetitive
    min_remaining = greatest(
        lit(limits.min_words_left), limits.min_share_left * num_words
    )
    is_depleted = (num_removed > 0) & (num_words - num_removed < min_remaining)
    return joined_df.select(
        "doc_id",
        remove_lines(col("text"), col("removed_lines")).alias("text"),
        *keep,
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        coalesce(array_size("removed_lines"), lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        num_removed.alias("n_removed_words"),
        is_depleted.alias("depleted"),
    )


def _find_boilerplate(pages_df: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return ``removed_lines`` and ``removed_words`` for each page that contains boilerplate."""
    normalised_line = regexp_replace(concat_ws(" ", "words"), "[0-9]+", "0")
    lines_df, _ = materialize_and_count(
        pages_df.select(
            *_PAGE_KEYS, posexplode(split("text", "\n")).alias("number", "line")
        )
        .select(
            *_PAGE_KEYS, "number", explode(array(_words(lower("line")))).alias("words")
        )
        .filter(size("words") > 0)
        .select(
            *_PAGE_KEYS,
            "number",
            xxhash64(normalised_line).alias("line"),
            size("words").alias("n"),
        )
        .distinct()
    )
    uncapped_limit = count_distinct("page") * limits.line_share
    page_limit = least(lit(limits.highest_line_limit), uncapped_limit).alias("limit")
    repeated_lines_df = (
        lines_df.groupBy("host", "line")
        .agg(count_distinct("page").alias("pages"))
        .filter(col("pages") > limits.lowest_line_limit)
    )
    boilerplate_df = skew_join(
        repeated_lines_df, lines_df.groupBy("host").agg(page_limit), "host"
    ).filter("pages > limit")
    return (
        skew_join(lines_df, boilerplate_df, "host", "line", how="left_semi")
        .groupBy(*_PAGE_KEYS)
        .agg(
            collect_list("number").alias("removed_lines"),
            F.sum("n").alias("removed_words"),
        )
    )


def _words(text: Column) -> Column:
    """Split text into words. A literal split costs about half as much as matching every word."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _compute_text_stats(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )

    def build_stats(words: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(f"[{_SYMBOLS}]")),
            "n_dup_lines": let(
                non_blank_lines, lambda x: size(x) - size(array_distinct(x))
            ),
            "n_repeat_words": when(
                size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    return let(_words(text), build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes equal n-grams adjacent."""
    offsets = range(_WINDOW_WORDS)

    def build_ngram_struct(ngram_hash: Column, start: Column) -> Column:
        return struct(ngram_hash.alias("content"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        duplicate_indices = F.filter(
            sequence(lit(1), size(ngrams) - 1),
            lambda i: ngrams[i]["content"] == ngrams[i - 1]["content"],
        )
        positions = transform(
            duplicate_indices,
            lambda i: array(
                *(ngrams[j]["start"] + offset for j in (i - 1, i) for offset in offsets)
            ),
        )
        return size(array_distinct(flatten(positions)))

    def count_from_hashes(hashes: Column) -> Column:
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        sorted_ngrams = sort_array(transform(hashes, build_ngram_struct))
        return when(has_duplicates, let(sorted_ngrams, count_covered_words)).otherwise(
            0
        )

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    return let(
        transform(
            starts, lambda i: xxhash64(*(words[i + offset] for offset in offsets))
        ),
        count_from_hashes,
    )
