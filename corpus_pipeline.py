"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage writes Parquet to shared storage for the next stage to read, so losing an executor
recomputes at most part of one stage. All stages except the last return the document schema. Null
text is treated and returned as an empty string, extra input columns are dropped, and empty input
gives empty output. Handling of null IDs and duplicate rows depends on each stage's operator.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from cellweave.llm.decontamination import decontaminate
from cellweave.llm.line_dedup import drop_shared_lines
from cellweave.llm.near_duplicates import drop_near_duplicates
from cellweave.llm.packing import pack_documents
from cellweave.llm.quality_rules import QualityThresholds, apply_quality_rules
from cellweave.llm.queries import (
    END_OF_DOCUMENT,
    read_corpus_table,
    get_word_tokenizer_path,
)
from cellweave.plans.scratch import new_scratch_location, scratch_scope
from cellweave.session import build_session, bind_to_session, get_derived_session

_PASSTHROUGH_COLUMNS = ("lang", "source")
_QUALITY_LIMITS = QualityThresholds()
_SHARED_WORKER_CONF = {"spark.sql.artifact.isolation.enabled": "false"}

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_shared_workers(stage: Stage) -> Stage:
    """Run a stage, including its intermediate writes, on Python workers shared by all stages.

    Operators write tables through their own session. By default Spark starts separate workers for
    each session, so one stage's idle workers would hold on to memory while the next stage runs.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        session = get_derived_session(spark, _SHARED_WORKER_CONF)
        return stage(session, bind_to_session(session, docs), sf_dir)

    return wrapper


@_with_shared_workers
def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or mostly boilerplate docs."""
    return _select_document_columns(
        apply_quality_rules(docs, keep=_PASSTHROUGH_COLUMNS).filter("kept")
    )


@_with_shared_workers
def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in its first document and drop documents left with too little.

    A duplicate document would be reduced to a fragment that later stages could not detect as a
    duplicate. A document that loses lines is therefore dropped if its word count or the fraction
    of its text remaining falls below the threshold.
    """
    deduped_df = drop_shared_lines(
        _select_document_columns(docs), keep=[*_PASSTHROUGH_COLUMNS, "n_chars"]
    )
    has_min_words = col("text").rlike(
        rf"\A\s*+(?:\S++\s*+){{{_QUALITY_LIMITS.min_words}}}"
    )
    retains_enough_text = length("text") >= _QUALITY_LIMITS.min_share_left * col(
        "n_chars"
    )
    return _select_document_columns(
        deduped_df.filter((col("n_dropped") == 0) | has_min_words & retains_enough_text)
    )


@_with_shared_workers
def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return _select_document_columns(
        drop_near_duplicates(docs, keep=_PASSTHROUGH_COLUMNS)
    )


@_with_shared_workers
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since the surrounding text may leak answers."""
    checked_df = decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), keep=_PASSTHROUGH_COLUMNS
    )
    return _select_document_columns(checked_df.filter("n_hit = 0"))


@_with_shared_workers
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk's IDs and position in a 2,048-token sequence."""
    chunks_df = pack_documents(docs, get_word_tokenizer_path(), END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    df = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        location = f"{new_scratch_location(spark)}/{name}"
        with scratch_scope(spark):
            stage(spark, df, sf_dir).write.parquet(location)
        df = spark.read.parquet(location)
    return df


def _select_document_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "doc_id",
        "text",
        *_PASSTHROUGH_COLUMNS,
        length("text").cast("long").alias("n_chars"),
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
