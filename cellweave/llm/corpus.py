"""Spark helpers shared by the text operators: input normalization, row keys and batch mapping."""

import inspect
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count_distinct,
    lit,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellweave.llm.arrays import lengths_to_offsets, run_start_mask
from cellweave.plans.scratch import staged_with_count
from cellweave.session import bind_to_session, get_derived_session

# Bytes of text a task processes at a time. Intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

BatchFunction = Callable[[pa.RecordBatch], Sequence[np.ndarray | pa.Array]]


def carrying(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to pass through ``keep`` columns of any name via temporary aliases.

    A name that collides with an output column (case-insensitively) is prefixed with ``input_``
    until it is unique.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        arguments = inspect.signature(operator).bind(*args, **kwargs).arguments
        aliases = {
            f"_kept{i}": name
            for i, name in enumerate(dict.fromkeys(arguments.get("keep", ())))
        }
        columns = {
            alias: col(f"`{name.replace('`', '``')}`")
            for alias, name in aliases.items()
        }
        result_df = operator(
            **arguments
            | {"docs": arguments["docs"].withColumns(columns), "keep": [*aliases]}
        )
        for alias, name in aliases.items():
            while name.lower() in map(str.lower, result_df.columns):
                name = f"input_{name}"
            result_df = result_df.withColumnRenamed(alias, name)
        return result_df

    return wrapper


def documents(docs: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Normalize the input to a long ``doc_id``, a non-null ``text`` and the ``keep`` columns."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *keep
    )


def with_row_key(docs: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Apply ``documents`` and add a ``row_key`` shared only by rows with the same id and text.

    The key is ``doc_id`` if all ids are unique and non-null, and otherwise a hash of id and text.
    """
    docs = documents(docs, keep)
    has_unique_ids = docs.select(F.count("*") == count_distinct("doc_id")).first()[0]
    row_key = (
        coalesce("doc_id", lit(0)) if has_unique_ids else xxhash64("doc_id", "text")
    )
    return docs.withColumn("row_key", row_key)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows to shared storage, count them, and clean up the upstream shuffle files."""
    spark = rows.sparkSession
    staged_df, count = staged_with_count(
        bind_to_session(get_derived_session(spark, _SHUFFLE_CLEANUP_CONF), rows)
    )
    return bind_to_session(spark, staged_df), count


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with one or a few rows per key.

    Adaptive query execution splits skewed partitions only if both join sides come directly from a
    shuffle, so the lookup table is materialized first.
    """
    return rows.join(no_broadcast(materialize_and_count(lookup_df)[0]), list(keys), how)


def no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus.

    This prevents it from being broadcast, however small its files are.
    """
    return df.hint("merge")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often array functions use it."""
    return transform(array(value), lambda x: body(x))[0]


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given 0-based lines from ``text``. A null ``line_numbers`` removes nothing."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def map_texts(
    rows: DataFrame,
    work: BatchFunction,
    schema: str,
    carry: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to Arrow batches containing about ``slice_bytes`` of ``text`` each.

    ``work`` must return columns matching ``schema``. If it returns one row per input row, ``carry``
    can name input columns to pass through, which are placed before its output columns.
    """
    added_schema = StructType.fromDDL(schema)
    added_arrow_schema = to_arrow_schema(added_schema)
    output_schema = StructType(
        [rows.schema[name] for name in carry] + added_schema.fields
    )
    names = output_schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, slice_bytes):
            result = pa.record_batch(list(work(batch)), schema=added_arrow_schema)
            yield pa.record_batch(
                [batch[name] for name in carry] + result.columns, names=names
            )

    return rows.mapInArrow(process_batches, output_schema)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``size`` bytes of ``text``. A single text is never split."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        yield from split_batch_by_key(batch, starts // size)


def split_batch_by_key(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of consecutive rows with the same key."""
    boundaries = [*np.flatnonzero(run_start_mask(keys)), batch.num_rows]
    for start, end in zip(boundaries, boundaries[1:]):
        yield batch.slice(start, end - start)
