"""Readers for input tables, each a Parquet file or folder named ``NAME.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellweave.sources.schemas import TABLE_SCHEMAS


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_location(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a streaming file source."""
    # The file source only accepts directories and globs; this glob also matches a single file.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path_glob)


def create_local_df(
    spark: SparkSession, **columns: Sequence[int | float | str]
) -> DataFrame:
    """Create a small DataFrame from local values, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(pa.table(columns))
