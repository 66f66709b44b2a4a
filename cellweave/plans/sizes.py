"""Size estimates for choosing broadcasts and task counts. None of them triggers a Spark job."""

import math
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from cellweave.sources.folders import count_parquet_rows

_UNKNOWN_SIZE_PLAN_NODES = re.compile(r"Generate|InPandas|InArrow|LogicalRDD")
_MAX_FILES_COUNTED = 256
_FILE_SAMPLE_SIZE = 32
_BYTES_PER_FIELD = 8


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimate_size_from_plan(df: DataFrame) -> float:
    """Return the optimizer's size estimate in bytes, which is based on compressed file sizes.

    The optimizer assumes that explodes and Python operators add no rows, and a checkpoint can hide
    either, so plans containing any of these return infinity.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    if _UNKNOWN_SIZE_PLAN_NODES.search(plan.toString()):
        return math.inf
    return int(str(plan.stats().sizeInBytes()))


def estimate_size_from_row_counts(df: DataFrame) -> float:
    """Estimate the in-memory size in bytes from Parquet row counts, assuming no rows are filtered.

    A few megabytes of Parquet can hold millions of rows. Returns infinity for other formats, which
    do not store row counts, or if there are too many files.
    """
    files = df.inputFiles()
    if len(files) > _MAX_FILES_COUNTED or not all(
        path.endswith(".parquet") for path in files
    ):
        return math.inf
    return (
        count_parquet_rows(df.sparkSession, files)
        * _BYTES_PER_FIELD
        * (len(df.columns) + 1)
    )


def estimate_stored_rows(df: DataFrame) -> float:
    """Estimate the row count of the Parquet input files by sampling. Other sources count as 0."""
    files_by_folder, num_rows = defaultdict(list), 0.0
    for path in [] if df.isStreaming else sorted(df.inputFiles()):
        if path.endswith(".parquet"):
            files_by_folder[path.rpartition("/")[0]].append(path)
    for files in files_by_folder.values():
        sampled_files = files[:: math.ceil(len(files) / _FILE_SAMPLE_SIZE)]
        num_rows += (
            count_parquet_rows(df.sparkSession, sampled_files)
            * len(files)
            / len(sampled_files)
        )
    return num_rows
