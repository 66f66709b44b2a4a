"""Test helpers for building small DataFrames, computing reference results and comparing output."""

import math
import random
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cellweave.plans.skew import SPLIT_ROWS_SETTING
from cellweave.sources.schemas import ENTRY_SCHEMA, TABLE_SCHEMAS

# Force large-data plans on small inputs: a few rows count as skew, and partitions are not coalesced.
TINY_PARTITIONS_CONF = {
    SPLIT_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<double>": pa.list_(pa.float64()),
}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def create_arrow_table(rows, schema):
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[position] for row in rows], _ARROW_TYPES[type_name])
            for position, (name, type_name) in enumerate(fields)
        }
    )


def create_df(spark, rows, schema=ENTRY_SCHEMA):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def read_table_rows(data_dir, table_name):
    columns = [field.split()[0] for field in TABLE_SCHEMAS[table_name].split(",")]
    return _to_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=columns)
    )


def collect_sorted_rows(df):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sort_rows(_to_tuples(df.toArrow()))


def sort_rows(rows):
    return sorted(rows, key=_sort_key)


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(found, expected):
    if isinstance(found, (tuple, list)):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match DuckDB's result for ``sql`` on ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    assert df.columns == expected.column_names
    assert to_arrow_schema(df.schema.toNullable()).types == expected.schema.types
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(_to_tuples(expected))
    assert len(actual_rows) == len(expected_rows)
    assert [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ][:3] == []


def entries_to_cells(entries, keep_zeros=False):
    """Convert entries to ``{(row, col): val}``, dropping invalid rows and summing duplicates."""
    cells = defaultdict(int)
    for row, col, val in entries:
        if None not in (row, col, val) and math.isfinite(val):
            cells[row, col] += val
    return {cell: val for cell, val in cells.items() if val or keep_zeros}


def multiply_entries(a_entries, b_entries):
    b_rows = defaultdict(list)
    for (j, k), val in entries_to_cells(b_entries).items():
        b_rows[j].append((k, val))
    a_cells = entries_to_cells(a_entries)
    return entries_to_cells(
        (i, k, x * y) for (i, j), x in a_cells.items() for k, y in b_rows[j]
    )


def cells_to_rows(cells):
    return sorted((*cell, val) for cell, val in cells.items())


def dense(cells, rows, cols):
    """Convert cells to a dense array whose axes follow the given row and column indices."""
    row_positions, col_positions = (
        {idx: position for position, idx in enumerate(axis)} for axis in (rows, cols)
    )
    array = np.zeros((len(rows), len(cols)))
    for (row, col), val in cells.items():
        array[row_positions[row], col_positions[col]] = val
    return array


def get_distinct_indices(*matrices):
    return sorted({idx for cells in matrices for cell in cells for idx in cell})


def random_entries(seed, count, size):
    """Return random entries followed by edge cases: nulls, a zero, duplicates and a zero-sum cell."""
    randint = random.Random(seed).randint
    entries = [
        (randint(1, size), randint(1, size), randint(-9, 9)) for _ in range(count)
    ]
    edge_cases = [(None, 1, 2), (1, None, 2), (1, 2, None), (2, 1, 0), (-4, 0, 3)]
    return entries + edge_cases + [(-7, -8, 5), (-7, -8, -5)] + entries[:3]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark):
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def count_scanned_rows(df):
    """Count the rows decoded by file scans, before filtering. The plan must have no shuffles."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    scans = execution.executedPlan().collectLeaves()
    return sum(
        scans.apply(i).longMetric("numOutputRows").value() for i in range(scans.size())
    )


def count_shuffled_rows(df):
    """Return the row count of each shuffle, last shuffle first. AQE must be disabled."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes, counts = [execution.executedPlan()], []
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            counts.append(node.longMetric("shuffleRecordsWritten").value())
    return counts
