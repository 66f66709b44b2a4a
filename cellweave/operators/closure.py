"""Transitive closure of a matrix's sparsity pattern, which is the limit of its fill-in."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from cellweave.operators.entries import COORDINATES, union_all
from cellweave.operators.products import join_cells
from cellweave.plans.iteration import FIXED_PARTITIONING_SETTINGS
from cellweave.plans.parallelism import get_shuffle_partitions
from cellweave.plans.scratch import (
    checkpointed,
    write_with_metrics,
    staged,
    staged_with_count,
)
from cellweave.plans.skew import HotKeys
from cellweave.session import bind_to_session, get_derived_session

# Maximum cell count for a single-task BFS, whose memory use is at most quadratic in that count.
MAX_CELLS_PER_SEARCH = 4096


def transitive_closure(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every cell in any power of the pattern, with the lowest such power as ``first_power``.

    With ``by``, each small matrix is processed within one task, so its closure, which is far
    larger than the input, is never shuffled. Large matrices use iterative joins.
    """
    edges, count = staged_with_count(cells.selectExpr(*by, *COORDINATES, "1L AS val"))
    if by:
        large_keys = (
            edges.groupBy(*by).count().filter(col("count") > MAX_CELLS_PER_SEARCH)
        )
        large_keys = staged(large_keys.select(*by))
        hot_keys = HotKeys.find(by, edges)
        large_closure = _compute_closure_by_joins(
            *staged_with_count(hot_keys.join(edges, large_keys, "left_semi")), by
        )
        closure = large_closure.unionByName(
            _compute_closure_by_bfs(hot_keys.join(edges, large_keys, "left_anti"), by)
        )
    else:
        closure = _compute_closure_by_joins(edges, count, by)
    return closure.withColumnRenamed("val", "first_power")


def _compute_closure_by_joins(
    edges: DataFrame, count: int, by: Sequence[str]
) -> DataFrame:
    """Compute the closure by repeatedly joining the frontier to walks of up to ``stride`` edges.

    The stride doubles whenever the frontier has not grown, so long chains take few iterations,
    while fast-growing frontiers advance one edge at a time and do little redundant work.
    """
    pair_keys = [*by, *COORDINATES]
    path_length = col("val")
    # Checkpoints preserve the partitioning of known pairs, so only new walks are shuffled.
    rebound_edges = bind_to_session(
        get_derived_session(edges.sparkSession, FIXED_PARTITIONING_SETTINGS), edges
    )
    deltas = [checkpointed(rebound_edges.repartition(*pair_keys)) if count else edges]
    frontier_size, depth, stride = count, 1, 1
    while frontier_size:
        known = union_all(deltas)
        walks = join_cells(
            deltas[-1].filter(path_length == depth),
            known.filter(path_length <= stride),
            by,
        )
        delta, metrics = write_with_metrics(
            checkpointed,
            _new_pairs(walks, known, pair_keys),
            size=count_if(path_length == depth + stride),
        )
        deltas.append(delta)
        depth += stride
        if metrics["size"] <= frontier_size:
            stride *= 2
        frontier_size = metrics["size"]
    return bind_to_session(edges.sparkSession, union_all(deltas))


def _new_pairs(walks: DataFrame, known: DataFrame, pair: list[str]) -> DataFrame:
    shortest_walks = walks.groupBy(*pair).agg(expr("min(a_val + b_val) AS val"))
    return shortest_walks.join(known, pair, "left_anti")


def _compute_closure_by_bfs(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each matrix's closure with a breadth-first search from all of its rows at once."""

    def run_bfs(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        matrix = pa.Table.from_batches(batches).sort_by("row_idx")
        endpoints = np.stack([matrix[axis].to_numpy() for axis in COORDINATES])
        vertices = np.unique(endpoints)
        edge_src, edge_dst = np.searchsorted(vertices, endpoints)
        num_vertices = len(vertices)
        edge_offsets = np.searchsorted(edge_src, np.arange(num_vertices + 1))
        visited, frontier = (
            np.zeros(num_vertices * num_vertices, dtype=bool),
            edge_src * num_vertices + edge_dst,
        )
        for depth in itertools.count(1):
            frontier = np.unique(frontier[~visited[frontier]])
            if not frontier.size:
                return
            visited[frontier] = True
            src, dst = np.divmod(frontier, num_vertices)
            key_columns = [pa.repeat(value, frontier.size) for value in key]
            entry_columns = [
                vertices[src],
                vertices[dst],
                np.full(frontier.size, depth),
            ]
            yield pa.record_batch(
                key_columns + entry_columns, names=matrix.column_names
            )
            first_edge = edge_offsets[dst]
            degree = edge_offsets[dst + 1] - edge_offsets[dst]
            next_edges = np.repeat(
                first_edge + degree - degree.cumsum(), degree
            ) + np.arange(degree.sum())
            frontier = np.repeat(src, degree) * num_vertices + edge_dst[next_edges]

    repartitioned = edges.repartition(get_shuffle_partitions(edges.sparkSession), *by)
    return repartitioned.groupBy(*by).applyInArrow(run_bfs, edges.schema)
