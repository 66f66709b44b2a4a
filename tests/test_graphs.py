"""Tests for graph operators against reference algorithms on sample data, long chains and cycles."""

import heapq
import itertools
import random
import re
from collections import defaultdict
from unittest import mock

import pytest

from cellweave.operators import closure, components, graphs
from cellweave.operators.blocks import Grid
from cellweave.operators.entries import union_operands, sum_entries
from cellweave.operators.layouts import compact_indices
from cellweave.queries.inputs import operands
from tests.support import (
    entries_to_cells,
    get_executed_plan,
    create_df,
    get_distinct_indices,
    random_entries,
    collect_sorted_rows,
)


def make_path_edges(vertices):
    return [(i, j, 1) for i, j in itertools.pairwise(vertices)]


# A long cycle leading into a long chain, a hub, an isolated self-loop, and min/max int64 indices.
EDGE_CASE_GRAPH = (
    random_entries(1, 30, 25)
    + make_path_edges([*range(100, 250), 100])
    + make_path_edges([100, *range(300, 360)])
    + [(i, 7, 2) for i in range(400, 480)]
    + [(999, 999, 4)]
    + make_path_edges([-(2**63), 2**63 - 1, -(2**63)])
)


def shortest_paths(cells, sources):
    """Run Dijkstra from (distance, hops, vertex) sources and return {vertex: (distance, hops)}."""
    adjacency = defaultdict(list)
    for (i, j), val in cells.items():
        adjacency[i].append((j, abs(val)))
    shortest, queue = {}, sorted(sources)
    while queue:
        distance, hops, vertex = heapq.heappop(queue)
        if vertex not in shortest:
            shortest[vertex] = distance, hops
            for j, weight in adjacency[vertex]:
                heapq.heappush(queue, (distance + weight, hops + 1, j))
    return shortest


def strongly_connected_components(cells):
    reversed_edges = {(j, i): val for (i, j), val in cells.items()}
    component_by_vertex = {}
    for idx in get_distinct_indices(cells):
        if idx not in component_by_vertex:
            component = (
                shortest_paths(cells, [(0, 0, idx)]).keys()
                & shortest_paths(reversed_edges, [(0, 0, idx)]).keys()
            )
            component_by_vertex |= dict.fromkeys(component, (idx, len(component)))
    return sorted((idx, *component) for idx, component in component_by_vertex.items())


def weakly_connected_components(cells):
    return strongly_connected_components(cells | {(j, i): 1 for i, j in cells})


def distances(cells, sources):
    paths = shortest_paths(cells, [(0, 0, idx) for idx in sources if idx is not None])
    return sorted((idx, *cost) for idx, cost in paths.items())


def transitive_closure_with_hops(edges):
    unit_weights = dict.fromkeys(edges, 1)
    return sorted(
        (source, target, hops)
        for source in {i for i, _ in edges}
        for target, (hops, _) in shortest_paths(
            unit_weights, [(1, 1, j) for i, j in edges if i == source]
        ).items()
    )


def test_connected_components_on_edge_case_graph(spark, tiny_pieces):
    result = components.find_connected_components(create_df(spark, EDGE_CASE_GRAPH))
    assert collect_sorted_rows(result) == weakly_connected_components(
        entries_to_cells(EDGE_CASE_GRAPH)
    )


def test_strongly_connected_components_on_edge_case_graph(spark, tiny_pieces):
    result = components.find_strongly_connected_components(
        create_df(spark, EDGE_CASE_GRAPH)
    )
    assert collect_sorted_rows(result) == strongly_connected_components(
        entries_to_cells(EDGE_CASE_GRAPH)
    )


def test_acyclic_edges_do_not_require_second_pass(spark, monkeypatch):
    iteration_spy = mock.Mock(wraps=components.iteration)
    monkeypatch.setattr(components, "iteration", iteration_spy)
    hub_edges = [
        edge for spoke in range(1, 5) for edge in make_path_edges([0, spoke, 0])
    ]
    entries = hub_edges + [(100 + child // 2, 100 + child, 1) for child in range(2, 64)]
    result = components.find_strongly_connected_components(create_df(spark, entries))
    assert collect_sorted_rows(result) == strongly_connected_components(
        entries_to_cells(entries)
    )
    assert iteration_spy.call_count == 1


def test_label_propagation_converges_quickly_on_long_cycle(spark, monkeypatch):
    propagate_spy = mock.Mock(wraps=graphs.spread_minimum)
    monkeypatch.setattr(components, "spread_minimum", propagate_spy)
    result = components.find_strongly_connected_components(
        create_df(spark, make_path_edges([*range(2000), 0]))
    )
    assert collect_sorted_rows(result) == [(idx, 0, 2000) for idx in range(2000)]
    assert propagate_spy.call_count < 50


def test_shortest_paths_minimize_distance_and_break_ties_by_hops(spark, tiny_pieces):
    entries = (
        random_entries(1, 30, 25)
        + make_path_edges(range(100, 112))
        + [(100, 111, 50), (100, 103, -3)]
    )
    entries += [(100, j, j) for j in range(1, 20)]
    sources = [100, 100, None, 5000]
    result = graphs.find_shortest_paths(
        create_df(spark, entries), create_df(spark, [*zip(sources)], "idx long")
    )
    assert collect_sorted_rows(result) == distances(entries_to_cells(entries), sources)


def test_shortest_paths_converge_quickly_on_chain_and_shuffle_only_frontier(
    spark, monkeypatch
):
    extend_spy = mock.Mock(wraps=graphs.extend_frontier)
    monkeypatch.setattr(graphs, "extend_frontier", extend_spy)
    entries = (
        make_path_edges(range(400))
        + [(0, 200, 500)]
        + make_path_edges([*range(500, 520), 500])
    )
    result = graphs.find_shortest_paths(
        create_df(spark, entries), create_df(spark, [(0,), (300,)], "idx long")
    )
    assert collect_sorted_rows(result) == distances(entries_to_cells(entries), [0, 300])
    assert extend_spy.call_count < 50
    edges, state = extend_spy.call_args_list[2].args
    shuffles = [
        line
        for line in get_executed_plan(extend_spy(edges, state)).splitlines()
        if "ENSURE_REQ" in line
    ]
    assert len(shuffles) == 1 and "target" in shuffles[0]


def test_shortest_paths_converge_quickly_on_bidirectional_chain(spark, monkeypatch):
    extend_spy = mock.Mock(wraps=graphs.extend_frontier)
    monkeypatch.setattr(graphs, "extend_frontier", extend_spy)
    entries = [
        edge for i in range(4999) for edge in ((i, i + 1, 1 + i % 3), (i + 1, i, -2))
    ]
    entries += [(1000, 3000, 7), (4999, 4500, 1)]
    result = graphs.find_shortest_paths(
        create_df(spark, entries), create_df(spark, [(700,)], "idx long")
    )
    assert collect_sorted_rows(result) == distances(entries_to_cells(entries), [700])
    assert extend_spy.call_count < 50


def test_transitive_closure_deduplicates_without_shuffling_known_pairs(
    spark, monkeypatch
):
    new_pairs_spy = mock.Mock(wraps=closure._new_pairs)
    monkeypatch.setattr(closure, "_new_pairs", new_pairs_spy)
    assert (
        closure.transitive_closure(create_df(spark, make_path_edges(range(9)))).count()
        == 36
    )
    plan = get_executed_plan(new_pairs_spy(*new_pairs_spy.call_args.args))
    assert len(re.findall(r"Exchange hashpartitioning\(row_idx\S+ col_idx", plan)) == 1


def test_transitive_closure_on_edge_case_graph(spark, tiny_pieces):
    edges = list(entries_to_cells(EDGE_CASE_GRAPH))
    result = closure.transitive_closure(
        create_df(spark, edges, "row_idx long, col_idx long")
    )
    assert collect_sorted_rows(result) == transitive_closure_with_hops(edges)


def make_planted_clusters(num_clusters, cluster_size):
    """Build dense clusters with random vertex IDs, each linked to the next by a low-weight edge."""
    vertices = random.Random(3).sample(range(-50, 1000), num_clusters * cluster_size)
    clusters = [
        vertices[idx * cluster_size : (idx + 1) * cluster_size]
        for idx in range(num_clusters)
    ]
    intra_cluster_edges = [
        (i, j, 5) for cluster in clusters for i, j in itertools.combinations(cluster, 2)
    ]
    return clusters, intra_cluster_edges + make_path_edges(
        [cluster[0] for cluster in clusters]
    )
