"""Connected and strongly connected components of a matrix's graph, using label propagation."""

import itertools
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from cellweave.operators.entries import (
    COORDINATES,
    join_on_axes,
    indices,
    sum_entries,
    transpose,
    union_all,
)
from cellweave.operators.graphs import pin_with_self_loops, spread_minimum
from cellweave.operators.products import count_cells_per_inner_index
from cellweave.plans.iteration import IterationContext, PinnedMatrix, iteration
from cellweave.plans.parallelism import run_concurrently
from cellweave.plans.scratch import staged, staged_with_count
from cellweave.plans.skew import skew_safe_lookup_join

# Propagate one hop at a time first; contraction and pointer jumping only pay off on long chains.
_CHECKPOINTS_BEFORE_CONTRACTION = 2
_CHECKPOINTS_BEFORE_POINTER_JUMPING = 6

# Keep trimming while each pass removes more than this fraction of the edges.
_MIN_TRIM_FRACTION = 0.2

_LOWEST_LABEL, _NO_LABEL = -(2**63), 2**63 - 1


def find_connected_components(a: DataFrame) -> DataFrame:
    """Return the ``block_id`` and ``block_size`` of each vertex's weakly connected component."""
    cells, count = staged_with_count(sum_entries(a))
    return _assign_component_ids(
        cells, _label_connected_components(_build_hashed_edges(cells), count), "block"
    )


def _label_connected_components(links: DataFrame, count: int) -> DataFrame:
    """Assign each vertex a ``label`` that uniquely identifies its connected component.

    Propagate labels for a few steps, contract vertices with the same label, and recurse on the
    smaller graph. Chains shrink by a constant factor per level, so the depth is logarithmic.
    """
    with iteration(links.sparkSession, 2 * count) as loop:
        undirected = pin_with_self_loops(loop, links.unionByName(transpose(links)))
        state = _init_labels(undirected, lit(True))
        for _ in range(_CHECKPOINTS_BEFORE_CONTRACTION):
            state, changed = spread_minimum(undirected, state, col("best"))
            labels = loop.leave(state.selectExpr("idx", "best AS label"))
            if not changed:
                return labels
    cut_edges = _with_endpoint_labels(links, labels).filter("tail != head")
    contracted = cut_edges.select(
        least("tail", "head"), greatest("tail", "head")
    ).distinct()
    coarse_labels = _label_connected_components(
        *staged_with_count(contracted.toDF(*COORDINATES))
    )
    relabelled = skew_safe_lookup_join(
        labels, coarse_labels.toDF("label", "coarse_label"), ["label"], "left"
    )
    return relabelled.select("idx", coalesce("coarse_label", "label").alias("label"))


def find_strongly_connected_components(a: DataFrame) -> DataFrame:
    """Return each vertex's strongly connected ``component_id`` and ``component_size``.

    The minimum label is propagated both forward and backward. A vertex whose two labels match is
    in the same component as that label's source vertex. Among the rest, an edge can only be inside
    a component if its endpoints have the same label pair, so the search repeats on those edges.

    The first round propagates a single label from the best-connected vertex, the pivot. This
    removes a giant component at the cost of one message per edge. The remaining graph is mostly
    acyclic and is trimmed before the next round.
    """
    spark = a.sparkSession
    cells, count = staged_with_count(sum_entries(a))
    edges, resolved = _build_hashed_edges(cells), []
    # Map the pivot to the lowest possible label, so the vertices it has reached keep their label
    # when a long search switches to propagating from every vertex.
    remap_ids = partial(_flip_bits, bits=_find_pivot_vertex(edges) ^ _LOWEST_LABEL)
    edges = remap_ids(edges)
    sends_label = col("idx") == _LOWEST_LABEL
    while True:
        with iteration(spark, count) as loop:
            propagate = partial(_propagate_min_labels, loop, sends_label)
            forward, backward = run_concurrently(
                spark, [partial(propagate, edges), partial(propagate, transpose(edges))]
            )
            labels = staged(
                forward.toDF("idx", "before").join(backward.toDF("idx", "after"), "idx")
            )
        labels = loop.leave(labels)
        is_resolved = expr(f"before = after AND before != {_NO_LABEL}")
        resolved.append(labels.filter(is_resolved).selectExpr("idx", "before AS label"))
        unresolved = labels.filter(~is_resolved).select(
            "idx", struct("before", "after")
        )
        candidate_edges = _with_endpoint_labels(edges, unresolved).filter("tail = head")
        edges, count = _trim_acyclic_edges(candidate_edges.select(*COORDINATES))
        if not count:
            return _assign_component_ids(
                cells, remap_ids(union_all(resolved)), "component"
            )
        sends_label = lit(True)


def _flip_bits(rows: DataFrame, bits: int) -> DataFrame:
    """XOR every column with ``bits``. The mapping is one-to-one and is its own inverse."""
    return rows.select(
        *(col(name).bitwiseXOR(bits).alias(name) for name in rows.columns)
    )


def _trim_acyclic_edges(links: DataFrame) -> tuple[DataFrame, int]:
    """Iteratively drop edges of source and sink vertices; return the rest and their count."""
    links, count = staged_with_count(links)
    while count:
        internal_vertices = count_cells_per_inner_index(links, links).filter(
            "a_cells > 0 AND b_cells > 0"
        )
        remaining = _with_endpoint_labels(
            links, staged(internal_vertices.select("idx", lit(True)))
        )
        prev_count = count
        links, count = staged_with_count(remaining.select(*COORDINATES))
        if prev_count - count <= _MIN_TRIM_FRACTION * prev_count:
            break
    return links, count


def _find_pivot_vertex(links: DataFrame) -> int:
    degree_product = col("a_cells").cast("double") * col("b_cells")
    pivot = (
        count_cells_per_inner_index(links, links)
        .orderBy(degree_product.desc(), "idx")
        .first()
    )
    return pivot["idx"] if pivot else _NO_LABEL


def _propagate_min_labels(
    loop: IterationContext, sends_label: Column, links: DataFrame
) -> DataFrame:
    """Label each vertex with the smallest label-sending vertex that reaches it, itself included."""
    pinned = pin_with_self_loops(loop, links)
    state = _init_labels(pinned, sends_label)
    for num_checkpoints in itertools.count(1):
        state, changed = spread_minimum(pinned, state, col("best"))
        if not changed:
            return state.select("idx", "best")
        if num_checkpoints >= _CHECKPOINTS_BEFORE_POINTER_JUMPING:
            state = _leap(staged(state))


def _leap(state: DataFrame) -> DataFrame:
    """Apply pointer jumping: give each vertex its label's label, as reachability is transitive.

    This only crosses a long chain in few jumps if the whole chain is labelled, so from this point
    on every vertex propagates a label.
    """
    parent_labels = state.selectExpr("idx AS best", "best AS leap")
    return (
        skew_safe_lookup_join(state, parent_labels, ["best"], "left")
        .withColumn("lowest", least("idx", "best", "leap"))
        .selectExpr("idx", "lowest AS best", "fresh OR lowest < best AS fresh")
    )


def _hash_index(index: str) -> Column:
    """Hash an index to avoid worst-case vertex orderings for minimum-label propagation.

    The hash is one-to-one on a single 64-bit integer, so distinct indices never collide.
    """
    return xxhash64(col(index).cast("long"))


def _build_hashed_edges(cells: DataFrame) -> DataFrame:
    edges = cells.filter("row_idx != col_idx")
    return edges.select(*(_hash_index(axis).alias(axis) for axis in COORDINATES))


def _with_endpoint_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    return join_on_axes(
        links, labels.toDF("row_idx", "tail"), labels.toDF("col_idx", "head")
    )


def _assign_component_ids(
    cells: DataFrame, labels: DataFrame, prefix: str
) -> DataFrame:
    """Convert labels of hashed indices to each component's ID (its smallest index) and size."""
    members = staged(
        indices(cells)
        .withColumn("scrambled", _hash_index("idx"))
        .join(labels.toDF("scrambled", "label"), "scrambled", "left")
        .select("idx", coalesce("label", "scrambled").alias("label"))
    )
    components = members.groupBy("label").agg(
        F.min("idx").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return skew_safe_lookup_join(members, components, ["label"]).drop("label")


def _init_labels(pinned: PinnedMatrix, sends_label: Column) -> DataFrame:
    label = when(sends_label, col("idx")).otherwise(_NO_LABEL)
    self_loops = pinned.links.filter("idx = target")
    return self_loops.select("idx", label.alias("best"), sends_label.alias("fresh"))
