"""Graph algorithms on an adjacency matrix: cell (i, j) is an edge from vertex i to vertex j."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
)

from cellweave.operators.entries import (
    COORDINATES,
    join_on_axes,
    indices,
    sum_entries,
    transpose,
)
from cellweave.operators.products import join_cells
from cellweave.plans.iteration import IterationContext, PinnedMatrix, iteration
from cellweave.plans.scratch import (
    checkpointed,
    write_with_metrics,
    staged,
    staged_with_count,
)
from cellweave.plans.skew import skew_safe_lookup_join

_STEPS_PER_CHECKPOINT = 4

# Extend paths one hop at a time first; shortcut edges only pay off on long chains.
_CHECKPOINTS_BEFORE_SHORTCUTS = 16


def count_triangles(a: DataFrame) -> DataFrame:
    """Return the ``degree`` and number of ``triangles`` for each non-isolated vertex.

    Edges are oriented from the lower-degree endpoint to the higher. With m edges, this caps the
    out-degree at sqrt(2m), which bounds the number of two-hop paths even around a hub.
    """
    edges = staged(
        sum_entries(a)
        .filter("row_idx != col_idx")
        .select(
            least(*COORDINATES).alias("row_idx"),
            greatest(*COORDINATES).alias("col_idx"),
        )
        .distinct()
    )
    endpoints = edges.select(explode(array(*COORDINATES)).alias("idx"))
    degrees = staged(endpoints.groupBy("idx").agg(F.count("*").alias("degree")))
    oriented = staged(
        join_on_axes(
            edges, degrees.toDF("row_idx", "low"), degrees.toDF("col_idx", "high")
        )
        .selectExpr(
            "if(low <= high, row_idx, col_idx)",
            "if(low <= high, col_idx, row_idx)",
            "1",
        )
        .toDF(*COORDINATES, "val")
    )
    triangles = join_cells(oriented, oriented).join(
        oriented, list(COORDINATES), "left_semi"
    )
    vertices = triangles.select(explode(array("inner_idx", *COORDINATES)).alias("idx"))
    counts = vertices.groupBy("idx").agg(F.count("*").alias("triangles"))
    return degrees.join(counts, "idx", "left").fillna(0, "triangles")


def find_shortest_paths(a: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the shortest ``distance`` from any ``idx`` in ``sources``, with weights |A[i,j]|.

    ``hops`` is the minimum number of edges on a shortest path. Unreachable vertices are omitted.
    """
    edges, count = staged_with_count(
        sum_entries(a)
        .filter("row_idx != col_idx")
        .selectExpr(*COORDINATES, "abs(val) AS val", "1L AS links")
    )
    sources = staged(sources.select("idx").dropna().distinct())
    zero_distance = expr(
        f"struct({dict(edges.dtypes)['val']}(0) AS distance, 0L AS hops)"
    )
    vertices = sources.withColumn("best", zero_distance).unionByName(
        indices(edges), True
    )
    with iteration(a.sparkSession, count) as loop:
        pinned = loop.pin(transpose(edges))
        state = loop.enter(vertices).groupBy("idx").agg(F.min("best").alias("best"))
        state = checkpointed(state.withColumn("fresh", isnotnull("best")))
        for num_checkpoints in itertools.count(1):
            state = extend_frontier(pinned, extend_frontier(pinned, state))
            state, metrics = write_with_metrics(
                checkpointed, state, moving=count_if("fresh")
            )
            if not metrics["moving"]:
                return loop.leave(
                    state.filter(isnotnull("best")).select("idx", "best.*")
                )
            if num_checkpoints == _CHECKPOINTS_BEFORE_SHORTCUTS:
                pinned = loop.pin(
                    transpose(edges.union(_build_chain_shortcuts(edges, sources)))
                )
                state = state.withColumn("fresh", isnotnull("best"))


def extend_frontier(links: PinnedMatrix, state: DataFrame) -> DataFrame:
    """Relax the outgoing edges of ``fresh`` vertices. Only the candidate distances are shuffled."""
    min_distance = expr(
        "min(struct(best.distance + val AS distance, best.hops + links AS hops))"
    )
    candidates = links.gather(state.filter("fresh"), min_distance.alias("offer"))
    return state.join(candidates, "idx", "left").selectExpr(
        "idx", "least(best, offer) AS best", "NOT least(best, offer) <=> best AS fresh"
    )


def _build_chain_shortcuts(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Build shortcut edges from the start of each one-way or two-way chain to its vertices.

    A shortest path never backtracks, so if an edge's tail has only one other incoming edge, that
    edge must be its predecessor (``before``). Each pass doubles the length of the shortcuts. This
    would never terminate on a cycle, so the number of passes is capped.
    """
    in_degrees = edges.groupBy("col_idx").agg(
        F.count("*"), F.min("row_idx"), F.max("row_idx")
    )
    chain_vertices = in_degrees.toDF("row_idx", "n", "low", "high").filter("n <= 2")
    chain_vertices = staged(
        chain_vertices.join(sources.toDF("row_idx"), "row_idx", "left_anti")
    )
    # There are no self-loops, so a path's own start vertex is a sentinel for "no predecessor".
    predecessor = """CASE WHEN high != col_idx AND low IN (col_idx, high) THEN high
                     WHEN low != col_idx AND high = col_idx THEN low ELSE row_idx END AS before"""
    joined = skew_safe_lookup_join(edges, chain_vertices, ["row_idx"], "left")
    chains, count = staged_with_count(
        joined.selectExpr(*edges.columns, "row_idx AS via", predecessor)
    )
    for _ in range(count.bit_length()):
        prefixes = chains.selectExpr(
            "via AS before", "col_idx AS row_idx", "struct(*) AS earlier"
        )
        extended = skew_safe_lookup_join(
            chains, prefixes, ["before", "row_idx"], "left"
        ).selectExpr(
            "coalesce(earlier.row_idx, row_idx) AS row_idx",
            "col_idx",
            "val + coalesce(earlier.val, 0) AS val",
            "links + coalesce(earlier.links, 0) AS links",
            "via",
            "coalesce(earlier.before, before) AS before",
            "earlier IS NOT NULL AS grew",
        )
        extended, metrics = write_with_metrics(staged, extended, grown=count_if("grew"))
        chains = extended.drop("grew")
        if not metrics["grown"]:
            break
    return chains.filter("links > 1").select(*edges.columns)


def pin_with_self_loops(loop: IterationContext, links: DataFrame) -> PinnedMatrix:
    """Pin off-diagonal edges plus one self-loop per vertex; the self-loops list the vertices."""
    self_loops = indices(links).selectExpr("idx AS row_idx", "idx AS col_idx")
    return loop.pin(transpose(links).unionByName(self_loops, allowMissingColumns=True))


def spread_minimum(
    links: PinnedMatrix, state: DataFrame, onward: Column
) -> tuple[DataFrame, bool]:
    """Propagate ``onward`` from ``fresh`` vertices for a few steps, keeping the minimum ``best``.

    Only the messages are shuffled. Returns the checkpointed state and whether the last step
    updated any vertex.
    """
    update_exprs = [
        "least(best, offer) AS best",
        "NOT least(best, offer) <=> best AS fresh",
    ]
    cached = []
    try:
        for _ in range(_STEPS_PER_CHECKPOINT):
            # Each step reads the state twice, so persist it to avoid recomputing earlier steps.
            cached.append(state.persist())
            messages = links.meet(state.filter("fresh")).filter("idx != target")
            min_messages = messages.groupBy(expr("target AS idx")).agg(
                F.min(onward).alias("offer")
            )
            state = state.join(min_messages, "idx", "left").selectExpr(
                "idx", *update_exprs
            )
        state, metrics = write_with_metrics(
            checkpointed, state, moving=count_if("fresh")
        )
    finally:
        for cached_state in reversed(cached):
            cached_state.unpersist()
    return state, metrics["moving"] > 0
