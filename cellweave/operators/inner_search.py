"""Exact maximum inner product search over low-dimensional vectors, without a cross join.

Vectors are sorted by direction along a Z-order curve, and contiguous ranges form the nodes of a
tree. Each query traverses the tree top-down and prunes a node once its bounding box or cone shows
that none of its vectors can reach the top k. Pruning is most effective in few dimensions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence

from cellweave.operators.panels import dot
from cellweave.plans.ordering import with_row_number
from cellweave.plans.scratch import staged, staged_with_count
from cellweave.plans.skew import skew_safe_lookup_join

_FAN_OUT = 8
_NEIGHBOR_WINDOW = 16
_Z_ORDER_BITS = 60
_ROUNDING_ERROR = 1e-14


def find_top_k_candidates(
    vectors: DataFrame, coord_cols: Sequence[str], decimals: int
) -> DataFrame:
    """Return candidate ``(idx, partner)`` pairs that include each vector's top ``depth`` matches.

    ``vectors`` has ``idx``, ``depth`` and the ``coord_cols`` of a vector with norm at most 1.
    Matches have a positive inner product and include the vector itself. They are ranked by that
    product rounded to ``decimals``, with ties broken by the lower index.
    """
    sorted_vectors, num_vectors = staged_with_count(
        with_row_number(
            vectors, [], [_z_order_key(coord_cols), *coord_cols, "idx"], "place"
        )
    )
    # Deduplicate queries: identical vectors with the same depth share one search.
    query_keys = [*coord_cols, "depth"]

    def visit_nodes(
        queries: DataFrame, first_node: Column, last_node: Column, node_size: int
    ) -> DataFrame:
        node = explode(sequence(first_node, last_node)).alias("node")
        probes = queries.select(*query_keys, "bar", node)
        nodes = _build_tree_nodes(sorted_vectors, coord_cols, node_size)
        candidates = _prune_nodes(
            skew_safe_lookup_join(probes, nodes, ["node"]), coord_cols, decimals
        )
        return staged(candidates.select(*query_keys, "bar", "node", "first_idx"))

    # Seed the pruning threshold (``bar``) from each query's neighbors on the Z-order curve.
    distinct_queries = sorted_vectors.groupBy(*query_keys).agg(
        F.min("place").alias("place"), lit(None).alias("bar")
    )
    neighbors = visit_nodes(
        distinct_queries,
        col("place") - _NEIGHBOR_WINDOW,
        col("place") + _NEIGHBOR_WINDOW,
        node_size=1,
    )
    frontier = neighbors.select(
        *query_keys, "bar", lit(0).cast("long").alias("node")
    ).distinct()
    first_child = col("node") * _FAN_OUT
    node_sizes = [1]
    while node_sizes[-1] * _FAN_OUT < num_vectors:
        node_sizes.append(node_sizes[-1] * _FAN_OUT)
    for node_size in reversed(node_sizes):
        frontier = visit_nodes(
            frontier, first_child, first_child + _FAN_OUT - 1, node_size
        )
    matches = frontier.select(*query_keys, col("first_idx").alias("partner"))
    return skew_safe_lookup_join(sorted_vectors, matches, query_keys).select(
        "idx", "partner"
    )


def _unit_vector_exprs(coord_cols: Sequence[str]) -> dict[str, str]:
    return {
        name: f"{name} / sqrt({dot(coord_cols, coord_cols)})" for name in coord_cols
    }


def _z_order_key(coord_cols: Sequence[str]) -> Column:
    """Build a Z-order key by interleaving the bits of the unit vector's quantized coordinates."""
    bits_per_dim = _Z_ORDER_BITS // max(2, len(coord_cols))
    quantized_coords = [
        f"floor(({x} + 1) * {2 ** (bits_per_dim - 1) - 1} + 0.5D)"
        for x in _unit_vector_exprs(coord_cols).values()
    ]
    bit_exprs = (
        f"shiftleft(shiftright({coord}, {bit}) & 1, {bit * len(coord_cols) + dim})"
        for bit in range(bits_per_dim)
        for dim, coord in enumerate(quantized_coords)
    )
    return expr(" | ".join(bit_exprs))


def _build_tree_nodes(
    sorted_vectors: DataFrame, coord_cols: Sequence[str], node_size: int
) -> DataFrame:
    return sorted_vectors.groupBy(expr(f"(place - 1) div {node_size} AS node")).agg(
        *(F.min(name).alias(f"low_{name}") for name in coord_cols),
        *(F.max(name).alias(f"high_{name}") for name in coord_cols),
        *(
            expr(f"min({x}) AS from_{name}")
            for name, x in _unit_vector_exprs(coord_cols).items()
        ),
        *(
            expr(f"max({x}) AS to_{name}")
            for name, x in _unit_vector_exprs(coord_cols).items()
        ),
        expr(f"max({dot(coord_cols, coord_cols)}) AS longest"),
        F.min("idx").alias("first_idx"),
        F.max("idx").alias("last_idx"),
        count("*").alias("members"),
    )


def _prune_nodes(
    query_nodes: DataFrame, coord_cols: Sequence[str], decimals: int
) -> DataFrame:
    """Keep the nodes whose upper bound could still rank in their query's top ``depth``."""
    lower_bound, upper_bound = (
        " + ".join(f"{sql_func}({x} * low_{x}, {x} * high_{x})" for x in coord_cols)
        for sql_func in ("least", "greatest")
    )
    axis_distances = [
        f"greatest(from_{name} - {x}, {x} - to_{name}, 0D)"
        for name, x in _unit_vector_exprs(coord_cols).items()
    ]
    cone_bound = f"sqrt({dot(coord_cols, coord_cols)} * longest) * (1 - {dot(axis_distances, axis_distances)} / 2)"
    query_window = Window.partitionBy(*coord_cols, "depth")

    def build_rank_key(product: str, idx: str, error: float) -> Column:
        return expr(
            f"struct(-rint(({product} + {error}D) * 1e{decimals}) AS lag, {idx} AS idx)"
        )

    within_threshold = "bar IS NULL OR at_best <= bar"
    guaranteed_matches = expr(
        f"sum(if({lower_bound} > {_ROUNDING_ERROR}D, members, 0))"
    )
    updated_threshold = expr("min(least(bar, if(assured >= depth, at_worst, NULL)))")
    return (
        query_nodes.filter(f"{upper_bound} > 0")
        .withColumn(
            "at_best",
            build_rank_key(
                f"least({upper_bound}, {cone_bound})", "first_idx", _ROUNDING_ERROR
            ),
        )
        .filter(within_threshold)
        .withColumn(
            "at_worst", build_rank_key(lower_bound, "last_idx", -_ROUNDING_ERROR)
        )
        .withColumn(
            "assured", guaranteed_matches.over(query_window.orderBy("at_worst"))
        )
        .withColumn("bar", updated_threshold.over(query_window))
        .filter(within_threshold)
    )
