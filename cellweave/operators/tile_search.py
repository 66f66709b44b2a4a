"""Top-k inner product search for vectors with too many dimensions for tree pruning.

Vectors are hash-partitioned into tiles, and each pair of tiles is scored with one matrix product.
Each task emits only the top matches per vector, so all pairwise products are computed but never
stored.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, size, xxhash64

from cellweave.plans.parallelism import get_shuffle_partitions
from cellweave.plans.scratch import write_with_metrics, staged

# Target number of vectors per tile, reduced if a tile would exceed the cell limit.
_TILE_VECTORS, _TILE_CELLS = 2048, 1_000_000


def find_top_k_candidates_by_tiles(vectors: DataFrame, decimals: int) -> DataFrame:
    """Return ``(idx, partner)`` pairs that include each vector's top ``depth`` matches.

    ``vectors`` has columns ``idx``, ``depth`` and ``cells``, an array of ``(row_idx, val)``.
    Matches are ranked as in ``inner_search.find_top_k_candidates``.
    """
    vectors, metrics = write_with_metrics(
        staged, vectors, count=count("*"), cells=F.sum(size("cells"))
    )
    num_tiles = math.ceil(
        max(1, metrics["count"] / _TILE_VECTORS, (metrics["cells"] or 0) / _TILE_CELLS)
    )

    def search_tile_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("idx")
        cells = table["cells"].combine_chunks()
        idx = table["idx"].to_numpy()
        row_indices, values = (field.to_numpy() for field in cells.flatten().flatten())
        unique_rows, positions = np.unique(row_indices, return_inverse=True)
        dense = np.zeros((len(idx), len(unique_rows)))
        dense[cells.value_parent_indices().to_numpy(), positions] = values
        queries, candidates = (
            np.flatnonzero(table[role].to_numpy()) for role in ("seeks", "sought")
        )
        products = dense[queries] @ dense[candidates].T
        depths = table["depth"].to_numpy()[queries]
        sort_keys = np.where(products > 0, -np.rint(products * 10**decimals), np.inf)
        top_k = np.argsort(sort_keys, kind="stable")[:, : depths.max(initial=0)]
        sort_keys = np.take_along_axis(sort_keys, top_k, axis=1)
        query_pos, rank = np.nonzero(
            (np.arange(top_k.shape[1]) < depths[:, None]) & (sort_keys <= 0)
        )
        columns = [
            idx[queries[query_pos]],
            depths[query_pos],
            sort_keys[query_pos, rank],
            idx[candidates[top_k[query_pos, rank]]],
        ]
        return pa.table(columns, names=["idx", "depth", "lag", "partner"])

    tile_pairs_expr = f"""flatten(transform(sequence(0L, {num_tiles - 1}), other -> array_distinct(array(
        (own AS seeking, other AS searched), (other AS seeking, own AS searched)))))"""
    return (
        vectors.withColumn("own", pmod(xxhash64("idx"), lit(num_tiles)))
        .selectExpr("*", f"inline({tile_pairs_expr})")
        .selectExpr("*", "own = seeking AS seeks", "own = searched AS sought")
        .repartition(
            get_shuffle_partitions(vectors.sparkSession), "seeking", "searched"
        )
        .groupBy("seeking", "searched")
        .applyInArrow(
            search_tile_pair, "idx long, depth long, lag double, partner long"
        )
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY idx ORDER BY lag, partner) AS place"
        )
        .filter("place <= depth")
        .select("idx", "partner")
    )
