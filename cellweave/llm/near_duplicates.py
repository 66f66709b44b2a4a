"""Grouping near duplicates by an exact Jaccard join on parity sketches.

1. Sketches are cut into blocks per size band, and equal blocks form buckets. A set stays only in
   the buckets of its rarest blocks, as many as the pigeonhole principle needs; most stay in none.
2. Every set is compared with one likely partner. That joins even a huge family of near copies
   with one comparison per member.
3. Only buckets that still span several groups are searched further, between those groups, and
   the Hamming distance of folded sketches spares most of the exact comparisons.
4. Pages from one template crowd the same buckets without being similar. Such buckets are pooled,
   and their folded sketches are joined by a second, far more selective pigeonhole level.

A link is skipped only where its ends are connected already, so the groups are exact.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    coalesce,
    count,
    count_distinct,
    dense_rank,
    desc,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    xxhash64,
)

from cellweave.llm.arrays import run_start_mask
from cellweave.llm.corpus import (
    skew_join,
    carrying,
    no_broadcast,
    with_row_key,
    map_texts,
    split_batch_by_key,
    materialize_and_count,
)
from cellweave.llm.parity_sketches import (
    ShingleSets,
    folded_sketch,
    compute_sketch_blocks,
    build_sketch_matrix,
)
from cellweave.llm.shared_keys import find_shared_keys
from cellweave.llm.sketch_search import SketchTile
from cellweave.llm.words import bytes_to_binary_array
from cellweave.operators.components import find_connected_components
from cellweave.plans.parallelism import get_shuffle_partitions

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Buckets are searched in tiles of about TILE_SETS x TILE_SETS sets, each able to run as its own task.
TILE_SETS = 512

# Buckets are merged if the average member would be compared with more sets than this.
_LARGE_BUCKET_THRESHOLD = 32

# The second-level filter works best on large tiles. A tile side holds at most one sketch byte per
# shingle.
_MAX_TILE_SCALE = 32
_WIDE_TILE_SHINGLES = 8_000_000

# Neighbors per set in the first pass. These usually connect it to most of its other matches.
_INITIAL_MAX_NEIGHBORS = 8

_PAIR_SCHEMA = "left long, right long"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    A row's shingle set is its distinct n-grams of ``shingle_words`` words, split on ASCII whitespace
    with A-Z lowercased; a shorter text is a single shingle. Two rows match if their Jaccard
    similarity is at least ``percent``, and groups are the connected components of those matches.
    Shingles are compared by 64-bit hash.

    A null or wordless text has an empty set and matches nothing. Matching uses only the text:
    duplicate rows match, while rows that only share an id may not. Rows with a null id match as
    usual but never supply the group id, so a group with only null ids has a null ``component_id``.
    """
    members = _cluster_documents(with_row_key(docs), shingle_words, percent, tile_sets)
    return members.select("doc_id", "n_shingles", "component_id")


@carrying
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``.

    Ties between rows with the same id and text are broken by sorting on the ``keep`` columns.
    """
    docs = with_row_key(docs, keep)
    members = _cluster_documents(docs, shingle_words, percent, TILE_SETS)
    leaders = members.filter("row_key = leader").select("row_key")
    row_number = F.row_number().over(
        Window.partitionBy("row_key").orderBy("row_key", *keep)
    )
    ranked = docs.join(no_broadcast(leaders), "row_key", "left_semi").withColumn(
        "_copy", row_number
    )
    return ranked.filter("_copy = 1").select("doc_id", "text", *keep)


def _cluster_documents(
    docs: DataFrame, width: int, percent: int, tile_sets: int
) -> DataFrame:
    """Return each row with its group's ``component_id`` and representative row key (``leader``)."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be 1 to 100 percent."
        )
    rows = _assign_set_ids(docs, width)
    groups = _cluster_similar_sets(
        docs, _assign_buckets(docs, rows, width, percent), width, percent, tile_sets
    )
    rows, _ = materialize_and_count(_with_groups(rows, groups))
    leader = F.min(struct(isnull("doc_id"), "doc_id", "row_key"))
    leaders = rows.groupBy("group").agg(
        leader["doc_id"].alias("component_id"), leader["row_key"].alias("leader")
    )
    return skew_join(rows, leaders, "group")


def _assign_set_ids(docs: DataFrame, width: int) -> DataFrame:
    """Return each row with ``n_shingles`` and ``set``, the smallest row key with the same shingles."""

    def fingerprint_sets(batch: pa.RecordBatch) -> list:
        sets = ShingleSets.of(batch["text"], width)
        digests = [
            xxhash.xxh3_128_digest(hashes) if hashes.size else None
            for hashes in sets.each()
        ]
        return [sets.sizes, digests]

    texts = docs.select("doc_id", "row_key", "text")
    rows = map_texts(
        texts, fingerprint_sets, "n_shingles long, digest binary", ["doc_id", "row_key"]
    )
    fallback_digest = F.col("row_key").cast("string").cast("binary")
    rows, _ = materialize_and_count(
        rows.withColumn("digest", coalesce("digest", fallback_digest))
    )
    set_ids = rows.groupBy("digest").agg(F.min("row_key").alias("set"))
    return skew_join(rows, set_ids, "digest").drop("digest")


def _assign_buckets(
    docs: DataFrame, rows: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return (``bucket``, ``set``) rows such that any two similar sets share a bucket."""

    def emit_block_keys(batch: pa.RecordBatch) -> list[np.ndarray]:
        keys, row_idx, band, surplus = compute_sketch_blocks(
            ShingleSets.of(batch["text"], width), percent
        )
        return [keys, batch["row_key"].to_numpy()[row_idx], band, surplus]

    frequency_window = Window.partitionBy("row_key", "band").orderBy(
        desc("frequency"), "key"
    )
    return (
        find_shared_keys(docs, emit_block_keys, "band tinyint, surplus int")
        .join(no_broadcast(rows.filter("row_key = set")), "row_key", "left_semi")
        .withColumn("place", dense_rank().over(frequency_window))
        .filter("place > surplus")
        .selectExpr("key AS bucket", "row_key AS set")
        .distinct()
    )


def _cluster_similar_sets(
    docs: DataFrame, buckets: DataFrame, width: int, percent: int, tile_sets: int
) -> DataFrame:
    """Return the ``group`` of every ``set`` that is similar to at least one other set."""

    def compute_set_features(batch: pa.RecordBatch) -> list:
        sets = ShingleSets.of(batch["text"], width)
        sketches = [folded_sketch(hashes) for hashes in sets.each()]
        return [
            sets.sizes,
            sketches,
            bytes_to_binary_array(sets.hashes.view(np.uint8), 8 * sets.bounds),
        ]

    groups = buckets.sparkSession.range(0).selectExpr("id AS set", "id AS group")
    members, num_members = _find_unresolved_buckets(buckets, groups)
    if not num_members:
        return groups
    candidate_docs = docs.selectExpr("row_key AS set", "text").join(
        no_broadcast(members), "set", "left_semi"
    )
    schema = "size long, sketch binary, shingles binary"
    sets, _ = materialize_and_count(
        map_texts(
            candidate_docs.dropDuplicates(["set"]),
            compute_set_features,
            schema,
            ["set"],
        )
    )

    def merge_groups(pairs: DataFrame) -> DataFrame:
        matches, num_matches = materialize_and_count(_verified(pairs, sets, percent))
        if not num_matches:
            return groups
        edges = (
            matches.union(groups).toDF("row_idx", "col_idx").withColumn("val", lit(1))
        )
        return materialize_and_count(
            find_connected_components(edges).selectExpr(
                "idx AS set", "block_id AS group"
            )
        )[0]

    groups = merge_groups(_pair_with_bucket_leaders(members))
    for max_neighbors in (_INITIAL_MAX_NEIGHBORS, None):
        members, num_members = _find_unresolved_buckets(members, groups)
        if not num_members:
            break
        if members.select(avg("n_outside")).first()[0] > _LARGE_BUCKET_THRESHOLD:
            members, _ = _find_unresolved_buckets(
                _merge_overlapping_buckets(members), groups
            )
            tiled = _with_tile_size(members, sets, tile_sets)
        else:
            tiled = members.withColumn("side", lit(tile_sets))
        candidates, _ = materialize_and_count(
            _find_candidate_pairs(tiled, sets, percent, max_neighbors)
        )
        groups = merge_groups(candidates.select("left", "right").distinct())
        truncated = candidates.filter("has_more")
        if truncated.isEmpty():
            break
        members = members.join(no_broadcast(truncated), "bucket", "left_semi")
    return groups


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(no_broadcast(groups), "set", "left").withColumn(
        "group", coalesce("group", "set")
    )


def _find_unresolved_buckets(
    buckets: DataFrame, groups: DataFrame
) -> tuple[DataFrame, int]:
    """Return the members of buckets that span multiple groups, and their row count.

    Buckets with identical members are deduplicated. Each bucket has ``n_sets`` members, of which
    ``n_outside`` are not in its largest group, ``main``.
    """
    members, _ = materialize_and_count(
        _with_groups(buckets.select("bucket", "set"), groups)
    )
    hash_cols = {"high": xxhash64("set"), "low": xxhash64("set", "set")}
    largest_group = F.min(struct((-F.col("n")).alias("less"), "group"))
    unresolved = (
        members.groupBy("bucket", "group")
        .agg(
            count("*").alias("n"),
            *(bit_xor(col).alias(name) for name, col in hash_cols.items()),
        )
        .groupBy("bucket")
        .agg(
            largest_group["group"].alias("main"),
            F.sum("n").alias("n_sets"),
            (F.sum("n") + largest_group["less"]).alias("n_outside"),
            *(bit_xor(name).alias(name) for name in hash_cols),
        )
        .filter("n_outside > 0")
        .groupBy(*hash_cols, "main", "n_sets", "n_outside")
        .agg(F.min("bucket").alias("bucket"))
        .drop(*hash_cols)
    )
    return materialize_and_count(skew_join(members, unresolved, "bucket"))


def _pair_with_bucket_leaders(members: DataFrame) -> DataFrame:
    """Pair each set with the most frequent ``main`` of its buckets, excluding its own group."""
    leader_counts = members.filter("group != main").groupBy("set", "main").count()
    top_leader = max_by("main", struct("count", "main"))
    return leader_counts.groupBy("set").agg(top_leader).toDF("left", "right")


def _merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Return (``bucket``, ``set``) rows, merging overlapping buckets where that saves comparisons.

    Sets that shared a bucket still share one, regardless of which buckets are merged.
    """
    pools = members.groupBy("bucket").agg(F.min("set").alias("pool"))
    for join_key, group_key in (("bucket", "set"), ("set", "bucket")):
        pools = (
            skew_join(members, pools, join_key)
            .groupBy(group_key)
            .agg(F.min("pool").alias("pool"))
        )
    members, _ = materialize_and_count(skew_join(members, pools, "bucket"))
    merge_flags = (
        members.groupBy("pool", "group")
        .agg(
            count_distinct("set").alias("n"),
            F.sum(expr("double(n_outside)")).alias("apart"),
        )
        .groupBy("pool")
        .agg(expr("double(sum(n)) * (sum(n) - max(n)) < sum(apart) AS saves"))
    )
    flagged = skew_join(members, merge_flags, "pool")
    return flagged.selectExpr(
        "if(saves, xxhash64(pool), bucket) AS bucket", "set"
    ).distinct()


def _with_tile_size(members: DataFrame, sets: DataFrame, tile_sets: int) -> DataFrame:
    """Add each bucket's tile size as ``side``, which grows with the number of query sets."""
    with_sizes = members.join(no_broadcast(sets.select("set", "size")), "set")
    upper_bounds = f"2 * max(n_outside), {_WIDE_TILE_SHINGLES} div max(size)"
    tile_size = expr(
        f"greatest({tile_sets}, least({_MAX_TILE_SCALE * tile_sets}, {upper_bounds})) AS side"
    )
    return skew_join(members, with_sizes.groupBy("bucket").agg(tile_size), "bucket")


def _find_candidate_pairs(
    members: DataFrame, sets: DataFrame, percent: int, most: int | None
) -> DataFrame:
    """Return the cross-group pairs in each ``bucket`` that pass the sketch filter.

    Each set keeps up to ``most`` nearest neighbors per tile; ``has_more`` flags truncated results.
    """

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most tiles are tiny, so a single batch holds many of them.
        chunks = (
            chunk
            for batch in batches
            for chunk in split_batch_by_key(batch, batch["tile"].to_numpy())
        )
        for _, tile_chunks in itertools.groupby(
            chunks, lambda chunk: chunk["tile"][0].as_py()
        ):
            yield from search_tile(pa.concat_batches(list(tile_chunks)))

    def search_tile(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        # The main group sorts first, and each set searches only the groups before its own.
        set_ids, group_ids, sizes, is_query, is_target = (
            tile[column].to_numpy(zero_copy_only=False)
            for column in ("set", "group", "size", "seeks", "sought")
        )
        search_limits = is_query * np.maximum.accumulate(
            np.arange(len(group_ids)) * run_start_mask(group_ids)
        )
        sketches = build_sketch_matrix(tile["sketch"].to_pylist())
        candidates = SketchTile(
            sketches, sizes, np.flatnonzero(is_target), search_limits
        ).close_pairs(percent, most)
        for query_idx, neighbor_idx, has_more in candidates:
            left, right = np.sort([set_ids[query_idx], set_ids[neighbor_idx]], axis=0)
            metadata_cols = [
                pa.repeat(value, len(left)) for value in (tile["bucket"][0], has_more)
            ]
            yield pa.record_batch(
                [left, right, *metadata_cols], ["left", "right", "bucket", "has_more"]
            )

    # Tile rows partition the sets outside the main group; tile columns partition all sets.
    num_rows, num_cols = (
        f"ceil({count_col} / side)" for count_col in ("n_outside", "n_sets")
    )
    tiles_expr = f"""array_union(
        transform(sequence(0, {num_rows} - 1), i -> (i AS row, own_column AS column)),
        transform(sequence(0, {num_cols} - 1), j -> (own_row AS row, j AS column)))"""
    return (
        members.join(no_broadcast(sets.select("set", "size", "sketch")), "set")
        .withColumn(
            "own_row", expr(f"if(group = main, NULL, pmod(xxhash64(set), {num_rows}))")
        )
        .withColumn("own_column", expr(f"pmod(xxhash64(set), {num_cols})"))
        .selectExpr("*", f"inline({tiles_expr})")
        .filter("row IS NOT NULL")
        .selectExpr(
            *("bucket", "set", "group", "size", "sketch"),
            "xxhash64(bucket, row, column) AS tile",
            "group != main AS outside",
            "row <=> own_row AS seeks",
            "column = own_column AS sought",
        )
        .repartition(get_shuffle_partitions(members.sparkSession), "tile")
        .sortWithinPartitions("tile", "outside", "group")
        .mapInArrow(search_partition, f"{_PAIR_SCHEMA}, bucket long, has_more boolean")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity is at least ``percent``."""

    def is_similar(left: pa.Scalar, right: pa.Scalar) -> bool:
        a, b = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * overlap >= percent * (len(a) + len(b) - overlap)

    def filter_similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = pa.array(
                map(is_similar, batch["of_left"], batch["of_right"]), pa.bool_()
            )
            yield batch.select(["left", "right"]).filter(mask)

    for side in ("left", "right"):
        pairs = pairs.join(
            no_broadcast(sets.select("set", "shingles").toDF(side, f"of_{side}")), side
        )
    return pairs.mapInArrow(filter_similar, _PAIR_SCHEMA)
