"""Merkle manifest for a dataset: one root hash over all rows, with an inclusion proof per row.

Rows are hashed map-side, so only digests are shuffled. Each section of the dataset has its own
tree, and a top-level tree combines the section subroots. All trees are split into tiles of bounded
size. Tile roots are aggregated bottom-up, tier by tier, and proof paths are propagated top-down,
so a task needs only one tile and one short path regardless of section size.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellweave.llm.corpus import skew_join, no_broadcast, materialize_and_count
from cellweave.llm.midstates import Tile
from cellweave.plans.ordering import with_row_number
from cellweave.plans.scratch import write_with_metrics, staged
from cellweave.sources.tables import create_local_df

_PROOF_TYPE = "array<struct<left: string, right: string>>"
_NODE_SCHEMA = "section string, place long, digest string"


@dataclass(frozen=True)
class TreeLayout:
    """Merkle tree configuration: the ``fields`` to hash, the ``section`` column and the ``arity``.

    ``tile_nodes`` caps the number of bottom-level nodes per tile. It does not affect any digest.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    section: str = "lang"
    arity: int = 2
    tile_nodes: int = 1024

    def __post_init__(self):
        if not self.fields or not 2 <= self.arity <= self.tile_nodes:
            raise ValueError(
                "A tree needs a field, and an arity from 2 up to the nodes of a tile."
            )

    @property
    def tile_height(self) -> int:
        """Number of parent levels in a full tile."""
        heights = range(self.tile_nodes.bit_length())
        return max(
            height for height in heights if self.arity**height <= self.tile_nodes
        )

    def leaf(self) -> Column:
        """Return the row digest. Fields are encoded as '<byte length>:<value>', or '-' if null."""
        values = (col(name).cast("string") for name in self.fields)
        prefixed = (concat(octet_length(value), lit(":"), value) for value in values)
        return sha2(concat(*(coalesce(field, lit("-")) for field in prefixed)), 256)


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` (None for an empty dataset) and the tables used to build proofs.

    ``leaves`` holds each row's ``doc_id``, ``section``, position in the section (``place``) and
    ``digest``. ``tiles`` holds the ``subroot`` and ``proof`` of each leaf-level tile.
    """

    root: str | None
    layout: TreeLayout
    leaves: DataFrame
    tiles: DataFrame

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. The header is written last as a commit marker."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.tiles.write.parquet(f"{path}/tiles")
        header = json.dumps({"root": self.root, **asdict(self.layout)})
        create_local_df(self.leaves.sparkSession, value=[header]).write.text(
            f"{path}/head"
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest saved by ``write``."""
        header = json.loads(spark.read.text(f"{path}/head").first()[0])
        root = header.pop("root")
        fields = tuple(header.pop("fields"))
        tables = (spark.read.parquet(f"{path}/{name}") for name in ("leaves", "tiles"))
        return cls(root, TreeLayout(fields, **header), *tables)


def build_manifest(docs: DataFrame, layout: TreeLayout = TreeLayout()) -> Manifest:
    """Build a Merkle tree with one leaf per row and return its manifest.

    Leaves are sorted by ``doc_id`` within each section. Each run of ``arity`` nodes is hashed into
    a parent (the last run may have as few as one node) until only the section's subroot remains.
    The subroots, sorted bytewise by section name, are combined into the root in the same way.

    Null hashes differently from every value, including the empty string. Null sections and ids sort
    first, and ties on id are broken by digest, so the result is independent of input order. Each
    duplicate row gets its own leaf. Columns not listed in the layout are ignored.
    """
    leaves = _assign_positions(_hash_rows(docs, layout), ["doc_id", "digest"])
    lower_tiers, subroots = _build_tiers(leaves, layout)
    sections = subroots.selectExpr("section AS name", "'' AS section", "digest")
    upper_tiers, root_df = _build_tiers(_assign_positions(sections, ["name"]), layout)

    paths = root_df.withColumns(
        {"subroot": col("digest"), "proof": array().cast(_PROOF_TYPE)}
    )
    for nodes in reversed(upper_tiers):
        paths = _with_proofs(nodes, paths, layout)
    paths = paths.selectExpr(
        "name AS section", "0L AS place", "digest AS subroot", "proof"
    )
    for nodes in reversed(lower_tiers[1:]):
        paths = _with_proofs(nodes, paths, layout)
    tiles, num_tiles = materialize_and_count(
        paths.select("section", "place", "subroot", "proof")
    )
    return Manifest(
        root_df.first()["digest"] if num_tiles else None, layout, leaves, tiles
    )


def build_inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

    A proof lists the ``left`` and ``right`` siblings at each level, from the leaf up. Hashing the
    concatenation of left, the running digest and right at each level reproduces the root.
    """
    proofs = _with_proofs(manifest.leaves, manifest.tiles, manifest.layout)
    return proofs.select(*_proof_columns(manifest))


def verify_dataset(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return ``build_inclusion_proofs`` plus a ``folded_root`` recomputed from ``docs`` per leaf.

    A leaf is ``verified`` if that equals the manifest root. Leaves are matched to rows by digest,
    falling back to the smallest digest from ``find_unlisted_rows`` with the same id (null-safe).
    An unmatched leaf has a null ``folded_root`` and is not verified. One row verifies all of its
    duplicate leaves, so a missing duplicate is only detected by comparing two manifests' roots.
    """
    id_key = struct("doc_id").alias("id")
    hashed = _hash_rows(docs, manifest.layout)
    changed = (
        _anti_join_manifest(manifest, hashed)
        .groupBy(id_key)
        .agg(F.min("digest").alias("changed"))
    )
    intact = hashed.select("digest").distinct().withColumn("intact", col("digest"))
    matched = skew_join(
        manifest.leaves.select("*", id_key), intact, "digest", how="left"
    )
    matched = skew_join(matched, changed, "id", how="left").select(
        *manifest.leaves.columns,
        coalesce("intact", "changed").cast("binary").alias("claim"),
    )

    def recompute_roots(tile: Tile, leaves: pa.Table) -> list[bytes | None]:
        digests = leaves["claim"].to_pylist()
        return [
            digest and tile.fold(position, digest)
            for position, digest in enumerate(digests)
        ]

    proofs = _with_proofs(
        matched, manifest.tiles, manifest.layout, folded_root=recompute_roots
    )
    verified = coalesce(col("folded_root") == manifest.root, lit(False))
    return proofs.select(
        *_proof_columns(manifest), "folded_root", verified.alias("verified")
    )


def find_unlisted_rows(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``leaf`` for added or modified rows that are not in the manifest."""
    unlisted = _anti_join_manifest(manifest, _hash_rows(docs, manifest.layout))
    return unlisted.selectExpr("doc_id", "digest AS leaf")


def _anti_join_manifest(manifest: Manifest, hashed: DataFrame) -> DataFrame:
    known_digests, _ = materialize_and_count(
        manifest.leaves.select("digest").distinct()
    )
    return hashed.join(no_broadcast(known_digests), "digest", "left_anti")


def _proof_columns(manifest: Manifest) -> list[Column | str]:
    root = lit(manifest.root).cast("string").alias("root")
    return ["doc_id", col("digest").alias("leaf"), "subroot", root, "proof"]


def _hash_rows(docs: DataFrame, layout: TreeLayout) -> DataFrame:
    columns = (
        col("doc_id").cast("long"),
        col(layout.section).cast("string"),
        layout.leaf(),
    )
    return staged(docs.select(*columns).toDF("doc_id", "section", "digest"))


def _assign_positions(nodes: DataFrame, order_by: list[str]) -> DataFrame:
    """Number each section's nodes from 0. A unique tiebreaker lets duplicates span partitions."""
    with_tiebreaker = nodes.withColumn("copy", monotonically_increasing_id())
    ranked = with_row_number(
        with_tiebreaker, ["section"], [*order_by, "copy"], "place"
    ).drop("copy")
    return materialize_and_count(ranked.withColumn("place", col("place") - 1))[0]


def _group_by_tile(nodes: DataFrame, layout: TreeLayout) -> GroupedData:
    tile = expr(f"place div {layout.arity**layout.tile_height}")
    return nodes.withColumn("tile", tile).groupBy("section", "tile")


def _build_tile(
    nodes: pa.Table, layout: TreeLayout, proof: list[dict[str, str]]
) -> Tile:
    # The first tile is either full or the section's only tile. Later tiles must match its height.
    min_height = layout.tile_height if nodes["tile"][0].as_py() else 0
    upper_siblings = [(step["left"].encode(), step["right"].encode()) for step in proof]
    return Tile(
        nodes["digest"].cast("binary").to_pylist(),
        layout.arity,
        min_height,
        upper_siblings,
    )


def _build_tiers(
    nodes: DataFrame, layout: TreeLayout
) -> tuple[list[DataFrame], DataFrame]:
    """Return the bottom-level nodes of each tier of tiles, and the root node of each section."""

    def compute_tile_root(tile_nodes: pa.Table) -> pa.Table:
        digest = _build_tile(tile_nodes.sort_by("place"), layout, []).top.decode()
        first = tile_nodes[:1]
        return pa.table(
            {"section": first["section"], "place": first["tile"], "digest": [digest]}
        )

    tiers = []
    while True:
        tiers.append(nodes)
        tile_roots = _group_by_tile(
            nodes.select("section", "place", "digest"), layout
        ).applyInArrow(compute_tile_root, _NODE_SCHEMA)
        nodes, metrics = write_with_metrics(
            staged, tile_roots, last_place=F.max("place")
        )
        if not metrics["last_place"]:
            return tiers, nodes


def _with_proofs(
    nodes: DataFrame,
    paths: DataFrame,
    layout: TreeLayout,
    **digest_fns: Callable[[Tile, pa.Table], list[bytes | None]],
) -> DataFrame:
    """Add ``subroot`` and ``proof`` to each node by extending its tile's proof from ``paths``.

    ``digest_fns`` maps extra column names to functions of a tile and its nodes.
    """
    new_fields = [
        "subroot string",
        f"proof {_PROOF_TYPE}",
        *(f"{name} string" for name in digest_fns),
    ]
    schema = StructType(
        nodes.schema.fields + StructType.fromDDL(", ".join(new_fields)).fields
    )
    schema = schema.toNullable()
    node_cols = nodes.columns
    arrow_schema = to_arrow_schema(schema)

    def build_tile_proofs(tile_nodes: pa.Table, path: pa.Table) -> pa.Table:
        if not tile_nodes.num_rows:
            return arrow_schema.empty_table()
        tile_nodes = tile_nodes.sort_by("place")
        tile = _build_tile(tile_nodes, layout, path["proof"][0].as_py())
        proof_cols = [pa.repeat(path["subroot"][0], tile_nodes.num_rows), tile.proofs()]
        extra_cols = [compute(tile, tile_nodes) for compute in digest_fns.values()]
        return pa.table(
            [*tile_nodes.select(node_cols).columns, *proof_cols, *extra_cols],
            schema=arrow_schema,
        )

    tile_paths = paths.selectExpr("section", "place AS tile", "subroot", "proof")
    cogrouped = _group_by_tile(nodes, layout).cogroup(
        tile_paths.groupBy("section", "tile")
    )
    return cogrouped.applyInArrow(build_tile_proofs, schema)
