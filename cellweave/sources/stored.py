"""Tables with atomic, idempotent writes.

Each write goes to a new numbered folder and is committed once Spark adds its ``_SUCCESS`` marker.
A table consists of its latest full write plus all later appends. A failed in-place overwrite would
leave a partial table; here a failure only leaves an uncommitted folder that readers ignore.
"""

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_extract
from pyspark.sql.types import FractionalType, IntegralType, StructType

from cellweave.plans.parallelism import repartition_by_keys
from cellweave.plans.sizes import estimate_stored_rows
from cellweave.sources.listing import TableListing, WriteFolder

Transform = Callable[[DataFrame], DataFrame]

# Size ratio between consecutive tiers, and the folder count at which a tier is compacted.
TIER_WIDTH = 8

_COMPACTED_FILE_BYTES = 32 << 20
_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_PATH_LABEL_PATTERN = r".*/\d{8,}-(?:append|full)-([^/]+)/"


def validate_path_name(name: str) -> str:
    """Validate that ``name`` is safe to use as a path component and return it."""
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must consist of letters, digits and, within, '_', '.' or '-'."
        )
    return name


def resolve_data_locations(spark: SparkSession, location: str) -> list[str]:
    """Return the active folders if ``location`` is a stored table, otherwise ``[location]``."""
    return StoredTable(spark, location, schema="").current_folders() or [location]


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast rows to ``schema``, rejecting fractional-to-integer casts, which silently truncate."""
    for target_field in schema:
        source_type = rows.schema[target_field.name].dataType
        if isinstance(source_type, FractionalType) and isinstance(
            target_field.dataType, IntegralType
        ):
            raise TypeError(
                f"{target_field.name} is stored as an integer, but holds {source_type.typeName()}."
            )
    return rows.to(schema)


@dataclass(frozen=True)
class StoredTable:
    """A table stored at ``location`` in ``format``, with ``options`` for the reader and writer.

    Appends and compactions can run concurrently, including across applications. A full write may
    overwrite a concurrent append, and must not run concurrently with another full write.

    Setting ``merge`` makes this a keyed, merge-on-read table. The function combines rows from
    multiple writes, for example by keeping the latest row per key or by summing. It must be
    associative and commutative. An append then acts as an upsert whose cost depends only on the
    appended rows.

    Every call lists the table folder again, unless a ``listings`` cache is provided.
    """

    spark: SparkSession
    location: str
    schema: str
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    merge: Transform | None = None
    # Grouping columns of ``merge``. Setting them lets a large table be merged in small tasks.
    key: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    listings: dict[str, TableListing] | None = field(
        default=None, compare=False, repr=False
    )

    def initialize(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists():
            self.replace(rows)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``, unless ``label`` has already been committed."""
        self._write(rows, "full", label)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows``, unless ``label`` has already been committed.

        For a keyed table, ``rows`` must already be merged to one row per key.
        """
        self._write(rows, "append", label)

    def reset(self) -> None:
        """Truncate the table."""
        self.replace(self._scan([]))

    def compact(self) -> None:
        """Compact all active folders into one."""
        listing = self._listing()
        if len(writes := listing.current()) > 1:
            self._merge(listing, writes)

    def compact_tiers(self, crowd: int = TIER_WIDTH) -> None:
        """Run size-tiered compaction on each tier that has at least ``crowd`` folders.

        A large folder is not rewritten until later writes add up to about its size. The folder
        count and the write amplification both grow logarithmically with table size.
        """
        listing = self._listing()
        while len(writes := listing.current()) >= crowd:
            writes_by_tier = defaultdict(list)
            for write in writes:
                writes_by_tier[
                    int(math.log(1 + listing.size(write), TIER_WIDTH))
                ].append(write)
            full_tiers = [
                tier
                for tier, tier_writes in writes_by_tier.items()
                if len(tier_writes) >= max(crowd, 2)
            ]
            if not full_tiers:
                return
            self._merge(listing, writes_by_tier[min(full_tiers)])

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return bool(self._listing().current())

    def has_write(self, label: str) -> bool:
        """Return whether a write with this label has ever been committed."""
        return self._listing().has_label(label)

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Read the current rows, applying the optional ``key_filter`` before merging."""
        locations = self.current_folders()
        rows = self._scan(locations)
        if key_filter:
            rows = key_filter(rows)
        return self._merged(rows) if self.merge and len(locations) > 1 else rows

    def read_unmerged(self) -> DataFrame:
        """Read all active writes without merging, for callers that only merge a subset of rows."""
        return self._scan(self.current_folders())

    def read_labelled(self, *labels: str) -> DataFrame:
        """Read the current rows with their ``write_label``, optionally filtered to ``labels``.

        Compaction preserves each row's label, except in keyed tables, where rows are merged.
        """
        if self.merge:
            raise ValueError("The rows of a keyed table belong to no single write.")
        listing = self._listing()
        requested_labels = set(labels)
        matching_folders = [
            listing.folder(write)
            for write in listing.current()
            if not requested_labels
            or any(
                source.label in requested_labels for source in listing.holdings(write)
            )
        ]
        rows = self._scan(matching_folders, labelled=True)
        return rows.filter(col("write_label").isin(*labels)) if labels else rows

    def read_writes(self, *labels: str) -> DataFrame:
        """Read the current rows that were written with the given labels."""
        return self.read_labelled(*labels).drop("write_label")

    def current_folders(self) -> list[str]:
        """Return the table's active folders."""
        listing = self._listing()
        return [listing.folder(write) for write in listing.current()]

    def retired_folders(self) -> list[str]:
        """Return committed folders that are obsolete and can be deleted while no job is running.

        Labels of compacted writes survive the deletion of their folders. Labels of overwritten
        writes do not, so retain an overwritten folder for as long as its write might be retried.
        """
        listing = self._listing()
        return [listing.folder(write) for write in listing.retired()]

    def _listing(self) -> TableListing:
        cache = {} if self.listings is None else self.listings
        if self.location not in cache:
            cache[self.location] = TableListing(self.spark, self.location)
        return cache[self.location]

    def _write(self, rows: DataFrame, kind: str, label: str | None) -> None:
        listing = self._listing()
        if label is None or not listing.has_label(label):
            write = listing.begin(kind, validate_path_name(label or uuid.uuid4().hex))
            self._save(
                _conform_to_schema(rows, StructType.fromDDL(self.schema)),
                listing,
                write,
            )

    def _merged(self, rows: DataFrame) -> DataFrame:
        """Apply ``merge``. Each key has at most one row per write, so there is no key skew."""
        return self.merge(
            repartition_by_keys(rows, self.key, estimate_stored_rows(rows))
            if self.key
            else rows
        )

    def _merge(self, listing: TableListing, writes: list[WriteFolder]) -> None:
        rows = self._scan(
            [listing.folder(write) for write in writes], labelled=not self.merge
        )
        if self.merge:
            rows = _conform_to_schema(
                self._merged(rows), StructType.fromDDL(self.schema)
            )
        num_files = 1 + sum(map(listing.size, writes)) // _COMPACTED_FILE_BYTES
        self._save(rows.coalesce(num_files), listing, listing.begin_merge(writes))

    def _save(self, rows: DataFrame, listing: TableListing, write: WriteFolder) -> None:
        writer = self._writer(rows).format(self.format).options(**self.options)
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        # A compaction's output folder already exists and records the writes that it supersedes.
        writer.save(
            listing.folder(write), mode="append" if write.kind == "merged" else "error"
        )
        listing.finish(write)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.partitionBy(*self.partition_by)

    def _scan(self, locations: list[str], labelled: bool = False) -> DataFrame:
        ddl = f"{self.schema}, write_label string" if labelled else self.schema
        if not locations:
            null_row_df = self.spark.range(1).selectExpr(
                f"CAST(NULL AS struct<{ddl}>) AS row"
            )
            return null_row_df.select("row.*").limit(0)
        reader = self.spark.read.schema(ddl).format(self.format).options(**self.options)

        def load(paths: str | list[str]) -> DataFrame:
            rows = reader.load(paths)
            if not labelled:
                return rows
            path_label = regexp_extract("_metadata.file_path", _PATH_LABEL_PATTERN, 1)
            return rows.withColumn("write_label", coalesce("write_label", path_label))

        if not self.partition_by:
            return load(locations)
        # Spark's partition discovery only supports one root path at a time.
        rows = reduce(DataFrame.unionByName, map(load, locations))
        return rows.select(*StructType.fromDDL(ddl).names)
