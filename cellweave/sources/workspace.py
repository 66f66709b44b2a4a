"""Directory layout of the workspace where jobs store their output."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from cellweave.sources.listing import TableListing
from cellweave.sources.matrices import MatrixStore
from cellweave.sources.sorted_tables import SortedTable
from cellweave.sources.stored import StoredTable, validate_path_name


@dataclass(frozen=True)
class Workspace:
    """A root folder for matrices, tables and stream checkpoints on any Hadoop file system."""

    spark: SparkSession
    location: str
    listings: dict[str, TableListing] | None = field(
        default=None, compare=False, repr=False
    )

    def listed_once(self) -> "Workspace":
        """Return a copy of this workspace that caches table listings, for write-heavy jobs.

        Once a table's listing is cached, the job sees its own writes but not those of other jobs.
        """
        return replace(self, listings={})

    def matrices(
        self,
        format: str = "parquet",
        value_type: str = "long",
        options: Mapping[str, str] | None = None,
    ) -> MatrixStore:
        """Return the matrix store for a file format and value type ('long' or 'double')."""
        location = f"{self.location}/matrices/{validate_path_name(f'{format.lower()}-{value_type}')}"
        store_kwargs = {"options": options or {}, "listings": self.listings}
        return MatrixStore(self.spark, location, format, value_type, **store_kwargs)

    def trial_matrices(self) -> MatrixStore:
        """Return the store for per-trial matrices, keyed by ``trial_id``."""
        location = f"{self.location}/trial_matrices"
        return replace(self.matrices(), location=location, by=("trial_id",))

    def table(self, name: str, schema: str, **table_kwargs) -> StoredTable:
        """Return a ``StoredTable``; ``table_kwargs`` sets its optional fields."""
        location = self.table_location(name)
        return StoredTable(
            self.spark, location, schema, listings=self.listings, **table_kwargs
        )

    def sorted_table(self, name: str, schema: str, **table_kwargs) -> SortedTable:
        """Return a ``SortedTable`` for key lookups; ``table_kwargs`` sets its optional fields."""
        location = self.table_location(name)
        return SortedTable(
            self.spark, location, schema, listings=self.listings, **table_kwargs
        )

    def table_location(self, name: str) -> str:
        """Return the path of a stored table."""
        return f"{self.location}/{validate_path_name(name)}"

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Store a job's rejected rows, overwriting those from its previous run."""
        self._quarantine_table(name, rejected_df.schema.toDDL()).replace(rejected_df)

    def clear_quarantine(self, name: str, schema: str) -> None:
        """Truncate a quarantine table after a clean run. No-op if it is missing or empty."""
        table = self._quarantine_table(name, schema)
        if table.exists() and not table.read().isEmpty():
            table.reset()

    def quarantined(self, name: str, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from a quarantine table."""
        return self._quarantine_table(name, schema).read()

    def checkpoint_location(self, stream_name: str) -> str:
        """Return the checkpoint path of a streaming query."""
        return f"{self.location}/checkpoints/{validate_path_name(stream_name)}"

    def _quarantine_table(self, name: str, schema: str) -> StoredTable:
        return self.table(f"quarantined_{name}", schema)
