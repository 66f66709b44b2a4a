"""Matrices stored as documents ``{id, row, col, val}``, one per entry."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellweave.functions.documents import FIELDS, cell_id
from cellweave.sources.listing import TableListing
from cellweave.sources.operands import is_file_format
from cellweave.sources.stored import StoredTable, validate_path_name

_COLUMN_TO_STORED_FIELD = {"doc_id": "id", **FIELDS}
_STORED_FIELD_TO_COLUMN = {
    stored: column for column, stored in _COLUMN_TO_STORED_FIELD.items()
}


def to_documents(entries: DataFrame, id_base: int = 1) -> DataFrame:
    """Add a ``doc_id`` column. By convention, operand IDs are 0-based and product IDs 1-based."""
    return entries.select(cell_id(id_base).alias("doc_id"), col("*"))


def _document_schema(value_type: str) -> str:
    return f"id string, row long, col long, val {value_type}"


def read_matrix(
    spark: SparkSession,
    location: str,
    format: str = "json",
    value_type: str = "long",
    **options,
) -> DataFrame:
    """Read cell documents from any Spark data source, such as a document store connector."""
    reader = (
        spark.read.schema(_document_schema(value_type))
        .format(format)
        .options(**options)
    )
    return reader.load(location).withColumnsRenamed(_STORED_FIELD_TO_COLUMN)


def write_matrix(
    entries: DataFrame,
    location: str,
    format: str = "json",
    id_base: int = 1,
    mode: str = "errorifexists",
    **options,
) -> None:
    """Write entries as cell documents to any Spark data source, using the given save ``mode``."""
    _to_stored_documents(entries, id_base).write.format(format).mode(mode).options(
        **options
    ).save(location)


def _to_stored_documents(entries: DataFrame, id_base: int) -> DataFrame:
    return to_documents(entries.select(*FIELDS), id_base).withColumnsRenamed(
        _COLUMN_TO_STORED_FIELD
    )


@dataclass(frozen=True)
class MatrixSink:
    """A sink for one matrix in any Spark data source. ``options`` are passed to the writer.

    File formats use a ``StoredTable``: each write replaces the whole matrix without deleting files.
    Connectors use Spark's save ``mode``, so existing data is replaced only in 'overwrite' mode.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    mode: str = "errorifexists"
    listings: dict[str, TableListing] | None = field(
        default=None, compare=False, repr=False
    )

    @property
    def is_atomic(self) -> bool:
        """Whether an interrupted write is guaranteed to leave the previous matrix intact."""
        return is_file_format(self.format)

    def write(self, entries: DataFrame, id_base: int = 1) -> None:
        """Write entries as cell documents."""
        documents = _to_stored_documents(entries, id_base)
        if self.is_atomic:
            table_args = (
                entries.sparkSession,
                self.location,
                documents.schema.toDDL(),
                self.format,
            )
            StoredTable(
                *table_args, options=self.options, listings=self.listings
            ).replace(documents)
        else:
            writer = documents.write.format(self.format).options(**self.options)
            writer.mode(self.mode).save(self.location)


@dataclass(frozen=True)
class MatrixStore:
    """Named matrices under ``location``, each stored in its own folder and overwritten in full.

    ``by`` lists the 64-bit key columns used when each name holds multiple matrices.
    ``options`` and ``listings`` are passed to ``StoredTable``.
    """

    spark: SparkSession
    location: str
    format: str = "json"
    value_type: str = "long"
    by: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    listings: dict[str, TableListing] | None = field(
        default=None, compare=False, repr=False
    )

    def __post_init__(self):
        if not is_file_format(self.format):
            raise ValueError(
                f"A store keeps files, and {self.format!r} is no file format."
            )

    def replace(self, name: str, entries: DataFrame, id_base: int = 0) -> None:
        """Overwrite the named matrix with ``entries``."""
        self.replace_documents(
            name, to_documents(entries.select(*self.by, *FIELDS), id_base)
        )

    def replace_documents(self, name: str, documents: DataFrame) -> None:
        """Overwrite the named matrix with entries that already have a ``doc_id``."""
        self.table(name).replace(documents.withColumnsRenamed(_COLUMN_TO_STORED_FIELD))

    def sink(self, name: str) -> MatrixSink:
        """Return a sink that writes a job's product to the named matrix."""
        location = self.table(name).location
        return MatrixSink(location, self.format, self.options, listings=self.listings)

    def reset(self, name: str) -> None:
        """Truncate the named matrix."""
        self.table(name).reset()

    def read(self, name: str) -> DataFrame:
        """Return the matrix's entries with their ``doc_id``, or no rows if it was never written."""
        return self.table(name).read().withColumnsRenamed(_STORED_FIELD_TO_COLUMN)

    def table(self, name: str) -> StoredTable:
        """Return the ``StoredTable`` backing the named matrix."""
        schema = ", ".join(
            [*(f"{key} long" for key in self.by), _document_schema(self.value_type)]
        )
        table_args = f"{self.location}/{validate_path_name(name)}", schema, self.format
        return StoredTable(
            self.spark, *table_args, options=self.options, listings=self.listings
        )
