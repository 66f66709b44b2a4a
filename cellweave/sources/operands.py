"""Read matrices, including externally produced ones, with an explicit schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when
from pyspark.sql.types import DecimalType, IntegralType, NumericType

from cellweave.functions.documents import FIELDS
from cellweave.plans.scratch import write_with_metrics, staged
from cellweave.sources.stored import resolve_data_locations

_TEXT_FORMATS = ("csv", "json", "xml")
_COLUMNAR_FORMATS = ("orc", "parquet")
_DOCUMENT_FIELDS = ("id", *FIELDS.values())

Source = str | list[str]


def is_file_format(format: str) -> bool:
    """Return whether a data source is one of Spark's file formats rather than a connector."""
    return format.lower() in (*_TEXT_FORMATS, *_COLUMNAR_FORMATS, "avro")


def read_entries(
    spark: SparkSession,
    source: Source,
    format: str = "parquet",
    value_type: str = "long",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read matrix entries from an entry table, a source of cell documents, or a stored matrix.

    Text formats are parsed once with an explicit schema. A record that is malformed or has a type
    mismatch is returned with null fields and its original text in ``raw``, regardless of the other
    records. A text source raises only if it is non-empty and has no valid entry. CSV without a
    header is read as id, row, col and val.

    Other sources provide their own schema, which is only validated: missing fields raise, as do
    real values declared as 'long'. All formats except Parquet and ORC are staged in the shared
    folder as they are scanned, so the result is cheap to read again.
    """
    if is_file_format(format) and isinstance(source, str):
        source = resolve_data_locations(spark, source)
    reader = spark.read.format(format).options(**options or {})
    format_name = format.lower()
    if format_name in _TEXT_FORMATS:
        return _parse_once(
            reader,
            source,
            _resolve_text_fields(reader, source, format_name, options),
            value_type,
        )
    entries = _read_validated(
        reader, source, value_type, declare=format_name in _COLUMNAR_FORMATS
    )
    entries = entries if format_name in _COLUMNAR_FORMATS else staged(entries)
    return entries.selectExpr("*", "string(NULL) AS raw")


def _resolve_text_fields(
    reader: DataFrameReader,
    source: Source,
    format_name: str,
    options: Mapping[str, str] | None,
) -> list[str]:
    """Return the schema's field names. CSV fields are positional, so use the header if present."""
    if format_name != "csv":
        return [*_DOCUMENT_FIELDS, "row_idx", "col_idx"]
    normalized_options = {
        (name.lower(), str(value).lower()) for name, value in (options or {}).items()
    }
    if ("header", "true") in normalized_options:
        return reader.option("inferSchema", False).load(source).columns
    return list(_DOCUMENT_FIELDS)


def _parse_once(
    reader: DataFrameReader, source: Source, field_names: list[str], value_type: str
) -> DataFrame:
    types = dict.fromkeys([*FIELDS, *FIELDS.values()], "long") | {"val": value_type}
    ddl_fields = [
        f"`{name.replace('`', '``')}` {types.get(name, 'string')}"
        for name in field_names
    ]
    reader = reader.schema(", ".join([*ddl_fields, "_unreadable string"]))
    records = reader.option("columnNameOfCorruptRecord", "_unreadable").load(source)

    def extract_field(column: str) -> Column:
        source_cols = [name for name in (column, FIELDS[column]) if name in field_names]
        value = coalesce(*source_cols, lit(None).cast(types[column]))
        return when(isnull("_unreadable"), value).alias(column)

    entries, metrics = write_with_metrics(
        staged,
        records.select(*map(extract_field, FIELDS), col("_unreadable").alias("raw")),
        any_entry=expr(
            f"bool_or({' AND '.join(f'{name} IS NOT NULL' for name in FIELDS)})"
        ),
    )
    if metrics["any_entry"] is False:
        raise ValueError(
            f"No record of {source} has a row, a column and a {value_type} value."
        )
    return entries


def _read_validated(
    reader: DataFrameReader, source: Source, value_type: str, declare: bool
) -> DataFrame:
    """Validate the source schema, then read the entries.

    Without validation, missing fields would be read as nulls and yield an empty matrix.
    """
    df = reader.load(source)
    layouts = (list(FIELDS), list(FIELDS.values()))
    field_names = next(
        (names for names in layouts if set(names) <= set(df.columns)), None
    )
    if not field_names:
        raise ValueError(
            f"{source} has neither row_idx, col_idx, val nor row, col, val."
        )

    target_types = dict(zip(field_names, ("long", "long", value_type)))
    source_types = {name: df.schema[name].dataType for name in field_names}
    for name, dtype in source_types.items():
        if not isinstance(
            dtype, IntegralType if target_types[name] == "long" else NumericType
        ):
            raise TypeError(
                f"{name} must be {target_types[name]}, but {source} has {dtype.typeName()}."
            )
    if declare:
        schema = ", ".join(
            f"{name} {_get_widest_type(dtype)}" for name, dtype in source_types.items()
        )
        df = reader.schema(schema).load(source)
    return df.selectExpr(
        *(f"CAST({name} AS {target_types[name]})" for name in field_names)
    ).toDF(*FIELDS)


def _get_widest_type(dtype: NumericType) -> str:
    """Return the widest type that ``dtype`` can be read as.

    File readers widen integers and floats, but do not convert between numeric type families.
    """
    if isinstance(dtype, DecimalType):
        return dtype.simpleString()
    return "long" if isinstance(dtype, IntegralType) else "double"
