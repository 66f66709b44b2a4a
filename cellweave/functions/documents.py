"""Parsing and serialization of JSON documents that each describe one matrix cell."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    get,
    lit,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Maps entry column names to JSON field names.
FIELDS = {"row_idx": "row", "col_idx": "col", "val": "val"}

# Document type of a matrix cell.
CELL_TYPE = "elem"


def cell_id(id_base: int) -> Column:
    """Build the ``row-col`` id of an entry, with indices starting at ``id_base`` (0 or 1)."""
    offset = 1 - id_base
    return concat_ws("-", col("row_idx") - offset, col("col_idx") - offset)


def cell_document() -> Column:
    """Serialize an entry to a JSON string."""
    return to_json(struct(*(col(name).alias(field) for name, field in FIELDS.items())))


def parse_document(text: Column) -> Column:
    """Parse text containing exactly one JSON object, returning null for anything else.

    Read the result with ``get_integer_field`` and ``get_string_field``. Spark's parser stops after
    the first value and ignores trailing content. To detect this, the text is wrapped in an array
    with its own hash as a sentinel, which is the second element only if the text was fully parsed.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    fully_parsed = F.filter(
        array(wrapped),
        lambda parsed: try_variant_get(parsed, "$[1]", "long") == sentinel,
    )
    return when(text.rlike(r"^\s*\{"), get(fully_parsed, 0))


def _get_typed_field(document: Column, path: str, sql_type: str) -> Column:
    json_path = f"$[0].{path}"
    actual_type = schema_of_variant(try_variant_get(document, json_path, "variant"))
    return when(actual_type == sql_type, try_variant_get(document, json_path, sql_type))


def get_integer_field(document: Column, path: str) -> Column:
    """Return the field if it is an unquoted 64-bit integer (no fraction or exponent), else null."""
    return _get_typed_field(document, path, "BIGINT")


def get_string_field(document: Column, path: str) -> Column:
    """Return the field if it is a JSON string, else null."""
    return _get_typed_field(document, path, "STRING")


def get_entry_fields(document: Column) -> dict[str, Column]:
    """Extract ``row_idx``, ``col_idx`` and ``val`` from a parsed cell document."""
    return {name: get_integer_field(document, field) for name, field in FIELDS.items()}
