"""Helpers for flat JSON records whose schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    map_entries,
    map_from_entries,
    schema_of_variant,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from pageloom.functions.expressions import deduplicate_by_name
from pageloom.functions.json_text import parse_object
from pageloom.functions.text import ascii_lower

# JSON value types, mapped to the Spark types used to store them.
COLUMN_TYPES = {
    "text": StringType(),
    "number": DoubleType(),
    "flag": BooleanType(),
    "list": ArrayType(StringType()),
    "object": MapType(StringType(), StringType()),
}
# Prefixes of Spark's variant type names, mapped to the non-numeric value types above.
_VARIANT_TYPES = {
    "STRING": "text",
    "BOOLEAN": "flag",
    "ARRAY": "list",
    "OBJECT": "object",
}


def parse_record(line: str) -> Column:
    """Parse a JSON line into a map of variants, preserving key order; null if malformed."""
    return parse_object(line, "map<string, variant>")


def lowercase_keys(record: Column) -> Column:
    """Lowercase a record's keys (ASCII only), keeping the last entry when keys collide."""
    entries = transform(
        map_entries(record),
        lambda entry: struct(ascii_lower(entry["key"]).alias("name"), entry["value"]),
    )
    return map_from_entries(deduplicate_by_name(entries))


def value_type(value: Column) -> Column:
    """Return the ``COLUMN_TYPES`` key for a variant value, or null for a JSON null."""
    variant_schema = schema_of_variant(value)
    type_expr = when(variant_schema == "VOID", None)
    for prefix, name in _VARIANT_TYPES.items():
        type_expr = type_expr.when(variant_schema.startswith(prefix), name)
    return type_expr.when(variant_schema.isNotNull(), "number")


def value_type_sql(value: str) -> str:
    """Build the SQL equivalent of ``value_type``."""
    cases = " ".join(
        f"WHEN '{prefix}' THEN '{name}'" for prefix, name in _VARIANT_TYPES.items()
    )
    variant_type = (
        f"coalesce(substring_index(schema_of_variant({value}), '<', 1), 'VOID')"
    )
    return f"CASE {variant_type} {cases} WHEN 'VOID' THEN NULL ELSE 'number' END"


def column_value_type(data_type: DataType) -> str:
    """Return the ``COLUMN_TYPES`` key for the JSON values of a stored column's data type."""
    if isinstance(data_type, NumericType):
        return "number"
    if isinstance(data_type, BooleanType):
        return "flag"
    if isinstance(data_type, ArrayType):
        return "list"
    if isinstance(data_type, (MapType, StructType)):
        return "object"
    return "text"
