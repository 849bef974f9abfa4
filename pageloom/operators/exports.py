"""Parse, profile and validate export lines: flat JSON records that arrive without a schema.

Field names are matched to columns ignoring ASCII case. A line is *blank* if it is null or only
whitespace, a *record* if it is a single JSON object, and *bad* otherwise.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    expr,
    from_json,
    inline,
    map_entries,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType, VariantType

from pageloom.functions.expressions import text_literal, without_codegen_sql
from pageloom.functions.names import make_names_unique
from pageloom.functions.records import (
    COLUMN_TYPES,
    column_value_type,
    lowercase_keys,
    parse_record,
    value_type,
    value_type_sql,
)
from pageloom.functions.text import has_content

# Internal column names of this library, which record fields must not collide with.
_RESERVED_NAMES = """
    _page_id _version _latest _first _write _bucket _part _key_hash _row_place _unusable
    _other_entity _other__page_id _other__version
""".split()
# No known field name contains "#", so none can collide with the corrupt record column.
_STRICT_JSON_OPTIONS = {"mode": "FAILFAST", "columnNameOfCorruptRecord": "#broken"}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields``, a map of the record's values by name, or null for a blank or bad line."""
    # Use a generator so that predicate pushdown cannot duplicate the parse into later filters.
    return lines.withColumn(
        "fields", explode(array(lowercase_keys(parse_record("line_text"))))
    )


def parse_batches(lines: DataFrame) -> DataFrame:
    """Apply ``parse_lines``, keeping ``line_text`` only for bad lines to reduce storage."""
    is_bad = col("fields").isNull() & has_content("line_text")
    return parse_lines(lines).withColumn("line_text", when(is_bad, col("line_text")))


def profile_fields(lines: DataFrame, *group_keys: str) -> DataFrame:
    """Profile each field per group: its type (or ``mixed`` or ``none``) and how often it is set."""
    type_counts = (
        parse_lines(lines)
        .select(*group_keys, explode("fields").alias("field_name", "value"))
        .groupBy(*group_keys, "field_name", value_type(col("value")).alias("type"))
        .agg(F.count("*").alias("records"))
    )
    return type_counts.groupBy(*group_keys, "field_name").agg(
        expr(
            "CASE count(type) WHEN 0 THEN 'none' WHEN 1 THEN min(type) ELSE 'mixed' END"
            " AS field_type"
        ),
        expr("sum(records) AS present"),
        expr("sum(if(type IS NULL, 0, records)) AS filled"),
    )


def profile_batches(parsed: DataFrame) -> DataFrame:
    """Compute ``records``, ``bad_lines`` and ``signature`` for each ``load_id``.

    Expects the output of ``parse_batches``. The signature is the sorted list of field names and
    value types in the batch.
    """
    field_counts = (
        parsed.selectExpr(
            "load_id",
            "fields IS NOT NULL AS is_record",
            "line_text IS NOT NULL AS is_bad",
            "posexplode_outer(fields) AS (place, name, value)",
        )
        .groupBy("load_id", "name", value_type(col("value")).alias("type"))
        .agg(
            expr("count_if(coalesce(place, 0) = 0 AND is_record) AS records"),
            expr("count_if(is_bad) AS bad_lines"),
        )
    )
    fields_sql = "collect_list(struct(name, type)) FILTER (WHERE type IS NOT NULL)"
    return field_counts.groupBy("load_id").agg(
        expr("sum(records) AS records"),
        expr("sum(bad_lines) AS bad_lines"),
        expr(f"sort_array({fields_sql}) AS signature"),
    )


def record_name(column: StructField) -> str:
    """Return the name of the record field that populates a column."""
    return column.metadata.get("record_name", column.name.encode().lower().decode())


def get_record_types(schema: StructType) -> dict[str, str]:
    """Return the type that the schema expects for each record field."""
    return {
        record_name(column): column_value_type(column.dataType) for column in schema
    }


def add_columns(schema: StructType, field_types: Mapping[str, str]) -> StructType:
    """Extend the schema with a column for each field in ``field_types``.

    Spark's case-insensitive column resolution goes beyond ASCII, so a column may need a different
    name from its source field. The field name is kept in the column metadata.
    """
    return _extend_schema(
        schema, [(name, name, type_name) for name, type_name in field_types.items()]
    )


def add_typed_columns(
    schema: StructType, field_types: Mapping[str, Collection[str]]
) -> StructType:
    """Extend the schema so that it has a column for each field and each of its types.

    A field's first type uses the plain name, and later types get a suffix, as in ``size_text``.
    """
    existing = {
        (record_name(column), column_value_type(column.dataType)) for column in schema
    }
    seen_names = {name for name, _ in existing}
    new_columns = []
    for name, type_names in field_types.items():
        for type_name in sorted(type_names):
            if (name, type_name) not in existing:
                new_columns.append(
                    (
                        f"{name}_{type_name}" if name in seen_names else name,
                        name,
                        type_name,
                    )
                )
                seen_names.add(name)
    return _extend_schema(schema, new_columns)


def names_of_several_types(schema: StructType) -> set[str]:
    """Return the field names that map to more than one column."""
    return {
        name for name, count in Counter(map(record_name, schema)).items() if count > 1
    }


def records_to_rows(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Convert the records in parsed lines to rows of ``schema``, with each line's ``load_id``."""
    multi_type_names = names_of_several_types(schema)
    value_exprs = (
        _value_sql(column, record_name(column) in multi_type_names) for column in schema
    )
    return _project_to_schema(parsed.filter("fields IS NOT NULL"), value_exprs, schema)


def parse_with_known_types(
    lines: DataFrame,
    schema: StructType,
    field_types: Mapping[str, Collection[str]],
    source_names: Iterable[str],
) -> DataFrame:
    """Fast path of ``records_to_rows`` for lines that are all records with known ``field_types``.

    Field names must use the casing in ``source_names``, or be lowercase if not listed there. The
    parser can then write each value directly to its column, avoiding per-column lookups that are
    quadratic in the number of columns. A malformed line raises an error.
    """
    multi_type_names = names_of_several_types(schema)
    column_types = {record_name(c): c.dataType for c in schema}
    source_name_map = {name.encode().lower().decode(): name for name in source_names}
    json_schema, aliases = StructType(), {}
    for index, (name, type_names) in enumerate(field_types.items()):
        types_match = {COLUMN_TYPES[t].simpleString() for t in type_names} == {
            column_types[name].simpleString()
        }
        data_type = (
            column_types[name]
            if types_match and name not in multi_type_names
            else VariantType()
        )
        json_schema.add(source_name_map.get(name, name), data_type)
        aliases[name] = f"c{index}"

    def column_sql(column: StructField) -> str:
        name = record_name(column)
        if name == "load_id":
            return without_codegen_sql(name)
        return (
            _cast_sql(aliases[name], column, name in multi_type_names)
            if name in aliases
            else "NULL"
        )

    fields = inline(array(from_json("line_text", json_schema, _STRICT_JSON_OPTIONS)))
    parsed = lines.select("load_id", fields).toDF("load_id", *aliases.values())
    # These projections collapse into the writer's, whereas a generator would copy each row twice.
    return (
        parsed.selectExpr(*map(column_sql, schema))
        .toDF(*schema.names)
        .to(schema.toNullable())
    )


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Convert each non-blank line to a row of ``schema`` with a trailing ``_unusable`` column.

    ``_unusable`` is null for a valid record. Otherwise it holds the line and a ``reason``:
    ``bad_line``, or ``mistyped`` if a value's type does not match its column.
    """
    pairs = ", ".join(
        f"{text_literal(name)}, '{t}'" for name, t in get_record_types(schema).items()
    )
    expected_types = expr(f"map({pairs})")
    has_type_mismatch = exists(
        map_entries("fields"),
        lambda field: value_type(field["value"]) != expected_types[field["key"]],
    )
    reason = when(col("fields").isNull(), "bad_line").when(
        has_type_mismatch, "mistyped"
    )
    error_details = when(
        reason.isNotNull(), struct(*lines.columns, reason.alias("reason"))
    )
    validated = parse_lines(lines.filter(has_content("line_text"))).withColumn(
        "_unusable", error_details
    )
    return validated.selectExpr(*map(_value_sql, schema), "_unusable").toDF(
        *schema.names, "_unusable"
    )


def infer_typed_rows(lines: DataFrame) -> DataFrame:
    """Infer a schema and return all records as one typed table.

    Fields with mixed types or no type fall back to text.
    """
    profile = (
        profile_fields(lines).filter("field_name != 'load_id'").orderBy("field_name")
    )
    field_types = {
        row.field_name: row.field_type if row.field_type in COLUMN_TYPES else "text"
        for row in profile.collect()
    }
    return records_to_rows(
        parse_lines(lines), add_columns(lines.select("load_id").schema, field_types)
    )


def _extend_schema(
    schema: StructType, columns: list[tuple[str, str, str]]
) -> StructType:
    """Append columns, each given as a (preferred name, record field name, type) tuple."""
    names = make_names_unique(
        (preferred for preferred, *_ in columns), [*schema.names, *_RESERVED_NAMES]
    )
    new_columns = [
        StructField(name, COLUMN_TYPES[type_name], metadata={"record_name": field_name})
        for name, (_, field_name, type_name) in zip(names, columns)
    ]
    return StructType([*schema, *new_columns])


def _project_to_schema(
    parsed: DataFrame, value_exprs: Iterable[str], schema: StructType
) -> DataFrame:
    row = expr(f"struct({', '.join(value_exprs)})").cast(schema.toNullable())
    # The optimizer takes quadratic time on a projection with many computed columns. Emitting the
    # same columns from a generator avoids this.
    return parsed.select(inline(array(row)))


def _value_sql(column: StructField, own_type_only: bool = False) -> str:
    name = record_name(column)
    if name == "load_id":
        return without_codegen_sql(name)
    return _cast_sql(f"fields[{text_literal(name)}]", column, own_type_only)


def _cast_sql(value: str, column: StructField, own_type_only: bool) -> str:
    cast = f"try_cast({value} AS {column.dataType.simpleString()})"
    if not own_type_only:
        return cast
    return f"if({value_type_sql(value)} = '{column_value_type(column.dataType)}', {cast}, NULL)"
