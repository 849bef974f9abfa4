"""Conform workbooks to the template when owners have changed table or column name spellings.

A table matches a template table if their names are equal after trimming and ignoring ASCII case.
Each declared column is then mapped to a property of the same kind, so no value is cast, using the
first rule below that matches. Within a rule the last property wins, even if its value is null.

- ``exact``: the property name, after standard column name cleaning, equals the column name.
- ``spelling``: as ``exact``, but trimming first and ignoring ASCII case.
- ``title``: the column and the property are both the table's title, regardless of name.

The template is embedded in the query plan, so conforming is a single projection with no join and
one parse per page.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    map_keys,
    struct,
    transform,
    try_element_at,
    when,
)

from pageloom.functions.expressions import bind_once, quote, text_literal
from pageloom.functions.names import SYSTEM_COLUMNS, clean_property_name
from pageloom.functions.properties import (
    PROPERTY_KINDS,
    SLOT_TYPES,
    decode_property,
    parse_properties,
    supported_properties,
)
from pageloom.functions.text import ITEM_SEPARATOR, ascii_lower, trim
from pageloom.model import Field
from pageloom.operators.pages import SYSTEM_COLUMNS_SQL, typed_columns_sql

DeclaredTables = Mapping[str, Sequence[Field]]

_DECLARED_TYPE = (
    "struct<table_name: string, declared: array<struct<name: string, kind: string>>>"
)


def collect_declared_tables(entity_columns: DataFrame) -> DeclaredTables:
    """Collect the fields of each template table to the driver.

    This is schema metadata, so its size is bounded by the template.
    """
    tables = defaultdict(list)
    for row in sorted(set(entity_columns.collect()), key=lambda row: row.column_name):
        tables[row.table_name].append(
            Field(row.column_name, row.kind, dropped=row.dropped)
        )
    return dict(tables)


def conform_pages(pages: DataFrame, tables: DeclaredTables) -> DataFrame:
    """Decode raw pages into silver rows with template names, usable by any downstream step.

    The stored name becomes ``source_table``, and ``table_name`` is null if no table matches. Along
    with ``cells``, each page has ``matches`` (the ``matched_by`` and ``found_name`` of each
    declared column) and its ``unmatched`` property names. An unparseable page matches no columns.
    """
    cases = " ".join(
        f"WHEN {text_literal(name.encode().lower().decode())} THEN {_declared_sql(name, fields)}"
        for name, fields in tables.items()
    )
    page_columns = ["source_table", "page_id", *SYSTEM_COLUMNS[1:]]
    matched_pages = (
        pages.withColumnRenamed("table_name", "source_table")
        .withColumn("spelling", ascii_lower(trim("source_table")))
        .selectExpr(
            *page_columns, "properties", f"inline(array(CASE spelling {cases} END))"
        )
    )
    parsed = when(isnotnull("table_name"), parse_properties(*PROPERTY_KINDS))
    # Use a generator so that predicate pushdown cannot duplicate the parse into later filters.
    return matched_pages.select(
        "table_name",
        *page_columns,
        inline(array(bind_once(parsed, _conform_properties))),
    )


def build_typed_table(
    conformed: DataFrame, table_name: str, fields: Sequence[Field]
) -> DataFrame:
    """Build one template table with its system columns, non-dropped columns and match metadata."""
    kept_fields = [column for column in fields if not column.dropped]
    pages = conformed.filter(col("table_name") == table_name)
    return pages.selectExpr(
        *SYSTEM_COLUMNS_SQL, *typed_columns_sql(kept_fields), "source_table", "matches"
    )


def unpivot_table(
    table: DataFrame, table_name: str, fields: Sequence[Field]
) -> DataFrame:
    """Unpivot the output of ``build_typed_table`` to one row per page and column.

    Each value is stored in ``text_value``, ``number_value`` or ``flag_value`` based on its kind.
    """

    def entry_sql(column: Field) -> str:
        slot, value = PROPERTY_KINDS[column.kind].slot, quote(column.name)
        if slot == "items":
            slot, value = "text", f"array_join({value}, '{ITEM_SEPARATOR}', '')"
        values = (
            f"{SLOT_TYPES[name]}({value if name == slot else 'NULL'}) AS {name}_value"
            for name in ("text", "number", "flag")
        )
        return (
            f"struct({text_literal(column.name)} AS column_name, {', '.join(values)})"
        )

    entries = ", ".join(entry_sql(column) for column in fields if not column.dropped)
    page_columns = ("source_table", "id AS page_id", "workbook_id", "matches")
    return table.selectExpr(*page_columns, f"inline(array({entries}))").selectExpr(
        *(
            "source_table",
            "page_id",
            "column_name",
            f"{text_literal(table_name)} AS table_name",
        ),
        "workbook_id",
        "matches[column_name].matched_by AS matched_by",
        "matches[column_name].found_name AS found_name",
        *("text_value", "number_value", "flag_value"),
    )


def build_name_match_report(conformed: DataFrame) -> DataFrame:
    """Count the ``pages`` per workbook on which each name was remapped or unmatched (``none``).

    Each row describes a ``table`` name, a declared ``column``, or a ``property`` that matched no
    column. Exact matches are excluded.
    """
    findings_sql = """concat(
        array(named_struct(
            'about', 'table', 'column_name', string(NULL), 'found_name', source_table,
            'matched_by', CASE WHEN table_name IS NULL THEN 'none'
                               WHEN table_name = source_table THEN 'exact' ELSE 'spelling' END)),
        coalesce(transform(map_entries(matches), found -> named_struct(
            'about', 'column', 'column_name', found.key, 'found_name', found.value.found_name,
            'matched_by', found.value.matched_by)), array()),
        coalesce(transform(unmatched, name -> named_struct(
            'about', 'property', 'column_name', string(NULL), 'found_name', name,
            'matched_by', 'none')), array()))"""
    findings = conformed.selectExpr(
        "workbook_id", "source_table", "table_name", f"inline({findings_sql})"
    )
    by_name = findings.filter("matched_by != 'exact'").groupBy(*findings.columns)
    return by_name.agg(count("*").alias("pages"))


def _declared_sql(table_name: str, fields: Sequence[Field]) -> str:
    columns = ", ".join(
        f"struct({text_literal(field.name)}, '{field.kind}')" for field in fields
    )
    return f"CAST(struct({text_literal(table_name)}, array({columns})) AS {_DECLARED_TYPE})"


def _conform_properties(properties: Column) -> Column:
    """Return a struct of the ``cells``, ``matches`` and ``unmatched`` names of a parsed page."""
    candidates = transform(
        supported_properties(properties),
        lambda entry: struct(
            entry["spelling"].alias("found_name"),
            entry["name"].alias("exact"),
            ascii_lower(clean_property_name(trim(entry["spelling"]))).alias("loose"),
            decode_property(entry["property"]).alias("cell"),
        ),
    )
    column_matches = bind_once(
        candidates,
        lambda bound: transform(
            "declared", lambda column: _match_column(bound, column)
        ),
    )

    def build_result(matches: Column) -> Column:
        match_metadata = transform(matches, lambda match: match.dropFields("cell"))
        return struct(
            map_from_arrays("declared.name", matches["cell"]).alias("cells"),
            map_from_arrays("declared.name", match_metadata).alias("matches"),
            array_except(map_keys(properties), matches["found_name"]).alias(
                "unmatched"
            ),
        )

    return bind_once(column_matches, build_result)


def _match_column(candidates: Column, column: Column) -> Column:
    """Match a declared column and return its ``matched_by``, ``found_name`` and ``cell``."""
    rules = {
        "exact": lambda candidate: candidate["exact"] == column["name"],
        "spelling": lambda candidate: candidate["loose"] == ascii_lower(column["name"]),
        "title": lambda candidate: column["kind"] == "title",
    }
    same_kind = F.filter(
        candidates, lambda candidate: candidate["cell"]["kind"] == column["kind"]
    )

    def build_match(rule: str, name: Column, cell: Column) -> Column:
        matched_by = lit(rule).alias("matched_by")
        return struct(matched_by, name.alias("found_name"), cell.alias("cell"))

    def apply_rule(rule: str) -> Column:
        matching = F.filter(same_kind, rules[rule])
        matches = transform(
            matching, lambda x: build_match(rule, x["found_name"], x["cell"])
        )
        return try_element_at(matches, lit(-1))

    return coalesce(*map(apply_rule, rules), build_match("none", lit(None), lit(None)))
