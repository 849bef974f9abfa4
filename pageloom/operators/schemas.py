"""Infer table schemas and detect schema drift, since each owner can modify their own copy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_entries,
    size,
    struct,
    transform,
    when,
)

from pageloom.functions.expressions import bind_once, literal_map
from pageloom.functions.names import (
    GOLD_SUFFIXES,
    SYSTEM_COLUMNS,
    clean_property_name,
    sanitize_name_column,
    table_token_column,
    make_names_unique,
)
from pageloom.functions.properties import (
    PROPERTY_KINDS,
    SLOT_TYPES,
    discovered_value_sql,
    has_value,
    parse_properties,
    supported_properties,
)
from pageloom.functions.text import ascii_lower, join_items
from pageloom.model import Template
from pageloom.operators.joins import skew_join
from pageloom.operators.pages import (
    SYSTEM_COLUMNS_SQL,
    explode_cells,
    explode_properties,
)
from pageloom.template import TEMPLATE


@dataclass(frozen=True, order=True)
class DiscoveredColumn:
    """A column found in the data, with the cell slots that its kinds populate."""

    table_name: str
    name: str
    slots: frozenset[str]


def count_property_usage(pages: DataFrame) -> DataFrame:
    """Count raw pages and workbooks per table, column name and kind, supported or not."""
    properties = transform(
        map_entries(parse_properties()),
        lambda entry: struct(
            clean_property_name(entry["key"]).alias("column_name"),
            entry["value"]["type"].alias("kind"),
        ),
    )
    return (
        pages.select("table_name", "workbook_id", inline(array_distinct(properties)))
        .withColumn(
            "supported", coalesce(col("kind").isin(*PROPERTY_KINDS), lit(False))
        )
        .groupBy("table_name", "column_name", "kind", "supported")
        .agg(
            count("*").alias("pages"), count_distinct("workbook_id").alias("workbooks")
        )
    )


def count_property_spellings(pages: DataFrame) -> DataFrame:
    """Count the raw pages that derive a column from each spelling of a property name."""
    return (
        explode_properties(pages, *PROPERTY_KINDS)
        .groupBy("table_name", col("spelling").alias("property_name"), "column_name")
        .agg(count("*").alias("pages"))
    )


def summarize_column_kinds(silver: DataFrame) -> DataFrame:
    """Return the sorted ``kinds`` and the number of ``filled_pages`` per table and column."""
    by_kind = (
        explode_cells(silver)
        .groupBy("table_name", "column_name", "cell.kind")
        .agg(count_if(has_value(col("cell"))).alias("filled_pages"))
    )
    return by_kind.groupBy("table_name", "column_name").agg(
        expr("sort_array(collect_list(kind)) AS kinds"),
        expr("sum(filled_pages) AS filled_pages"),
    )


def infer_table_schemas(silver: DataFrame) -> DataFrame:
    """Infer one type per table and column, falling back to string on a type conflict."""
    type_by_kind = literal_map(
        {name: SLOT_TYPES[kind.slot] for name, kind in PROPERTY_KINDS.items()}
    )
    types = array_distinct(transform("kinds", lambda kind: type_by_kind[kind]))
    has_conflict = size(types) > 1
    return summarize_column_kinds(silver).select(
        "table_name",
        "column_name",
        join_items("kinds").alias("kinds"),
        when(has_conflict, "string").otherwise(types[0]).alias("silver_type"),
        has_conflict.alias("type_conflict"),
        "filled_pages",
    )


def discover_columns(silver: DataFrame) -> list[DiscoveredColumn]:
    """List all columns of all tables, sorted by name. Only names and kinds reach the driver."""
    return sorted(
        DiscoveredColumn(
            row.table_name,
            row.column_name,
            frozenset(PROPERTY_KINDS[k].slot for k in row.kinds),
        )
        for row in summarize_column_kinds(silver).drop("filled_pages").collect()
    )


def flatten_discovered(silver: DataFrame, table_name: str) -> DataFrame:
    """Flatten one table across all workbooks, using the union of their columns.

    Columns with conflicting types become strings. Names that collide case-insensitively get a
    numeric suffix. ``silver`` is read twice, so it should be materialized first.
    """
    pages = silver.filter(col("table_name") == table_name)
    discovered = discover_columns(pages)
    names = make_names_unique((column.name for column in discovered), SYSTEM_COLUMNS)
    value_exprs = [
        discovered_value_sql(column.name, column.slots) for column in discovered
    ]
    return pages.selectExpr(*SYSTEM_COLUMNS_SQL, *value_exprs).toDF(
        *SYSTEM_COLUMNS, *names
    )


def find_name_collisions(pages: DataFrame) -> DataFrame:
    """Count the raw pages with a column name collision, by ``reason``.

    ``cleaned``: several properties normalize to the name. ``case``: another column differs from it
    only in ASCII case. ``system``: it is the name of a system column.
    """

    def is_duplicate(name: Column, names: Column) -> Column:
        return size(names) - size(array_remove(names, name)) > 1

    def find_case_collisions(columns: Column) -> Column:
        return bind_once(
            transform(columns, lambda name: ascii_lower(name)),
            lambda lowered: F.filter(
                columns, lambda _, i: is_duplicate(lowered[i], lowered)
            ),
        )

    def tag_with_reason(reason: str, names: Column) -> Column:
        return transform(
            names,
            lambda name: struct(name.alias("column_name"), lit(reason).alias("reason")),
        )

    def find_collisions(names: Column) -> Column:
        columns = array_distinct(names)
        return concat(
            tag_with_reason(
                "cleaned", F.filter(columns, lambda name: is_duplicate(name, names))
            ),
            tag_with_reason("case", bind_once(columns, find_case_collisions)),
            tag_with_reason(
                "system", F.filter(columns, lambda name: name.isin(*SYSTEM_COLUMNS))
            ),
        )

    collisions = bind_once(
        supported_properties(parse_properties())["name"], find_collisions
    )
    return (
        pages.select("workbook_id", "table_name", inline(collisions))
        .groupBy("workbook_id", "table_name", "column_name", "reason")
        .agg(count("*").alias("pages"))
    )


def check_declared_columns(silver: DataFrame, entity_columns: DataFrame) -> DataFrame:
    """Report, per workbook, declared columns that are missing or retyped on any parseable page."""
    parsed_pages = silver.filter("cells IS NOT NULL").selectExpr(
        "workbook_id",
        "table_name",
        "transform_values(cells, (name, cell) -> cell.kind) AS kinds",
    )
    declared = entity_columns.select("table_name", "column_name", "kind")
    by_actual_kind = (
        skew_join(parsed_pages, declared, "table_name")
        .groupBy("workbook_id", *declared.columns, expr("kinds[column_name] AS found"))
        .agg(count("*").alias("pages"))
    )
    return (
        by_actual_kind.groupBy("workbook_id", "table_name", "column_name")
        .agg(
            expr("sum(pages) AS pages"),
            expr("sum(if(found IS NULL, pages, 0)) AS missing_pages"),
            expr("sum(if(found != kind, pages, 0)) AS retyped_pages"),
            expr("min(nullif(found, kind)) AS found_kind"),
        )
        .filter("missing_pages + retyped_pages > 0")
    )


def map_gold_names(
    silver: DataFrame, entity_columns: DataFrame, template: Template = TEMPLATE
) -> DataFrame:
    """Map each column of the declared tables to its gold name; ``clashes`` flags collisions."""
    tables = entity_columns.select("table_name").distinct()
    discovered = silver.selectExpr(
        "table_name", "explode(map_keys(cells)) AS column_name"
    )
    system_columns = tables.select("table_name", explode(lit(list(SYSTEM_COLUMNS))))
    columns = (
        discovered.union(system_columns)
        .withColumn("dropped", lit(False))
        .unionByName(entity_columns.select("table_name", "column_name", "dropped"))
        .groupBy("table_name", "column_name")
        .agg(bool_or("dropped").alias("dropped"))
    )

    table = col("table_name")
    name = col("column_name")
    renamed = [
        when((table == declared.name) & (name == old), new)
        for declared in template.values()
        for old, new in declared.gold_renames.items()
    ]
    prefixed = concat(table_token_column(table), literal_map(GOLD_SUFFIXES)[name])
    gold_name = when(
        ~col("dropped"), sanitize_name_column(coalesce(*renamed, prefixed, name))
    )
    name_count = count("gold_name").over(
        Window.partitionBy(table, ascii_lower("gold_name"))
    )
    return (
        skew_join(columns, tables, "table_name", "left_semi")
        .select(
            table,
            name,
            table_token_column(table).alias("entity"),
            gold_name.alias("gold_name"),
        )
        .withColumn("clashes", name_count > 1)
    )
