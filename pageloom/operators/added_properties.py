"""Extend the gold table with properties that owners added to the template.

A page's added cells are carried through the gold build as a single map and expanded into columns
only in the final projection, so the joins are no wider than for the plain template. The rules are:

- Template columns keep their name, type and meaning. If an owner changed a column's kind, the value
  is written to ``<name>_retyped``. Dropped columns stay dropped.
- Added properties are named like template columns, with other punctuation replaced by underscores.
  Tables with the same property share one column, which falls back to text if their types conflict.
- Name collisions (case-insensitive) are resolved with a numeric suffix.
- Properties inherited from another table, such as those an offer inherits from its role, are named
  ``<token>_<name>``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr

from pageloom.functions.expressions import quote, text_literal
from pageloom.functions.names import SYSTEM_COLUMNS, to_portable_name, make_names_unique
from pageloom.functions.properties import discovered_value_sql
from pageloom.model import InheritJoin, Table, Template
from pageloom.operators.gold import build_gold
from pageloom.operators.joins import skew_join
from pageloom.operators.schemas import DiscoveredColumn, discover_columns
from pageloom.sources.scratch import materialize
from pageloom.template import TEMPLATE


def build_gold_with_added_properties(
    silver: DataFrame,
    owners: DataFrame,
    entity_columns: DataFrame,
    template: Template = TEMPLATE,
) -> DataFrame:
    """Return the output of ``build_gold`` with one extra column per added property."""
    pages = materialize(_with_added_cells(silver, entity_columns, template))
    discovered = discover_columns(pages.selectExpr("table_name", "added AS cells"))
    gold = build_gold(pages, owners, template, carry=["added"])

    columns = _build_own_columns(discovered, template) + _build_inherited_columns(
        discovered, template
    )
    map_columns = {_added_map_column(table) for table in template.values()}
    declared = [name for name in gold.columns if quote(name) not in map_columns]
    unique_names = make_names_unique((name for name, _ in columns), taken=declared)
    added_columns = [
        value.alias(name) for name, (_, value) in zip(unique_names, columns)
    ]
    return gold.select(*map(quote, declared), *added_columns)


def _added_map_column(table: Table) -> str:
    return quote(f"{table.token}_added")


def _with_added_cells(
    silver: DataFrame, entity_columns: DataFrame, template: Template
) -> DataFrame:
    """Filter to pages of template tables and split their cells into ``cells`` and ``added``.

    ``added`` holds the cells that are neither declared with that name and kind nor dropped.
    """
    dropped_columns = (
        entity_columns.filter("dropped")
        .groupBy("table_name")
        .agg(collect_list("column_name").alias("dropped"))
    )
    declared_keys = ", ".join(
        text_literal(f"{table.name}/{column.kind}/{column.name}")
        for table in template.values()
        for column in table.kept_fields
    )
    is_declared = f"concat_ws('/', table_name, cell.kind, name) IN ({declared_keys})"
    is_dropped = "array_contains(dropped, name) <=> true"
    pages = silver.filter(col("table_name").isin(*template))
    return skew_join(pages, dropped_columns, "table_name", "left").selectExpr(
        "table_name",
        "page_id",
        *SYSTEM_COLUMNS[1:],
        f"map_filter(cells, (name, cell) -> {is_declared}) AS cells",
        f"map_filter(cells, (name, cell) -> NOT ({is_declared} OR {is_dropped})) AS added",
    )


def _preferred_gold_name(table: Table, name: str) -> str:
    if name in SYSTEM_COLUMNS:
        return name
    gold_name = to_portable_name(table.gold_name(name))
    return f"{gold_name}_retyped" if name in table.gold_names else gold_name


def _build_own_columns(
    discovered: Sequence[DiscoveredColumn], template: Template
) -> list[tuple[str, Column]]:
    columns_by_name = defaultdict(list)
    for column in discovered:
        columns_by_name[
            _preferred_gold_name(template[column.table_name], column.name), column.name
        ].append(column)
    columns = []
    for (preferred_name, name), group in sorted(columns_by_name.items()):
        tables = [template[column.table_name] for column in group]
        cases = " ".join(
            f"WHEN {text_literal(t.token)} THEN {_added_map_column(t)}" for t in tables
        )
        slots = frozenset().union(*(column.slots for column in group))
        value_sql = discovered_value_sql(name, slots, f"(CASE entity {cases} END)")
        columns.append((preferred_name, expr(value_sql)))
    return columns


def _get_inherited_tables(template: Template) -> list[Table]:
    inherit_all = InheritJoin()
    names = {
        link.target
        for t in template.values()
        for link in t.joins
        if link.join == inherit_all
    }
    return [template[name] for name in sorted(names)]


def _build_inherited_columns(
    discovered: Sequence[DiscoveredColumn], template: Template
) -> list[tuple[str, Column]]:
    columns = []
    for table in _get_inherited_tables(template):
        cells_sql = f"if(entity = {text_literal(table.token)}, NULL, {_added_map_column(table)})"
        columns += [
            (
                f"{table.token}_{_preferred_gold_name(table, column.name).removeprefix(table.token)}",
                expr(discovered_value_sql(column.name, column.slots, cells_sql)),
            )
            for column in discovered
            if column.table_name == table.name
        ]
    return columns
