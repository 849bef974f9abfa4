"""Silver to gold: denormalize a template's tables and union them into a single table."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from pageloom.functions.expressions import quote, text_literal
from pageloom.functions.times import format_gold_timestamp
from pageloom.model import Field, LookupJoin, Table, Template
from pageloom.operators.joins import skew_join
from pageloom.operators.pages import FlatTables, flatten_table
from pageloom.operators.relations import (
    Link,
    explode_combinations,
    resolve_links,
    split_large_pages,
)
from pageloom.operators.stacking import union_by_name
from pageloom.operators.students import OWNER_COLUMNS, with_owners
from pageloom.sources.scratch import materialize
from pageloom.template import TEMPLATE

_TIMESTAMP_COLUMNS = ("created_time", "last_edited_time")
# Columns that are excluded when one page inherits another page's gold rows.
_NON_INHERITED_COLUMNS = (*_TIMESTAMP_COLUMNS, "workbook_id")
# Target number of gold rows per task after exploding.
_ROWS_PER_TASK = 50_000


def format_times(pages: DataFrame) -> DataFrame:
    """Convert ``created_time`` and ``last_edited_time`` to the gold timestamp format."""
    return pages.withColumns(
        {name: format_gold_timestamp(name) for name in _TIMESTAMP_COLUMNS}
    )


def drop_back_links(df: DataFrame, table: Table) -> DataFrame:
    """Drop the columns of a flattened table that the template marks as dropped."""
    dropped = {column.name for column in table.fields if column.dropped}
    return df.select(*(quote(name) for name in df.columns if name not in dropped))


def prefix_columns(df: DataFrame, table: Table) -> DataFrame:
    """Rename the columns of a flattened table to their gold names."""
    names = [table.gold_name(name) for name in df.columns]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"the gold names of {table.name} are not distinct: {names}")
    return df.toDF(*names)


def build_entity(
    silver: DataFrame, table_name: str, template: Template = TEMPLATE
) -> DataFrame:
    """Build the gold rows for one table."""
    table = template[table_name]
    if table.joins:
        return _GoldBuilder(silver, template, [table]).pack(table).expanded()
    df = drop_back_links(flatten_table(silver, table.name, table.fields), table)
    exploded = explode_combinations(
        format_times(df), *(relation.name for relation in table.relations)
    )
    return prefix_columns(exploded, table)


def build_lookup(
    silver: DataFrame,
    table_name: str,
    relation_name: str,
    template: Template = TEMPLATE,
) -> DataFrame:
    """Build the lookup rows that one relation of a table joins to, as they appear in gold."""
    (relation,) = template[table_name].pick(relation_name)
    return (
        _GoldBuilder(silver, template, [template[relation.target]])
        .target(relation)
        .expanded()
    )


def build_plain_entities(silver: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Build the gold rows for all stacked tables without relations, labeled by ``entity``."""
    plain_tables = [
        table for table in template.values() if table.stacked and not table.relations
    ]
    return (
        _GoldBuilder(silver, template, plain_tables).pack_plain(plain_tables).expanded()
    )


def build_gold(
    silver: DataFrame,
    owners: DataFrame,
    template: Template = TEMPLATE,
    carry: Sequence[str] = (),
    page_filter: Column | None = None,
) -> DataFrame:
    """Build the sparse gold table: the union of all stacked tables, repeated per workbook owner.

    ``carry`` lists extra silver columns to pass through as ``<token>_<name>``. If ``page_filter``
    is given, only matching pages produce rows; the rest remain available for lookups. Each entity
    is joined to ``owners`` before it is exploded, so ``owners`` should be materialized.
    """
    stacked_tables = [table for table in template.values() if table.stacked]
    plain_tables = [table for table in stacked_tables if not table.relations]
    builder = _GoldBuilder(silver, template, stacked_tables, carry, page_filter)
    entities = [builder.pack_plain(plain_tables)] if plain_tables else []
    entities += [
        builder.sized(table).labelled(table.token)
        for table in stacked_tables
        if table.relations
    ]
    df = union_by_name([entity.owned_by(owners).expanded() for entity in entities])
    return df.selectExpr(f"* EXCEPT ({', '.join(OWNER_COLUMNS)})", *OWNER_COLUMNS)


@dataclass(frozen=True)
class _NestedRows:
    """Nested gold rows: exploding the ``lists`` arrays in order yields rows with ``columns``.

    ``shard_key`` identifies the shards of large pages. A join on any other key concentrates them in
    a few partitions (``gathered``), so they must be repartitioned before exploding. ``tasks`` sets
    the partition count; if unset, Spark chooses it from the size of the nested data.
    """

    rows: DataFrame
    lists: list[str]
    columns: list[str]
    shard_key: tuple[str, ...] = ()
    gathered: bool = False
    tasks: int | None = None

    def labelled(self, entity: str) -> _NestedRows:
        df = self.rows.selectExpr("*", f"{text_literal(entity)} AS entity")
        return replace(self, rows=df, columns=["entity", *self.columns])

    def owned_by(self, owners: DataFrame) -> _NestedRows:
        df = with_owners(self.rows.filter("_wanted"), owners)
        return replace(
            self, rows=df, columns=[*self.columns, *OWNER_COLUMNS], gathered=True
        )

    def expanded(self) -> DataFrame:
        df = self.rows
        if self.tasks:
            df = df.repartition(self.tasks, *self.shard_key)
        elif self.gathered and self.shard_key:
            df = df.repartition(*self.shard_key)
        return explode_combinations(df, *self.lists).selectExpr(
            *map(quote, self.columns)
        )


class _GoldBuilder:
    """Builds nested gold rows for template tables, flattening silver once for all of them."""

    def __init__(
        self,
        silver: DataFrame,
        template: Template,
        tables: Sequence[Table],
        carry: Sequence[str] = (),
        page_filter: Column | None = None,
    ) -> None:
        self._template = template
        self._tables = tables
        self._carry = carry
        self._packs: dict[str, _NestedRows] = {}
        inherited = {name for table in tables for name in table.inherited_tables}
        self._used_twice = inherited & {table.name for table in tables}
        pages = format_times(
            silver.withColumn(
                "_wanted", lit(True) if page_filter is None else page_filter
            )
        )
        self._flat = FlatTables(
            pages, _get_required_fields(template, tables), [*carry, "_wanted"]
        )

    def pack(self, table: Table) -> _NestedRows:
        """Return a table's pages as nested rows with all joins applied."""
        if table.name not in self._packs:
            gold_names = self._gold_names(table)
            base = _NestedRows(
                self._flat.select(table.name, {**gold_names, "_wanted": "_wanted"}),
                [gold_names[relation.name] for relation in table.relations],
                list(gold_names.values()),
            )
            join_fn = (
                self._join_together if len(table.joins) > 1 else self._join_directly
            )
            self._packs[table.name] = join_fn(table, base) if table.joins else base
        return self._packs[table.name]

    def sized(self, table: Table) -> _NestedRows:
        """Return ``pack(table)`` with a partition count based on its estimated exploded size."""
        nested = self.pack(table)
        if not nested.shard_key:
            return nested
        page_count, _ = self._sizes.get(table.name, (0, 1))
        num_tasks = math.ceil(page_count * self._rows_per_page(table) / _ROWS_PER_TASK)
        parallelism = nested.rows.sparkSession.sparkContext.defaultParallelism
        return (
            replace(nested, tasks=max(num_tasks, parallelism))
            if num_tasks > 1
            else nested
        )

    def pack_plain(self, tables: Sequence[Table]) -> _NestedRows:
        """Map tables without relations to the gold schema in one projection, avoiding a union."""
        cases_by_column = defaultdict(list, entity=[], workbook_id=[])
        for table in tables:
            when_clause = f"WHEN {text_literal(table.name)} THEN"
            cases_by_column["entity"].append(
                f"{when_clause} {text_literal(table.token)}"
            )
            for name, gold_name in self._gold_names(table).items():
                cases_by_column[gold_name].append(f"{when_clause} {quote(name)}")
        select_exprs = [
            f"CASE table_name {' '.join(cases)} END AS {quote(name)}"
            for name, cases in cases_by_column.items()
        ]
        df = self._flat.rows.filter(
            col("table_name").isin([table.name for table in tables])
        )
        return _NestedRows(
            df.selectExpr("_wanted", *select_exprs), [], list(cases_by_column)
        )

    def target(self, relation: Field) -> _NestedRows:
        """Return the right side of a relation's join, keyed by the linked id in ``_target``."""
        table = self._template[relation.target]
        join = relation.join
        if isinstance(join, LookupJoin):
            select_exprs = [
                f"{quote(old)} AS {quote(new)}" for old, new in join.columns.items()
            ]
            df = self._flat[table.name].selectExpr("id AS _target", *select_exprs)
            return _NestedRows(df, [], list(join.columns.values()))

        nested = self.pack(table)
        target_id = f"{quote(table.gold_name('id'))} AS _target"
        if join.distinct_columns:
            df = nested.expanded().selectExpr(
                target_id, *map(quote, join.distinct_columns)
            )
            return _NestedRows(df.distinct(), [], list(join.distinct_columns))
        excluded = [table.gold_name(name) for name in _NON_INHERITED_COLUMNS]
        df = nested.rows.drop("_wanted", *excluded).selectExpr("*", target_id)
        return replace(
            nested, rows=df, columns=[c for c in nested.columns if c not in excluded]
        )

    @cached_property
    def _sizes(self) -> dict[str, tuple[int, float]]:
        """Page count and mean relation combinations per page, for each table with relations."""
        linked_tables = [table for table in self._tables if table.relations]
        array_cols = sorted(
            {
                quote(relation.name)
                for table in linked_tables
                for relation in table.relations
            }
        )
        combinations_sql = " * ".join(
            f"greatest(size({name}), 1D)" for name in array_cols
        )
        pages = self._flat.rows.filter(
            col("table_name").isin([table.name for table in linked_tables])
        )
        stats = pages.groupBy("table_name").agg(
            F.count("*"), avg(expr(combinations_sql))
        )
        return {name: (count, mean) for name, count, mean in stats.collect()}

    def _rows_per_page(self, table: Table) -> float:
        """Estimate the gold rows per page, assuming every inherited page has average fan-out."""
        _, avg_combinations = self._sizes.get(table.name, (0, 1))
        inherited = (self._template[name] for name in table.inherited_tables)
        return avg_combinations * math.prod(map(self._rows_per_page, inherited))

    def _gold_names(self, table: Table) -> dict[str, str]:
        return table.gold_names | {
            name: f"{table.token}_{name}" for name in self._carry
        }

    def _join_directly(self, table: Table, base: _NestedRows) -> _NestedRows:
        """Explode and join the table's only joined relation, leaving the target's arrays nested."""
        (relation,) = table.joins
        join_key = table.gold_name(relation.name)
        target = self.target(relation)
        df = skew_join(
            explode_combinations(base.rows, join_key),
            target.rows.withColumnRenamed("_target", join_key),
            join_key,
            "inner" if relation.join.required else "left",
        )
        array_cols = [name for name in base.lists if name != join_key] + target.lists
        shard_key = target.shard_key and (table.gold_name("id"), *target.shard_key)
        return _NestedRows(
            df, array_cols, base.columns + target.columns, shard_key, gathered=True
        )

    def _join_together(self, table: Table, base: _NestedRows) -> _NestedRows:
        """Resolve multiple relations in a single join against the union of their targets."""
        links = []
        targets = []
        inherited_array_cols = []
        columns = list(base.columns)
        for relation in table.joins:
            name = table.gold_name(relation.name)
            if isinstance(relation.join, LookupJoin):
                links.append(Link(name, relation.target, relation.join.columns))
                columns += relation.join.columns.values()
            else:
                target, source = self.target(relation), f"gold rows for {name}"
                column_map = {
                    column: column
                    for column in target.rows.columns
                    if column != "_target"
                }
                links.append(Link(name, source, column_map))
                targets.append(
                    target.rows.selectExpr("*", f"{text_literal(source)} AS _source")
                )
                inherited_array_cols += target.lists
                columns += target.columns
        if lookup_links := [link for link in links if link.source in self._template]:
            targets.append(self._pages_for(lookup_links))
        shard_key = (table.gold_name("id"), f"_shard_of_{table.token}")
        shards = split_large_pages(base.rows, base.lists, shard=shard_key[1])
        df = resolve_links(shards, shard_key, links, union_by_name(targets))
        if table.name in self._used_twice:
            df = materialize(df)
        return _NestedRows(df, base.lists + inherited_array_cols, columns, shard_key)

    def _pages_for(self, links: Sequence[Link]) -> DataFrame:
        """Read the pages of all lookup tables in a single scan."""
        columns = sorted({quote(column) for link in links for column in link.columns})
        pages = self._flat.rows.filter(
            col("table_name").isin([link.source for link in links])
        )
        return pages.selectExpr("table_name AS _source", "id AS _target", *columns)


def _get_required_fields(
    template: Template, tables: Iterable[Table]
) -> dict[str, list[Field]]:
    """Return the fields needed to build the gold rows of ``tables``, keyed by table name."""
    required_columns = defaultdict(set)
    pending = list(tables)
    while pending:
        table = pending.pop()
        required_columns[table.name].update(table.gold_names)
        pending += [template[name] for name in table.inherited_tables]
        for relation in table.joins:
            if isinstance(relation.join, LookupJoin):
                required_columns[relation.target].update(relation.join.columns)
    return {
        name: [
            column
            for column in table.kept_fields
            if column.name in required_columns[name]
        ]
        for name, table in template.items()
        if name in required_columns
    }
