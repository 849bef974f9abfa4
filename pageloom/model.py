"""Schema definitions for declaring a workbook template and its gold table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pageloom.functions.names import (
    GOLD_SUFFIXES,
    SYSTEM_COLUMNS,
    sanitize_name,
    to_table_token,
)
from pageloom.functions.properties import PROPERTY_KINDS


@dataclass(frozen=True, kw_only=True)
class Join:
    """How a relation is joined in gold. If ``required``, unmatched links are dropped."""

    required: bool = False


@dataclass(frozen=True)
class LookupJoin(Join):
    """Copy ``columns`` from the linked page, mapped to their gold names. Never adds rows."""

    columns: Mapping[str, str]


@dataclass(frozen=True)
class InheritJoin(Join):
    """Join a link to every gold row of the linked page, including that page's own lookups.

    If ``distinct_columns`` is set, only the distinct values of those gold columns are selected.
    Otherwise, all columns except the two timestamps and the workbook are selected.
    """

    distinct_columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class Field:
    """A column definition. For relations, ``target`` is the linked table and ``join`` its join."""

    name: str
    kind: str
    target: str | None = None
    join: Join | None = None
    dropped: bool = False

    def __post_init__(self) -> None:
        if self.kind not in PROPERTY_KINDS:
            raise ValueError(
                f"column {self.name!r} has the unsupported kind {self.kind!r}"
            )
        if self.join and (self.kind != "relation" or self.target is None):
            raise ValueError(
                f"column {self.name!r} has a join but is no relation with a target"
            )


@dataclass(frozen=True)
class Table:
    """A table present in every workbook. If not ``stacked``, it is used only for lookups."""

    name: str
    fields: tuple[Field, ...]
    stacked: bool = True
    gold_renames: Mapping[str, str] = field(default_factory=dict)

    @property
    def token(self) -> str:
        """The table's ``entity`` value and column prefix in gold."""
        return to_table_token(self.name)

    @property
    def kept_fields(self) -> list[Field]:
        """The columns included in gold."""
        return [column for column in self.fields if not column.dropped]

    @property
    def relations(self) -> list[Field]:
        """The relation columns that are expanded in gold."""
        return [column for column in self.kept_fields if column.kind == "relation"]

    @property
    def joins(self) -> list[Field]:
        """The relations that join columns from other pages into gold."""
        return [column for column in self.relations if column.join]

    @property
    def inherited_tables(self) -> list[str]:
        """The tables whose gold rows this table inherits."""
        return [
            relation.target
            for relation in self.joins
            if isinstance(relation.join, InheritJoin)
        ]

    @property
    def gold_names(self) -> dict[str, str]:
        """The silver-to-gold name mapping for columns included in gold, in gold column order."""
        names = [*SYSTEM_COLUMNS, *(column.name for column in self.kept_fields)]
        return {name: self.gold_name(name) for name in names}

    def gold_name(self, name: str) -> str:
        """Return the gold name of one of this table's silver columns."""
        if name in self.gold_renames:
            return self.gold_renames[name]
        return sanitize_name(
            self.token + GOLD_SUFFIXES[name] if name in GOLD_SUFFIXES else name
        )

    def pick(self, *names: str) -> list[Field]:
        """Return the fields with the given names."""
        fields_by_name = {column.name: column for column in self.fields}
        return [fields_by_name[name] for name in names]


Template = Mapping[str, Table]


def make_template(*tables: Table) -> Template:
    """Index tables by name, rejecting invalid joins and circular inheritance."""
    template = {table.name: table for table in tables}
    for table in tables:
        for relation in table.joins:
            qualified_name = f"{table.name}.{relation.name}"
            if relation.target not in template:
                raise ValueError(
                    f"{qualified_name} joins the unknown table {relation.target!r}"
                )
            if relation.join.required and len(table.joins) > 1:
                raise ValueError(
                    f"{qualified_name} is required, so it must be its table's only join"
                )
            if isinstance(relation.join, LookupJoin):
                unknown_columns = set(relation.join.columns) - set(
                    template[relation.target].gold_names
                )
                if unknown_columns:
                    raise ValueError(
                        f"{qualified_name} looks up the unknown columns {sorted(unknown_columns)}"
                    )
    get_max_join_depth(template)
    return template


def get_entity_names(template: Template) -> tuple[str, ...]:
    """Return the ``entity`` values of a template's gold table."""
    return tuple(table.token for table in template.values() if table.stacked)


def get_max_join_depth(template: Template) -> int:
    """Return the length of the longest join chain in gold. Raises on circular inheritance."""
    dependencies = {table.name: table.inherited_tables for table in template.values()}
    depths = {}
    for name in TopologicalSorter(dependencies).static_order():
        inherited_depth = max(
            (depths[target] for target in dependencies[name]), default=0
        )
        depths[name] = 1 + inherited_depth if template[name].joins else 0
    return max(depths.values(), default=0)
