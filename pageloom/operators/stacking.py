"""Union tables with different schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import AtomicType

from pageloom.functions.expressions import quote


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls.

    Columns with conflicting types are cast to string, with complex types serialized as JSON. Names
    that differ only in case raise ``ValueError``, because Spark would silently merge them.
    """
    spellings = defaultdict(set)
    types = defaultdict(set)
    for table in tables:
        for column in table.schema:
            spellings[column.name.lower()].add(column.name)
            types[column.name].add(column.dataType.simpleString())
    for names in spellings.values():
        if len(names) > 1:
            raise ValueError(f"the columns {sorted(names)} differ only in case")
    conflicting_columns = {
        name for name, column_types in types.items() if len(column_types) > 1
    }
    return _balanced_union(
        [_cast_to_string(table, conflicting_columns) for table in tables]
    )


def _cast_to_string(table: DataFrame, column_names: set[str]) -> DataFrame:
    casts = {
        column.name: (
            col(quote(column.name)).cast("string")
            if isinstance(column.dataType, AtomicType)
            else to_json(quote(column.name))
        )
        for column in table.schema
        if column.name in column_names
    }
    return table.withColumns(casts) if casts else table


def _balanced_union(tables: Sequence[DataFrame]) -> DataFrame:
    """Union as a balanced binary tree, keeping the plan shallow as each step widens the schema."""
    if len(tables) == 1:
        return tables[0]
    mid = len(tables) // 2
    return _balanced_union(tables[:mid]).unionByName(
        _balanced_union(tables[mid:]), allowMissingColumns=True
    )
