"""Helpers for building column expressions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    create_map,
    lit,
    size,
    when,
)


def quote(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape text as a Spark SQL string literal, also preventing ``${variable}`` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def to_folder_name(value: str) -> str:
    """Convert a value to a filesystem-safe slug of lowercase letters, digits and dashes."""
    return re.sub("[^a-z0-9]+", "-", value.lower()) or "-"


def folder_name_sql(
    column: str, known_values: Iterable[str], num_buckets: int = 4
) -> str:
    """Build SQL for a safe folder name: a slug for known values, a hash bucket for the rest."""
    cases = "".join(
        f"WHEN {text_literal(name)} THEN '{to_folder_name(name)}' "
        for name in known_values
    )
    fallback = f"concat('other-', pmod(xxhash64({quote(column)}), {num_buckets}))"
    return f"CASE {quote(column)} {cases}ELSE {fallback} END" if cases else fallback


def literal_map(mapping: Mapping) -> Column:
    """Build a literal map column from a Python mapping."""
    return create_map(*(lit(item) for pair in mapping.items() for item in pair))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced.

    Aggregating over an empty array binds the value without the deep copy ``transform`` would make.
    """
    return aggregate(array(), value, lambda acc, _: acc, func)


def without_codegen_sql(column: str) -> str:
    """Build SQL that passes a column through and excludes its projection from whole-stage codegen.

    Under whole-stage codegen, a projection with dozens of map lookups becomes one method too large
    for the JVM to compile. Any lambda makes Spark generate it separately, split into small methods.
    """
    return f"aggregate(array(), {quote(column)}, (kept, _) -> kept) AS {quote(column)}"


def deduplicate_by_name(entries: Column) -> Column:
    """Deduplicate an array of structs by ``name``, keeping the last occurrence."""

    def keep_last(items: Column) -> Column:
        names, count = items["name"], size(items)
        deduplicated = F.filter(
            items,
            lambda item, i: ~array_contains(F.slice(names, i + 2, count), item["name"]),
        )
        return when(size(array_distinct(names)) == count, items).otherwise(deduplicated)

    return bind_once(entries, keep_last)
