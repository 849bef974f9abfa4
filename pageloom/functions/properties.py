"""Decoding of a page's typed properties.

A property is a tagged union: its ``type`` names the field that holds its payload. It is decoded
into a *cell*, a struct of the kind and four value slots, at most one of which is non-null. A page's
cells are stored as a map from column name to cell, so pages from all tables share one schema
regardless of schema drift in the source tables.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    map_entries,
    map_from_entries,
    map_values,
    size,
    struct,
    transform,
    transform_values,
)

from pageloom.functions.expressions import deduplicate_by_name, text_literal
from pageloom.functions.json_text import parse_object, unescape_astral
from pageloom.functions.names import clean_property_name
from pageloom.functions.text import join_items

_FRAGMENTS_TYPE = "array<struct<type: string, plain_text: string>>"
FILES_TYPE = """array<struct<
    name: string, type: string, file: struct<url: string>, external: struct<url: string>
>>"""

# The value slots of a cell and their Spark types.
SLOT_TYPES = {
    "text": "string",
    "number": "double",
    "flag": "boolean",
    "items": "array<string>",
}


def first_text(fragments: Column) -> Column:
    """Return the text of the first ``text`` fragment, skipping mentions and equations."""
    return get(F.filter(fragments, lambda fragment: fragment["type"] == "text"), 0)[
        "plain_text"
    ]


def full_text(fragments: Column) -> Column:
    """Concatenate the text of all fragments, regardless of type."""
    return array_join(fragments["plain_text"], "")


def _null_if_empty(items: Column) -> Column:
    return F.when(size(items) > 0, items)


@dataclass(frozen=True)
class PropertyKind:
    """A supported property kind, defined by its payload type, target slot and decoder."""

    payload_type: str
    slot: str
    decode: Callable[[Column], Column] = lambda payload: payload


PROPERTY_KINDS = {
    "relation": PropertyKind(
        "array<struct<id: string>>", "items", lambda refs: _null_if_empty(refs["id"])
    ),
    "title": PropertyKind(_FRAGMENTS_TYPE, "text", first_text),
    "rich_text": PropertyKind(_FRAGMENTS_TYPE, "text", first_text),
    "select": PropertyKind(
        "struct<name: string>", "text", lambda option: option["name"]
    ),
    "date": PropertyKind(
        "struct<start: string>", "text", lambda date_range: date_range["start"]
    ),
    "url": PropertyKind("string", "text"),
    # Declaring an array as a string makes the parser return it as compact JSON.
    "files": PropertyKind("string", "text", unescape_astral),
    "number": PropertyKind("double", "number"),
    "checkbox": PropertyKind("boolean", "flag"),
    "people": PropertyKind(
        "array<struct<name: string>>",
        "items",
        lambda users: _null_if_empty(users["name"]),
    ),
}


@cache
def parse_properties(*kinds: str) -> Column:
    """Parse the ``properties`` JSON column into a map of name to property; null if malformed.

    Every property includes its ``type``, but payloads are only parsed for the given ``kinds``.
    """
    payload_fields = "".join(
        f", {kind}: {PROPERTY_KINDS[kind].payload_type}" for kind in kinds
    )
    property_schema = f"struct<type: string, has_more: boolean{payload_fields}>"
    return parse_object("properties", f"map<string, {property_schema}>")


def _supported_entries(properties: Column) -> Column:
    return F.filter(
        map_entries(properties),
        lambda entry: entry["value"]["type"].isin(*PROPERTY_KINDS),
    )


def supported_properties(properties: Column) -> Column:
    """Return the supported properties in order, with column ``name`` and original ``spelling``."""
    return transform(
        _supported_entries(properties),
        lambda entry: struct(
            clean_property_name(entry["key"]).alias("name"),
            entry["key"].alias("spelling"),
            entry["value"].alias("property"),
        ),
    )


def deduplicated_properties(properties: Column) -> Column:
    """Return the supported properties deduplicated by column name, keeping the last occurrence."""
    return deduplicate_by_name(supported_properties(properties))


def decode_property(prop: Column) -> Column:
    """Decode a supported property into a cell."""
    kind = prop["type"]
    cases: dict[str, Column] = {}
    for name, spec in PROPERTY_KINDS.items():
        when = cases[spec.slot].when if spec.slot in cases else F.when
        cases[spec.slot] = when(kind == name, spec.decode(prop[name]))
    return struct(kind.alias("kind"), *(cases[slot].alias(slot) for slot in SLOT_TYPES))


def decode_cells(properties: Column) -> Column:
    """Decode properties into a map of column name to cell, keeping the last on a name collision."""
    cells = transform(
        _supported_entries(properties),
        lambda entry: struct(
            clean_property_name(entry["key"]).alias("name"),
            decode_property(entry["value"]),
        ),
    )
    return map_from_entries(deduplicate_by_name(cells))


def page_title(properties: Column) -> Column:
    """Return the value of a page's title property, regardless of the property's name."""
    titles = F.filter(map_values(properties), lambda prop: prop["type"] == "title")
    return first_text(get(titles, 0)["title"])


def first_title_fragment(properties: Column, name: str) -> Column:
    """Return the text of the first fragment, of any type, in the title property ``name``."""
    return get(properties[name]["title"], 0)["plain_text"]


def declared_value_sql(name: str, kind: str) -> str:
    """Build SQL that extracts a column's value from ``cells``; null if missing or of another kind.

    Wide tables are projected from SQL text, which is far cheaper to build than ``Column`` objects.
    """
    cell = f"cells[{text_literal(name)}]"
    return (
        f"CASE WHEN {cell}.kind = '{kind}' THEN {cell}.{PROPERTY_KINDS[kind].slot} END"
    )


def discovered_value_sql(
    name: str, slots: Collection[str], cells: str = "cells"
) -> str:
    """Build SQL that extracts a column's value, as a string if it uses multiple ``slots``."""
    cell = f"{cells}[{text_literal(name)}]"
    if len(slots) == 1:
        return f"{cell}.{next(iter(slots))}"
    return f"coalesce({cell}.text, string({cell}.number), string({cell}.flag), to_json({cell}.items))"


def has_value(cell: Column) -> Column:
    """Check whether any value slot of a cell is non-null."""
    return (
        cell["text"].isNotNull()
        | cell["number"].isNotNull()
        | cell["flag"].isNotNull()
        | cell["items"].isNotNull()
    )


def cell_to_text(cell: Column) -> Column:
    """Return a cell's text, or its items as a delimited string; null for numbers and flags."""
    return coalesce(cell["text"], join_items(cell["items"]))


def cells_to_variant_map(cells: Column | str) -> Column:
    """Convert cells to a map of variants, which ``to_json`` serializes as a flat, typed record."""
    return transform_values(
        cells,
        lambda _, cell: coalesce(*(cell[slot].cast("variant") for slot in SLOT_TYPES)),
    )
