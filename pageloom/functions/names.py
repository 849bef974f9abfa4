"""Rules for deriving column names from property and table names."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, translate

# Columns present on every flattened page.
SYSTEM_COLUMNS = ("id", "created_time", "last_edited_time", "workbook_id")

# Common silver columns, mapped to the suffix that follows the table token in their gold names.
GOLD_SUFFIXES = {
    "id": "ID",
    "created_time": "_created_time",
    "last_edited_time": "_last_edited_time",
    "Name": "Name",
    "Description": "Description",
    "Link": "Link",
    "Why_its_interesting": "Why_its_interesting",
}

# Characters stripped from gold column names and table tokens, respectively.
GOLD_NAME_FORBIDDEN_CHARS = "#@&,"
TABLE_TOKEN_FORBIDDEN_CHARS = " &"


def clean_property_name(name: Column) -> Column:
    """Derive a property's column name: replace spaces with underscores and remove apostrophes."""
    return replace(replace(name, lit(" "), lit("_")), lit("'"))


def to_table_token(table_name: str) -> str:
    """Return the token that identifies a table in the gold layer, such as ``ResumesProfiles``."""
    return table_name.translate(str.maketrans("", "", TABLE_TOKEN_FORBIDDEN_CHARS))


def table_token_column(table_name: Column | str) -> Column:
    """Apply the ``to_table_token`` rule to a column of table names."""
    return translate(table_name, TABLE_TOKEN_FORBIDDEN_CHARS, "")


def sanitize_name(name: str) -> str:
    """Remove characters that warehouses reject in column names."""
    return name.translate(str.maketrans("", "", GOLD_NAME_FORBIDDEN_CHARS))


def sanitize_name_column(name: Column | str) -> Column:
    """Apply the ``sanitize_name`` rule to a column of names."""
    return translate(name, GOLD_NAME_FORBIDDEN_CHARS, "")


def to_portable_name(name: str) -> str:
    """Sanitize a name and replace the remaining non-alphanumeric characters with underscores."""
    return re.sub(r"\W", "_", sanitize_name(name))


def make_names_unique(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Resolve case-insensitive name collisions by appending ``_2``, ``_3`` and so on."""
    seen = {name.upper().casefold() for name in taken}
    unique_names = []
    for name in names:
        base = name or "unnamed"
        candidates = chain([base], (f"{base}_{suffix}" for suffix in count(2)))
        unique_names.append(
            next(c for c in candidates if c.upper().casefold() not in seen)
        )
        seen.add(unique_names[-1].upper().casefold())
    return unique_names
