"""String helpers shared by all jobs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import array_join, btrim, lit, rlike, translate

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
ITEM_SEPARATOR = "|"


def trim(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; Spark's built-in ``trim`` only strips spaces."""
    return btrim(text, lit(WHITE_SPACE))


def has_content(text: Column | str) -> Column:
    """Check whether text contains a non-whitespace character; null for null input."""
    return rlike(text, lit(f"[^{WHITE_SPACE}]"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, matching how warehouses compare column names."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def join_items(items: Column | str) -> Column:
    """Join an array into a delimited string, writing null elements as empty strings."""
    return array_join(items, ITEM_SEPARATOR, "")
