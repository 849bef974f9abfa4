"""Strict parsing of JSON text."""

from __future__ import annotations

import secrets
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    decode,
    from_json,
    get,
    lit,
    replace,
    split,
    transform,
    try_parse_json,
    unhex,
    when,
)

from pageloom.functions.expressions import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_END_SENTINEL = f"end_{secrets.token_hex(8)}"
# Matches a JSON-escaped UTF-16 surrogate pair.
_ESCAPED_SURROGATE_PAIR = r"\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}"


@cache
def parse_object(text: str, data_type: str) -> Column:
    """Parse the column ``text`` as exactly one well-formed JSON object, or return null.

    ``data_type`` must be a struct or map type. ``from_json`` ignores trailing content after the
    first value, so the text is wrapped in an array whose second element is a sentinel. The parser
    only reaches the sentinel if the object ends where the text does. The sentinel is random, so
    input cannot forge it or escape the wrapper. A field with an unexpected type becomes null
    without invalidating the object.
    """
    is_struct = data_type.startswith("struct<")
    element_type = (
        f"{data_type[:-1]}, {_END_SENTINEL}: map<string, string>>"
        if is_struct
        else data_type
    )
    parsed = from_json(
        concat(
            lit(f'{{"{_END_SENTINEL}":['), text, lit(f',{{"{_END_SENTINEL}":{{}}}}]}}')
        ),
        f"{_END_SENTINEL} array<{element_type}>, flawed string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(wrapper: Column) -> Column:
        well_formed = (
            wrapper["flawed"].isNull() | try_parse_json(wrapper["flawed"]).isNotNull()
        )
        value = get(wrapper[_END_SENTINEL], 0)
        sentinel = get(wrapper[_END_SENTINEL], 1)
        is_single_value = sentinel[_END_SENTINEL].isNotNull()
        return when(
            is_single_value & well_formed,
            value.dropFields(_END_SENTINEL) if is_struct else value,
        )

    return bind_once(parsed, unwrap)


def is_json_object(text: str) -> Column:
    """Check whether ``parse_object`` would accept the text, skipping the cost of building it."""
    return parse_object(text, "struct<unused: boolean>").isNotNull()


def unescape_astral(json_text: Column) -> Column:
    """Unescape surrogate pairs such as emoji, the only non-ASCII characters Spark escapes."""
    segments = split(
        json_text, f"(?={_ESCAPED_SURROGATE_PAIR})|(?<={_ESCAPED_SURROGATE_PAIR})"
    )

    def unescape(segment: Column) -> Column:
        code_units = unhex(replace(segment, lit(r"\u")))
        is_pair = segment.rlike(f"^{_ESCAPED_SURROGATE_PAIR}$")
        return when(is_pair, decode(code_units, "UTF-16BE")).otherwise(segment)

    return array_join(transform(segments, unescape), "")
