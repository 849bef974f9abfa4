"""Timestamp helpers. All of them use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    unix_micros,
    unix_seconds,
)


def _to_utc_ntz(timestamp: Column | str) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch)


def format_gold_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS`` in UTC, truncating fractional seconds."""
    return replace(_to_utc_ntz(timestamp).cast("string"), lit(" "), lit("T"))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with microsecond precision."""
    fraction = lpad(pmod(unix_micros(timestamp), lit(1_000_000)).cast("string"), 6, "0")
    return concat(format_gold_timestamp(timestamp), lit("."), fraction, lit("Z"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def epoch_hours(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / 3600)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, fractional number of seconds from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
