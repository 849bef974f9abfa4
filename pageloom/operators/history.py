"""Reconstruct each page's version history from all fetches that returned it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, transform_values

from pageloom.functions.json_text import is_json_object
from pageloom.functions.properties import page_title, parse_properties, cell_to_text
from pageloom.functions.times import epoch_hours
from pageloom.operators.ordered import (
    min_after,
    sum_before,
    with_lag,
    with_range_bucket,
    with_running_aggregates,
)
from pageloom.operators.pages import PAGE_KEY, decode_pages, get_latest_pages
from pageloom.sources.scratch import materialize

_VERSION_KEY = [*PAGE_KEY, "last_edited_time"]


def build_version_history(table_pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per page and edit time, valid until the next edit.

    ``landed_late`` flags late-arriving versions, which were first fetched after a newer version.
    """
    versions = (
        table_pages.groupBy(*_VERSION_KEY)
        .agg(
            expr("max_by(struct(workbook_id, properties), fetch_id) AS last_read"),
            expr("min(fetch_id) AS first_fetch_id"),
        )
        .selectExpr(
            *PAGE_KEY, "last_edited_time AS valid_from", "first_fetch_id", "last_read.*"
        )
        .withColumn("label", page_title(parse_properties("title")))
    )
    history = with_running_aggregates(
        versions,
        keys=PAGE_KEY,
        order="valid_from",
        chunk=epoch_hours("valid_from"),
        earlier_versions=sum_before(lit(1)),
        valid_to=min_after(col("valid_from")),
        later_fetch_id=min_after(col("first_fetch_id")),
    )
    return history.selectExpr(
        *PAGE_KEY,
        "valid_from",
        "valid_to",
        "int(earlier_versions + 1) AS version_no",
        "workbook_id",
        "label",
        "first_fetch_id",
        "coalesce(later_fetch_id < first_fetch_id, false) AS landed_late",
    )


def find_value_changes(table_pages: DataFrame) -> DataFrame:
    """Return the old and new value of each column that changed between consecutive versions.

    Versions whose ``properties`` is not a JSON object are skipped.
    """
    valid_pages = table_pages.filter(is_json_object("properties"))
    cell_values = transform_values(
        "cells",
        lambda _, cell: struct(
            cell_to_text(cell).alias("text"),
            cell["number"].alias("number"),
            cell["flag"].alias("flag"),
        ),
    )
    versions = decode_pages(get_latest_pages(valid_pages, _VERSION_KEY)).select(
        *PAGE_KEY,
        col("last_edited_time").alias("edited_at"),
        cell_values.alias("after"),
    )
    bucketed = with_range_bucket(materialize(versions), PAGE_KEY, "edited_at")
    version_pairs = with_lag(
        bucketed, PAGE_KEY, "edited_at", col("_range"), "after", name="before"
    )
    fields = ("text", "number", "flag")
    zip_sql = "map_zip_with(before, after, (name, old, new) -> struct(old AS old, new AS new))"
    return (
        version_pairs.selectExpr(
            *PAGE_KEY, "edited_at", f"explode({zip_sql}) AS (column_name, pair)"
        )
        .filter(
            " OR ".join(
                f"NOT pair.old.{field} <=> pair.new.{field}" for field in fields
            )
        )
        .selectExpr(
            *PAGE_KEY,
            "edited_at",
            "column_name",
            *(
                f"pair.{side}.{field} AS {side}_{field}"
                for field in fields
                for side in ("old", "new")
            ),
        )
    )
