"""Audit the outcome of every result fetched by a sync."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, isnotnull, isnull, lit, when

from pageloom.operators.discovery import drop_skipped_tables
from pageloom.operators.extraction import with_checkpoints
from pageloom.operators.joins import skew_join
from pageloom.operators.listings import (
    HTTP_OK,
    is_complete_page_sql,
    validate_listings,
    parse_bodies,
)
from pageloom.operators.pages import PAGE_KEY, merge_pages
from pageloom.sources.scratch import materialize

# Possible outcomes of a result, in order of precedence.
OUTCOMES = (
    "after_break",
    "incomplete",
    "uncataloged",
    "excluded",
    "behind_checkpoint",
    "applied",
    "superseded",
)

_LISTING_KEY = ["source_id", "fetch_id"]


def count_result_outcomes(
    query_responses: DataFrame,
    catalog: DataFrame,
    checkpoints: DataFrame,
    stored_pages: DataFrame,
    overlap: timedelta = timedelta(0),
) -> DataFrame:
    """Count the ``results`` in each listing's valid responses, in total and by outcome.

    A result is ``applied`` if it becomes its page's latest version under any name of its table.
    Only ids and timestamps are read, in one pass; page properties are never parsed or shuffled.
    """
    parsed = parse_bodies(query_responses).selectExpr(
        *_LISTING_KEY,
        "page_no",
        "has_more",
        f"if(http_status = {HTTP_OK}, results, NULL) AS results",
    )
    responses = materialize(parsed.distinct())
    listings = validate_listings(responses.withColumn("good", isnotnull("results")))
    extracted_tables = drop_skipped_tables(catalog)
    for flag_name, tables in (("cataloged", catalog), ("extracted", extracted_tables)):
        flags = tables.selectExpr(
            "table_id AS source_id", f"true AS {flag_name}"
        ).distinct()
        listings = skew_join(listings, flags, "source_id", "left")

    edited_at = expr("try_cast(page.last_edited_time AS timestamp)")
    outcome = (
        when(expr("page_no < 0 OR page_no >= accepted_responses"), "after_break")
        .when(~expr(is_complete_page_sql("page")), "incomplete")
        .when(isnull("cataloged"), "uncataloged")
        .when(isnull("extracted"), "excluded")
        .when(edited_at <= col("edited_after") - lit(overlap), "behind_checkpoint")
    )
    results = materialize(
        skew_join(responses, with_checkpoints(listings, checkpoints), _LISTING_KEY)
        .selectExpr("*", "posexplode(results) AS (pos, page)")
        .withColumns(
            {
                "page_id": col("page.id"),
                "last_edited_time": edited_at,
                "outcome": outcome,
            }
        )
        .select(
            *_LISTING_KEY, "page_no", "pos", "page_id", "last_edited_time", "outcome"
        )
    )

    incoming = results.filter("outcome IS NULL").withColumn(
        "table_id", col("source_id")
    )
    stored = stored_pages.select(
        *PAGE_KEY, "last_edited_time", "fetch_id", "workbook_id"
    )
    upserts = merge_pages(
        stored, skew_join(incoming, extracted_tables, "table_id")
    ).filter("changed")
    applied_counts = (
        upserts.select(*_LISTING_KEY, "page_no", "pos")
        .distinct()
        .groupBy(*_LISTING_KEY)
        .count()
    )
    outcome_counts = results.groupBy(*_LISTING_KEY).agg(
        expr("count(*) AS results"),
        expr("count_if(outcome IS NULL) AS merged"),
        *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES[:-2]),
    )
    all_listings = responses.select(*_LISTING_KEY).distinct()
    return (
        all_listings.join(outcome_counts, _LISTING_KEY, "left")
        .join(applied_counts, _LISTING_KEY, "left")
        .fillna(0)
        .withColumns({"applied": col("count"), "superseded": expr("merged - count")})
        .select(*_LISTING_KEY, "results", *OUTCOMES)
    )
