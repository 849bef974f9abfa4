"""Transform query responses into bronze rows and raw pages, and manage incremental checkpoints."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from pageloom.operators.discovery import drop_skipped_tables
from pageloom.operators.joins import skew_join
from pageloom.operators.listings import (
    LISTING_KEY,
    PAGE_METADATA_FIELDS,
    RESPONSE_KEY,
    header_columns,
    is_complete_page_sql,
    parse_bodies,
    compute_source_freshness,
)

# Raw page columns, in the order they follow the tag columns.
RAW_PAGE_COLUMNS = [
    *("table_id", "fetch_id", "page_no", "pos"),
    *("page_id", "created_time", "last_edited_time", "properties"),
]


def filter_to_extracted_tables(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the rows whose ``source_id`` refers to an extracted table."""
    tables = drop_skipped_tables(catalog).selectExpr("table_id AS source_id")
    return skew_join(df, tables, "source_id", "left_semi")


def tag_listings(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the workbook and table name to each listing, dropping those of non-extracted tables."""
    tables = drop_skipped_tables(catalog).withColumnRenamed("table_id", "source_id")
    return skew_join(listings, tables, "source_id")


def with_checkpoints(listings: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Add the table's ``edited_after`` checkpoint to each listing, or null if it has none."""
    source_checkpoints = checkpoints.selectExpr("table_id AS source_id", "edited_after")
    return skew_join(listings, source_checkpoints, "source_id", "left")


def rewind_checkpoints(checkpoints: DataFrame, overlap: timedelta) -> DataFrame:
    """Subtract ``overlap`` from every ``edited_after`` checkpoint."""
    return checkpoints.withColumn("edited_after", col("edited_after") - lit(overlap))


def select_responses_by_key(
    responses: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Deduplicate responses and inner join them to ``selected_keys``, keeping its other columns.

    Selection uses only the keys, so response bodies are shuffled once, on the response key. That
    shuffle serves both the deduplication and the join, and has no hot key. On large inputs Spark
    first applies a runtime Bloom filter built from the selected ``source_id`` values.
    """
    # Force a sort-merge join: JSON compresses so well that Spark could underestimate the size of
    # the bodies and broadcast them.
    return responses.dropDuplicates(RESPONSE_KEY).join(
        selected_keys.hint("merge"), RESPONSE_KEY
    )


def build_bronze_rows(responses: DataFrame) -> DataFrame:
    """Parse each distinct response once into header and page rows, keeping its ``edited_after``.

    The header row has ``kind`` ``response``. A valid response also yields one ``page`` row per
    complete page, whether or not the preceding responses have arrived.
    """
    parsed = parse_bodies(
        responses, f"struct<{PAGE_METADATA_FIELDS}, properties: string>"
    )
    explode_sql = (
        "posexplode(array_prepend(if(good, results, array()), NULL)) AS (place, page)"
    )
    return (
        parsed.select(*RESPONSE_KEY, "edited_after", *header_columns(), "results")
        .selectExpr("* EXCEPT (results)", explode_sql)
        .filter(f"place = 0 OR {is_complete_page_sql('page')}")
        .selectExpr(
            "if(place = 0, 'response', 'page') AS kind",
            "* EXCEPT (place, page)",
            "nullif(place, 0) - 1 AS pos",
            "page.id AS page_id",
            "try_cast(page.created_time AS timestamp) AS created_time",
            "try_cast(page.last_edited_time AS timestamp) AS last_edited_time",
            "page.properties",
        )
    )


def get_accepted_pages(page_rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the bronze pages from accepted responses, joined with their listing's columns.

    Join any per-table metadata to the small ``listings`` DataFrame first, so that the pages only
    go through this one join.
    """
    pages = skew_join(page_rows, listings, LISTING_KEY)
    accepted = pages.filter("page_no >= 0 AND page_no < accepted_responses")
    return accepted.withColumnRenamed("source_id", "table_id")


def is_past_checkpoint() -> Column:
    """Check whether a page has no checkpoint or was edited strictly after its ``edited_after``."""
    return isnull("edited_after") | (col("last_edited_time") > col("edited_after"))


def filter_past_checkpoint(
    pages: DataFrame, min_checkpoint: Column | None = None
) -> DataFrame:
    """Keep the pages that were edited after their checkpoint or have no checkpoint.

    A comparison between two columns cannot be pushed down to Parquet. ``min_checkpoint``, a
    constant no later than any ``edited_after``, lets the reader skip row groups in which every page
    has a checkpoint and none was edited after that constant.
    """
    if min_checkpoint is not None:
        pages = pages.filter(
            isnull("edited_after") | (col("last_edited_time") > min_checkpoint)
        )
    return pages.filter(is_past_checkpoint())


def compute_next_checkpoints(
    checkpoints: DataFrame, catalog: DataFrame, described_listings: DataFrame
) -> DataFrame:
    """Compute the checkpoint from which each table's next extraction starts.

    Only complete listings advance a checkpoint, since the missing part of an incomplete one may
    contain older edits. A table whose latest listing is incomplete is flagged ``held_back``; a
    table with no listing is left unchanged.
    """
    extracted = (
        drop_skipped_tables(catalog)
        .selectExpr("table_id", "true AS extracted")
        .distinct()
    )
    freshness = compute_source_freshness(described_listings).withColumnRenamed(
        "source_id", "table_id"
    )
    tables = checkpoints.join(extracted, "table_id", "full").join(
        freshness, "table_id", "left"
    )
    return tables.selectExpr(
        "table_id",
        "edited_after AS previous_checkpoint",
        "greatest(edited_after, if(extracted, fresh_until, NULL)) AS next_checkpoint",
        "coalesce(lagging, held_back, false) AS held_back",
    )
