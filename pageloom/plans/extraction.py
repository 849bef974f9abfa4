"""Jobs that extract raw pages from landed query responses and monitor ingestion."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pageloom.functions.properties import declared_value_sql
from pageloom.functions.text import join_items
from pageloom.functions.times import seconds_between
from pageloom.operators import extraction, listings
from pageloom.operators.discovery import direct_tables, is_unassigned
from pageloom.operators.pages import (
    PAGE_KEY,
    FlatTables,
    decode_pages,
    get_latest_pages,
)
from pageloom.operators.stacking import union_by_name
from pageloom.plans.inputs import read_catalog, read_edges
from pageloom.sources.json_lines import write_json_lines
from pageloom.sources.scratch import materialize, output_path
from pageloom.sources.tables import read_table
from pageloom.sources.versioned import VersionedTable
from pageloom.stores.bronze import BronzeStore, LandedResponses, parse_responses
from pageloom.stores.checkpoints import CheckpointStore
from pageloom.stores.parents import ParentTables
from pageloom.template import DIRECT_TABLES, TEMPLATE

logger = logging.getLogger(__name__)

_PROPERTY_COUNT_SQL = (
    "coalesce(array_size(json_object_keys(properties)), 0) AS property_count"
)


def extract_changed_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the landed pages edited after their table's checkpoint, tagged with their workbook.

    Pages are not deduplicated: every version and every re-fetch is kept. Incomplete listings are
    written separately to ``incomplete_listings``.
    """
    catalog = materialize(read_catalog(spark, data_dir))
    landed = _parse_with_checkpoints(spark, data_dir, catalog)

    incomplete_table = VersionedTable(
        spark, output_path(spark, out_dir, "incomplete_listings")
    )
    incomplete_listings = listings.validate_listings(landed.headers).filter(
        "NOT complete"
    )
    incomplete_table.replace(extraction.tag_listings(incomplete_listings, catalog))
    if count := incomplete_table.read().count():
        logger.warning(
            "%d listings broke off; they are named in %s", count, incomplete_table.path
        )

    changed_table = VersionedTable(spark, output_path(spark, out_dir, "changed_pages"))
    changed_table.replace(landed.changed_pages(catalog))
    return _count_properties(changed_table.read())


def extract_direct_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the Exercises and Action Items that older workbooks store under their root page."""
    workbooks = read_table(spark, data_dir, "workbooks")
    catalog = materialize(
        direct_tables(workbooks, read_edges(spark, data_dir), DIRECT_TABLES)
    )
    landed = parse_responses(read_table(spark, data_dir, "query_responses"), catalog)
    pages = get_latest_pages(landed.pages(catalog), [*PAGE_KEY, "workbook_id"])
    fields = {title: TEMPLATE[title].fields for title in DIRECT_TABLES}
    tables = FlatTables(decode_pages(pages), fields, carry=["table_id"])

    export_dir = output_path(spark, out_dir, "direct_tables")
    exported = [
        write_json_lines(
            tables[title], f"{export_dir}/{TEMPLATE[title].token}"
        ).withColumn("table_name", lit(title))
        for title in DIRECT_TABLES
    ]
    return union_by_name(exported).select(
        "workbook_id",
        "table_name",
        col("id").alias("page_id"),
        "table_id",
        "created_time",
        "last_edited_time",
        "Name",
        "Progress",
        join_items("Assigned_By").alias("Assigned_By"),
        "Due_Date",
        "Done",
    )


def extract_parent_tables(
    responses: DataFrame,
    students_source: str,
    workbooks_source: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Update the student and workbook tables from landed responses and summarize each page."""
    spark = responses.sparkSession
    parents = ParentTables(spark, output_path(spark, out_dir, "parents"))
    parents.update(responses, students_source, workbooks_source)
    students = parents.students.read()
    workbooks = parents.workbooks.read()

    def summarize_pages(
        pages: DataFrame, source_id: str, *extra_cols: Column | str
    ) -> DataFrame:
        with_counts = pages.selectExpr("*", _PROPERTY_COUNT_SQL)
        return decode_pages(with_counts).select(
            lit(source_id).alias("source_id"),
            col(pages.columns[0]).alias("page_id"),
            *(
                "fetch_id",
                "created_time",
                "last_edited_time",
                "label",
                "property_count",
                *extra_cols,
            ),
        )

    student_rows = summarize_pages(
        students,
        students_source,
        expr(declared_value_sql("Universal_ID", "rich_text")).alias("Universal_ID"),
        join_items(expr(declared_value_sql("Workbooks", "relation"))).alias(
            "Workbooks"
        ),
    )
    flagged = workbooks.withColumn("unassigned", is_unassigned())
    return union_by_name(
        [student_rows, summarize_pages(flagged, workbooks_source, "unassigned")]
    )


def advance_checkpoints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Advance each table's extraction checkpoint, unless its listing is incomplete."""
    store = CheckpointStore(spark, output_path(spark, out_dir, "checkpoints"))
    store.start_with(read_table(spark, data_dir, "sync_checkpoints"))
    headers = listings.extract_response_headers(
        read_table(spark, data_dir, "query_responses")
    )
    return store.advance(
        read_catalog(spark, data_dir), listings.describe_listings(headers)
    )


def edits_behind_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed edits that are not stored and are dated at or before their table's checkpoint.

    A strict checkpoint filter would drop these edits. ``seconds_behind`` shows the lookback
    window needed to capture them, or that a checkpoint has advanced too far and must be reset.
    """
    catalog = materialize(read_catalog(spark, data_dir))
    latest_stored_edits = (
        read_table(spark, data_dir, "table_pages")
        .groupBy(*PAGE_KEY)
        .agg(F.max("last_edited_time").alias("stored_edit"))
    )
    return (
        get_latest_pages(
            _parse_with_checkpoints(spark, data_dir, catalog).pages(
                catalog, "edited_after"
            )
        )
        .filter("last_edited_time <= edited_after")
        .join(latest_stored_edits, PAGE_KEY, "left")
        .filter("stored_edit IS NULL OR stored_edit < last_edited_time")
        .select(
            *PAGE_KEY,
            "workbook_id",
            "table_id",
            "last_edited_time",
            "stored_edit",
            seconds_between("last_edited_time", "edited_after").alias("seconds_behind"),
        )
    )


def listing_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing as complete, failed or truncated, with a resume cursor if truncated."""
    headers = listings.extract_response_headers(_read_all_responses(spark, data_dir))
    return listings.describe_listings(headers).selectExpr(
        "origin",
        "source_id",
        "fetch_id",
        "responses",
        "accepted_responses",
        "accepted_results",
        """CASE WHEN complete THEN 'complete'
                WHEN accepted_responses = 0 THEN 'failed'
                ELSE 'truncated' END AS listing_state""",
        "if(complete, NULL, last_cursor) AS resume_cursor",
    )


def quarantine_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write accepted and quarantined responses separately, and return the rejection reasons.

    ``pos`` is the position of an incomplete page within an accepted response, or -1 if the entire
    response was rejected.
    """
    validated = materialize(
        listings.validate_responses(_read_all_responses(spark, data_dir))
    )
    accepted_table = VersionedTable(
        spark, output_path(spark, out_dir, "accepted_responses")
    )
    accepted_table.replace(
        validated.filter("reason IS NULL").drop("reason", "error_code", "incomplete_at")
    )
    quarantine_table = VersionedTable(spark, output_path(spark, out_dir, "quarantine"))
    quarantine_table.replace(
        validated.selectExpr(
            "origin",
            "source_id",
            "fetch_id",
            "page_no",
            "explode(if(reason IS NULL, incomplete_at, array(-1))) AS pos",
            "coalesce(reason, 'incomplete_page') AS reason",
            "http_status",
            "error_code",
            "body",
        )
    )
    return quarantine_table.read().drop("body")


def usable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the query responses that precede the first failed or missing one in their listing."""
    responses = read_table(spark, data_dir, "query_responses")
    metadata = responses.select("source_id", "fetch_id", "page_no", "landed_at")
    accepted = listings.accepted_responses(metadata, listings.build_listings(responses))
    return accepted.select(*metadata.columns)


def scan_landed_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the pages of all accepted query responses, whether or not their table is cataloged.

    Pages are persisted to ``bronze``, so the next run parses only newly landed responses.
    """
    bronze = BronzeStore(spark, output_path(spark, out_dir, "bronze"))
    bronze.add(read_table(spark, data_dir, "query_responses"))
    return _count_properties(bronze.since().pages())


def scan_tagged_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the landed pages of cataloged tables, each tagged with its workbook.

    Shares ``bronze`` with ``scan_landed_pages``, but only adds responses for cataloged tables.
    """
    catalog = materialize(read_catalog(spark, data_dir))
    bronze = BronzeStore(spark, output_path(spark, out_dir, "bronze"))
    bronze.add(read_table(spark, data_dir, "query_responses"), catalog)
    return _count_properties(bronze.since().pages(catalog))


def pages_after_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed pages edited after their table's checkpoint, across all tables."""
    return _count_properties(_parse_with_checkpoints(spark, data_dir).changed_pages())


def _parse_with_checkpoints(
    spark: SparkSession, data_dir: str, catalog: DataFrame | None = None
) -> LandedResponses:
    responses = read_table(spark, data_dir, "query_responses")
    return parse_responses(
        responses, catalog, read_table(spark, data_dir, "sync_checkpoints")
    )


def _read_all_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.union_responses(
        read_table(spark, data_dir, "query_responses"),
        read_table(spark, data_dir, "block_responses"),
    )


def _count_properties(pages: DataFrame) -> DataFrame:
    return pages.selectExpr("* EXCEPT (properties)", _PROPERTY_COUNT_SQL)
