"""Bronze layer: landed query responses, parsed once into one row per page."""

from __future__ import annotations

from collections.abc import Container, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from pageloom.operators import extraction
from pageloom.operators.extraction import RAW_PAGE_COLUMNS
from pageloom.operators.joins import skew_join
from pageloom.operators.listings import (
    HEADER_COLUMNS,
    LISTING_KEY,
    RESPONSE_KEY,
    describe_listings,
    validate_listings,
)
from pageloom.sources.scratch import materialize, scratch_path
from pageloom.sources.versioned import VersionedTable, after

_TABLE_KEY_COLUMNS = ["workbook_id", "table_name"]
# Commit metadata key for the maximum ``fetch_id`` added by a table version.
_LAST_FETCH_KEY = "last fetch in {}"


@dataclass(frozen=True)
class LandedResponses:
    """The response ``headers`` of a set of listings, and bronze rows that include their pages."""

    headers: DataFrame
    page_rows: DataFrame
    earliest_checkpoint: Column

    def pages(self, catalog: DataFrame | None = None, *extra_columns: str) -> DataFrame:
        """Return the raw pages of accepted responses, once per matching ``catalog`` row if given.

        ``extra_columns`` names additional bronze or catalog columns to select.
        """
        return self._accepted(self.page_rows, catalog, extra_columns)

    def changed_pages(self, catalog: DataFrame | None = None) -> DataFrame:
        """Return the ``pages`` that are past the checkpoint in effect when they were parsed."""
        changed_df = extraction.filter_past_checkpoint(
            self.page_rows, self.earliest_checkpoint
        )
        return self._accepted(changed_df, catalog, ())

    def _accepted(
        self, page_rows: DataFrame, catalog: DataFrame | None, extra_columns: Sequence
    ) -> DataFrame:
        listings = validate_listings(self.headers).select(
            *LISTING_KEY, "accepted_responses"
        )
        key_columns = []
        if catalog is not None:
            listings = extraction.tag_listings(listings, catalog)
            key_columns = _TABLE_KEY_COLUMNS
        pages = extraction.get_accepted_pages(page_rows, materialize(listings))
        return pages.select(*key_columns, *RAW_PAGE_COLUMNS, *extra_columns)


class BronzeStore:
    """An append-only table at ``path`` that stores the output of ``build_bronze_rows``.

    ``written_in`` records the table version that added each row. The headers track which responses
    have been parsed, which are currently accepted, and which versions contain a listing's pages.
    As a result, no response body is parsed twice and page reads scan only those versions' files.
    Each file is sorted by edit time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        sort_order = ["edited_after IS NULL", "last_edited_time"]
        self.table = VersionedTable(spark, path, partition="kind", sort_by=sort_order)

    def add(
        self,
        responses: DataFrame,
        catalog: DataFrame | None = None,
        checkpoints: DataFrame | None = None,
    ) -> None:
        """Parse and append new responses, limited to extracted tables if ``catalog`` is given.

        Each row records its table's current checkpoint in ``edited_after``.
        """
        response_keys = responses.select(*RESPONSE_KEY).distinct()
        if catalog is not None:
            response_keys = extraction.filter_to_extracted_tables(
                response_keys, catalog
            )
        if checkpoints is None:
            response_keys = response_keys.selectExpr(
                "*", "timestamp(NULL) AS edited_after"
            )
        else:
            response_keys = extraction.with_checkpoints(response_keys, checkpoints)

        next_version = self.table.latest().number + 1
        marks = {}
        if next_version > 1:
            existing_headers = self._headers_from(_fetch_id_range(responses)[0])
            response_keys = materialize(
                response_keys.join(existing_headers, RESPONSE_KEY, "left_anti")
            )
            min_fetch_id, marks[_LAST_FETCH_KEY.format(next_version)] = _fetch_id_range(
                response_keys
            )
            if min_fetch_id is None:
                return
            responses = responses.filter(col("fetch_id") >= min_fetch_id)
        bronze_df = extraction.build_bronze_rows(
            extraction.select_responses_by_key(responses, response_keys)
        )
        self.table.append(
            bronze_df.withColumn("written_in", lit(next_version)), **marks
        )

    def since(self, version_number: int = 0) -> LandedResponses:
        """Return the listings that received a response after the given version."""
        return self._landed(self._headers_around(version_number, LISTING_KEY))

    def listings_since(self, version_number: int) -> DataFrame:
        """Summarize the listings updated after the given version.

        Later listings of the same tables are included because checkpointing needs them.
        """
        return describe_listings(self._headers_around(version_number, ["source_id"]))

    def of_tables(self, tables: DataFrame) -> LandedResponses:
        """Return all listings for each ``table_id`` in ``tables``."""
        source_ids = tables.selectExpr("table_id AS source_id").distinct()
        return self._landed(
            skew_join(self._headers(), source_ids, "source_id", "left_semi")
        )

    def tables_holding(self, pages: DataFrame) -> DataFrame:
        """Return every ``table_id`` under which a ``page_id`` has landed, including duplicates."""
        page_sources = (
            self.table.read().filter("kind = 'page'").select("source_id", "page_id")
        )
        matched_df = skew_join(
            page_sources, pages.select("page_id").distinct(), "page_id", "left_semi"
        )
        return matched_df.selectExpr("source_id AS table_id")

    def waiting(self) -> DataFrame:
        """Return the keys of valid responses blocked by an earlier missing or failed response."""
        headers = self._headers()
        validated_df = skew_join(
            headers.filter("good"), validate_listings(headers), LISTING_KEY
        )
        return validated_df.filter("page_no >= accepted_responses").select(
            *RESPONSE_KEY
        )

    def _headers(self, versions: Container[int] = after(0)) -> DataFrame:
        response_rows = self.table.read(written_by=versions).filter("kind = 'response'")
        return response_rows.select(
            *RESPONSE_KEY, *HEADER_COLUMNS, "edited_after", "written_in"
        )

    def _headers_from(self, min_fetch_id: int | None) -> DataFrame:
        """Read the headers from ``min_fetch_id`` onward without scanning older history."""
        if min_fetch_id is None:
            return self._headers(())
        latest = self.table.latest()
        versions = {
            version
            for version in range(latest.number + 1)
            if latest.marks.get(_LAST_FETCH_KEY.format(version), min_fetch_id)
            >= min_fetch_id
        }
        return self._headers(versions).filter(col("fetch_id") >= min_fetch_id)

    def _headers_around(self, version_number: int, join_key: list[str]) -> DataFrame:
        """Read the headers added after a version, plus any that match them on ``join_key``.

        Matching headers from before the earliest new ``fetch_id`` are excluded.
        """
        new_headers = self._headers(after(version_number))
        if version_number == 0:
            return new_headers
        recent_headers = self._headers_from(_fetch_id_range(new_headers)[0])
        return skew_join(
            recent_headers,
            new_headers.select(*join_key).distinct(),
            join_key,
            "left_semi",
        )

    def _landed(self, headers: DataFrame) -> LandedResponses:
        bounds_df = headers.selectExpr(
            "collect_set(written_in)", "unix_micros(min(edited_after))"
        )
        versions, min_checkpoint_micros = bounds_df.first()
        page_rows = self.table.read(written_by=set(versions)).filter("kind = 'page'")
        return LandedResponses(
            headers,
            page_rows,
            timestamp_micros(lit(min_checkpoint_micros).cast("bigint")),
        )


def parse_responses(
    responses: DataFrame,
    catalog: DataFrame | None = None,
    checkpoints: DataFrame | None = None,
) -> LandedResponses:
    """Parse responses into a temporary bronze table, for jobs without a persistent one."""
    bronze = BronzeStore(responses.sparkSession, scratch_path(responses.sparkSession))
    bronze.add(responses, catalog, checkpoints)
    return bronze.since()


def _fetch_id_range(df: DataFrame) -> tuple[int | None, int | None]:
    return df.agg(F.min("fetch_id"), F.max("fetch_id")).first()
