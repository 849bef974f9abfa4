"""Validate landed API responses and their pagination.

A *listing* is the set of paginated responses to one request. A response is *valid* (the ``good``
column) if its status is 200 and its body is a JSON object with a ``results`` list. It is *accepted*
if it and all earlier responses in its listing are present and valid. A listing is *complete* once
an accepted response has ``has_more`` set to false.

Validation uses small per-response headers, so response bodies are never grouped by listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, when

from pageloom.functions.json_text import parse_object
from pageloom.operators.joins import skew_join

HTTP_OK = 200
# Maximum number of responses from one listing that are processed as a single chunk.
RESPONSES_PER_CHUNK = 1024
PAGE_METADATA_FIELDS = "id: string, created_time: string, last_edited_time: string"

LISTING_KEY = ["source_id", "fetch_id"]
RESPONSE_KEY = [*LISTING_KEY, "page_no"]
HEADER_COLUMNS = ["good", "has_more", "next_cursor", "result_count", "latest_edit"]
IS_VALID_RESPONSE_SQL = f"http_status <=> {HTTP_OK} AND results IS NOT NULL"


def get_listing_key(df: DataFrame) -> list[str]:
    """Return the key columns of a listing, including ``origin`` when it is present."""
    return [name for name in ("origin", "source_id", "fetch_id") if name in df.columns]


def union_responses(
    query_responses: DataFrame, block_responses: DataFrame
) -> DataFrame:
    """Union query and block responses, tagging each row with its ``origin``."""
    queries = query_responses.withColumn("origin", lit("query"))
    return queries.unionByName(block_responses.withColumn("origin", lit("block")))


def parse_bodies(
    responses: DataFrame, item_schema: str = f"struct<{PAGE_METADATA_FIELDS}>"
) -> DataFrame:
    """Parse each body into ``results``, ``has_more``, ``next_cursor`` and the error ``code``."""
    envelope = parse_object(
        "body",
        f"struct<results: array<{item_schema}>, has_more: boolean, next_cursor: string, code: string>",
    )
    # Use a generator so that predicate pushdown cannot duplicate the parse in downstream filters.
    return responses.select("*", inline(array(envelope)))


def is_complete_page_sql(result: str) -> str:
    """Build a SQL predicate that checks a query result for an id and two valid timestamps."""
    return (
        f"{result}.id IS NOT NULL"
        f" AND try_cast({result}.created_time AS timestamp) IS NOT NULL"
        f" AND try_cast({result}.last_edited_time AS timestamp) IS NOT NULL"
    )


def header_columns() -> list[Column]:
    """Build the ``HEADER_COLUMNS`` expressions used to validate a parsed response's listing."""
    latest_edit = (
        f"array_max(transform(filter(results, page -> {is_complete_page_sql('page')}),"
        " page -> timestamp(page.last_edited_time)))"
    )
    exprs = (
        IS_VALID_RESPONSE_SQL,
        "has_more",
        "next_cursor",
        "array_size(results)",
        latest_edit,
    )
    return [F.expr(expr).alias(name) for expr, name in zip(exprs, HEADER_COLUMNS)]


def extract_response_headers(responses: DataFrame) -> DataFrame:
    """Return the key and header columns of each response, without the body."""
    return parse_bodies(responses).select(
        *get_listing_key(responses), "page_no", *header_columns()
    )


def validate_listings(headers: DataFrame) -> DataFrame:
    """One row per listing: its ``responses``, ``accepted_responses`` and if it is ``complete``.

    A listing breaks at its first place without a good response, and that can only be place 0 or the
    place after some response. Each response nominates those, which makes the search two partial
    aggregations rather than a sort of the listing.
    """
    key = get_listing_key(headers)
    candidates = headers.selectExpr(
        "*", "explode(array(0, page_no, page_no + 1L)) AS place"
    )
    positions = candidates.groupBy(*key, "place").agg(
        F.expr("any(place = page_no) AS landed"),
        F.expr("any(place = page_no AND good) AS good"),
        F.expr("any(place = page_no AND has_more <=> false) AS is_last"),
    )
    first_gap = "min(place) FILTER (WHERE NOT good AND place >= 0)"
    final_page_no = "min(place) FILTER (WHERE good AND is_last)"
    return positions.groupBy(*key).agg(
        F.expr("count_if(landed) AS responses"),
        F.expr(f"{first_gap} AS accepted_responses"),
        F.expr(f"coalesce({final_page_no} < {first_gap}, false) AS complete"),
    )


def build_listings(responses: DataFrame) -> DataFrame:
    """Extract the response headers and run ``validate_listings`` on them."""
    return validate_listings(extract_response_headers(responses))


def filter_latest_fetches(responses: DataFrame) -> DataFrame:
    """Keep the responses of each source's latest listing, even if it failed. No body is parsed."""
    latest_fetches = responses.groupBy("source_id").agg(
        F.max("fetch_id").alias("fetch_id")
    )
    return skew_join(responses, latest_fetches, ["source_id", "fetch_id"], "left_semi")


def explode_accepted_page_numbers(listings: DataFrame) -> DataFrame:
    """Return one row per listing and accepted ``page_no``, splitting long listings across tasks."""
    last = "int(accepted_responses) - 1"
    chunks = (
        listings.filter("accepted_responses > 0")
        .selectExpr(
            "*", f"explode(sequence(0, {last}, {RESPONSES_PER_CHUNK})) AS _start"
        )
        .repartition(*get_listing_key(listings), "_start")
    )
    page_numbers = f"explode(sequence(_start, least(_start + {RESPONSES_PER_CHUNK - 1}, {last}))) AS page_no"
    return chunks.selectExpr("* EXCEPT (_start)", page_numbers)


def accepted_responses(
    responses: DataFrame, listings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return the deduplicated accepted responses of ``listings``, with their listing's columns.

    Deduplication and the join share one shuffle on the response key. ``how="left"`` also keeps the
    responses that were not accepted, and ``"left_anti"`` returns only those.
    """
    key = [*get_listing_key(responses), "page_no"]
    # Force a sort-merge join: JSON compresses so well that Spark could underestimate the size of
    # the bodies and broadcast them.
    return responses.dropDuplicates(key).join(
        explode_accepted_page_numbers(listings).hint("merge"), key, how
    )


def describe_listings(headers: DataFrame) -> DataFrame:
    """Extend ``validate_listings`` with statistics on each listing's accepted responses.

    The added columns are ``accepted_results``, ``latest_edit`` and ``last_cursor``.
    """
    headers = headers.distinct()
    listings = validate_listings(headers)
    return (
        skew_join(headers, listings, get_listing_key(headers))
        .groupBy(*listings.columns)
        .agg(
            F.expr(
                "sum(if(page_no < accepted_responses, result_count, 0)) AS accepted_results"
            ),
            F.expr(
                "max(if(page_no < accepted_responses, latest_edit, NULL)) AS latest_edit"
            ),
            F.expr(
                "max(if(page_no = accepted_responses - 1, next_cursor, NULL)) AS last_cursor"
            ),
        )
    )


def compute_source_freshness(described_listings: DataFrame) -> DataFrame:
    """Compute each source's freshness from its complete listings.

    A source is ``lagging`` if its latest listing is incomplete.
    """
    return described_listings.groupBy("source_id").agg(
        F.expr("count(*) AS listings"),
        F.expr("count_if(complete) AS complete_listings"),
        F.expr("max(if(complete, fetch_id, NULL)) AS last_complete_fetch_id"),
        F.expr("max(if(complete, latest_edit, NULL)) AS fresh_until"),
        F.expr("NOT max_by(complete, fetch_id) AS lagging"),
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses of either ``origin`` and annotate them with validation errors.

    ``reason`` is the rejection reason, or null for an accepted response. For an accepted query
    response, ``incomplete_at`` lists the indexes of results that lack an id or a valid timestamp.
    """
    flagged = accepted_responses(
        responses, build_listings(responses), "left"
    ).selectExpr("*", "accepted_responses IS NOT NULL AS accepted")
    status = col("http_status")
    reason = (
        when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .when(col("results").isNull(), "bad_body")
        .when(~col("accepted"), "after_break")
    )
    incomplete_at = F.expr(
        "if(accepted AND origin = 'query', array_compact(transform("
        f"results, (page, pos) -> if({is_complete_page_sql('page')}, NULL, pos))), array())"
    )
    return parse_bodies(flagged).select(
        *responses.columns,
        reason.alias("reason"),
        when(status != HTTP_OK, col("code")).alias("error_code"),
        incomplete_at.alias("incomplete_at"),
    )
