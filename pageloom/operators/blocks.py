"""Flatten block trees into a table of parent-child edges."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, struct

from pageloom.operators.joins import skew_join
from pageloom.operators.listings import (
    IS_VALID_RESPONSE_SQL,
    RESPONSE_KEY,
    RESPONSES_PER_CHUNK,
    accepted_responses,
    filter_latest_fetches,
    build_listings,
    parse_bodies,
)
from pageloom.operators.ordered import sum_before, with_running_aggregates
from pageloom.sources.scratch import materialize

# The API's block types for a table, a sub-page and a row of columns.
TABLE_BLOCK = "child_database"
PAGE_BLOCK = "child_page"
LAYOUT_BLOCK = "column_list"

_BLOCK_SCHEMA = (
    "struct<id: string, type: string, has_children: boolean,"
    f" {PAGE_BLOCK}: struct<title: string>, {TABLE_BLOCK}: struct<title: string>>"
)

# ``F.min_by`` to pick the first row of a group, ``F.max_by`` to pick the last.
PickAggregate = Callable[[str, Column], Column]


def get_accepted_edges(block_responses: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one edge per block in the accepted responses of ``listings``.

    ``page_no`` and ``pos`` give each block's position.
    """
    return _blocks_to_edges(
        _explode_blocks(
            _parse_accepted_responses(block_responses, listings, _BLOCK_SCHEMA)
        )
    )


def parse_block_responses(block_responses: DataFrame) -> DataFrame:
    """Parse each response's blocks into ``results``, with the columns for ``validate_listings``."""
    parsed = parse_bodies(block_responses, _BLOCK_SCHEMA)
    return parsed.selectExpr(
        *RESPONSE_KEY, f"{IS_VALID_RESPONSE_SQL} AS good", "has_more", "results"
    )


def extract_block_edges(parsed_responses: DataFrame) -> DataFrame:
    """Return one edge per block in the output of ``parse_block_responses``."""
    responses = parsed_responses.selectExpr(
        "source_id AS parent_id", "fetch_id", "page_no", "results"
    )
    return _blocks_to_edges(_explode_blocks(responses))


def children(block_responses: DataFrame) -> DataFrame:
    """Return the edges from each parent to the blocks in its latest listing."""
    latest = filter_latest_fetches(block_responses)
    return get_accepted_edges(latest, build_listings(latest))


def get_first_and_latest_children(
    block_responses: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the edges of each parent's first and latest listings, parsing both together."""
    edges = get_accepted_edges(block_responses, build_listings(block_responses))
    fetch_bounds = block_responses.groupBy(col("source_id").alias("parent_id")).agg(
        F.min("fetch_id").alias("first_fetch"), F.max("fetch_id").alias("latest_fetch")
    )
    joined = materialize(skew_join(edges, fetch_bounds, "parent_id"))
    return joined.filter("fetch_id = first_fetch"), joined.filter(
        "fetch_id = latest_fetch"
    )


def get_numbered_children(block_responses: DataFrame) -> DataFrame:
    """Return ``children`` with ``child_no``, each block's index among its parent's children."""
    return _blocks_to_edges(get_numbered_blocks(block_responses, _BLOCK_SCHEMA))


def get_numbered_blocks(block_responses: DataFrame, block_schema: str) -> DataFrame:
    """Return each ``block`` in a parent's latest listing with its ``child_no``.

    Blocks are parsed with ``block_schema``.
    """
    latest = filter_latest_fetches(block_responses)
    responses = with_running_aggregates(
        materialize(
            _parse_accepted_responses(latest, build_listings(latest), block_schema)
        ),
        keys=["parent_id"],
        order="page_no",
        chunk=expr(f"page_no div {RESPONSES_PER_CHUNK}"),
        blocks_before=sum_before(size("results")),
    )
    numbered = _explode_blocks(responses).selectExpr(
        "*", "int(blocks_before + pos) AS child_no"
    )
    return numbered.drop("blocks_before")


def filter_blocks(
    edges: DataFrame,
    block_type: str,
    titles: Sequence[str] = (),
    with_children: bool = False,
) -> DataFrame:
    """Filter edges by block type, and optionally by exact title or to blocks with children."""
    condition = col("block_type") == block_type
    if titles:
        condition &= col("title").isin(*titles)
    if with_children:
        condition &= col("has_children")
    return edges.filter(condition)


def pick_child(
    edges: DataFrame,
    agg_func: PickAggregate,
    parent_alias: str,
    child_alias: str,
    *extra_keys: str,
) -> DataFrame:
    """Return the id of each parent's first or last block in ``edges``, using the given aliases."""
    return edges.groupBy(col("parent_id").alias(parent_alias), *extra_keys).agg(
        agg_func("block_id", struct("page_no", "pos")).alias(child_alias)
    )


def _parse_accepted_responses(
    responses: DataFrame, listings: DataFrame, block_schema: str
) -> DataFrame:
    parsed = parse_bodies(accepted_responses(responses, listings), block_schema)
    return parsed.selectExpr("source_id AS parent_id", "fetch_id", "page_no", "results")


def _explode_blocks(responses: DataFrame) -> DataFrame:
    return responses.selectExpr(
        "* EXCEPT (results)", "posexplode(results) AS (pos, block)"
    )


def _blocks_to_edges(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr(
        "* EXCEPT (block)",
        "block.id AS block_id",
        "block.type AS block_type",
        "block.has_children",
        f"CASE block.type WHEN '{PAGE_BLOCK}' THEN block.{PAGE_BLOCK}.title"
        f" WHEN '{TABLE_BLOCK}' THEN block.{TABLE_BLOCK}.title END AS title",
    )
