"""Extract free-form workbook text: the notes, headings and to-dos outside of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, from_json, inline, lit

from pageloom.operators.blocks import PAGE_BLOCK, TABLE_BLOCK, get_numbered_blocks
from pageloom.operators.graphs import compute_shortest_paths
from pageloom.operators.joins import skew_join
from pageloom.operators.ordered import (
    sum_before,
    with_range_bucket,
    with_running_aggregates,
)
from pageloom.sources.scratch import materialize

_CONTENT_SCHEMA = "struct<title: string, rich_text: array<struct<plain_text: string>>>"


def number_blocks_in_reading_order(
    workbook_ids: DataFrame, block_responses: DataFrame
) -> DataFrame:
    """Return the text blocks in each workbook's tree, numbered in reading order by ``text_no``.

    A block reachable by several paths appears once, at its shortest path (the first one on ties),
    so duplicates and cycles add no rows. ``page_id`` and ``page_title`` identify the nearest
    ancestor sub-page.
    """
    edges = materialize(_build_text_edges(block_responses))
    parent_ids = edges.selectExpr("source AS target").distinct()
    # Most blocks are leaves, so restrict the traversal to blocks that have children.
    internal_edges = skew_join(
        edges.filter(f"NOT block_type <=> '{TABLE_BLOCK}'"),
        parent_ids,
        "target",
        "left_semi",
    )
    paths = compute_shortest_paths(internal_edges, workbook_ids).filter(
        "source != target"
    )
    parent_paths = paths.selectExpr(
        "source AS workbook_id", "target AS source", "trail AS above"
    ).union(workbook_ids.selectExpr("workbook_id", "workbook_id", "array()"))

    candidate_sql = """struct(
        size(above) + 1 AS depth,
        (above || trail).child_no AS path,
        block_type,
        try_element_at(filter(above, step -> step.page_id IS NOT NULL), -1) AS page,
        block_text)"""
    text_blocks = (
        skew_join(edges, parent_paths, "source")
        .filter("target != workbook_id")
        .groupBy("workbook_id", col("target").alias("block_id"))
        .agg(expr(f"min({candidate_sql}) AS best"))
        .select("workbook_id", "block_id", "best.*")
        .filter("block_text != ''")
    )
    bucketed = with_range_bucket(materialize(text_blocks), ["workbook_id"], "path")
    numbered = with_running_aggregates(
        bucketed, ["workbook_id"], "path", col("_range"), before=sum_before(lit(1))
    )
    return numbered.selectExpr(
        "workbook_id",
        "block_id",
        "int(before + 1) AS text_no",
        "depth",
        "block_type",
        "page.page_id",
        "page.page_title",
        "block_text",
    )


def _build_text_edges(block_responses: DataFrame) -> DataFrame:
    """Build parent-child edges with the child's text and a single-step path in ``trail``."""
    # A block's content is keyed by its type name, so parse the block as a map.
    blocks = get_numbered_blocks(block_responses, "map<string, string>").select(
        "*", inline(array(from_json(expr("block[block['type']]"), _CONTENT_SCHEMA)))
    )
    page_id_sql = f"if(block['type'] = '{PAGE_BLOCK}', block['id'], NULL) AS page_id"
    return blocks.selectExpr(
        "parent_id AS source",
        "block['id'] AS target",
        "block['type'] AS block_type",
        "array_join(rich_text.plain_text, '') AS block_text",
        f"array(struct(child_no, {page_id_sql}, title AS page_title)) AS trail",
    )
