"""Build and analyze the graph of links between pages defined by relation properties."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, monotonically_increasing_id

from pageloom.functions.expressions import text_literal
from pageloom.functions.properties import deduplicated_properties, parse_properties
from pageloom.operators.graphs import connected_components
from pageloom.operators.joins import skew_join
from pageloom.operators.pages import explode_properties
from pageloom.sources.scratch import materialize


@dataclass(frozen=True)
class TwoWayLink:
    """A pair of relations that should be reciprocal, each given as (table name, column name)."""

    name: str
    forward: tuple[str, str]
    reverse: tuple[str, str]


def extract_link_edges(pages: DataFrame) -> DataFrame:
    """Explode the relation columns of raw pages to one row per link with ``pos``, ``target_id``."""
    return explode_properties(pages, "relation").selectExpr(
        "table_name",
        "page_id",
        "column_name",
        "workbook_id",
        "posexplode(property.relation.id) AS (pos, target_id)",
    )


def classify_links(pages: DataFrame) -> DataFrame:
    """Return link edges with ``target_table`` and a ``link_state``: local, foreign or dangling."""
    targets = _get_page_locations(pages).withColumnRenamed("page_id", "target_id")
    return skew_join(
        extract_link_edges(pages), targets, "target_id", "left"
    ).selectExpr(
        "table_name",
        "page_id",
        "column_name",
        "pos",
        "workbook_id",
        "target_id",
        "target_table",
        """CASE WHEN homes IS NULL THEN 'dangling'
                WHEN array_contains(homes, workbook_id) THEN 'local'
                ELSE 'foreign' END AS link_state""",
    )


def find_one_sided_links(pages: DataFrame, links: Sequence[TwoWayLink]) -> DataFrame:
    """Find pairs of raw pages in which only one page links to the other.

    ``other_list_cut`` indicates whether the API truncated the other page's relation list, which
    would explain the missing link.
    """
    sides = materialize(_explode_link_sides(pages, links))
    edges = sides.selectExpr(
        "*", "explode(array_distinct(ids)) AS other_id"
    ).selectExpr(
        "link_name",
        "if(is_forward, page_id, other_id) AS from_id",
        "if(is_forward, other_id, page_id) AS to_id",
        "is_forward",
    )
    unmatched = (
        edges.groupBy("link_name", "from_id", "to_id")
        .agg(expr("any(is_forward) AS by_forward"), expr("count(*) AS claims"))
        .filter("claims = 1")
        .selectExpr(
            "*",
            "NOT by_forward AS is_forward",
            "if(by_forward, to_id, from_id) AS page_id",
        )
    )
    return skew_join(
        unmatched, sides, ["link_name", "is_forward", "page_id"]
    ).selectExpr(
        "link_name",
        "from_id",
        "to_id",
        "if(by_forward, 'forward', 'reverse') AS listed_by",
        "is_cut AS other_list_cut",
    )


def _explode_link_sides(pages: DataFrame, links: Sequence[TwoWayLink]) -> DataFrame:
    """Return one row per page and link side defined on its table, even if the column is missing."""
    sides = [
        (link.name, is_forward, *side)
        for link in links
        for is_forward, side in ((True, link.forward), (False, link.reverse))
    ]
    structs_sql = ", ".join(
        f"struct({text_literal(name)} AS link_name, {is_forward} AS is_forward,"
        f" {text_literal(table)} AS side_table,"
        f" get(filter(columns, it -> it.name = {text_literal(column)}), 0).property AS property)"
        for name, is_forward, table, column in sides
    )
    return (
        pages.filter(col("table_name").isin([table for _, _, table, _ in sides]))
        .withColumn("columns", deduplicated_properties(parse_properties("relation")))
        .selectExpr("page_id", "table_name", f"inline(array({structs_sql}))")
        .filter("side_table = table_name")
        .selectExpr(
            "link_name",
            "is_forward",
            "page_id",
            "if(property.type = 'relation', property.relation.id, NULL) AS ids",
            "(property.type = 'relation' AND property.has_more) <=> true AS is_cut",
        )
    )


def find_connected_pages(pages: DataFrame) -> DataFrame:
    """Label each page id with the minimum page id and the size of its connected component."""
    # The algorithm shuffles every edge several times, so use numeric surrogate keys instead of the
    # long page ids.
    locations = (
        _get_page_locations(pages).drop("target_table").filter("page_id IS NOT NULL")
    )
    nodes = materialize(locations.withColumn("node", monotonically_increasing_id()))
    edges = extract_link_edges(pages).selectExpr(
        "page_id AS source", "target_id AS target"
    )
    for endpoint, other_endpoint in (("target", "source"), ("source", "target")):
        joined = skew_join(
            edges, nodes.selectExpr(f"page_id AS {endpoint}", "node"), endpoint
        )
        edges = joined.selectExpr(f"node AS {endpoint}", other_endpoint)
    undirected_edges = edges.selectExpr(
        "least(source, target)", "greatest(source, target)"
    ).distinct()
    components = connected_components(undirected_edges.toDF("source", "target"))
    members = materialize(
        nodes.join(components, "node", "left").selectExpr(
            "page_id", "homes", "coalesce(component, node) AS component"
        )
    )
    component_stats = (
        members.selectExpr("*", "posexplode(homes) AS (pos, workbook_id)")
        .groupBy("component", "workbook_id")
        .agg(expr("min(page_id) AS least_id"), expr("count_if(pos = 0) AS pages"))
        .groupBy("component")
        .agg(
            expr("min(least_id) AS group_id"),
            expr("sum(pages) AS group_pages"),
            expr("count(*) AS group_workbooks"),
        )
    )
    return skew_join(members, component_stats, "component").drop("component", "homes")


def _get_page_locations(pages: DataFrame) -> DataFrame:
    """Return each page id's minimum table name and its workbooks (at most one per table)."""
    return pages.groupBy("page_id").agg(
        F.min("table_name").alias("target_table"),
        collect_set("workbook_id").alias("homes"),
    )
