"""Jobs that analyze links between pages: referential integrity, hot keys and graph structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, expr, sort_array

from pageloom.functions.expressions import quote
from pageloom.operators import links
from pageloom.operators.graphs import compute_shortest_paths, sum_over_descendants
from pageloom.operators.joins import skew_join
from pageloom.operators.pages import explode_properties
from pageloom.operators.relations import explode_distinct_links
from pageloom.plans.inputs import read_current_pages, read_flat_table, read_flat_tables
from pageloom.sources.scratch import materialize
from pageloom.template import TEMPLATE

TWO_WAY_LINKS = (
    links.TwoWayLink("role_company", ("Roles", "Company"), ("Companies", "Roles")),
    links.TwoWayLink(
        "person_company", ("People", "Affiliated_Companies"), ("Companies", "Contacts")
    ),
    links.TwoWayLink(
        "interview_person",
        ("Interviews", "Interviewers"),
        ("People", "Interviews_Given"),
    ),
)

# A frequent-items sketch of this size has an error below 0.1% of the total count. A 0.75%
# threshold therefore reports every id with a share of at least 1%, and none below 0.5%.
TRACKED_TARGETS = 4096
POPULAR_SHARE_THRESHOLD = 0.0075


def relation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all links between pages, flagging dangling and cross-workbook links."""
    return links.classify_links(read_current_pages(spark, data_dir))


def back_reference_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List two-way links recorded on one side only, which gold loses if it drops that side."""
    return links.find_one_sided_links(
        read_current_pages(spark, data_dir), TWO_WAY_LINKS
    )


def cut_off_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List relation cells truncated by the API. Gold is missing rows until they are fetched."""
    relations = explode_properties(read_current_pages(spark, data_dir), "relation")
    return relations.filter("property.has_more").selectExpr(
        "table_name",
        "page_id",
        "column_name",
        "workbook_id",
        "size(property.relation) AS listed",
    )


def linked_page_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages into connected components to show which workbooks are linked to each other."""
    return links.find_connected_pages(read_current_pages(spark, data_dir))


def approx_popular_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids that make up 1% or more of a role relation: the hot keys of the gold joins."""
    relation_cols = [quote(relation.name) for relation in TEMPLATE["Roles"].relations]
    link_targets = (
        read_flat_table(spark, data_dir, "Roles")
        .unpivot([], relation_cols, "column_name", "ids")
        .selectExpr("column_name", "explode(ids) AS target_id")
    )
    top_k = int(1 / POPULAR_SHARE_THRESHOLD) + 1
    sketches = link_targets.groupBy("column_name").agg(
        expr(f"approx_top_k(target_id, {top_k}, {TRACKED_TARGETS}) AS top"),
        expr("count(*) AS total_links"),
    )
    return sketches.selectExpr(
        "column_name", "inline(top) AS (target_id, links)", "total_links"
    ).filter(f"links >= {POPULAR_SHARE_THRESHOLD} * total_links")


def domain_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all ancestors of each domain by following parent links transitively."""
    domains = read_flat_tables(spark, data_dir, {"Domains": ["Name", "Parents"]})[
        "Domains"
    ]
    paths = compute_shortest_paths(_build_parent_edges(domains)).toDF(
        "domain_id", "ancestor_id", "hops"
    )
    with_parent = paths.filter("hops = 1").selectExpr(
        "domain_id AS id", "true AS has_parent"
    )
    ancestors = domains.join(with_parent.distinct(), "id", "left").selectExpr(
        "id AS ancestor_id",
        "Name AS ancestor_name",
        "has_parent IS NULL AS ancestor_is_root",
    )
    return skew_join(paths, ancestors, "ancestor_id").select(
        "domain_id", "ancestor_id", "hops", "ancestor_name", "ancestor_is_root"
    )


def domain_role_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roles in each domain, both directly and rolled up over its descendants."""
    columns = {"Domains": ["Name", "Parents"], "Roles": ["Domain"]}
    tables = read_flat_tables(spark, data_dir, columns)
    domains = tables["Domains"]
    edges = materialize(_build_parent_edges(domains))

    # Roles with the same domains have the same ancestors, so pre-aggregate them into one row.
    domain_set = sort_array(array_distinct("Domain")).alias("listed")
    role_counts = tables["Roles"].groupBy(domain_set).count()
    memberships = materialize(role_counts.selectExpr("*", "explode(listed) AS node"))
    direct_counts = memberships.groupBy("node").agg(
        expr("sum(count) AS direct_roles"),
        expr("sum(if(size(listed) = 1, count, 0)) AS alone"),
    )
    nodes = domains.selectExpr("id AS node", "workbook_id", "Name").join(
        direct_counts, "node", "left"
    )
    subtree_totals = sum_over_descendants(
        nodes.selectExpr("node", "1L AS size", "nvl(alone, 0) AS alone"), edges
    )

    # Only multi-domain roles can be double-counted, so compute paths for those roles only.
    multi_domain = memberships.filter("size(listed) > 1").withColumnRenamed(
        "node", "source"
    )
    sources = multi_domain.select("source").distinct()
    paths = (
        compute_shortest_paths(edges, sources)
        .drop("hops")
        .union(sources.select("source", "source"))
    )
    reachable = skew_join(multi_domain, paths, "source").selectExpr(
        "target AS node", "listed", "count"
    )
    multi_domain_counts = (
        reachable.distinct().groupBy("node").agg(F.sum("count").alias("spread"))
    )
    return (
        nodes.drop("alone")
        .join(subtree_totals, "node")
        .join(multi_domain_counts, "node", "left")
        .selectExpr(
            "node AS domain_id",
            "workbook_id",
            "Name AS domain_name",
            "size - 1 AS subdomains",
            "nvl(direct_roles, 0) AS direct_roles",
            "alone + nvl(spread, 0) AS total_roles",
        )
    )


def _build_parent_edges(domains: DataFrame) -> DataFrame:
    edges = explode_distinct_links(
        domains.selectExpr("id AS source", "Parents"), "Parents", "target"
    )
    return skew_join(edges, domains.selectExpr("id AS target"), "target", "left_semi")
