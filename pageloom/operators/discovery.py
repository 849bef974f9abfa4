"""Discover the tables in each workbook's block tree, for all workbooks at once.

The traversal goes from the workbook to its *layout* (a row of columns), through one of the columns
to the *source page*, and then to the tables. Each level is aggregated to one row per parent before
it is joined to the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    max_by,
    min_by,
    when,
)

from pageloom.functions.properties import first_title_fragment, parse_properties
from pageloom.functions.text import ascii_lower, trim
from pageloom.operators.blocks import (
    LAYOUT_BLOCK,
    PAGE_BLOCK,
    TABLE_BLOCK,
    pick_child,
    filter_blocks,
)
from pageloom.operators.graphs import compute_shortest_paths
from pageloom.operators.joins import skew_join
from pageloom.sources.scratch import materialize
from pageloom.template import SKIPPED_TABLES, SOURCE_PAGE_TITLE, UNASSIGNED_MARK

CATALOG_COLUMNS = ["workbook_id", "table_id", "table_name"]


def is_unassigned(mark: str = UNASSIGNED_MARK) -> Column:
    """Return whether the first fragment of a workbook's Title contains ``mark``."""
    has_mark = first_title_fragment(parse_properties("title"), "Title").contains(mark)
    return coalesce(has_mark, lit(False))


def mark_unassigned(workbooks: DataFrame, mark: str = UNASSIGNED_MARK) -> DataFrame:
    """Return the distinct workbooks with an ``unassigned`` flag."""
    return workbooks.select(
        "workbook_id", is_unassigned(mark).alias("unassigned")
    ).distinct()


def assigned_workbooks(workbooks: DataFrame, mark: str = UNASSIGNED_MARK) -> DataFrame:
    """Return the ids of assigned workbooks. Untitled workbooks are treated as assigned."""
    return (
        mark_unassigned(workbooks, mark).filter("NOT unassigned").select("workbook_id")
    )


def find_layouts(workbook_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``layout_id``, the workbook's last layout block with children, or null if it has none."""
    candidates = filter_blocks(edges, LAYOUT_BLOCK, with_children=True)
    layouts = pick_child(candidates, max_by, "workbook_id", "layout_id")
    return workbook_ids.join(layouts, "workbook_id", "left")


def find_source_pages(
    workbook_ids: DataFrame, edges: DataFrame, title: str = SOURCE_PAGE_TITLE
) -> DataFrame:
    """Add ``layout_id`` and ``source_page_id``, each null if it is not found.

    If several pages match ``title``, the first wins within a response, and the last wins across
    responses and columns.
    """
    page_by_column = (
        filter_blocks(edges, PAGE_BLOCK, [title])
        .groupBy("parent_id")
        .agg(expr("max_by(block_id, struct(page_no, -pos)) AS source_page_id"))
        .withColumnRenamed("parent_id", "block_id")
    )
    page_by_layout = (
        skew_join(edges, page_by_column, "block_id")
        .groupBy(col("parent_id").alias("layout_id"))
        .agg(expr("max_by(source_page_id, struct(page_no, pos)) AS source_page_id"))
    )
    return skew_join(
        find_layouts(workbook_ids, edges), page_by_layout, "layout_id", "left"
    )


def list_tables(source_pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per table block on each source page, with its ``page_no`` and ``pos``."""
    tables = filter_blocks(edges, TABLE_BLOCK).selectExpr(
        "parent_id AS source_page_id",
        "page_no",
        "pos",
        "block_id AS table_id",
        "title AS table_name",
    )
    return skew_join(source_pages, tables, "source_page_id")


def build_catalog(workbooks: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the id and name of every table on the source page of an assigned workbook."""
    source_pages = find_source_pages(assigned_workbooks(workbooks), edges)
    return list_tables(source_pages, edges).select(*CATALOG_COLUMNS).distinct()


def drop_skipped_tables(
    tables: DataFrame, skipped_names: Sequence[str] = SKIPPED_TABLES
) -> DataFrame:
    """Filter out the rows of tables that are never extracted."""
    # Spark treats only simple comparisons as selective, and injects Bloom filters only for those.
    return reduce(
        lambda df, name: df.filter(~df.table_name.eqNullSafe(name)),
        skipped_names,
        tables,
    )


def nest_catalog(workbooks: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each workbook that has a source page, with an array of ``tables`` in page order."""
    source_pages = find_source_pages(assigned_workbooks(workbooks), edges)
    found_pages = materialize(source_pages.filter("source_page_id IS NOT NULL"))
    sorted_tables = expr(
        "transform(sort_array(collect_list(struct(page_no, pos, table_name, table_id))),"
        " item -> struct(item.table_name AS table_name, item.table_id AS table_id)) AS tables"
    )
    table_lists = (
        list_tables(found_pages, edges).groupBy("workbook_id").agg(sorted_tables)
    )
    return found_pages.join(table_lists, "workbook_id", "left").selectExpr(
        "workbook_id", "coalesce(tables, array()) AS tables"
    )


def explain_discovery(workbooks: DataFrame, edges: DataFrame) -> DataFrame:
    """Report each workbook's discovery results and ``outcome``: ``found`` or why it stopped."""
    table_counts = (
        filter_blocks(edges, TABLE_BLOCK)
        .groupBy(col("parent_id").alias("source_page_id"))
        .agg(expr("count(DISTINCT struct(block_id, title)) AS table_count"))
    )
    source_pages = find_source_pages(mark_unassigned(workbooks), edges)
    return skew_join(source_pages, table_counts, "source_page_id", "left").selectExpr(
        "workbook_id",
        "if(unassigned, NULL, layout_id) AS layout_id",
        "if(unassigned, NULL, source_page_id) AS source_page_id",
        "if(unassigned, 0, coalesce(table_count, 0)) AS table_count",
        """CASE WHEN unassigned THEN 'unassigned'
                WHEN layout_id IS NULL THEN 'no_layout'
                WHEN source_page_id IS NULL THEN 'no_source_page'
                WHEN table_count IS NULL THEN 'no_tables'
                ELSE 'found' END AS outcome""",
    )


def compare_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the tables that were ``added``, ``removed`` or ``renamed`` between two catalogs."""
    combined = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    tables = combined.groupBy("workbook_id", "table_id").agg(
        expr("any(NOT is_new) AS in_old"),
        expr("any(is_new) AS in_new"),
        expr("min(if(is_new, NULL, table_name)) AS old_name"),
        expr("min(if(is_new, table_name, NULL)) AS new_name"),
    )
    return tables.filter("in_old != in_new OR NOT old_name <=> new_name").selectExpr(
        "workbook_id",
        "table_id",
        """CASE WHEN NOT in_old THEN 'added'
                WHEN NOT in_new THEN 'removed'
                ELSE 'renamed' END AS change_type""",
        "old_name",
        "new_name",
    )


def diff_catalog_rows(
    old: DataFrame, new: DataFrame, *always_include: DataFrame
) -> DataFrame:
    """Return the symmetric difference of two catalogs, plus any rows in ``always_include``.

    ``change`` is ``gained`` if the row is in the new catalog, and ``lost`` otherwise.
    """
    tagged_inputs = [
        df.select(*CATALOG_COLUMNS, lit(side).alias("side"))
        for side, df in enumerate([old, new, *always_include])
    ]
    grouped = reduce(DataFrame.union, tagged_inputs).groupBy(*CATALOG_COLUMNS)
    compared = grouped.agg(
        expr("if(any(side = 1), 'gained', 'lost') AS change"),
        expr("any(side = 0) != any(side = 1) OR any(side > 1) AS differs"),
    )
    return compared.filter("differs").drop("differs")


def classify_catalog_changes(changes: DataFrame) -> DataFrame:
    """Add a ``reason`` to ``diff_catalog_rows`` output: renamed, reassigned, added or removed."""
    window = Window.partitionBy("table_id", "workbook_id")
    is_renamed = F.min("change").over(window) != F.max("change").over(window)
    flagged = changes.withColumn("renamed", is_renamed)
    by_table = flagged.filter("NOT renamed").groupBy("table_id")
    reassignments = by_table.agg(expr("min(change) != max(change) AS reassigned"))
    return skew_join(flagged, reassignments, "table_id", "left").selectExpr(
        *changes.columns,
        """CASE WHEN renamed THEN 'renamed'
                WHEN reassigned THEN 'reassigned'
                WHEN change = 'gained' THEN 'added'
                ELSE 'removed' END AS reason""",
    )


def with_table_ids(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up each page's ``table_id`` by workbook and table name; null if missing or ambiguous."""
    join_keys = ["workbook_id", "table_name"]
    unique_id = expr(
        "if(min(table_id) = max(table_id), min(table_id), NULL) AS table_id"
    )
    return skew_join(
        pages, catalog.groupBy(*join_keys).agg(unique_id), join_keys, "left"
    )


def check_table_names(catalog: DataFrame, entity_columns: DataFrame) -> DataFrame:
    """Report each workbook's ``missing`` or ``doubled`` template tables and ``unknown`` tables.

    If an unknown name differs from a template name only in case or surrounding whitespace, that
    template name is suggested in ``likely_table``.
    """
    template_tables = entity_columns.select("table_name").distinct()
    template_names = template_tables.agg(collect_list("table_name")).scalar()
    expected = (
        catalog.select("workbook_id")
        .distinct()
        .withColumn("names", template_names)
        .selectExpr("workbook_id", "explode(names) AS table_name", "false AS is_copy")
    )
    findings = (
        drop_skipped_tables(catalog)
        .selectExpr("workbook_id", "table_name", "true AS is_copy")
        .unionByName(expected)
        .groupBy("workbook_id", "table_name")
        .agg(expr("count_if(is_copy) AS copies"), expr("every(is_copy) AS is_unknown"))
        .filter("is_unknown OR copies != 1")
        .withColumn(
            "spelling", when(col("is_unknown"), ascii_lower(trim("table_name")))
        )
    )
    name_lookup = template_tables.groupBy(
        ascii_lower("table_name").alias("spelling")
    ).agg(F.min("table_name").alias("likely_table"))
    return skew_join(findings, name_lookup, "spelling", "left").selectExpr(
        "workbook_id",
        "table_name",
        """CASE WHEN is_unknown THEN 'unknown'
                WHEN copies = 0 THEN 'missing'
                ELSE 'doubled' END AS finding""",
        "copies",
        "likely_table",
    )


def direct_tables(
    workbooks: DataFrame, edges: DataFrame, titles: Sequence[str]
) -> DataFrame:
    """Build a catalog of the last table with each title directly under a workbook's root page."""
    candidates = filter_blocks(edges, TABLE_BLOCK, titles)
    tables = pick_child(candidates, max_by, "workbook_id", "table_id", "title")
    workbook_tables = tables.join(
        workbooks.select("workbook_id").distinct(), "workbook_id"
    )
    return workbook_tables.selectExpr("workbook_id", "table_id", "title AS table_name")


def find_first_tables(edges: DataFrame, title: str) -> DataFrame:
    """Return the ``table_id`` of the first table with this title per ``page_id`` that has one."""
    return pick_child(
        filter_blocks(edges, TABLE_BLOCK, [title]), min_by, "page_id", "table_id"
    )


def find_first_pages_by_name(pages: DataFrame, name: str) -> DataFrame:
    """Return the first ingested page per ``table_id`` that matches ``name``.

    A page matches if the first fragment of its Name equals ``name`` after trimming.
    """
    matches = pages.filter(
        trim(first_title_fragment(parse_properties("title"), "Name")) == name
    )
    return matches.groupBy("table_id").agg(
        expr("min_by(page_id, struct(page_no, pos)) AS page_id")
    )


def find_nested_tables(workbook_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Find every table in a workbook's tree, with its minimum ``depth``.

    The traversal does not descend into tables.
    """
    parent_ids = edges.selectExpr("parent_id AS target").distinct()
    non_table_edges = edges.filter(f"NOT block_type <=> '{TABLE_BLOCK}'").selectExpr(
        "parent_id AS source", "block_id AS target"
    )
    # Most blocks are leaves, so restrict the traversal to blocks that have children.
    paths = compute_shortest_paths(
        skew_join(non_table_edges, parent_ids, "target", "left_semi"), workbook_ids
    )
    internal_blocks = paths.toDF("workbook_id", "parent_id", "hops")
    root_pages = workbook_ids.selectExpr(
        "workbook_id", "workbook_id AS parent_id", "0 AS hops"
    )
    tables = filter_blocks(edges, TABLE_BLOCK).selectExpr(
        "parent_id", "block_id AS table_id", "title AS table_name"
    )
    return (
        skew_join(tables, internal_blocks.unionByName(root_pages), "parent_id")
        .groupBy(*CATALOG_COLUMNS)
        .agg(expr("min(hops) + 1 AS depth"))
    )


def mark_cataloged(nested_tables: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add an ``in_catalog`` flag to the output of ``find_nested_tables``."""
    combined = nested_tables.unionByName(catalog, allowMissingColumns=True)
    tables = combined.groupBy(*CATALOG_COLUMNS).agg(
        expr("min(depth) AS depth"), expr("any(depth IS NULL) AS in_catalog")
    )
    return tables.filter("depth IS NOT NULL")
