"""Jobs that discover the tables in each workbook and validate the resulting catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, size

from pageloom.functions.names import table_token_column
from pageloom.functions.text import join_items
from pageloom.operators import blocks, discovery
from pageloom.operators.block_text import number_blocks_in_reading_order
from pageloom.operators.joins import skew_join
from pageloom.operators.listings import filter_latest_fetches, build_listings
from pageloom.plans.inputs import read_catalog, read_edges, read_owners
from pageloom.sources.json_lines import write_json_lines
from pageloom.sources.scratch import materialize, output_path
from pageloom.sources.tables import read_table
from pageloom.sources.versioned import VersionedTable
from pageloom.stores.bronze import parse_responses
from pageloom.template import DIRECT_TABLES

EXERCISE_NAME = "Offer Evaluation"
EXERCISE_TABLE_TITLE = "Offers"


def discover_table_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Traverse each assigned workbook to its source page and write the table catalog."""
    catalog = VersionedTable(spark, output_path(spark, out_dir, "catalog"))
    catalog.replace(read_catalog(spark, data_dir))
    return catalog.read()


def catalog_by_workbook(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export one JSON record per workbook with the ordered list of its tables."""
    workbooks = read_table(spark, data_dir, "workbooks")
    nested_catalog = discovery.nest_catalog(workbooks, read_edges(spark, data_dir))
    return write_json_lines(
        nested_catalog, output_path(spark, out_dir, "catalog_by_workbook")
    ).select(
        "workbook_id",
        size("tables").cast("bigint").alias("table_count"),
        join_items("tables.table_name").alias("table_names"),
        join_items("tables.table_id").alias("table_ids"),
    )


def discovery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's layout and source page, or the step at which discovery stopped."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return discovery.explain_discovery(workbooks, read_edges(spark, data_dir))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables added, removed or renamed between the first and the latest block listings."""
    snapshots = blocks.get_first_and_latest_children(
        read_table(spark, data_dir, "block_responses")
    )
    workbooks = read_table(spark, data_dir, "workbooks")
    old_catalog, new_catalog = (
        discovery.build_catalog(workbooks, edges) for edges in snapshots
    )
    return discovery.compare_catalogs(old_catalog, new_catalog)


def template_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks with missing, duplicate or unknown table names."""
    entity_columns = read_table(spark, data_dir, "entity_columns")
    return discovery.check_table_names(
        materialize(read_catalog(spark, data_dir)), entity_columns
    )


def workbook_ownership_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks whose gold rows would have no student, be duplicated or be missing.

    ``finding`` is the first match among ``unknown_workbook``, ``owned_but_unassigned``,
    ``unowned``, ``listed_twice`` (by the same student) and ``shared``.
    """
    owner_counts = (
        read_owners(spark, data_dir)
        .filter("workbook_id IS NOT NULL")
        .groupBy("workbook_id")
        .agg(
            count("*").alias("mentions"), count_distinct("student_id").alias("students")
        )
    )
    workbooks = discovery.mark_unassigned(read_table(spark, data_dir, "workbooks"))
    findings = workbooks.join(owner_counts, "workbook_id", "full").selectExpr(
        "workbook_id",
        """CASE WHEN unassigned IS NULL THEN 'unknown_workbook'
                WHEN unassigned THEN if(students > 0, 'owned_but_unassigned', NULL)
                WHEN students IS NULL THEN 'unowned'
                WHEN mentions > students THEN 'listed_twice'
                WHEN students > 1 THEN 'shared' END AS finding""",
        "coalesce(students, 0) AS students",
    )
    return findings.filter("finding IS NOT NULL")


def find_tables_any_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables at any depth of the block trees, flagging those that are also in the catalog."""
    workbooks = read_table(spark, data_dir, "workbooks")
    edges = read_edges(spark, data_dir)
    nested_tables = discovery.find_nested_tables(
        discovery.assigned_workbooks(workbooks), edges
    )
    return discovery.mark_cataloged(
        nested_tables, discovery.build_catalog(workbooks, edges)
    )


def extract_block_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the notes, headings and to-dos of every assigned workbook in reading order."""
    responses = read_table(spark, data_dir, "block_responses")
    return number_blocks_in_reading_order(
        materialize(workbooks_in_use(spark, data_dir)), responses
    )


def locate_exercise_table(
    spark: SparkSession,
    data_dir: str,
    exercise_name: str = EXERCISE_NAME,
    table_title: str = EXERCISE_TABLE_TITLE,
) -> DataFrame:
    """In every workbook with an Exercises table, find a named exercise and a table inside it."""
    workbooks = read_table(spark, data_dir, "workbooks")
    edges = read_edges(spark, data_dir)
    tables = materialize(discovery.direct_tables(workbooks, edges, ["Exercises"]))
    responses = skew_join(
        read_table(spark, data_dir, "query_responses"),
        tables.selectExpr("table_id AS source_id"),
        "source_id",
        "left_semi",
    )
    pages = discovery.find_first_pages_by_name(
        _parse_latest_pages(responses), exercise_name
    )
    exercises = skew_join(tables, pages, "table_id", "left").selectExpr(
        "workbook_id", "table_id AS exercises_table_id", "page_id"
    )
    joined = skew_join(
        exercises, discovery.find_first_tables(edges, table_title), "page_id", "left"
    )
    return joined.selectExpr(
        "workbook_id", "exercises_table_id", "page_id AS exercise_page_id", "table_id"
    )


def scan_block_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each parent's latest block listing into numbered parent-child edges."""
    edges = blocks.get_numbered_children(read_table(spark, data_dir, "block_responses"))
    return edges.select(
        "parent_id",
        "child_no",
        "fetch_id",
        "page_no",
        "block_id",
        "block_type",
        "has_children",
        "title",
    )


def scan_block_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each parent's child blocks and their positions for every fetch."""
    responses = read_table(spark, data_dir, "block_responses")
    return blocks.get_accepted_edges(responses, build_listings(responses))


def sub_pages_with_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page blocks that have children and therefore need their own listing."""
    edges = blocks.children(read_table(spark, data_dir, "block_responses"))
    return blocks.filter_blocks(edges, blocks.PAGE_BLOCK, with_children=True)


def workbooks_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks in scope for discovery, excluding those titled as unassigned."""
    return discovery.assigned_workbooks(read_table(spark, data_dir, "workbooks"))


def find_layout_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout block of each assigned workbook that has one."""
    edges = blocks.children(read_table(spark, data_dir, "block_responses"))
    layouts = discovery.find_layouts(workbooks_in_use(spark, data_dir), edges)
    return layouts.filter("layout_id IS NOT NULL")


def find_source_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source page of each assigned workbook that has one."""
    workbooks = workbooks_in_use(spark, data_dir)
    source_pages = discovery.find_source_pages(workbooks, read_edges(spark, data_dir))
    return source_pages.filter("source_page_id IS NOT NULL").select(
        "workbook_id", "source_page_id"
    )


def list_child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the table blocks of each source page with their positions, including duplicates."""
    edges = read_edges(spark, data_dir)
    source_pages = discovery.find_source_pages(workbooks_in_use(spark, data_dir), edges)
    return discovery.list_tables(source_pages, edges).select(
        "workbook_id", "source_page_id", "page_no", "pos", "table_id", "table_name"
    )


def tables_to_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog without the tables that are excluded from extraction."""
    return discovery.drop_skipped_tables(read_catalog(spark, data_dir))


def entity_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold token and table count for each table name in the catalog."""
    return (
        read_catalog(spark, data_dir)
        .groupBy("table_name", table_token_column("table_name").alias("token"))
        .agg(count("*").alias("tables"))
    )


def find_direct_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Exercises and Action Items tables directly under a workbook's root page."""
    edges = blocks.children(read_table(spark, data_dir, "block_responses"))
    return discovery.direct_tables(
        read_table(spark, data_dir, "workbooks"), edges, DIRECT_TABLES
    )


def find_first_table(
    spark: SparkSession, data_dir: str, title: str = EXERCISE_TABLE_TITLE
) -> DataFrame:
    """Return the first child table matching ``title`` for each fetched parent, or null."""
    responses = read_table(spark, data_dir, "block_responses")
    tables = discovery.find_first_tables(blocks.children(responses), title)
    return (
        responses.selectExpr("source_id AS page_id")
        .distinct()
        .join(tables, "page_id", "left")
    )


def find_page_by_title(
    spark: SparkSession, data_dir: str, name: str = EXERCISE_NAME
) -> DataFrame:
    """Return the first page matching ``name`` in each queried table's latest listing, or null."""
    responses = read_table(spark, data_dir, "query_responses")
    pages = discovery.find_first_pages_by_name(_parse_latest_pages(responses), name)
    return (
        responses.selectExpr("source_id AS table_id")
        .distinct()
        .join(pages, "table_id", "left")
    )


def _parse_latest_pages(query_responses: DataFrame) -> DataFrame:
    return parse_responses(filter_latest_fetches(query_responses)).pages()
