"""Jobs that decode pages and maintain the silver tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    from_json,
    lit,
    posexplode,
    size,
)

from pageloom.functions.names import to_table_token
from pageloom.functions.properties import FILES_TYPE, first_text, full_text
from pageloom.functions.text import join_items
from pageloom.model import Field
from pageloom.operators import conform, silver_records
from pageloom.operators.discovery import drop_skipped_tables
from pageloom.operators.pages import (
    decode_pages,
    explode_properties,
    flatten_table,
    merge_pages,
)
from pageloom.operators.schemas import flatten_discovered
from pageloom.operators.students import flatten_students
from pageloom.plans.inputs import (
    read_current_pages,
    read_flat_table,
    read_owners,
    read_silver,
    read_tagged_pages,
)
from pageloom.sources.datasets import TableDatasets
from pageloom.sources.scratch import materialize, output_path
from pageloom.sources.tables import read_table
from pageloom.sources.versioned import VersionedTable
from pageloom.stores.silver import SilverStore

logger = logging.getLogger(__name__)

REFRESHED_TABLES = ("Roles", "Companies", "Resumes & Profiles")

# The declared columns of Action Items, plus the custom columns that most owners add.
ACTION_ITEM_FIELDS = (
    Field("Name", "title"),
    Field("Description", "rich_text"),
    Field("Priority", "select"),
    Field("Link", "url"),
    Field("Done", "checkbox"),
    Field("Due_Date", "date"),
    Field("Effort_Hours", "number"),
    Field("Assigned_By", "people"),
    Field("Exercise", "relation"),
    Field("Attachments", "files"),
)


def build_silver_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one JSON Lines dataset per table name and return one row per written value.

    Pages that cannot be parsed or have a column name that collides with a system column are
    recorded in ``silver_problems``.
    """
    silver_pages = materialize(drop_skipped_tables(read_silver(spark, data_dir)))
    datasets = TableDatasets(spark, output_path(spark, out_dir, "silver_tables"))
    datasets.overwrite(silver_pages, silver_records.to_records(silver_pages))

    problems = VersionedTable(spark, output_path(spark, out_dir, "silver_problems"))
    problems.replace(silver_records.find_record_problems(silver_pages))
    if count := problems.read().count():
        logger.warning(
            "%d pages or columns could not be written; see %s", count, problems.path
        )
    return silver_records.explode_record_values(datasets.read())


def refresh_silver_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = REFRESHED_TABLES,
) -> DataFrame:
    """Overwrite the datasets of ``tables`` with their latest pages and summarize all datasets.

    If no datasets exist yet, all of them are first initialized from the stored pages.
    """
    stored_pages = read_table(spark, data_dir, "table_pages")
    datasets = TableDatasets(spark, output_path(spark, out_dir, "silver_tables"))
    if not datasets.index.exists():
        datasets.overwrite(
            stored_pages, silver_records.to_records(read_silver(spark, data_dir))
        )

    is_selected = col("table_name").isin(*tables)
    latest_pages = merge_pages(
        stored_pages.filter(is_selected),
        read_tagged_pages(spark, data_dir).filter(is_selected),
    )
    table_names = spark.range(1).select(explode(lit(list(tables))).alias("table_name"))
    datasets.overwrite(
        table_names, silver_records.to_records(decode_pages(latest_pages))
    )

    return (
        silver_records.extract_record_metadata(datasets.read())
        .groupBy("table_name")
        .agg(
            F.count("*").alias("pages"),
            count_distinct("workbook_id").alias("workbooks"),
            F.max("last_edited_time").alias("latest_edit"),
        )
        .withColumn("refreshed", is_selected)
    )


def merge_silver_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the landed pages into the silver snapshot and return each page's merge outcome.

    If no snapshot exists yet, it is initialized from the stored pages.
    """
    silver = SilverStore(spark, output_path(spark, out_dir, "silver"))
    if not silver.table.exists():
        silver.upsert(read_table(spark, data_dir, "table_pages"))
    previous_version = silver.table.latest().number
    silver.upsert(read_tagged_pages(spark, data_dir))
    return silver.table.read().selectExpr(
        "table_name",
        "page_id",
        "workbook_id",
        "last_edited_time",
        "fetch_id",
        "label",
        f"if(written_in > {previous_version}, change, 'kept') AS outcome",
    )


def conform_to_template(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Conform all workbooks to the template schema, matching variant table and column spellings.

    Writes a typed dataset for each template table, plus a ``names`` report of the mapped and
    unmatched names in each workbook. Returns one row per written value, with its match method.
    """
    path = output_path(spark, out_dir, "conformed")
    tables = conform.collect_declared_tables(
        read_table(spark, data_dir, "entity_columns")
    )
    pages = conform.conform_pages(read_current_pages(spark, data_dir), tables)
    pages = materialize(pages, folder_per="table_name")

    unpivoted_dfs = []
    for name, fields in tables.items():
        dataset = VersionedTable(spark, f"{path}/tables/{to_table_token(name)}")
        dataset.replace(conform.build_typed_table(pages, name, fields))
        unpivoted_dfs.append(conform.unpivot_table(dataset.read(), name, fields))

    match_report = VersionedTable(spark, f"{path}/names")
    match_report.replace(conform.build_name_match_report(pages))
    if count := match_report.read().filter("matched_by != 'none'").count():
        logger.info("%d respelled names were mapped; see %s", count, match_report.path)
    return reduce(DataFrame.union, unpivoted_dfs)


def silver_action_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the action items of all workbooks, with a column of each supported property kind."""
    items = flatten_table(
        read_silver(spark, data_dir), "Action Items", ACTION_ITEM_FIELDS
    )
    formatted = items.withColumns(
        {name: join_items(name) for name in ("Assigned_By", "Exercise")}
    )
    columns = [field.name for field in ACTION_ITEM_FIELDS]
    return formatted.select(
        "id", "workbook_id", "created_time", "last_edited_time", *columns
    )


def named_action_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared columns of action items whose Name is not null (it may be empty)."""
    items = read_flat_table(spark, data_dir, "Action Items").dropna(subset=["Name"])
    return items.withColumn("Assigned_By", join_items("Assigned_By"))


def silver_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the student table."""
    students = flatten_students(read_table(spark, data_dir, "students"))
    return students.withColumn("Workbooks", join_items("Workbooks"))


def student_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student-to-workbook bridge table, with a null workbook for students with none."""
    return read_owners(spark, data_dir)


def union_workbooks(
    spark: SparkSession, data_dir: str, table_name: str = "Roles"
) -> DataFrame:
    """Union one table across all workbooks, merging their schemas."""
    pages = read_silver(spark, data_dir).filter(col("table_name") == table_name)
    return flatten_discovered(materialize(pages), table_name)


def file_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file attached to a page, with its name and URL."""
    properties = explode_properties(read_current_pages(spark, data_dir), "files")
    exploded_files = posexplode(from_json("property.files", FILES_TYPE)).alias(
        "pos", "item"
    )
    return properties.select("*", exploded_files).selectExpr(
        "table_name",
        "page_id",
        "column_name",
        "pos",
        "workbook_id",
        "item.name AS file_name",
        "item.type AS file_type",
        """CASE item.type WHEN 'file' THEN item.file.url
                          WHEN 'external' THEN item.external.url END AS url""",
    )


def recover_dropped_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full text of cells that silver truncates to their first fragment."""
    properties = explode_properties(
        read_current_pages(spark, data_dir), "title", "rich_text"
    )
    texts = properties.selectExpr(
        "*", "if(property.type = 'title', property.title, property.rich_text) AS parts"
    )
    comparison = texts.select(
        "table_name",
        "page_id",
        "column_name",
        first_text(col("parts")).alias("kept_text"),
        full_text(col("parts")).alias("full_text"),
        size("parts").alias("fragments"),
    )
    return comparison.filter("full_text != coalesce(kept_text, '')").selectExpr(
        "*", "length(full_text) - coalesce(length(kept_text), 0) AS lost_chars"
    )
