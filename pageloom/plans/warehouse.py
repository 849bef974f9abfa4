"""Jobs that load, deduplicate and inspect the warehouse table.

Jobs that modify the table store it under ``out_dir``, initializing it from ``warehouse_rows`` if it
does not exist yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.operators import exports, versions
from pageloom.plans.inputs import read_owners
from pageloom.sources.scratch import output_path
from pageloom.sources.tables import read_table
from pageloom.stores.gold import GoldStore
from pageloom.stores.loader import GoldLoader
from pageloom.stores.silver import SilverStore
from pageloom.stores.warehouse import Warehouse

# Columns added only by schema evolution from exports, mapped to their output types.
EVOLVED_COLUMNS = {"due_date": "string", "referral": "boolean", "equity": "double"}


def load_warehouse_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the export batches with schema evolution and report each batch's load status."""
    lines = read_table(spark, data_dir, "export_lines")
    return _open_warehouse(spark, data_dir, out_dir).append_batches(lines)


def grown_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the export batches and return the table's rows, including the evolved columns."""
    warehouse = _open_warehouse(spark, data_dir, out_dir)
    warehouse.append_batches(read_table(spark, data_dir, "export_lines"))
    return _select_overview_with_evolved_columns(warehouse.table.read())


def dedup_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the superseded page versions of all entities and return the remaining rows."""
    warehouse = _open_warehouse(spark, data_dir, out_dir)
    warehouse.deduplicate()
    return select_overview_columns(warehouse.table.read())


def load_and_dedup_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the export batches: append new rows, skip replays and delete superseded versions."""
    warehouse = _open_warehouse(spark, data_dir, out_dir)
    warehouse.upsert_batches(read_table(spark, data_dir, "export_lines"))
    return _select_overview_with_evolved_columns(warehouse.table.read())


def publish_gold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the gold pages that changed since the last run and replace them in the warehouse."""
    path = output_path(spark, out_dir, "published")
    silver = SilverStore(spark, f"{path}/silver")
    gold = GoldStore(spark, f"{path}/gold")
    silver.upsert(read_table(spark, data_dir, "table_pages"))
    gold.refresh(silver, read_owners(spark, data_dir))
    warehouse = _open_warehouse(spark, data_dir, out_dir)
    GoldLoader(gold, warehouse, f"{path}/exports").load()
    return select_overview_columns(warehouse.table.read())


def remove_replayed_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete duplicate rows that later loads appended at the same version, and return counts."""
    replay_counts = _open_warehouse(spark, data_dir, out_dir).remove_replays()
    return replay_counts.withColumnsRenamed(
        {"_page_id": "page_id", "_version": "version_time"}
    )


def latest_version_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's latest version and the row count of its older versions."""
    return versions.count_versions(read_table(spark, data_dir, "warehouse_rows"))


def latest_role_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each role's latest version without modifying the table."""
    roles = read_table(spark, data_dir, "warehouse_rows").filter("entity = 'Roles'")
    columns = [
        "load_id",
        "rolesid",
        "roles_last_edited_time",
        "title",
        "stage",
        "companiesid",
    ]
    return versions.keep_latest(
        roles.select(*columns), ["rolesid"], "roles_last_edited_time"
    )


def warehouse_stale_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded roles and offers whose denormalized company name is stale."""
    return versions.find_stale_company_names(
        read_table(spark, data_dir, "warehouse_rows")
    )


def warehouse_column_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of the sparse table each entity populates, and how often."""
    return versions.count_filled_columns(read_table(spark, data_dir, "warehouse_rows"))


def warehouse_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the table's rows, columns and distinct loads."""
    df = read_table(spark, data_dir, "warehouse_rows")
    return df.selectExpr(
        "count(*) AS table_rows",
        f"{len(df.columns)} AS table_columns",
        "count(DISTINCT load_id) AS loads",
    )


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field names and types of each export batch from all of its records."""
    return exports.profile_fields(
        read_table(spark, data_dir, "export_lines"), "load_id"
    )


def typed_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all export lines into one DataFrame with an inferred schema."""
    return exports.infer_typed_rows(read_table(spark, data_dir, "export_lines"))


def select_overview_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each warehouse row's page ID and version, plus the most commonly queried columns."""
    return versions.with_own_version(df).selectExpr(
        "load_id",
        "entity",
        "_page_id AS page_id",
        "_version AS version_time",
        "workbook_id",
        "studentuniversalid",
        "companiesid",
        "peopleid",
        "base_salary",
        *extra_columns,
    )


def _select_overview_with_evolved_columns(df: DataFrame) -> DataFrame:
    column_types = dict(df.dtypes)
    evolved_exprs = [
        (
            name
            if column_types.get(name) == data_type
            else f"CAST(NULL AS {data_type}) AS {name}"
        )
        for name, data_type in EVOLVED_COLUMNS.items()
    ]
    return select_overview_columns(df, *evolved_exprs)


def _open_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, output_path(spark, out_dir, "warehouse"))
    warehouse.start_with(read_table(spark, data_dir, "warehouse_rows"))
    return warehouse
