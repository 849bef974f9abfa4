"""Input readers shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from pageloom.model import Field
from pageloom.operators.blocks import children
from pageloom.operators.discovery import build_catalog
from pageloom.operators.gold import build_gold
from pageloom.operators.pages import (
    FlatTables,
    decode_pages,
    flatten_table,
    get_latest_pages,
)
from pageloom.operators.students import get_workbook_owners
from pageloom.sources.scratch import materialize
from pageloom.sources.tables import read_table
from pageloom.stores.bronze import parse_responses
from pageloom.template import TEMPLATE


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current block edges, materialized so that downstream joins do not re-parse them."""
    return materialize(children(read_table(spark, data_dir, "block_responses")))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog of discovered tables."""
    return build_catalog(
        read_table(spark, data_dir, "workbooks"), read_edges(spark, data_dir)
    )


def read_tagged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the newly landed raw pages of cataloged tables."""
    catalog = materialize(read_catalog(spark, data_dir))
    return parse_responses(
        read_table(spark, data_dir, "query_responses"), catalog
    ).pages(catalog)


def read_current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest raw version of every stored page."""
    return get_latest_pages(read_table(spark, data_dir, "table_pages"))


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the latest version of every stored page."""
    return decode_pages(read_current_pages(spark, data_dir))


def read_flat_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one template table, flattened to all of its declared columns."""
    return flatten_table(
        read_silver(spark, data_dir), table_name, TEMPLATE[table_name].fields
    )


def read_flat_tables(
    spark: SparkSession, data_dir: str, columns_by_table: Mapping[str, Sequence[str]]
) -> FlatTables:
    """Read selected declared columns of several template tables in one pass over the pages."""
    return FlatTables(
        read_silver(spark, data_dir), get_declared_fields(columns_by_table)
    )


def get_declared_fields(
    columns_by_table: Mapping[str, Sequence[str]],
) -> dict[str, list[Field]]:
    """Resolve each table's column names to their template fields."""
    return {
        table: TEMPLATE[table].pick(*columns)
        for table, columns in columns_by_table.items()
    }


def read_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per student and linked workbook, with a null workbook if they have none."""
    return get_workbook_owners(read_table(spark, data_dir, "students"))


def read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table from the stored pages."""
    return build_gold(
        read_silver(spark, data_dir), materialize(read_owners(spark, data_dir))
    )
