"""Jobs that decode all values of one property kind, regardless of table or column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pageloom.functions.properties import PROPERTY_KINDS
from pageloom.functions.text import join_items
from pageloom.operators.pages import explode_properties
from pageloom.plans.inputs import read_current_pages


def values_of_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Return one decoded ``value`` per current page and ``kind`` column; lists are concatenated."""
    properties = explode_properties(read_current_pages(spark, data_dir), kind)
    value = PROPERTY_KINDS[kind].decode(col("property")[kind])
    if PROPERTY_KINDS[kind].slot == "items":
        value = join_items(value)
    return properties.select(
        "table_name", "page_id", "column_name", "workbook_id", value.alias("value")
    )


def decode_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked IDs of every relation column, in order, or null for an empty list."""
    return values_of_kind(spark, data_dir, "relation")


def decode_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first text fragment of every title column."""
    return values_of_kind(spark, data_dir, "title")


def decode_rich_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first text fragment of every rich text column."""
    return values_of_kind(spark, data_dir, "rich_text")


def decode_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected option name of every select column."""
    return values_of_kind(spark, data_dir, "select")


def decode_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of every URL column."""
    return values_of_kind(spark, data_dir, "url")


def decode_checkbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boolean value of every checkbox column."""
    return values_of_kind(spark, data_dir, "checkbox")


def decode_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date of every date column as an unparsed string."""
    return values_of_kind(spark, data_dir, "date")


def decode_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of every number column."""
    return values_of_kind(spark, data_dir, "number")


def decode_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names in every people column, in order, or null for an empty list."""
    return values_of_kind(spark, data_dir, "people")


def decode_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list in every files column as a JSON string; an empty list stays ``[]``."""
    return values_of_kind(spark, data_dir, "files")
