"""Serialize silver pages to flat JSON records and parse them back.

Each record is built from its own page's cells. No table-wide schema is needed, so names that differ
only in case and values whose type differs between workbooks are all preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode_outer,
    expr,
    from_json,
    inline,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    to_json,
    when,
)

from pageloom.functions.names import SYSTEM_COLUMNS
from pageloom.functions.properties import cells_to_variant_map
from pageloom.functions.records import parse_record, value_type
from pageloom.functions.text import join_items
from pageloom.functions.times import format_iso_timestamp

_SYSTEM_COLUMNS_SCHEMA = (
    "id string, created_time timestamp, last_edited_time timestamp, workbook_id string"
)


def to_records(silver: DataFrame) -> DataFrame:
    """Return each page's ``table_name`` and JSON ``record``.

    Cells whose name collides with a system column are omitted.
    """
    system_values = (
        col("page_id"),
        format_iso_timestamp("created_time"),
        format_iso_timestamp("last_edited_time"),
        col("workbook_id"),
    )
    system_map = map_from_arrays(
        lit(list(SYSTEM_COLUMNS)),
        array(*(value.cast("variant") for value in system_values)),
    )
    cell_map = cells_to_variant_map(
        map_filter("cells", lambda name, _: ~name.isin(*SYSTEM_COLUMNS))
    )
    record = to_json(coalesce(map_concat(system_map, cell_map), system_map))
    return silver.select("table_name", record.alias("record"))


def find_record_problems(silver: DataFrame) -> DataFrame:
    """Find pages with incomplete records: ``unreadable`` pages and ``system_column`` collisions."""
    omitted_columns = array_intersect(map_keys("cells"), lit(list(SYSTEM_COLUMNS)))
    is_unreadable = col("cells").isNull()
    return silver.filter(is_unreadable | (size(omitted_columns) > 0)).select(
        "table_name",
        "page_id",
        when(is_unreadable, "unreadable").otherwise("system_column").alias("problem"),
        explode_outer(omitted_columns).alias("column_name"),
    )


def extract_record_metadata(records: DataFrame) -> DataFrame:
    """Return the table name and system columns of each record."""
    parsed = records.select(
        "table_name", from_json("record", _SYSTEM_COLUMNS_SCHEMA).alias("page")
    )
    return parsed.select("table_name", inline(array("page")))


def explode_record_values(records: DataFrame) -> DataFrame:
    """Return one row per record and non-system column.

    A record with no such columns yields one row with an empty ``column_name``.
    """
    data_fields = map_filter("fields", lambda name, _: ~name.isin(*SYSTEM_COLUMNS))
    value = col("value")
    list_text = join_items(value.cast("array<string>"))
    return (
        records.withColumn("fields", parse_record("record"))
        .selectExpr(
            "table_name",
            "fields",
            "string(fields['id']) AS page_id",
            "string(fields['workbook_id']) AS workbook_id",
            "timestamp(string(fields['created_time'])) AS created_time",
            "timestamp(string(fields['last_edited_time'])) AS last_edited_time",
        )
        .select("*", explode_outer(data_fields).alias("name", "value"))
        .withColumn("type", value_type(value))
        .select(
            "table_name",
            "page_id",
            expr("coalesce(name, '') AS column_name"),
            "workbook_id",
            "created_time",
            "last_edited_time",
            when(expr("type = 'list'"), list_text)
            .when(expr("type = 'text'"), value.cast("string"))
            .alias("text_value"),
            expr("if(type = 'number', double(value), NULL) AS number_value"),
            expr("if(type = 'flag', boolean(value), NULL) AS flag_value"),
        )
    )
