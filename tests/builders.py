"""Builders for test input in the API's format. All names, ids and texts are synthetic."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pageloom.model import Field, LookupJoin, Table, make_template
from pageloom.operators.pages import decode_pages, get_latest_pages
from pageloom.operators.students import get_workbook_owners
from pageloom.sources.tables import SCHEMAS
from pageloom.template import NAME

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
CATALOG_SCHEMA = "workbook_id string, table_id string, table_name string"

# A template with one lookup join, for tests that run an end-to-end sync several times.
COMPANY_FIELD = Field(
    "Company", "relation", "Companies", LookupJoin({"Name": "CompaniesName"})
)
SMALL_TEMPLATE = make_template(
    Table("Companies", (NAME,)),
    Table("Levels", (NAME,)),
    Table("Jobs", (NAME, COMPANY_FIELD)),
)


def at(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def prop(property_type, payload, **more):
    return {"id": "p", "type": property_type, property_type: payload, **more}


def fragments(parts):
    """Build rich text fragments: a mention for each part that starts with @, otherwise text."""
    return [
        {"type": "mention" if p.startswith("@") else "text", "plain_text": p}
        for p in parts
    ]


def title(*parts):
    return prop("title", fragments(parts))


def named(name, **more):
    return {"Name": title(name), **more}


def text(*parts):
    return prop("rich_text", fragments(parts))


def links(*ids, has_more=False):
    return prop("relation", [{"id": page_id} for page_id in ids], has_more=has_more)


def select(name):
    return prop("select", None if name is None else {"name": name})


def number(value):
    return prop("number", value)


def _to_json(value):
    return json.dumps(value) if isinstance(value, dict) else value


def page(table_name, page_id, properties, edited=0, fetch=1, workbook="w"):
    """Build a ``table_pages`` row."""
    return {
        "table_name": table_name,
        "page_id": page_id,
        "fetch_id": fetch,
        "landed_at": at(fetch * 24),
        "workbook_id": workbook,
        "created_time": at(0),
        "last_edited_time": at(edited),
        "properties": _to_json(properties),
    }


def parent_row(id_column, row_id, properties):
    timestamps = {"created_time": at(0), "last_edited_time": at(0)}
    return {id_column: row_id, **timestamps, "properties": _to_json(properties)}


def workbook(workbook_id, *title_parts):
    return parent_row("workbook_id", workbook_id, {"Title": title(*title_parts)})


def student(name, *workbook_ids):
    properties = {
        "Name": title(name),
        "Universal ID": text(f"0{name}"),
        "Workbooks": links(*workbook_ids),
    }
    return parent_row("student_id", name, properties)


def result(page_id, properties=None, edited=0):
    """Build a result item for a query response."""
    timestamps = {
        "created_time": at(0).isoformat(),
        "last_edited_time": at(edited).isoformat(),
    }
    return {"id": page_id, **timestamps, "properties": properties or {}}


def block(block_id, block_type, name=None, has_children=True):
    """Build a result item for a block response."""
    payload = {} if name is None else {"title": name}
    return {
        "id": block_id,
        "type": block_type,
        "has_children": has_children,
        block_type: payload,
    }


def response(source_id, results, page_no=0, more=False, fetch=1, status=200):
    """Build a response table row. If ``results`` is not a list, it is used as the raw body."""
    body = results
    if isinstance(results, list):
        body = {
            "results": results,
            "has_more": more,
            "next_cursor": f"c{page_no}" if more else None,
        }
    return {
        "source_id": source_id,
        "fetch_id": fetch,
        "page_no": page_no,
        "landed_at": at(fetch * 24),
        "http_status": status,
        "body": _to_json(body),
    }


def block_tree(workbook_id, tables):
    """Build block responses for a workbook whose source page contains ``tables`` (id to name)."""
    layout, column, source = (
        f"{workbook_id}-{part}" for part in ("layout", "column", "source")
    )
    return [
        response(workbook_id, [block(layout, "column_list")]),
        response(layout, [block(column, "column")]),
        response(column, [block(source, "child_page", "Source Data")]),
        response(
            source,
            [
                block(table_id, "child_database", name)
                for table_id, name in tables.items()
            ],
        ),
    ]


def export_lines(batches):
    """Build ``export_lines`` rows from a mapping of load id to records or raw lines."""
    lines = [(load_id, line) for load_id, batch in batches.items() for line in batch]
    return [
        {"line_id": line_id, "load_id": load_id, "line_text": _to_json(line)}
        for line_id, (load_id, line) in enumerate(lines)
    ]


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples; ``schema`` is DDL or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def make_silver_df(spark: SparkSession, pages) -> DataFrame:
    return decode_pages(get_latest_pages(make_df(spark, "table_pages", pages)))


def make_owners_df(spark: SparkSession, *students) -> DataFrame:
    return get_workbook_owners(make_df(spark, "students", students))


def write_input_tables(data_dir: Path, **tables) -> str:
    """Append one Parquet file to each named input table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else arrow_table(name, rows)
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, list):
        return tuple(map(_comparable, value))
    if isinstance(value, dict):
        return tuple(map(_comparable, value.values()))
    return value


def row_multiset(rows: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples over the given columns (all columns by default)."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    values = (
        map(_comparable, table[name].to_pylist())
        for name in columns or table.column_names
    )
    return Counter(zip(*values))
