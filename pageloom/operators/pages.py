"""Transform raw pages to silver: select each page's latest version and decode its properties.

A *silver* DataFrame has one row per table name and page, with the columns of ``decode_pages``.
Tables with the same name in different workbooks are stored as rows with the same ``table_name``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct, when

from pageloom.functions.expressions import (
    bind_once,
    quote,
    text_literal,
    without_codegen_sql,
)
from pageloom.functions.names import SYSTEM_COLUMNS
from pageloom.functions.properties import (
    PROPERTY_KINDS,
    deduplicated_properties,
    declared_value_sql,
    decode_cells,
    page_title,
    parse_properties,
)
from pageloom.model import Field
from pageloom.sources.scratch import materialize

PAGE_KEY = ["table_name", "page_id"]
SYSTEM_COLUMNS_SQL = ["page_id AS id", *SYSTEM_COLUMNS[1:]]

# Sort columns for selecting a page's latest row, in priority order. Pages stored by earlier runs
# have no listing position, so a landed page takes precedence when edit time and fetch are tied.
RECENCY_COLUMNS = [
    "last_edited_time",
    "fetch_id",
    "page_no",
    "pos",
    "table_id",
    "workbook_id",
]


def get_latest_pages(pages: DataFrame, key: Sequence[str] = PAGE_KEY) -> DataFrame:
    """Return the latest row per ``key``.

    Spark keeps only the top row per key in each input partition before the shuffle, so a page with
    many rows does not cause skew. Properties are still unparsed here: parsing costs more than
    shuffling, and only the retained rows need it.
    """
    order_by = ", ".join(
        f"{name} DESC" for name in RECENCY_COLUMNS if name in pages.columns
    )
    rank = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by}) AS _rank"
    return pages.selectExpr("*", rank).filter("_rank = 1").drop("_rank")


def merge_pages(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Merge stored and landed raw pages, keeping the latest; ``changed`` flags landed rows."""
    combined = stored.selectExpr("*", "false AS changed").unionByName(
        landed.selectExpr("*", "true AS changed"), allowMissingColumns=True
    )
    return get_latest_pages(combined)


def keep_properties_for_tables(
    pages: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    """Set ``properties`` to null for all other tables to avoid shuffling and parsing them."""
    properties = when(F.col("table_name").isin(*table_names), F.col("properties"))
    return pages.withColumn("properties", properties)


@cache
def _decode_properties() -> Column:
    # Use a generator so that predicate pushdown cannot duplicate the parse in downstream filters.
    decoded = bind_once(
        parse_properties(*PROPERTY_KINDS),
        lambda page: struct(
            page_title(page).alias("label"), decode_cells(page).alias("cells")
        ),
    )
    return inline(array(decoded))


def decode_pages(pages: DataFrame) -> DataFrame:
    """Replace ``properties`` with the page's ``label`` and ``cells``, both null if unparseable."""
    return pages.select(
        *(name for name in pages.columns if name != "properties"), _decode_properties()
    )


def explode_cells(silver: DataFrame) -> DataFrame:
    """Return one row per page and column, with ``column_name`` and ``cell``."""
    return silver.selectExpr(
        "* EXCEPT (cells)", "explode(cells) AS (column_name, cell)"
    )


def explode_properties(pages: DataFrame, *kinds: str) -> DataFrame:
    """Return one row per raw page and column of these ``kinds``, with its raw ``property``."""
    matching_properties = F.filter(
        deduplicated_properties(parse_properties(*kinds)),
        lambda entry: entry["property"]["type"].isin(*kinds),
    )
    exploded = pages.select("*", inline(matching_properties))
    return exploded.selectExpr("* EXCEPT (properties, name)", "name AS column_name")


def typed_columns_sql(fields: Sequence[Field]) -> list[str]:
    """Build SQL expressions that select one typed column per field from decoded pages."""
    return [
        f"{declared_value_sql(col.name, col.kind)} AS {quote(col.name)}"
        for col in fields
    ]


def flatten_table(
    silver: DataFrame, table_name: str, fields: Sequence[Field]
) -> DataFrame:
    """Flatten one table across all workbooks into system columns and a typed column per field."""
    pages = silver.filter(F.col("table_name") == table_name)
    return pages.selectExpr(*SYSTEM_COLUMNS_SQL, *typed_columns_sql(fields))


def flatten_to_sparse_table(
    silver: DataFrame, fields: Mapping[str, Sequence[Field]], carry: Sequence[str] = ()
) -> DataFrame:
    """Flatten several tables into one sparse table with a ``table_name`` column.

    Silver columns listed in ``carry`` are passed through. Fields with the same name share a column
    and must have the same kind in every table.
    """
    tables_by_field = defaultdict(list)
    for table_name, columns in fields.items():
        for column in columns:
            tables_by_field[column.name, column.kind].append(text_literal(table_name))
    if len({name for name, _ in tables_by_field}) < len(tables_by_field):
        raise ValueError(
            f"the tables disagree on the kind of a column: {sorted(tables_by_field)}"
        )
    value_exprs = [
        f"if(table_name IN ({', '.join(tables)}), {declared_value_sql(name, kind)}, NULL)"
        f" AS {quote(name)}"
        for (name, kind), tables in tables_by_field.items()
    ]
    pages = silver.filter(F.col("table_name").isin(*fields))
    return pages.selectExpr(
        without_codegen_sql("table_name"), *SYSTEM_COLUMNS_SQL, *carry, *value_exprs
    )


class FlatTables:
    """Several flattened tables, materialized in a single pass over silver.

    The result of ``flatten_to_sparse_table`` is written to scratch space and exposed as ``rows``.
    A job can then reuse any table, reading only that table's files and the columns it needs.
    """

    def __init__(
        self,
        silver: DataFrame,
        fields: Mapping[str, Sequence[Field]],
        carry: Sequence[str] = (),
    ) -> None:
        self.rows = materialize(
            flatten_to_sparse_table(silver, fields, carry), folder_per="table_name"
        )
        self._columns = {
            table_name: [*SYSTEM_COLUMNS, *carry, *(column.name for column in columns)]
            for table_name, columns in fields.items()
        }

    def select(self, table_name: str, aliases: Mapping[str, str]) -> DataFrame:
        """Select the columns in ``aliases`` from one table, renaming each to its alias."""
        columns = [f"{quote(old)} AS {quote(new)}" for old, new in aliases.items()]
        return self.rows.filter(f"table_name = {text_literal(table_name)}").selectExpr(
            *columns
        )

    def __getitem__(self, table_name: str) -> DataFrame:
        return self.select(
            table_name, {name: name for name in self._columns[table_name]}
        )
