"""Deduplicate and audit page versions in the sparse gold or warehouse table.

A row's page id and version come from its own entity's id and edit time columns. Ids added by
lookups are ignored. One page version can span many rows, so deduplication keeps or drops whole
versions, never individual rows.

Each rule reduces a page to one row with a partial aggregation and joins the result back instead of
using a window, so a page with many rows is never concentrated in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from pageloom.functions.expressions import quote, text_literal
from pageloom.functions.names import GOLD_SUFFIXES
from pageloom.operators.joins import skew_join
from pageloom.template import ENTITIES

ENTITY_PAGE_KEY = ["entity", "_page_id"]
PAGE_VERSION_KEY = [*ENTITY_PAGE_KEY, "_version"]
HAS_VERSION_SQL = "_page_id IS NOT NULL AND _version IS NOT NULL"


def with_own_version(rows: DataFrame, entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Add each row's ``_page_id`` and ``_version``; both are null for an unknown entity.

    Input that already has a ``_page_id`` column is returned unchanged, which lets callers apply
    the rules in this module to other entities.
    """
    if "_page_id" in rows.columns:
        return rows
    columns = {name.lower(): quote(name) for name in rows.columns}

    def entity_column_sql(silver_name: str) -> str:
        cases = " ".join(
            f"WHEN {text_literal(entity)} THEN"
            f" {columns.get((entity + GOLD_SUFFIXES[silver_name]).lower(), 'string(NULL)')}"
            for entity in entities
        )
        return f"CASE entity {cases} END"

    return rows.selectExpr(
        "*",
        f"{entity_column_sql('id')} AS _page_id",
        f"{entity_column_sql('last_edited_time')} AS _version",
    )


def keep_latest(rows: DataFrame, key: Sequence[str], version_column: str) -> DataFrame:
    """Drop rows older than their key's latest version, keeping ties, null keys and null versions."""
    latest = rows.groupBy(*key).agg(F.max(version_column).alias("_latest"))
    is_superseded = coalesce(col(version_column) < col("_latest"), lit(False))
    current_rows = skew_join(rows, latest, key, "left").filter(~is_superseded)
    return current_rows.to(rows.schema)


def drop_superseded(rows: DataFrame) -> DataFrame:
    """Apply ``keep_latest`` to the pages of all entities in one pass."""
    return keep_latest(with_own_version(rows), ENTITY_PAGE_KEY, "_version").drop(
        "_page_id", "_version"
    )


def count_versions(rows: DataFrame) -> DataFrame:
    """Return each page's latest version and its counts of versions, rows and superseded rows."""
    versions = (
        with_own_version(rows)
        .filter("_page_id IS NOT NULL")
        .groupBy(*PAGE_VERSION_KEY)
        .agg(count("*").alias("size"))
    )
    return versions.groupBy("entity", col("_page_id").alias("page_id")).agg(
        expr("max(_version) AS latest_version"),
        expr("count(_version) AS versions"),
        expr("sum(size) AS total_rows"),
        expr(
            "sum(if(_version IS NULL, 0, size)) - coalesce(max_by(size, _version), 0)"
            " AS superseded_rows"
        ),
    )


def find_replayed_versions(rows: DataFrame) -> DataFrame:
    """Find page versions loaded more than once, with row counts for the first and later loads."""
    loads = (
        with_own_version(rows)
        .filter(HAS_VERSION_SQL)
        .groupBy(*PAGE_VERSION_KEY, "load_id")
        .agg(count("*").alias("size"))
    )
    versions = loads.groupBy(*PAGE_VERSION_KEY).agg(
        expr("min(load_id) AS first_load_id"),
        expr("count(*) AS loads"),
        expr("min_by(size, load_id) AS kept_rows"),
        expr("sum(size) - min_by(size, load_id) AS removed_rows"),
    )
    return versions.filter("loads > 1")


def drop_replays(rows: DataFrame, replayed: DataFrame) -> DataFrame:
    """Keep only the first load's rows for each version found by ``find_replayed_versions``."""
    first_loads = replayed.selectExpr(*PAGE_VERSION_KEY, "first_load_id AS _first")
    joined = skew_join(with_own_version(rows), first_loads, PAGE_VERSION_KEY, "left")
    return joined.filter("_first IS NULL OR load_id = _first").to(rows.schema)


def drop_known_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop incoming rows whose version is already stored or appears in an earlier load."""
    versioned = with_own_version(incoming)
    version_loads = versioned.select(*PAGE_VERSION_KEY, "load_id").union(
        with_own_version(stored).select(*PAGE_VERSION_KEY, lit(None))
    )
    first_loads = version_loads.groupBy(*PAGE_VERSION_KEY).agg(
        expr("if(any(load_id IS NULL), NULL, min(load_id)) AS _first")
    )
    joined = skew_join(versioned, first_loads, PAGE_VERSION_KEY, "left")
    new_rows = joined.filter(f"NOT ({HAS_VERSION_SQL}) OR load_id = _first")
    return new_rows.to(incoming.schema)


def find_superseded_versions(rows: DataFrame) -> DataFrame:
    """Find versions older than their page's latest, each with its row ``count``."""
    return _filter_superseded(with_own_version(rows).select(*PAGE_VERSION_KEY))


def find_superseded_by_incoming(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Find the superseded versions, stored or incoming, of the pages in ``incoming``."""
    incoming_keys = with_own_version(incoming).select(*PAGE_VERSION_KEY)
    stored_keys = with_own_version(stored).select(*PAGE_VERSION_KEY)
    affected_keys = skew_join(
        stored_keys,
        incoming_keys.select(*ENTITY_PAGE_KEY).distinct(),
        ENTITY_PAGE_KEY,
        "left_semi",
    )
    return _filter_superseded(affected_keys.unionByName(incoming_keys))


def _filter_superseded(page_versions: DataFrame) -> DataFrame:
    versions = page_versions.filter(HAS_VERSION_SQL).groupBy(*PAGE_VERSION_KEY).count()
    latest = versions.groupBy(*ENTITY_PAGE_KEY).agg(F.max("_version").alias("_latest"))
    return (
        skew_join(versions, latest, ENTITY_PAGE_KEY)
        .filter("_version < _latest")
        .drop("_latest")
    )


def find_stale_company_names(rows: DataFrame) -> DataFrame:
    """Find the latest Roles and Offers rows whose denormalized company name is out of date."""
    versioned = with_own_version(rows, ["Companies", "Roles", "Offers"]).filter(
        HAS_VERSION_SQL
    )
    companies = (
        versioned.filter("entity = 'Companies'")
        .groupBy(col("_page_id").alias("companiesid"))
        .agg(expr("max(struct(_version, companiesname)).companiesname AS current_name"))
    )
    company_refs = (
        versioned.filter("entity IN ('Roles', 'Offers')")
        .groupBy(
            *PAGE_VERSION_KEY, "companiesid", col("companiesname").alias("stored_name")
        )
        .agg(count("*").alias("stale_rows"))
    )
    return (
        skew_join(
            keep_latest(company_refs, ENTITY_PAGE_KEY, "_version"),
            companies,
            "companiesid",
        )
        .filter("NOT stored_name <=> current_name")
        .selectExpr(
            "entity",
            "_page_id AS page_id",
            "companiesid",
            "stored_name",
            "current_name",
            "stale_rows",
        )
    )


def count_filled_columns(rows: DataFrame) -> DataFrame:
    """Return non-null counts and fill rates per entity and column, plus the table's dimensions."""
    aliases = {
        name: name if name == "entity" else f"c{i}"
        for i, name in enumerate(rows.columns)
    }
    counts = ", ".join(
        f"{text_literal(name.lower())}, count({alias})"
        for name, alias in aliases.items()
    )
    by_entity = rows.toDF(*aliases.values()).groupBy("entity")
    entity_counts = by_entity.agg(
        expr(f"map({counts}) AS filled"), count("*").alias("entity_rows")
    )
    return (
        entity_counts.selectExpr(
            "entity", "explode(filled) AS (column_name, filled_rows)", "entity_rows"
        )
        .filter("filled_rows > 0")
        .select(
            "*",
            expr("filled_rows / entity_rows AS fill_rate"),
            rows.agg(count("*")).scalar().alias("table_rows"),
            lit(len(rows.columns)).alias("table_columns"),
        )
    )


def summarize_pages(gold: DataFrame) -> DataFrame:
    """Reduce a gold table to one summary row per page, so two builds can be compared cheaply."""
    return (
        with_own_version(gold)
        .groupBy(
            "entity",
            col("_page_id").alias("page_id"),
            "workbook_id",
            col("_version").alias("version_time"),
        )
        .agg(
            expr("count(*) AS gold_rows"),
            expr("min(CompaniesName) AS least_company"),
            expr("min(StudentUniversalID) AS least_student"),
        )
    )
