"""Compute each role's gold row fan-out from array sizes, without building the rows."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from pageloom.functions.expressions import quote
from pageloom.operators.joins import skew_join
from pageloom.operators.pages import FlatTables
from pageloom.operators.relations import explode_distinct_links
from pageloom.template import TEMPLATE


def forecast_role_rows(silver: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each role's number of relation ``combinations`` and exact number of ``gold_rows``.

    The two differ when a domain has multiple parent names or a workbook has multiple owners. A
    count that overflows a bigint is null.
    """
    relations = TEMPLATE["Roles"].relations
    tables = FlatTables(
        silver, {"Roles": relations, "Domains": TEMPLATE["Domains"].kept_fields}
    )
    parents = skew_join(
        explode_distinct_links(
            tables["Domains"].selectExpr("id AS Domain", "Parents"), "Parents", "id"
        ),
        tables["Domains"].select("id", "Name"),
        "id",
    )
    parent_counts = parents.groupBy("Domain").agg(
        expr("count(DISTINCT struct(Name)) AS names")
    )

    other_array_cols = [quote(link.name) for link in relations if link.name != "Domain"]
    size_exprs = (f"greatest(size({name}), 1L)" for name in other_array_cols)
    role_domains = tables["Roles"].selectExpr(
        "id AS role_id",
        "workbook_id",
        f"{_product_sql(size_exprs)} AS other_lists",
        "explode_outer(Domain) AS Domain",
    )
    roles = (
        skew_join(role_domains, parent_counts, "Domain", "left")
        .groupBy("role_id", "workbook_id", "other_lists")
        .agg(
            expr("count(*) AS domains"), expr("sum(coalesce(names, 1)) AS domain_rows")
        )
    )
    owner_counts = owners.groupBy("workbook_id").agg(count("*").alias("owners"))
    return skew_join(roles, owner_counts, "workbook_id", "left").selectExpr(
        "role_id",
        "workbook_id",
        f"{_product_sql(['other_lists', 'domains'])} AS combinations",
        f"{_product_sql(['other_lists', 'domain_rows', 'coalesce(owners, 1)'])} AS gold_rows",
    )


def _product_sql(factors: Iterable[str]) -> str:
    return reduce("try_multiply({}, {})".format, factors)
