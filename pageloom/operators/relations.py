"""Explode relation lists and resolve the ids they contain.

A page with several lists has one gold row per combination of their items. Exploding and joining
each list in turn would shuffle that Cartesian product once per list. Instead, links are resolved
while each page is still a single row, and the product is generated after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from pageloom.functions.expressions import quote, text_literal
from pageloom.operators.joins import skew_join

# Maximum number of combinations that one row may expand to after the final shuffle.
SHARD_ROWS = 10_000


@dataclass(frozen=True)
class Link:
    """Lookup specification for one ``relation``.

    The relation's ids are looked up in the target rows of ``source``. ``columns`` maps each target
    column to select to its output name.
    """

    relation: str
    source: str
    columns: Mapping[str, str]


def explode_combinations(df: DataFrame, *list_columns: str) -> DataFrame:
    """Explode the lists into their Cartesian product, keeping duplicates.

    An empty list counts as one null item. A list of scalars is replaced by its item. A list of
    structs is replaced by the struct's fields, which may themselves appear later in
    ``list_columns``. Exploded columns come last.
    """
    types = {column.name: column.dataType for column in df.schema}
    for name in list_columns:
        column, element_type = quote(name), types[name].elementType
        if isinstance(element_type, StructType):
            types |= {field.name: field.dataType for field in element_type}
            df = df.selectExpr(f"* EXCEPT ({column})", f"inline_outer({column})")
        else:
            df = df.selectExpr(
                f"* EXCEPT ({column})", f"explode_outer({column}) AS {column}"
            )
    return df


def explode_distinct_links(df: DataFrame, relation: str, alias: str) -> DataFrame:
    """Explode a relation's distinct ids into the column ``alias``; an empty list yields no rows."""
    explode_expr = f"explode(array_distinct({quote(relation)})) AS {quote(alias)}"
    return df.selectExpr(f"* EXCEPT ({quote(relation)})", explode_expr)


def split_large_pages(
    pages: DataFrame,
    list_columns: Sequence[str],
    shard: str,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Split each page into shards of at most ``shard_rows`` combinations, identified by ``shard``.

    Combinations use a mixed-radix index in which the first list varies fastest. A shard keeps as
    many complete leading lists as fit and one item of each remaining list, so a page's shards expand
    to exactly the same rows as the page. Nearly all pages fit in a single shard.
    """
    sizes = ", ".join(f"greatest(size({quote(name)}), 1)" for name in list_columns)
    strides = f"aggregate(array({sizes}), array(1L), (s, n) -> s || array(element_at(s, -1) * n))"
    shard_size = f"array_max(filter(_strides, stride -> stride <= {shard_rows}))"
    shards = pages.selectExpr("*", f"{strides} AS _strides").selectExpr(
        "*",
        f"explode(sequence(0L, _strides[{len(list_columns)}] - 1, {shard_size})) AS {shard}",
    )
    sliced_lists = {
        name: expr(
            f"if(_strides[{i + 1}] <= {shard_rows}, {quote(name)},"
            f" slice({quote(name)}, int({shard} % _strides[{i + 1}] div _strides[{i}]) + 1, 1))"
        )
        for i, name in enumerate(list_columns)
    }
    return shards.withColumns(sliced_lists).drop("_strides")


def resolve_links(
    pages: DataFrame, key: Sequence[str], links: Sequence[Link], targets: DataFrame
) -> DataFrame:
    """Replace each linked list of ids with a list of structs of the id and its target's columns.

    ``targets`` must have ``_source``, ``_target`` (an id) and every column the links select. An id
    yields one struct per match, or one with null target columns if unmatched. All relations are
    resolved in a single join, and each page collects only the matches for its own ids.
    """
    relations = [quote(link.relation) for link in links]
    sources = ", ".join(text_literal(link.source) for link in links)
    # All shards of a page are generated in one task, so repartition before exploding their links.
    link_ids = (
        pages.repartition(*key)
        .selectExpr(*key, f"posexplode(array({', '.join(relations)})) AS (_slot, _ids)")
        .selectExpr(
            *key,
            "_slot",
            f"array({sources})[_slot] AS _source",
            "explode(_ids) AS _target",
        )
    )

    def collect_matches_sql(slot: int, link: Link) -> str:
        target_columns = "".join(
            f", {quote(old)} AS {quote(new)}" for old, new in link.columns.items()
        )
        item = f"struct(_target AS {relations[slot]}{target_columns})"
        return f"collect_list(if(_slot = {slot}, {item}, NULL)) AS {relations[slot]}"

    joined = skew_join(link_ids, targets, ["_source", "_target"], "left")
    page_structs = pages.drop(*(link.relation for link in links)).selectExpr(
        *key, "struct(*) AS _page"
    )
    # The join spreads a page's links across partitions, so map-side aggregation would not help.
    by_page = (
        joined.unionByName(page_structs, allowMissingColumns=True)
        .repartition(*key)
        .groupBy(*key)
    )
    match_lists = [
        expr(collect_matches_sql(slot, link)) for slot, link in enumerate(links)
    ]
    resolved = by_page.agg(expr("any_value(_page) IGNORE NULLS AS _page"), *match_lists)
    return resolved.selectExpr("_page.*", *relations)
