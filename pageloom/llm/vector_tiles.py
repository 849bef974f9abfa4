"""Pairwise comparison of arbitrarily large vector sets, split into tiles that each fit one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, count_if

from pageloom.llm.kernels.vectors import count_tile_links
from pageloom.llm.workspace import settle
from pageloom.operators.joins import skew_join


def tile_large_pools(pools: DataFrame, tile_size: int) -> DataFrame:
    """Split large pools into hash buckets (``side``) and give each bucket pair its own ``pool``."""
    num_buckets = ceil(count("*") / tile_size).alias("sides")
    large_pools = pools.groupBy("pool").agg(num_buckets).filter("sides > 2")
    return (
        skew_join(pools, settle(large_pools), "pool", "left")
        .selectExpr("pool", "id", "coalesce(sides, 1) AS sides")
        .selectExpr(
            "*",
            "pmod(xxhash64(id), sides) AS side",
            "explode(sequence(0, sides - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(pool, least(side, other), greatest(side, other)) AS pool",
            "id",
            "int(sign(side - other)) AS side",
        )
    )


def count_similar_pairs(
    points: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Count similar pairs within each ``pool`` where at least one point is a query (``asks``).

    Counts are exact, and the pairs are never materialized. For each ``id`` in such a pair, returns
    its neighbour count, ``links``, and the sum of those neighbours' ``copies``, ``others``.
    """
    grid_sizes = points.groupBy("pool").agg(
        ceil(count_if("asks") / tile_size).alias("height"),
        ceil(count("*") / tile_size).alias("width"),
    )
    points_with_grid = skew_join(points, grid_sizes.filter("height > 0"), "pool")
    queries = points_with_grid.filter("asks").selectExpr(
        "*",
        "true AS asking",
        "pmod(hash(id), height) AS y",
        "explode(sequence(0, width - 1)) AS x",
    )
    candidates = points_with_grid.selectExpr(
        "*", "false", "explode(sequence(0, height - 1))", "pmod(hash(id), width)"
    )
    counts = (
        queries.union(candidates)
        .groupBy("pool", "y", "x")
        .applyInArrow(
            lambda tile: count_tile_links(tile, threshold),
            "id long, links long, others long",
        )
    )
    return sum_link_counts(counts)


def sum_link_counts(counts: DataFrame) -> DataFrame:
    """Sum ``links`` and ``others`` per ``id``."""
    return counts.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in ("links", "others"))
    )
