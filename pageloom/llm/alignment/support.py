"""Aggregate alignments into a vocabulary mapping and score each document's agreement with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

# Maximum number of id pairs to broadcast, at roughly 50 bytes each.
MAX_BROADCAST_PAIRS = 1_000_000

_PAIR_KEY_SQL = "shiftleft(bigint(a_id), 32) | b_id AS pair"


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` that link each pair of ``a_id`` and ``b_id``.

    ``is_best`` flags the pairs with the highest count per ``a_id``, including ties. Each window
    partition is bounded by the size of the other vocabulary, regardless of corpus size.
    """
    counts_df = aligned_df.selectExpr("inline(pairs)").groupBy("a_id", "b_id").count()
    is_best = col("count") == F.max("count").over(Window.partitionBy("a_id"))
    return counts_df.withColumn("is_best", is_best).withColumnRenamed(
        "count", "documents"
    )


def compute_pair_support(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` for each ``doc_id`` that has links.

    ``n_best`` counts the links that are best pairs; ``count_sum`` sums all links' document counts.

    Both inputs are read more than once, so they should be materialized. If ``counts_df`` is too
    large to broadcast, only pairs with more than ``1 / max_broadcast_pairs`` of all occurrences are
    broadcast, which bounds their number. The rest use a shuffle join, which then has no hot keys.
    """
    n_pairs, n_occurrences = counts_df.agg(count("*"), F.sum("documents")).first()
    rare_threshold = (
        0 if n_pairs <= max_broadcast_pairs else n_occurrences // max_broadcast_pairs
    )
    counts_df = counts_df.selectExpr(_PAIR_KEY_SQL, "documents", "is_best")
    frequent_df = broadcast(counts_df.filter(col("documents") > rare_threshold))

    doc_pairs_df = aligned_df.selectExpr("doc_id", "inline(pairs)").selectExpr(
        "doc_id", _PAIR_KEY_SQL, "links"
    )
    joined_df = doc_pairs_df.join(frequent_df, "pair")
    if rare_threshold:
        rare_df = counts_df.filter(col("documents") <= rare_threshold)
        joined_df = joined_df.unionByName(
            doc_pairs_df.join(frequent_df, "pair", "left_anti").join(rare_df, "pair")
        )
    return joined_df.groupBy("doc_id").agg(
        expr("sum(if(is_best, links, 0)) AS n_best"),
        expr("sum(links * documents) AS count_sum"),
    )
