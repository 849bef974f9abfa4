"""Near-duplicate clusters, computed as the connected components of a similarity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from pageloom.llm.workspace import settle
from pageloom.operators.graphs import connected_components
from pageloom.operators.joins import skew_join


def least_reachable(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of an edge list with its component's minimum id as ``component_id``."""
    components = settle(connected_components(edges.toDF("source", "target")))
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return skew_join(components, component_ids, "component").select(
        "node", "component_id"
    )


def with_component_id(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add a ``component_id`` column by joining on ``node_col``; isolated nodes get their own id."""
    joined = skew_join(df, components.toDF(node_col, "component_id"), node_col, "left")
    return joined.withColumn("component_id", coalesce("component_id", node_col))
