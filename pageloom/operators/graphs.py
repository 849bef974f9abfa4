"""Graph algorithms with no depth limit that converge in O(log depth) iterations.

Each iteration is materialized to shared scratch storage, which truncates the lineage and limits the
cost of a lost executor to one iteration. Edges have ``source`` and ``target`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from pageloom.operators.joins import skew_join
from pageloom.sources.scratch import materialize


def compute_shortest_paths(
    edges: DataFrame, start_nodes: DataFrame | None = None
) -> DataFrame:
    """Return each ``source``, every reachable ``target`` and the minimum ``hops`` (at least one).

    Uses path doubling: once all shortest paths of up to n hops are known, any longer one of up to
    2n hops is a known path followed by a segment of exactly n hops. If ``start_nodes`` (which must
    be distinct) is given, other nodes keep only those segments, so an iteration over a tree is
    linear in its size.

    If the edges have a ``trail`` array, it is concatenated along each path, and the smallest result
    among equally short paths is returned.
    """
    trail_cols = ["trail"] if "trail" in edges.columns else []
    min_trail_aggs = [F.min(name).alias(name) for name in trail_cols]
    one_hop = edges.groupBy("source", "target").agg(
        lit(1).alias("hops"), *min_trail_aggs
    )
    if start_nodes is None:
        one_hop = one_hop.withColumn("is_start", lit(True))
    else:
        start_flags = start_nodes.toDF("source").withColumn("is_start", lit(True))
        one_hop = skew_join(one_hop, start_flags, "source", "left").fillna(False)

    new_paths = materialize(one_hop)
    paths, max_hops = new_paths.filter("is_start"), 1
    while (
        not (segments := new_paths.filter(f"hops = {max_hops}"))
        .filter("is_start")
        .isEmpty()
    ):
        prefixes = paths.unionByName(segments.filter("NOT is_start")).withColumnRenamed(
            "target", "via"
        )
        suffixes = segments.selectExpr(
            "source AS via", "target", *(f"{name} AS rest" for name in trail_cols)
        )
        candidates = (
            skew_join(prefixes, suffixes, "via")
            .groupBy("source", "target")
            .agg(
                expr(f"min(hops) + {max_hops} AS hops"),
                expr("any(is_start) AS is_start"),
                *(
                    expr(f"min(struct(hops, {name} || rest AS t)).t AS {name}")
                    for name in trail_cols
                ),
            )
        )
        new_paths = materialize(
            candidates.join(paths, ["source", "target"], "left_anti")
        )
        paths = paths.unionByName(new_paths.filter("is_start"))
        max_hops *= 2
    return paths.select("source", "target", "hops", *trail_cols)


def sum_over_descendants(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum each non-negative value column over every ``node`` and all nodes that can reach it.

    Nodes with a single outgoing edge form trees, whose sums are propagated upward by pointer
    doubling with one row per node. Paths are enumerated only from the roots of those trees and from
    nodes that lead into a cycle.
    """
    value_cols = [name for name in nodes.columns if name != "node"]
    sum_aggs = [F.sum(name).alias(name) for name in value_cols]
    single_parent = expr("if(min(target) = max(target), min(target), NULL) AS up")
    parents = edges.groupBy(col("source").alias("node")).agg(single_parent)
    initial_state = materialize(nodes.join(parents, "node", "left"))

    # After k iterations, a node's sums cover 2^k levels of its subtree and ``up`` points to its
    # ancestor 2^k levels above, or is null if the root (``top``) is closer than that.
    state = initial_state.withColumn("top", coalesce("up", "node"))
    prev_count = None
    while (active_count := state.filter("up IS NOT NULL").count()) not in (
        0,
        prev_count,
    ):
        descendant_sums = state.groupBy(col("up").alias("node")).agg(
            struct(*sum_aggs).alias("lifted")
        )
        ancestors = state.selectExpr("node AS up", "struct(up, top) AS above")
        state = skew_join(state, ancestors, "up", "left").join(
            descendant_sums, "node", "left"
        )
        updated_sums = [
            f"{name} + coalesce(lifted.{name}, 0) AS {name}" for name in value_cols
        ]
        state = state.selectExpr(
            "node", *updated_sums, "above.up", "coalesce(above.top, top) AS top"
        )
        state = materialize(state)
        prev_count = active_count

    cyclic_nodes = initial_state.join(
        state.filter("up IS NOT NULL").select("node"), "node", "left_semi"
    )
    trees = state.filter("up IS NULL").unionByName(
        cyclic_nodes.withColumn("top", col("node"))
    )
    roots = trees.filter("node = top").select("top", *value_cols)
    paths = compute_shortest_paths(edges, roots.select("top")).toDF(
        "top", "node", "hops"
    )
    contributions = trees.unionByName(
        skew_join(paths, roots, "top"), allowMissingColumns=True
    )
    # Take the max per tree: a node on a cycle through its own root is reachable from the whole
    # tree, not just from its own subtree.
    by_tree = contributions.groupBy("node", "top").agg(
        *(F.max(name).alias(name) for name in value_cols)
    )
    return by_tree.groupBy("node").agg(*sum_aggs)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges with its ``component``, the id of one of its members.

    Applies randomised contraction (Bögeholz, Brand and Todor, ICDE 2020) until no edges remain:
    each node merges into the nearby node with the smallest hash, which removes a constant fraction
    of the nodes in any graph. Every step is a partial aggregation or a join that Spark can split on
    skew, so neither node degree nor component size is limited.
    """
    edges = materialize(edges.select("source", "target"))
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(_choose_leaders(edges, seed=len(leader_mappings)))
        edges = _contract_edges(edges, leader_mappings[-1])

    # A leader may itself merge into another node in the iteration that chose it, so the mappings
    # are composed in reverse, from the last (smallest) graph back to the first.
    components = leader_mappings.pop().toDF("node", "component")
    for mapping in reversed(leader_mappings):
        leader_components = components.toDF("leader", "component")
        components = skew_join(mapping, leader_components, "leader", "left").selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``, the node with the smallest hash within two hops.

    Using two hops contracts a star graph in a single iteration.
    """
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    node_hash, neighbour_hash = (
        f"xxhash64({seed}, {name})" for name in ("node", "neighbour")
    )
    min_hash_leader = expr(
        f"min(struct(xxhash64({seed}, leader), leader)).leader AS leader"
    )
    candidates = adjacency.selectExpr(
        "node", f"if({node_hash} < {neighbour_hash}, node, neighbour) AS leader"
    )
    one_hop_leaders = (
        candidates.groupBy("node").agg(min_hash_leader).toDF("neighbour", "leader")
    )
    return materialize(
        skew_join(adjacency, one_hop_leaders, "neighbour")
        .groupBy("node")
        .agg(min_hash_leader)
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        joined = skew_join(edges, leaders.toDF(endpoint, "leader"), endpoint)
        edges = joined.selectExpr(f"leader AS {endpoint}", other_endpoint)
    undirected_edges = edges.filter("source != target").selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return materialize(undirected_edges.distinct())
