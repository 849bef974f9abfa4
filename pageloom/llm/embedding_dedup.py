"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a neighbour list made up of *links* (cosine similarity at or above the threshold)
and a few *spare* neighbours below the threshold. Random-hyperplane LSH initializes the lists. Since
a neighbour's neighbour is likely a neighbour, each iteration then compares the members of every
updated list with each other and with the vector's reverse neighbours, until no new link is found.
Finally, recall is estimated by comparing a fixed fraction of the vectors against all vectors. If it
is too low the search is retried, eventually falling back to an exact all-pairs comparison.

The number of links stored per vector is capped. A vector that exceeds the cap is *crowded*: only
connectivity is kept for its overflow links, and its exact degree is computed at the end by a tiled
comparison against its connected component. Storage is therefore linear in the size of a
near-duplicate cluster, although the number of cosine computations is still quadratic. Identical
vectors are deduplicated before the search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    every,
    expr,
    isnull,
    least,
    lit,
    row_number,
    size,
    some,
    when,
    xxhash64,
)

from pageloom.llm.groups import least_reachable, with_component_id
from pageloom.llm.kernels.vectors import find_pool_neighbours, normalize_vectors
from pageloom.llm.vector_tiles import (
    count_similar_pairs,
    tile_large_pools,
    sum_link_counts,
)
from pageloom.llm.workspace import settle, workspace
from pageloom.operators.joins import skew_join

logger = logging.getLogger(__name__)

# A null cosine marks ``id`` as crowded and records only that it is connected to ``neighbour``.
_EDGE_SCHEMA = "id bigint, neighbour bigint, cosine double"


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for the NN-descent search."""

    threshold: float = 0.9
    spare_neighbours: int = 6
    # Maximum links stored per vector. Above this, links are counted rather than stored.
    most_links: int = 32
    bucket_size: int = 256
    # Vectors per tile side, for candidate generation and for link counting respectively.
    tile_size: int = 512
    counting_tile_size: int = 2048
    # Probability that LSH alone puts a pair at the threshold in the same bucket.
    first_recall: float = 0.98
    least_recall: float = 0.95
    # Attempts below ``least_recall`` before falling back to exact search; 0 always runs it.
    most_attempts: int = 5
    # Fraction of vectors sampled to estimate recall, with a minimum of about ``audit_queries``.
    audit_share: float = 0.02
    audit_queries: int = 2000


@dataclass(frozen=True)
class NeighbourGraph:
    """The similarity graph over distinct vectors.

    ``members`` maps each ``vec_id`` to its vector's representative ``id`` and number of ``copies``.
    ``links`` (``id`` < ``neighbour``, ``cosine``) may omit links between two crowded vectors,
    whereas ``components`` and ``degrees`` (see ``count_similar_pairs``) include them. ``recall`` is
    the mean fraction of true links found per sampled vector, or ``None`` if no sampled vector has a
    link.
    """

    members: DataFrame
    links: DataFrame
    components: DataFrame
    degrees: DataFrame
    recall: float | None


def build_neighbour_graph(
    vectors: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Find pairs with high cosine similarity in the ``embedding`` column, in double precision."""
    if not 0 < config.threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    members, points = _deduplicate_vectors(vectors)
    search = _NNDescentSearch(points, config)
    for attempt in range(config.most_attempts):
        search.seed(attempt)
        while search.refine():
            pass
        links, components, degrees = search.findings()
        if (recall := search.audit(degrees, attempt)) is None:
            logger.warning("The recall is unknown: no audited vector has a near copy")
        if recall is None or recall >= config.least_recall:
            return NeighbourGraph(members, links, components, degrees, recall)
    logger.warning("Comparing all pairs of %d vectors, tile by tile", search.size)
    search.exhaust()
    return NeighbourGraph(members, *search.findings(), 1.0)


def cluster_embeddings(
    vectors: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id``, ``kept`` and the search ``recall``.

    The minimum id in a component is its ``component_id`` and is the vector marked as kept. Vectors
    that are null, empty, all zeros, or contain a null or non-finite element have no links, and
    vectors of different dimensions never link. Rows with a null id are dropped; rows sharing an id
    are deduplicated to the maximum vector. Other columns are ignored, and empty input gives an
    empty result. ``recall`` is null if no sampled vector has a link.
    """
    with workspace(vectors.sparkSession) as persist_result:
        graph = build_neighbour_graph(vectors, config)
        members_with_degrees = skew_join(graph.members, graph.degrees, "id", "left")
        clustered = with_component_id(members_with_degrees, "id", graph.components)
        return persist_result(
            clustered.selectExpr(
                "vec_id",
                "copies - 1 + coalesce(others, 0) AS n_links",
                "component_id",
                "vec_id = component_id AS kept",
            ).withColumn("recall", lit(graph.recall).cast("double"))
        )


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``NeighbourGraph.members`` and the distinct valid vectors with ``id`` and ``copies``."""
    is_valid = "forall(embedding, x -> abs(double(x)) < double('inf')) AND exists(embedding, x -> x != 0)"
    digest = "struct(xxhash64(embedding) AS high, xxhash64(1, embedding) AS low)"
    hashed = settle(
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .selectExpr("*", f"if({is_valid}, {digest}, NULL) AS digest")
    )
    canonical_ids = hashed.groupBy("digest").agg(
        F.min("vec_id").alias("id"), count("*").alias("copies")
    )
    members = skew_join(hashed.drop("embedding"), canonical_ids, "digest", "left")
    members = settle(
        members.selectExpr(
            "vec_id", "coalesce(id, vec_id) AS id", "coalesce(copies, 1) AS copies"
        )
    )
    points = hashed.filter("digest IS NOT NULL").join(
        members.filter("vec_id = id"), "vec_id"
    )
    return members, settle(points.select("id", "embedding", "copies"))


class _NNDescentSearch:
    """The state of an NN-descent search over ``points``.

    ``edges`` holds the neighbour lists and ``lists`` has one summary row per list. ``bridges``
    preserves the connectivity of links that were dropped because the lists were full.
    """

    def __init__(self, points: DataFrame, config: NNDescentConfig) -> None:
        self.points = points
        self.descent = config
        self.size = points.count()
        self.edges = points.sparkSession.createDataFrame([], _EDGE_SCHEMA).limit(0)
        self.bridges = self.edges.select("id", "neighbour")
        self.lists = None
        self.n_links = 0
        self.n_crowded = 0

    def seed(self, attempt: int) -> None:
        """Seed the neighbour lists by comparing vectors in the same random-hyperplane LSH bucket."""
        n_bits = math.ceil(math.log2(max(1, self.size / self.descent.bucket_size)))
        collision_prob = (1 - math.acos(self.descent.threshold) / math.pi) ** n_bits
        n_tables = (
            math.ceil(math.log(1 - self.descent.first_recall, 1 - collision_prob))
            if n_bits
            else 1
        )

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_indices, unit_vectors in normalize_vectors(batch["embedding"]):
                    for table in range(n_tables):
                        rng = np.random.default_rng([attempt, table])
                        planes = rng.normal(size=(unit_vectors.shape[1], n_bits))
                        signatures = (unit_vectors @ planes > 0) @ (
                            1 << np.arange(n_bits)
                        )
                        yield pa.record_batch(
                            {
                                "pool": table << n_bits | signatures,
                                "id": batch["id"].take(row_indices),
                            }
                        )

        self._compare(self.points.mapInArrow(assign_buckets, "pool bigint, id bigint"))

    def refine(self) -> bool:
        """Run one iteration over the updated lists and return whether it found a new link."""
        prev_n_links = self.n_links
        pivots = self.lists.filter("changed").select("id", "pool")
        forward_neighbours = skew_join(self.edges, pivots, "id").selectExpr(
            "pool", "neighbour AS id"
        )
        new_spare_edges = self.edges.filter(
            col("is_new") & (col("cosine") < self.descent.threshold)
        )
        neighbour_pools = self.lists.selectExpr("id AS neighbour", "pool")
        reverse_neighbours = skew_join(
            new_spare_edges, neighbour_pools, "neighbour"
        ).select("pool", "id")
        self._compare(
            forward_neighbours.union(reverse_neighbours).unionByName(pivots).distinct()
        )
        return self.n_links > prev_n_links

    def exhaust(self) -> None:
        """Run an exact all-pairs search by putting every vector in a single pool."""
        self._compare(self.points.selectExpr("0L AS pool", "id"), links_only=True)

    def findings(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the current ``links``, ``components`` and ``degrees`` for ``NeighbourGraph``."""
        ordered_pairs = self.edges.filter(
            col("cosine") >= self.descent.threshold
        ).selectExpr(
            "least(id, neighbour) AS id",
            "greatest(id, neighbour) AS neighbour",
            "cosine",
        )
        links = settle(
            ordered_pairs.groupBy("id", "neighbour").agg(
                F.max("cosine").alias("cosine")
            )
        )
        overflow_edges = (
            self.edges.filter("cosine IS NULL")
            .select("id", "neighbour")
            .union(self.bridges)
        )
        components = settle(least_reachable(links.drop("cosine").union(overflow_edges)))
        return links, components, settle(self._degrees(links, components))

    def audited(self, attempt: int) -> Column:
        """Return a predicate on ``id`` that selects this attempt's random sample for recall."""
        fraction = max(
            self.descent.audit_share, self.descent.audit_queries / max(self.size, 1)
        )
        return (
            expr(f"shiftrightunsigned(xxhash64({attempt}, id), 11) / pow(2, 53)")
            < fraction
        )

    def audit(self, degrees: DataFrame, attempt: int) -> float | None:
        """Estimate recall with one tiled join of the sample against all vectors.

        Returns ``None`` if no sampled vector has a link.
        """
        is_sampled = self.audited(attempt)
        all_points = self.points.withColumns(
            {"pool": size("embedding"), "asks": is_sampled}
        )
        expected = (
            self._count(all_points)
            .filter(is_sampled)
            .selectExpr("id", "links AS expected")
        )
        joined = expected.join(degrees, "id", "left")
        return settle(
            joined.selectExpr("avg(least(zeroifnull(links) / expected, 1))")
        ).first()[0]

    def _degrees(self, links: DataFrame, components: DataFrame) -> DataFrame:
        """Compute degrees from stored links, recounting crowded vectors within their components."""
        directed_edges = links.selectExpr(
            "stack(2, id, neighbour, neighbour, id) AS (id, neighbour)"
        )
        points = self._with_state()
        uncrowded = points.filter("NOT crowded")
        weights = uncrowded.selectExpr(
            "id AS neighbour", "1L AS links", "copies AS others"
        )
        stored_counts = sum_link_counts(skew_join(directed_edges, weights, "neighbour"))
        if not self.n_crowded:
            return stored_counts
        component_points = points.join(components.toDF("id", "pool"), "id")
        exact_counts = self._count(
            component_points.withColumnRenamed("crowded", "asks")
        )
        return sum_link_counts(
            stored_counts.join(uncrowded, "id", "left_semi").union(exact_counts)
        )

    def _count(self, points: DataFrame) -> DataFrame:
        return count_similar_pairs(
            points, self.descent.threshold, self.descent.counting_tile_size
        )

    def _with_state(self) -> DataFrame:
        """Add each point's ``floor`` (the cosine needed to enter its list) and ``crowded`` flag."""
        defaults = {"floor": -1.0, "crowded": False}
        if self.lists is None:
            return self.points.withColumns(
                {name: lit(value) for name, value in defaults.items()}
            )
        return self.points.join(
            self.lists.select("id", *defaults), "id", "left"
        ).fillna(defaults)

    def _compare(self, pools: DataFrame, links_only: bool = False) -> None:
        """Compare the vectors within each pool and merge the results into the neighbour lists."""
        threshold = self.descent.threshold
        max_links = self.descent.most_links
        n_spare = 0 if links_only else self.descent.spare_neighbours
        tiles = tile_large_pools(settle(pools), self.descent.tile_size)
        self._merge(
            skew_join(tiles, self._with_state().drop("copies").hint("merge"), "id")
            .withColumn("pool", xxhash64("pool", size("embedding")))
            .repartition("pool")
            .sortWithinPartitions("pool", "id")
            .mapInArrow(
                lambda batches: find_pool_neighbours(
                    batches, threshold, n_spare, max_links
                ),
                _EDGE_SCHEMA,
            )
        )

    def _merge(self, candidates: DataFrame) -> None:
        """Merge candidate edges, keeping the top neighbours of each vector.

        Overflow links are rerouted through their minimum neighbour id to preserve connectivity.
        """
        n_spare = self.descent.spare_neighbours
        is_link = col("cosine") >= self.descent.threshold
        capacity = (
            when(is_link, self.descent.most_links).when(~is_link, n_spare).otherwise(0)
        )
        rank_window = Window.partitionBy("id", is_link).orderBy(
            desc("cosine"), "neighbour"
        )
        hub_window = Window.partitionBy("id", "stays")
        merged = settle(
            self.edges.withColumn("is_new", lit(False))
            .union(candidates.withColumn("is_new", lit(True)))
            .repartition("id")
            .groupBy("id", "neighbour", isnull("cosine"))
            .agg(F.max("cosine").alias("cosine"), every("is_new").alias("is_new"))
            .withColumn("stays", row_number().over(rank_window) <= capacity)
            .filter(col("stays") | isnull("cosine") | is_link)
            .withColumn("hub", F.min("neighbour").over(hub_window))
            .withColumn("all_new", every("is_new").over(hub_window))
            .selectExpr(
                "stack(2,"
                " false, id, if(stays, neighbour, hub), if(stays, cosine, NULL),"
                " if(stays, is_new, all_new),"
                " true, if(stays, NULL, nullif(neighbour, hub)), hub, NULL, false"
                ") AS (is_bridge, id, neighbour, cosine, is_new)"
            )
            .filter("id IS NOT NULL")
            .distinct()
        )
        self.edges = merged.filter("NOT is_bridge").drop("is_bridge")
        self.bridges = self.bridges.union(
            merged.filter("is_bridge").select("id", "neighbour")
        )
        is_connected = isnull("cosine") | is_link
        self.lists = settle(
            self.edges.groupBy("id").agg(
                count_if(is_connected).alias("links"),
                some(isnull("cosine")).alias("crowded"),
                when(count_if(~is_link) == n_spare, F.min("cosine")).alias("floor"),
                least("id", F.min(when(is_connected, col("neighbour")))).alias("pool"),
                some("is_new").alias("changed"),
            )
        )
        totals = self.lists.selectExpr("zeroifnull(sum(links))", "count_if(crowded)")
        self.n_links, self.n_crowded = totals.first()
