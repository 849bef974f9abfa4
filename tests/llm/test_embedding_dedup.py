"""Tests for NN-descent on synthetic vectors against a brute-force all-pairs search."""

import math

import numpy as np
import pytest

from pageloom.llm.embedding_dedup import (
    NNDescentConfig,
    _NNDescentSearch,
    cluster_embeddings,
    build_neighbour_graph,
)
from tests.builders import row_multiset, make_df
from tests.llm import plain

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, id string, kept string"


def clustered_vectors():
    """Return unrelated vectors, near-duplicate pairs, exact duplicates and one large cluster.

    The cluster is far larger than a neighbour list or a tile.
    """
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(600, 32))
    near_duplicates = centres[:150] + rng.normal(0, 0.4, (150, 32))
    return np.concatenate(
        [
            centres,
            near_duplicates,
            centres[:5],
            centres[599] + rng.normal(0, 0.1, (150, 32)),
        ]
    )


def brute_force_similar_pairs(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return {
        (int(i), int(j))
        for i, j in np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1))
    }


def test_counts_all_links_in_large_cluster(spark):
    vectors = clustered_vectors()
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    extreme_rows = [(-2, [1e-200, 0.0]), (-1, [1e200, 1.0])]
    rows = [
        *enumerate([*vectors.tolist(), *invalid_vectors]),
        *extreme_rows,
        (None, [1.0, 0.0]),
        (-1, None),
    ]
    config = NNDescentConfig(
        bucket_size=128, tile_size=40, counting_tile_size=100, first_recall=0.9999
    )
    clusters_df = cluster_embeddings(
        make_df(spark, VECTOR_SCHEMA, rows + rows[:3]), config
    )

    links = brute_force_similar_pairs(vectors) | {(-2, -1)}
    ids = range(-2, len(vectors) + len(invalid_vectors))
    component_ids = plain.components(ids, links)
    assert row_multiset(clusters_df) == {
        (
            n,
            sum(n in link for link in links),
            component_ids[n],
            component_ids[n] == n,
            1.0,
        ): 1
        for n in ids
    }


def test_audit_measures_low_recall_and_exact_fallback_finds_missing_links(
    spark, monkeypatch
):
    vectors = clustered_vectors()[:750]
    audits = []
    original_audit = _NNDescentSearch.audit

    def audit_spy(search, degrees, attempt):
        edges = row_multiset(search.edges.filter("cosine >= 0.9"), "id", "neighbour")
        audits.append(
            (
                {tuple(sorted(edge)) for edge in edges},
                original_audit(search, degrees, attempt),
            )
        )
        return audits[-1][1]

    monkeypatch.setattr(_NNDescentSearch, "audit", audit_spy)
    low_recall_config = NNDescentConfig(
        spare_neighbours=1,
        bucket_size=8,
        tile_size=99,
        first_recall=0.1,
        most_attempts=1,
    )
    graph = build_neighbour_graph(
        make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), low_recall_config
    )
    ((approx_links, recall),), true_links = audits, brute_force_similar_pairs(vectors)
    assert approx_links < true_links
    assert recall == pytest.approx(len(approx_links) / len(true_links))
    assert (set(row_multiset(graph.links, "id", "neighbour")), graph.recall) == (
        true_links,
        1,
    )


def test_exact_search_links_high_dimensional_vectors_at_threshold(spark):
    rows = [(1, [1.0, 0, 0, 0]), (2, [1.0, 1, 1, 1]), (3, [-0.001, 1, 0, 0])]
    padded_df = make_df(
        spark, VECTOR_SCHEMA, [(n, vector + [0.0] * 50_000) for n, vector in rows]
    )
    graph = build_neighbour_graph(
        padded_df, NNDescentConfig(threshold=0.5, most_attempts=0)
    )
    assert row_multiset(graph.links) == {(1, 2, 0.5): 1}


def make_search(spark, vectors, config):
    points_df = make_df(
        spark, "id bigint, embedding array<double>", enumerate(vectors.tolist())
    )
    return _NNDescentSearch(points_df.selectExpr("*", "1L AS copies"), config)


def test_audit_sample_size_scales_with_row_count(spark):
    centres = np.random.default_rng(1).normal(size=(2500, 64))
    search = make_search(
        spark,
        np.concatenate([centres, centres + 0.01]),
        NNDescentConfig(audit_queries=25),
    )
    degrees_df = (
        spark.range(5000).filter("id % 2500 < 1000").selectExpr("id", "1L AS links")
    )
    sampled_ids = [
        n for (n,) in row_multiset(search.points.filter(search.audited(0)), "id")
    ]
    assert 75 < len(sampled_ids) < 150
    assert search.audit(degrees_df, 0) == pytest.approx(
        np.mean([n % 2500 < 1000 for n in sampled_ids])
    )


def test_dense_cluster_has_exact_degrees_with_few_stored_edges(spark):
    rng = np.random.default_rng(2)
    vectors = 1 + rng.normal(0, 0.25, (5000, 32))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    assert expected.min() < 4000 < expected.mean()

    search = make_search(spark, vectors, NNDescentConfig())
    search.seed(0)
    search.refine()
    _, components_df, degrees_df = search.findings()
    assert row_multiset(degrees_df, "id", "links") == dict.fromkeys(
        enumerate(expected.tolist()), 1
    )
    assert row_multiset(components_df, "component_id") == {(0,): 5000}
    assert search.edges.count() + search.bridges.count() < 10 * 5000


@pytest.mark.parametrize("tile_size", [3, 512])
def test_full_neighbour_lists_preserve_connectivity_between_dense_clusters(
    spark, tile_size
):
    # Clusters 25 degrees apart are linked only by their boundary points, and those links rank low
    # in every neighbour list. The last cluster is isolated.
    cluster_angles = [start + np.linspace(0, 3, 12) for start in (0, 28, 56, 120)]
    angles = np.radians(
        np.random.default_rng(3).permutation(
            np.concatenate([*cluster_angles, [3, 84.7]])
        )
    )
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    config = NNDescentConfig(
        most_links=4, tile_size=tile_size, counting_tile_size=7, most_attempts=0
    )
    clusters_df = cluster_embeddings(
        make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), config
    )

    links = brute_force_similar_pairs(vectors)
    component_ids = plain.components(range(len(vectors)), links)
    assert len(set(component_ids.values())) == 2
    assert row_multiset(clusters_df, "vec_id", "n_links", "component_id") == {
        (n, sum(n in link for link in links), component_ids[n]): 1
        for n in component_ids
    }


def test_recall_is_null_without_links(spark):
    clusters_df = cluster_embeddings(
        make_df(spark, VECTOR_SCHEMA, enumerate(np.eye(4).tolist()))
    )
    assert row_multiset(clusters_df, "n_links", "recall") == {(0, None): 4}


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(make_df(spark, VECTOR_SCHEMA, [])).isEmpty()
