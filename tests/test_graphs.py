"""Test graph algorithms against a pure-Python breadth-first search."""

from collections import defaultdict
from random import Random

import pytest

from pageloom.operators.graphs import (
    connected_components,
    compute_shortest_paths,
    sum_over_descendants,
)
from pageloom.plans.links import linked_page_groups
from tests.awkward_tables import write_edge_case_tables
from tests.builders import row_multiset, make_df
from tests.duck import run_statement


def shortest_distances(adjacency, start):
    distances, frontier = {}, {start}
    hops = 0
    while (
        frontier := {neighbour for node in frontier for neighbour in adjacency[node]}
        - distances.keys()
    ):
        hops += 1
        distances |= dict.fromkeys(frontier, hops)
    return distances


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def reference_components(nodes, edges):
    adjacency = build_adjacency([*edges, *(reversed(edge) for edge in edges)])
    unvisited, components = set(nodes), set()
    while unvisited:
        start = unvisited.pop()
        component = frozenset([start, *shortest_distances(adjacency, start)])
        components.add(component)
        unvisited -= component
    return components


def mixed_edges():
    """Return a long path, a cycle, a star, a self-loop, a duplicate edge and sparse random edges."""
    rng = Random(3)
    return [
        *((f"chain{n}", f"chain{n + 1}") for n in range(70)),
        *((f"ring{n}", f"ring{(n + 1) % 9}") for n in range(9)),
        *((f"spoke{n}", "hub") for n in range(40)),
        *[("loop", "loop"), ("x", "y"), ("x", "y")],
        *((f"r{rng.randrange(60)}", f"r{rng.randrange(60)}") for _ in range(55)),
    ]


@pytest.mark.parametrize(
    "starts", [None, ["chain0", "chain33", "ring2", "r7", "r11", "unknown"]]
)
def test_shortest_paths_have_no_depth_limit(spark, starts):
    edges = mixed_edges()
    adjacency = build_adjacency(edges)
    starts_df = starts and make_df(spark, "node string", [(start,) for start in starts])
    assert row_multiset(
        compute_shortest_paths(
            make_df(spark, "source string, target string", edges), starts_df
        )
    ) == {
        (start, end, hops): 1
        for start in starts or list(adjacency)
        for end, hops in shortest_distances(adjacency, start).items()
    }


def test_components_are_contracted_until_no_edges_remain(spark):
    edges = mixed_edges()
    components_df = connected_components(
        make_df(spark, "source string, target string", edges)
    )
    assert (
        "Coalesce" not in components_df._jdf.queryExecution().executedPlan().toString()
    )
    memberships = row_multiset(components_df, "component", "node")
    nodes = {node for edge in edges for node in edge}
    assert memberships.total() == len(nodes)
    assert set(
        map(frozenset, build_adjacency(memberships).values())
    ) == reference_components(nodes, edges)


def test_descendant_sums_count_each_node_once_on_any_graph(spark):
    edges = [
        *mixed_edges(),
        ("chain70", "r7"),
        ("tail", "ring3"),
        ("hub", "spoke1"),
        ("hub", "x"),
    ]
    children = build_adjacency(map(reversed, edges))
    nodes = {node for edge in edges for node in edge}
    amounts_df = make_df(
        spark, "node string, amount bigint", [(node, len(node)) for node in nodes]
    )
    sums_df = sum_over_descendants(
        amounts_df, make_df(spark, "source string, target string", edges)
    )
    assert row_multiset(sums_df) == {
        (node, sum(map(len, {node, *shortest_distances(children, node)}))): 1
        for node in nodes
    }


def test_empty_edge_list_produces_empty_results(spark):
    empty_df = make_df(spark, "source string, target string", [])
    assert compute_shortest_paths(empty_df).isEmpty()
    assert connected_components(empty_df).isEmpty()


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_page_groups_match_reference_components(spark, samples, tmp_path, tables):
    data_dir = (
        str(samples / "sf0.01")
        if tables == "sample"
        else write_edge_case_tables(tmp_path, 2)
    )
    workbooks_by_page = build_adjacency(
        row_multiset(run_statement("current_pages", data_dir), "page_id", "workbook_id")
    )
    links = row_multiset(run_statement("known_links", data_dir), "page_id", "target_id")
    expected = {}
    for group in reference_components(workbooks_by_page, links):
        group_stats = (
            min(group),
            len(group),
            len(set().union(*(workbooks_by_page[page] for page in group))),
        )
        expected |= {(page, *group_stats): 1 for page in group}
    assert row_multiset(linked_page_groups(spark, data_dir)) == expected
