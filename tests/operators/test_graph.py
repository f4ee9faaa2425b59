"""Tests for connected components and nearest sources against a breadth-first search (BFS)."""

from collections import defaultdict
from random import Random

import pytest

from meterlink.operators import graph
from meterlink.operators.graph import connected_components, find_nearest_sources
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import make_df
from tests.support.plain_loads import group_by_key


def make_chain_edges(prefix, length):
    nodes = [f"{prefix}{i}" for i in Random(1).sample(range(length + 1), length + 1)]
    return list(zip(nodes, nodes[1:], strict=False))


def search(edges, sources):
    """Map each reachable node to (distance, nearest source) using multi-source BFS.

    Ties are broken by the smallest source ID.
    """
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    visited = {}
    frontier = [(0, source, source) for source in sources]
    while frontier:
        current_level, frontier = sorted(frontier), []
        for distance, source, node in current_level:
            if node not in visited:
                visited[node] = (distance, source)
                frontier += [
                    (distance + 1, source, neighbour) for neighbour in neighbours[node]
                ]
    return visited


@pytest.mark.parametrize("edges_per_block", [100_000, 400])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_block):
    rng = Random(2)
    random_edges = [
        (f"t{rng.randrange(600)}", f"t{rng.randrange(600)}") for _ in range(350)
    ]
    star_edges = [("hub", f"s{i}") for i in range(500)]
    edges = [
        *make_chain_edges("c", 600),
        *star_edges,
        *random_edges,
        *random_edges[:20],
        ("loop", "loop"),
        ("", "😀"),
    ]

    edges_df = make_df(spark, "src string, dst string", edges)
    labels = collect_rows(connected_components(edges_df, edges_per_block))
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    for component, members in group_by_key(labels, lambda label: label[1]).items():
        assert {node for node, _ in members} == search(edges, [component]).keys()


@pytest.mark.parametrize("edges_per_block", [100_000, 250])
def test_nearest_sources_on_chain_and_star_graphs(spark, edges_per_block):
    star_edges = [("hub", f"s{i}") for i in range(400)] + [("s7", "far"), ("s1", "s2")]
    edges = [
        *make_chain_edges("a", 200),
        *make_chain_edges("b", 200),
        *make_chain_edges("unreached", 20),
        *star_edges,
    ]
    sources = ["a0", "a1", "b5", "s300", "s299", "alone"]
    assert_nearest_sources(spark, edges, sources, edges_per_block)


def test_long_chain_across_blocks_converges_in_few_passes(spark, monkeypatch):
    passes, search_blocks = [], graph._search_blocks
    monkeypatch.setattr(
        graph, "_search_blocks", lambda *args: passes.append(1) or search_blocks(*args)
    )
    edges = make_chain_edges("c", 5_000)
    assert_nearest_sources(spark, edges, [edges[0][0]], edges_per_block=500)
    assert 3 <= len(passes) <= 13


def test_nearest_sources_when_graph_does_not_contract(spark):
    rng = Random(3)
    edges = [(f"m{rng.randrange(150)}", f"m{rng.randrange(150)}") for _ in range(600)]
    assert_nearest_sources(
        spark, [*edges, ("m1", "a0"), *make_chain_edges("a", 30)], ["m7", "m8"], 200
    )


def assert_nearest_sources(spark, edges, sources, edges_per_block):
    seeds_df = make_df(
        spark, "node string, distance int, source string", [(s, 0, s) for s in sources]
    )
    result_df = find_nearest_sources(
        make_df(spark, "src string, dst string", edges), seeds_df, edges_per_block
    )
    assert_rows(
        result_df,
        [(node, *nearest) for node, nearest in search(edges, sources).items()],
    )
