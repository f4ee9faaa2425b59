"""Connected components and multi-source shortest paths on undirected graphs of any size.

Edges are rows of ``src`` and ``dst``. Both algorithms partition the edges into blocks of bounded
size, solve each block locally, and merge the results with a shuffle. Even a node with a third of
all edges is spread over many blocks, and no task ever holds more than one block.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from meterlink.operators.joins import skew_aware_join
from meterlink.runtime import materialize, materialize_counted

EDGES_PER_BLOCK = 200_000

# Contracting a node of up to this degree adds no more edges than it removes.
_MAX_CONTRACTION_DEGREE = 3
# Rows are either improved labels (null neighbour) or edges for the next iteration (null source).
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "node": pa.string(),
        "distance": pa.int32(),
        "source": pa.string(),
        "neighbour": pa.string(),
    }
)


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` in the edges with its ``component``, identified by one of its nodes.

    Each iteration contracts every block to one root per local component. A node that appears in
    several blocks links their roots, and only those links go into the next iteration. Put the
    high-degree side in ``src`` to minimise the number of iterations.
    """
    edges = materialize(edges.select("src", "dst"), "edges")
    node_type = edges.schema["src"].dataType.simpleString()
    num_edges, levels = edges.count(), []
    while num_edges or not levels:
        num_blocks = _block_count(num_edges, edges_per_block)
        partitioned = (
            edges.repartitionByRange(num_blocks, "src", "dst")
            if num_blocks > 1
            else edges.coalesce(1)
        )
        # Re-rank the nodes in every iteration to avoid slow convergence on chains of sorted ids.
        ranked = partitioned.selectExpr(
            "*",
            *[
                f"xxhash64({endpoint}, {len(levels)}) AS {endpoint}_rank"
                for endpoint in ("src", "dst")
            ],
        )
        schema = f"node {node_type}, root {node_type}, rank bigint"
        roots = materialize(ranked.mapInArrow(_contract_block, schema), "roots")
        if num_blocks == 1:
            levels.append(roots.selectExpr("node", "root AS component"))
            break
        merged = roots.groupBy("node").agg(
            expr("min(struct(rank, root)).root AS component"),
            collect_set("root").alias("block_roots"),
        )
        merged = materialize(merged, "labels")
        levels.append(merged.select("node", "component"))
        links = merged.selectExpr("component AS src", "explode(block_roots) AS dst")
        edges = materialize(links.where("src <> dst").distinct(), "edges")
        num_edges = edges.count()

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.toDF("component", "coarser")
        labels = skew_aware_join(level, parent_labels, "component").selectExpr(
            "node", "coalesce(coarser, component) AS component"
        )
        labels = materialize(labels, "labels")
    return labels


def _block_count(edges: int, edges_per_block: int) -> int:
    return max(1, math.ceil(edges / edges_per_block))


def _contract_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node of a block to the lowest-ranked node reachable within that block."""
    batches = list(batches)
    if not batches:
        return
    block = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        [*block["src"].chunks, *block["dst"].chunks]
    ).dictionary_encode()
    endpoint_ids = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoint_ids] = np.concatenate(
        [block["src_rank"].to_numpy(), block["dst_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    roots = local_connected_components(
        *np.split(np.argsort(rank_order)[endpoint_ids], 2), len(ranks)
    )
    nodes = endpoints.dictionary.take(rank_order)
    yield pa.record_batch(
        {"node": nodes, "root": nodes.take(roots), "rank": ranks[rank_order][roots]}
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return each node's lowest reachable node in an in-memory graph with zero-based node ids."""
    parents = np.arange(num_nodes)
    while (src != dst).any():
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        src, dst = parents[src], parents[dst]
    return parents


def find_nearest_sources(
    edges: DataFrame, seeds: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return the shortest ``distance`` and its ``source`` for each ``node`` reachable from a seed.

    ``seeds`` has one row of ``node``, ``distance`` and ``source`` per starting node. Every edge has
    length 1, and ties go to the smallest ``source``. Each iteration searches every block, then
    replaces its low-degree internal nodes with shortcut edges. Chains and trees therefore shrink by
    at least a third per iteration, regardless of their length or partitioning. Once no label
    improves, the iterations are replayed in reverse to label the contracted nodes.
    """
    edges = edges.selectExpr("src", "dst", "1 AS length")
    edges, (num_edges,) = materialize_counted(edges, "edges")
    labels = seeds.select("node", "distance", "source")
    levels = []
    while num_edges:
        num_blocks = _block_count(num_edges, edges_per_block)
        # Partition edges by lower-ranked endpoint, so a node ranked below its neighbours is internal.
        rank = f"least(xxhash64(src, {len(levels)}), xxhash64(dst, {len(levels)}))"
        blocks = edges.withColumn("block", expr(f"pmod({rank}, {num_blocks})"))
        search_results, (num_improved, num_edges) = materialize_counted(
            _search_blocks(blocks, labels),
            "search",
            count("source"),
            count("neighbour"),
        )
        if not num_improved:
            break
        labels = _select_best_labels(labels, search_results)
        edges = search_results.where("neighbour IS NOT NULL").selectExpr(
            "node AS src", "neighbour AS dst", "distance AS length"
        )
        # A single block has no shared nodes, so its labels are already final.
        levels += [blocks] if num_blocks > 1 else []

    for blocks in reversed(levels):
        labels = _select_best_labels(labels, _search_blocks(blocks, labels))
    return labels


def _select_best_labels(labels: DataFrame, search_results: DataFrame) -> DataFrame:
    candidates = (
        search_results.where("source IS NOT NULL").select(*labels.columns).union(labels)
    )
    best = candidates.groupBy("node").agg(
        F.min(struct("distance", "source")).alias("best")
    )
    return materialize(best.select("node", "best.*"), "distances")


def _search_blocks(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    # A node has one row per block it appears in, which bounds the window partition size.
    members = (
        blocks.selectExpr("block AS member_of", "explode(array(src, dst)) AS node")
        .distinct()
        .withColumn("is_shared", count("*").over(Window.partitionBy("node")) > 1)
        .join(labels, "node", "left")
        .where("is_shared OR source IS NOT NULL")
    )
    cogrouped = blocks.groupBy("block").cogroup(members.groupBy("member_of"))
    return cogrouped.applyInArrow(
        _search_block, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
    )


def _search_block(edges: pa.Table, members: pa.Table) -> pa.Table:
    """Return a block's improved labels and the contracted edges needed for the next iteration."""
    graph: dict[str, dict[str, int]] = defaultdict(dict)
    for edge in zip(
        *edges.select(["src", "dst", "length"]).to_pydict().values(), strict=True
    ):
        _add_edge(graph, *edge)
    labelled_nodes = members.filter(members["source"].is_valid()).to_pylist()
    seeds = {(row["distance"], row["source"], row["node"]) for row in labelled_nodes}
    improved_labels = [
        {"node": node, "distance": distance, "source": source}
        for distance, source, node in _shortest_paths(graph, seeds)
        if (distance, source, node) not in seeds
    ]
    shared_nodes = set(members.filter(members["is_shared"])["node"].to_pylist())
    remaining_edges = [
        {"node": node, "distance": length, "neighbour": neighbour}
        for node, neighbours in _contract_internal_nodes(graph, shared_nodes).items()
        for neighbour, length in neighbours.items()
        if node < neighbour
    ]
    return pa.Table.from_pylist(
        improved_labels + remaining_edges, _SEARCH_RESULT_SCHEMA
    )


def _add_edge(
    graph: dict[str, dict[str, int]], src: str, dst: str, length: int
) -> None:
    if src != dst:
        graph[src][dst] = graph[dst][src] = min(length, graph[src].get(dst, length))


def _shortest_paths(
    graph: dict[str, dict[str, int]], seeds: set[tuple]
) -> Iterator[tuple]:
    """Run multi-source Dijkstra, yielding ``(distance, source, node)`` for each reachable node."""
    queue, visited = sorted(seeds), set()
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in visited:
            visited.add(node)
            yield distance, source, node
            for neighbour, length in graph[node].items():
                if neighbour not in visited:
                    heapq.heappush(queue, (distance + length, source, neighbour))


def _contract_internal_nodes(
    graph: dict[str, dict[str, int]], shared_nodes: set[str]
) -> dict[str, dict[str, int]]:
    """Contract the graph, preserving distances between the nodes shared with other blocks."""
    reachable = _shortest_paths(graph, {(0, node, node) for node in shared_nodes})
    graph = {node: graph[node] for _, _, node in reachable}
    pending = list(graph)
    while pending:
        node = pending.pop()
        if (
            node in graph
            and node not in shared_nodes
            and len(graph[node]) <= _MAX_CONTRACTION_DEGREE
        ):
            neighbours = graph.pop(node)
            for neighbour in neighbours:
                del graph[neighbour][node]
            for src, dst in combinations(neighbours, 2):
                _add_edge(graph, src, dst, neighbours[src] + neighbours[dst])
            pending += neighbours
    return graph
