"""Tests for connected components and shortest paths, checked against pure-Python reference implementations."""

from __future__ import annotations

import heapq
import random

from tests.building import make_df, values
from wayline.operators.graphs import connected_components, shortest_paths


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1_000, 1_300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2_500, leaf) for leaf in range(2_000, 2_400)),
        (7, 7),
        (9, 8),
        (8, 9),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]

    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    components_df = connected_components(
        make_df(spark, [{"a": a, "b": b} for a, b in edges], "a int, b int")
    )
    assert values(components_df, "node", "component") == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_shortest_paths_break_cost_ties_by_edge_count(spark):
    rng = random.Random(5)
    edges = [
        (rng.randrange(40), rng.randrange(45), rng.choice([0, 1, 1, 2, 5]))
        for _ in range(130)
    ] + [(99, 0, 1)]

    expected, queue = {}, [(0, 0, 0)]
    while queue:
        cost, n_edges, node = heapq.heappop(queue)
        if node not in expected:
            expected[node] = (cost, n_edges)
            for source, target, edge_cost in edges:
                if source == node:
                    heapq.heappush(queue, (cost + edge_cost, n_edges + 1, target))

    rows = [dict(zip(("source", "target", "cost"), edge)) for edge in edges]
    paths_df = shortest_paths(
        make_df(spark, rows, "source int, target int, cost bigint"),
        make_df(spark, [{"node": 0}], "node int"),
    )
    assert values(paths_df, "node", "cost", "n_links") == sorted(
        (node, *path) for node, path in expected.items()
    )
