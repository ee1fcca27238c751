"""Test connected components on graphs with known components."""

import random
from collections import defaultdict

from tests.builders import create_dataframe
from tidemark.operators.components import connected_components


def test_long_chains_stars_cycles_and_trees_each_form_one_component(spark):
    rng = random.Random(0)
    graphs = {
        "chain": [(node, node + 1) for node in range(600)],
        "star": [(0, node) for node in range(1, 3000)],
        "cycle": [(node, (node + 1) % 50) for node in range(50)] * 2,
        "tree": [(node, rng.randrange(node)) for node in range(1, 500)],
        **{f"pair {i}": [(0, 1), (1, 0)] for i in range(20)},
    }
    edges = [
        (f"{name}/{a:04d}", f"{name}/{b:04d}")
        for name, graph_edges in graphs.items()
        for a, b in graph_edges
    ]

    actual = defaultdict(list)
    expected = defaultdict(set)
    for node, component in connected_components(
        create_dataframe(spark, "a string, b string", edges), "a", "b"
    ).collect():
        actual[component].append(node)
    for edge in edges:
        expected[edge[0].split("/")[0]].update(edge)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )
