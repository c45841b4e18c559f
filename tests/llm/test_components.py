"""Test union-find connected components against a reference graph search."""

import random
from itertools import pairwise

from signalwatch.llm.components import find_component_roots
from tests.llm.texts import reference_connected_components

EDGE_SCHEMA = "one long, other long"


def test_root_is_min_node_for_chains_stars_self_loops_and_extreme_ids(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *pairwise(chain),
        *((2**63 - 1, leaf) for leaf in (-(2**63), *range(2000, 2100))),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(150)),
        *[(5000, 5000), (7, 8), (8, 7), (7, 8)],
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = find_component_roots(
        spark.createDataFrame(edges, EDGE_SCHEMA), tasks=3
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_empty_edge_list_returns_no_roots(spark):
    assert find_component_roots(
        spark.createDataFrame([], EDGE_SCHEMA), tasks=1
    ).isEmpty()
