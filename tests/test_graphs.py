"""Tests comparing graph operators with plain Python on chains, hubs, cycles and random graphs."""

import random
from itertools import pairwise

from keytally.operators.graphs import connected_components, find_roots
from tests.support import create_df, sorted_rows


def test_find_roots_handles_long_chains_hubs_and_cycles(spark):
    chain = random.Random(0).sample(range(300), 300)
    parents = {chain[0]: None} | {child: parent for parent, child in pairwise(chain)}
    parents |= {spoke: chain[7] for spoke in range(1_000, 1_100)}
    cyclic_parents = {-1: -1, -2: -3, -3: -4, -4: -2, -5: -2}

    expected = [(node, chain[0], depth) for depth, node in enumerate(chain)]
    expected += [(spoke, chain[0], 8) for spoke in range(1_000, 1_100)]
    expected += [(node, None, None) for node in cyclic_parents]
    nodes_df = create_df(
        spark, (parents | cyclic_parents).items(), "node BIGINT, parent BIGINT"
    )
    assert sorted_rows(find_roots(nodes_df)) == sorted_rows(expected)


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(-200, 0), 200)))
    edges += [(5_000, spoke) for spoke in range(4_000, 4_100)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += [(9_000, 9_000), *edges[:5]]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        sorted_rows(connected_components(create_df(spark, edges, "a BIGINT, b BIGINT")))
        == expected
    )
