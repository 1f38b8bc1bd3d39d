import random

import pytest

from tallybrook.operators.hierarchy import subtree_totals
from tests.building import make_df
from tests.comparing import assert_rows


def reference_subtree_totals(parents, weights):
    totals = dict.fromkeys(parents, 0)
    for start in parents:
        node, visited = start, set()
        while node in parents and node not in visited:
            visited.add(node)
            totals[node] += weights[start]
            node = parents[node]
    return totals.items()


def make_cycle(start, size):
    return {start + offset: start + (offset + 1) % size for offset in range(size)}


HIERARCHIES = {
    "nothing": {},
    "unlisted parents": {1: None, 2: 99, 3: 99, 4: 3},
    "deep, with a hot parent": {n: n - 1 for n in range(70)}
    | dict.fromkeys(range(70, 200), 5),
    "cycles, tails": make_cycle(0, 1)
    | make_cycle(10, 2)
    | make_cycle(20, 8)
    | make_cycle(30, 37)
    | {5: 0, 6: 5, 7: 33},
    "random": {node: random.Random(node).randrange(105) for node in range(100)},
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_subtree_totals_match_reference_implementation(spark, shape):
    parents = HIERARCHIES[shape]
    weights = {node: (node - 20) * 2**47 + 1 for node in parents}
    rows = [(node, parent, weights[node]) for node, parent in parents.items()]
    nodes_df = make_df(spark, "id INT, above INT, weight BIGINT", rows)
    assert_rows(
        subtree_totals(nodes_df, "id", "above", ["weight"]),
        reference_subtree_totals(parents, weights),
    )
