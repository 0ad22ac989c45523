"""Connected components against a plain union of sets."""

import random

from tickwright.operators.graph import component_labels
from tickwright.operators.market_analytics import connected_components


def _expected(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in parent}


def test_long_chain_hub_and_random_graph(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(150)]
    hub = [(1000, n) for n in range(900, 1100) if n != 1000]
    loose = [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(140)]
    edges = [e for e in chain + hub + loose if e[0] != e[1]]
    got = component_labels(spark.createDataFrame(edges + edges[:20], "src long, dst long"))
    rows = got.collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == _expected(edges)


def test_self_edges_nulls_and_no_edges(spark):
    edges = spark.createDataFrame([("a", "a"), ("b", None), (None, None)], "src string, dst string")
    assert component_labels(edges).count() == 0
    only = edges.where("dst is not null")
    assert [tuple(r) for r in connected_components(only).collect()] == [("a", "a")]
