"""Connected components against union-find and on long chains."""

from __future__ import annotations

import random

from storyhook.operators.components import edge_components


def _components(spark, edges):
    rows = edge_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_long_shuffled_chain_is_one_component(spark):
    ids = list(range(1, 1001))
    random.Random(7).shuffle(ids)
    got = _components(spark, list(zip(ids, ids[1:])))
    assert got == dict.fromkeys(ids, 1)


def test_random_graph_equals_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(5, 5), (7, 8), (8, 7)]
    parent = {x: x for e in edges for x in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    assert _components(spark, edges) == {x: root(x) for x in parent}


def test_no_edges(spark):
    assert _components(spark, []) == {}
