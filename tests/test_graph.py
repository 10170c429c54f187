"""Connected components against a union-find on small graphs."""

from __future__ import annotations

import random

from tripmart.operators.graph import bipartite_components, connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            ra, rb = root(a), root(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def test_chain_of_a_thousand_links_converges(spark):
    edges = [(i, i + 1) for i in range(1000)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), one_task_edges=0).collect()
    assert len(got) == 1001
    assert {r.label for r in got} == {0}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(1, 1), (None, 3)]
    frame = spark.createDataFrame(edges, "a long, b long")
    for one_task_edges in (1000, 40):
        got = connected_components(frame, one_task_edges).collect()
        assert {r.node: r.label for r in got} == union_find(edges)
        assert len(got) == len({r.node for r in got})


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_bipartite_labels_are_left_nodes(spark):
    nodes = spark.createDataFrame([("u1",), ("u2",), ("u3",), ("u4",)], "l string")
    edges = spark.createDataFrame([("u2", "a"), ("u1", "a"), ("u2", "b"), ("u3", "c")], "l string, r string")
    left, right = bipartite_components(nodes, edges)
    assert {r.l: r.label for r in left.collect()} == {"u1": "u1", "u2": "u1", "u3": "u3", "u4": "u4"}
    assert {r.r: r.label for r in right.collect()} == {"a": "u1", "b": "u1", "c": "u3"}
