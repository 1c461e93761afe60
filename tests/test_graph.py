import random

import numpy as np

from orderflow.operators.graph import connected_components, weighted_pagerank


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(11)
    nodes = [f"P{i:02d}" for i in range(25)]
    edges = {}
    for _ in range(80):
        a, b = sorted(rng.sample(nodes, 2))
        edges[(a, b)] = edges.get((a, b), 0) + rng.randint(1, 4)
    df = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "product_a string, product_b string, weight long")
    got = {r.product_id: r.rank for r in weighted_pagerank(df).collect()}
    present = sorted({a for a, _ in edges} | {b for _, b in edges})
    idx = {n: i for i, n in enumerate(present)}
    w = np.zeros((len(present), len(present)))
    for (a, b), x in edges.items():
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    m = w / w.sum(axis=0, keepdims=True)
    r = np.full(len(present), 1 / len(present))
    for _ in range(2000):
        r = 0.15 / len(present) + 0.85 * m @ r
    assert set(got) == set(present)
    assert max(abs(got[n] - r[idx[n]]) for n in present) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(f"c{rng.randint(0, 40)}", f"h{rng.randint(0, 30)}") for _ in range(60)]
    df = spark.createDataFrame(links, "node string, hub string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, hub in links:
        parent[find(("n", node))] = find(("h", hub))
    groups = {}
    for node, _ in links:
        groups.setdefault(find(("n", node)), set()).add(node)
    for members in groups.values():
        for node in members:
            assert got[node] == min(members)
