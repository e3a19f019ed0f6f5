"""Components and shortest paths against plain-Python versions on small graphs."""

from __future__ import annotations

import heapq
import random

import pytest

from pairwise.operators.graph import connected_components, shortest_distances


def components_by_hand(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    label = {n: find(n) for n in nodes}
    sizes = {}
    for n in nodes:
        sizes[label[n]] = sizes.get(label[n], 0) + 1
    return {n: (label[n], sizes[label[n]]) for n in nodes}


@pytest.mark.parametrize("find", ["components", "distances"])
def test_edges_are_saved_once_and_not_checkpointed(spark, monkeypatch, find):
    from pairwise.operators import graph

    kept = []
    cut = graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: kept.append(df.columns) or cut(df))
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("a", "b", 1.0)], "item string, item2 string, weight double")
    if find == "components":
        assert {tuple(r) for r in connected_components(edges).collect()} == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3)}
    else:
        source = edges.limit(1).select("item")
        assert {tuple(r) for r in shortest_distances(edges, source).collect()} == {("a", 0.0), ("b", 1.0), ("c", 2.0)}
    assert kept and not any("dst" in columns for columns in kept)


@pytest.mark.parametrize("seed", [0, 1])
def test_components(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(80)]
    edges = set()
    for _ in range(70):
        a, b = sorted(rnd.sample(nodes, 2))
        edges.add((a, b))
    # A long chain, the slow case for label propagation.
    chain = [f"c{i:03d}" for i in range(40)]
    edges |= {(chain[i], chain[i + 1]) for i in range(39)}
    df = spark.createDataFrame(sorted(edges), "item string, item2 string")
    got = {r.item: (r.component, r.component_size) for r in connected_components(df).collect()}
    assert got == components_by_hand(edges)


def test_shortest_paths(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:02d}" for i in range(40)]
    edges = {}
    for _ in range(120):
        a, b = sorted(rnd.sample(nodes, 2))
        edges[(a, b)] = rnd.choice([0.0, 0.1, 0.25, 0.5, 1.0])
    df = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "item string, item2 string, weight double")
    source = spark.createDataFrame([("n00",)], "item string")
    got = {r.item: r.distance for r in shortest_distances(df, source).collect()}
    adj = {}
    for (a, b), w in edges.items():
        adj.setdefault(a, []).append((b, w))
        adj.setdefault(b, []).append((a, w))
    dist, heap = {"n00": 0.0}, [(0.0, "n00")]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist.get(u, float("inf")):
            continue
        for v, w in adj.get(u, []):
            if d + w < dist.get(v, float("inf")):
                dist[v] = d + w
                heapq.heappush(heap, (d + w, v))
    assert got.keys() == dist.keys()
    assert all(abs(got[k] - dist[k]) < 1e-12 for k in dist)
