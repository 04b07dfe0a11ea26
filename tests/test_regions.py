"""Regions, hubs and authorities against plain computations, on graphs made up here."""

import random
from collections import Counter

import numpy as np
import pytest

from linkgraph.operators import hubs, regions

SCHEMA = "src string, dst string"


def plain_regions(edges):
    vertices = sorted({a for a, _ in edges})
    onward = {v: {b for a, b in edges if a == v} & set(vertices) for v in vertices}
    reach = {}
    for v in vertices:
        seen, todo = {v}, [v]
        while todo:
            new = onward[todo.pop()] - seen
            seen |= new
            todo += new
        reach[v] = seen
    part = {v: min(u for u in reach[v] if v in reach[u]) for v in vertices}
    size = Counter(part.values())
    core = min(size, key=lambda p: (-size[p], p))
    region = lambda v: "core" if part[v] == core else "in" if core in reach[v] else "out" if v in reach[core] else "apart"
    return {v: (part[v], size[part[v]], region(v)) for v in vertices}


def random_edges(seed, n=60, m=80):
    rng = random.Random(seed)
    edges = [(f"é{rng.randrange(n)}", f"é{rng.randrange(n)}") for _ in range(m)]
    return edges + edges[:5] + [("alone", "alone"), ("end", "red"), ("é1", "end"), ("x", "y"), ("y", "x")] + [(f"c{i}", f"c{i + 1}") for i in range(7)]


def found(df):
    return {r["page"]: (r["part"], r["pages"], r["region"]) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_regions_agree_with_a_plain_search(spark, seed):
    edges = random_edges(seed)
    want = plain_regions(edges)
    assert {r for *_, r in want.values()} == {"core", "in", "out", "apart"}
    assert found(regions.navigation_regions(spark.createDataFrame(edges, SCHEMA))) == want


def test_hubs_and_authorities_agree_with_matrices(spark):
    edges = random_edges(3)
    pages = sorted({a for a, _ in edges})
    m = np.zeros((len(pages), len(pages)))
    for a, b in edges:
        if b in pages:
            m[pages.index(a), pages.index(b)] += 1
    hub = np.ones(len(pages))
    for _ in range(8):
        authority = m.T @ hub
        authority /= np.linalg.norm(authority)
        hub = m @ authority
        hub /= np.linalg.norm(hub)
    got = {r["page"]: (r["authority"], r["hub"]) for r in hubs.hubs_and_authorities(spark.createDataFrame(edges, SCHEMA)).collect()}
    assert sorted(got) == pages
    assert np.allclose([got[p] for p in pages], np.stack([authority, hub], 1), rtol=1e-9, atol=1e-12)


def test_graphs_without_links_between_vertices(spark):
    empty, lone = spark.createDataFrame([], SCHEMA), spark.createDataFrame([("b", "red"), ("a", "red")], SCHEMA)
    assert regions.navigation_regions(empty).collect() == hubs.hubs_and_authorities(empty).collect() == []
    assert found(regions.navigation_regions(lone)) == {"a": ("a", 1, "core"), "b": ("b", 1, "apart")}
    assert sorted(hubs.hubs_and_authorities(lone).collect()) == [("a", 0.0, 0.0), ("b", 0.0, 0.0)]
