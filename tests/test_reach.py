"""Pages within a few clicks against a plain search, on graphs made up here."""

import random

import numpy as np
import pyarrow as pa

from linkgraph.operators import reach


def plain(edges, clicks):
    vertices = {a for a, _ in edges}
    onward = {v: {b for a, b in edges if a == v and b in vertices} for v in vertices}
    counts = {}
    for v in vertices:
        seen = {v}
        for k in range(1, clicks + 1):
            seen = seen.union(*(onward[u] for u in seen))
            counts[v, k] = len(seen) - 1
    return counts


def test_estimates_are_within_their_error(spark):
    rng = random.Random(6)
    pages = [f"é{i}" for i in range(1500)]
    edges = [(p, rng.choice(pages)) for p in pages for _ in range(rng.choice([1, 1, 3, 9]))]
    edges += edges[:50] + [("alone", "alone"), ("alone", "red"), ("end", "red"), ("é1", "end")]
    want = plain(edges, 5)
    got = {(r["page"], r["clicks"]): r["reachable"] for r in reach.pages_within_clicks(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got.keys() == want.keys()
    assert all(got[x] == 0 for x in want if want[x] == 0) and want["alone", 5] == want["end", 5] == 0
    off = {x: abs(got[x] - want[x]) for x in want}
    assert all(off[x] <= max(1, 0.3 * want[x]) for x in want)
    assert sum(off[x] <= max(1, 0.1 * want[x]) for x in want) >= 0.95 * len(want)


def test_no_links(spark):
    assert reach.pages_within_clicks(spark.createDataFrame([], "src string, dst string"), 2).collect() == []


def test_sketches_move_packed():
    full = np.minimum(np.random.default_rng(3).geometric(0.5, 1024) + 5, 50).astype(np.uint8)
    rows = pa.record_batch([pa.array([0, 0, 1]), pa.array([[7, 8], [8], [9]]), pa.array([reach._packed(x) for x in (full, full[::-1], full)], pa.binary())], ["part", "sources", "sketch"])
    got = {r["id"]: r["sketch"] for b in reach._united([rows], 10) for r in b.to_pylist()}
    assert got == {7: reach._packed(full), 8: reach._packed(np.maximum(full, full[::-1])), 9: reach._packed(full)}
    assert all(len(x) < 500 for x in got.values())


def test_counts_have_no_bias_at_any_size():
    rng = np.random.default_rng(4)
    for n in (1, 10, 300, 2500, 50_000):
        tables = np.zeros((40, 1024), np.uint8)
        for table in tables:
            np.maximum.at(table, rng.integers(0, 1024, n), rng.geometric(0.5, n).astype(np.uint8))
        assert abs(reach._estimates(tables).mean() / n - 1) < 0.02


def test_small_counts_are_exact(spark):
    edges = [(f"{i}", f"{i + k}") for i in range(99) for k in (1, 2, 3)]
    want = plain(edges, 5)
    got = reach.pages_within_clicks(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {(r["page"], r["clicks"]): r["reachable"] for r in got} == want
