"""Heap-ordered clustering against plain k-means on small rows made up here."""

import hashlib
import math
import random

import numpy as np
import pytest

from linkgraph.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, clusters, rounds, size):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    key = lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    centres = [v for _, v in sorted(kept, key=key)[:clusters]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for k in range(rounds + 1):
        found = [min((square(v, c), i) for i, c in enumerate(centres)) for _, v in kept]
        if k == rounds:
            break
        for i in range(len(centres)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == i]
            if own:
                centres[i] = [sum(x) // len(own) for x in zip(*own)]
    inertia = {i: sum(d for d, c in found if c == i) for i in range(len(centres))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted(((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for (i, _), (d, c) in zip(kept, found)), key=str)


@pytest.mark.parametrize("scale", [0.3, 40.0, 100_000.0])
def test_same_clusters_as_plain_k_means(spark, scale):
    rng = random.Random(3)
    middle = [[rng.gauss(0, scale) for _ in range(8)] for _ in range(9)]
    as_float = lambda v: [float(x) for x in np.array(v, "f4")]
    rows = [(i, as_float([rng.gauss(x, scale / 2) for x in rng.choice(middle)]), "x") for i in range(700)]
    odd = [(700, None, None), (701, [], ""), (702, [1.0] * 7, ""), (703, [None] + [0.0] * 7, ""), (704, [math.nan] * 8, ""), (705, [math.inf] * 8, "")]
    rows += rows[:5] + [(None, [0.0] * 8, "no id")] + odd + [(800 + i, [0.0] * 8, "copy") for i in range(60)]
    got = centroids.cluster(spark.createDataFrame(rows, SCHEMA).repartition(3), 6, 5, 8)
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows, 6, 5, 8)


def test_few_or_no_vectors(spark):
    rows = [(1, [0.5] * 8, ""), (2, [1.0] * 8, "")]
    assert [r["distance"] for r in centroids.cluster(spark.createDataFrame(rows, SCHEMA), 6, 2, 8).collect()] == [0, 0]
    assert centroids.cluster(spark.createDataFrame([], SCHEMA), 6, 2, 8).collect() == []


def test_only_vectors_with_a_used_up_gap_are_measured_again(monkeypatch):
    points = np.array([[0], [1], [9], [100]])
    centres, used = np.array([[0], [20]]), np.zeros(2)
    nearest, until = centroids.measure(points, centres, used)
    heaps = [sorted((float(u), i) for i, (u, c) in enumerate(zip(until, nearest)) if c == k) for k in range(2)]
    seen = []
    real = centroids.measure
    monkeypatch.setattr(centroids, "measure", lambda p, *rest: seen.append(len(p)) or real(p, *rest))
    centroids.reassign(points, heaps, np.array([[0], [17]]), np.array([3.0, 3.0]))
    assert seen == [1] and [sorted(i for _, i in h) for h in heaps] == [[0, 1], [2, 3]]
