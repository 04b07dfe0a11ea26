"""Exact k-means over embeddings that rescans only vectors whose cluster may have changed.

Vectors are packed into blocks of whole numbers. In each block every cluster keeps a
heap of its vectors, ordered by how much nearer their own centroid is than the next
one (the gap). When centroids move, the gaps of a cluster shrink by at most a common
amount, so it is added up once per cluster instead of being taken off every vector:
only vectors whose gap is used up are popped from the heap and measured again. Blocks
report the sums that moved between clusters, and only those totals reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.session import materialize

#: Components are counted in steps of 1/64.
STEPS = 64
#: Larger whole components count as this one, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Vectors per block.
BLOCK = 8192


def whole_components(vector: Column) -> Column:
    """Components as whole steps, rounded down and held within ``LARGEST``."""
    return F.transform(
        vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * STEPS))).cast("long")
    )


def usable(vector: Column, size: int) -> Column:
    """True for vectors of ``size`` components that are all finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == size) & ~bad, F.lit(False))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centroid, all whole numbers."""
    largest = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0))
    if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53:  # floating point is exact up to there
        a, b = points.astype(float), centroids.astype(float)
        return (np.square(a).sum(axis=1)[:, None] - 2 * (a @ b.T) + np.square(b).sum(axis=1)).astype(np.int64)
    return np.stack([np.square(points - c).sum(axis=1) for c in centroids], axis=1)


def measure(points: np.ndarray, centroids: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of every point, and the total movement at which it has to be measured again.

    Of equally near centroids the first counts. The slack covers rounding, so a gap never lasts too long.
    """
    squares = squared_distances(points, centroids)
    nearest, rows = squares.argmin(axis=1), np.arange(len(points))
    own = np.sqrt(squares[rows, nearest])
    others = squares.astype(float)
    others[rows, nearest] = np.inf
    following = np.sqrt(others.min(axis=1))
    slack = 1e-9 * (own + np.where(np.isinf(following), 0, following) + used[nearest])
    return nearest, following - own - slack + used[nearest]


Heaps = list[list[tuple[float, int]]]


def reassign(points: np.ndarray, heaps: Heaps, centroids: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Move the points whose gap is used up to their nearest centroid.

    Returns what each cluster gains: the sum of its new points less those that
    left, and in the last column their number.
    """
    expired, old = [], []
    for cluster, heap in enumerate(heaps):
        while heap and heap[0][0] <= used[cluster]:
            expired.append(heappop(heap)[1])
            old.append(cluster)
    gained = np.zeros((len(centroids), points.shape[1] + 1), np.int64)
    if expired:
        again = points[expired].astype(np.int64)
        nearest, until = measure(again, centroids, used)
        for item in zip(nearest.tolist(), until.tolist(), expired, strict=True):
            heappush(heaps[item[0]], item[1:])
        moved = np.column_stack([again, np.ones(len(again), np.int64)])
        np.add.at(gained, nearest, moved)
        np.subtract.at(gained, old, moved)
    return gained


_BLOCKS = "ids binary, nulls binary, points binary, width int, sizes binary, until binary, rows binary, gained array<long>"


def _block(ids, nulls, points: np.ndarray, heaps: Heaps, gained: np.ndarray) -> dict:
    items = [item for heap in heaps for item in heap]
    return {
        "ids": ids,
        "nulls": nulls,
        "points": points.tobytes(),
        "width": points.itemsize,
        "sizes": np.array([len(h) for h in heaps], np.int32).tobytes(),
        "until": np.array([i[0] for i in items], float).tobytes(),
        "rows": np.array([i[1] for i in items], np.int32).tobytes(),
        "gained": gained.ravel().tolist(),
    }


def _open(row: dict, size: int) -> tuple[np.ndarray, Heaps]:
    points = np.frombuffer(row["points"], f"i{row['width']}").reshape(-1, size)
    ends = np.cumsum(np.frombuffer(row["sizes"], np.int32))[:-1]
    until, rows = (np.split(np.frombuffer(row[c], t), ends) for c, t in (("until", float), ("rows", np.int32)))
    return points, [list(zip(u.tolist(), r.tolist(), strict=True)) for u, r in zip(until, rows, strict=True)]


def _batch(rows: list[dict]) -> pa.RecordBatch:
    types = {"binary": pa.binary(), "int": pa.int32(), "array<long>": pa.list_(pa.int64())}
    fields = [pa.field(name, types[kind]) for name, kind in (c.split() for c in _BLOCKS.split(", "))]
    return pa.RecordBatch.from_pylist(rows, pa.schema(fields))


def _pack(centroids: np.ndarray):
    """First assignment: a new point belongs to no cluster, so that each is measured."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), BLOCK):
                batch = whole.slice(first, BLOCK)
                points = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                largest = int(np.abs(points).max(initial=0))
                points = points.astype(np.int8 if largest < 128 else np.int16 if largest < 1 << 15 else np.int32)
                used = np.zeros(len(centroids))
                nearest, until = measure(points.astype(np.int64), centroids, used)
                heaps: Heaps = [[] for _ in centroids]
                for i in np.argsort(until, kind="stable").tolist():  # a sorted list is a heap
                    heaps[nearest[i]].append((float(until[i]), i))
                gained = np.zeros((len(centroids), points.shape[1] + 1), np.int64)
                np.add.at(gained, nearest, np.column_stack([points, np.ones(len(points), np.int64)]))
                ids = batch.column(0)
                known = ids.is_valid().to_numpy(zero_copy_only=False)
                yield _batch([_block(ids.fill_null(0).to_numpy().tobytes(), known.tobytes(), points, heaps, gained)])

    return pack


def _next_round(centroids: np.ndarray, used: np.ndarray):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                points, heaps = _open(row, centroids.shape[1])
                gained = reassign(points, heaps, centroids, used)
                yield _batch([_block(row["ids"], row["nulls"], points, heaps, gained)])

    return step


def _members(centroids: np.ndarray):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                points, heaps = _open(row, centroids.shape[1])
                cluster = np.empty(len(points), np.int32)
                for number, heap in enumerate(heaps):
                    cluster[[i for _, i in heap]] = number
                distance = np.square(points.astype(np.int64) - centroids[cluster]).sum(axis=1)
                ids = pa.array(np.frombuffer(row["ids"], np.int64), mask=~np.frombuffer(row["nulls"], bool))
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return members


def first_centroids(vectors: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of ``seed:id``; of repeated ids, the smaller vector first."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = vectors.select(key.alias("key"), "vector").orderBy("key", "vector").limit(clusters)
    return np.array([r.vector for r in chosen.collect()], np.int64)


def cluster(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, seed: str = "1") -> DataFrame:
    """Group embeddings around centroids: every vector's cluster after ``rounds`` moves of the centroids.

    ``embeddings`` has ``vec_id`` and ``embedding``. Vectors of another size, or with a
    component that is null or not finite, are left out; repeated rows each count. With
    fewer vectors than ``clusters`` each starts a cluster; an empty cluster keeps its
    centroid. Returns ``vec_id``, ``cluster``, ``distance`` (squared, in steps),
    ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.
    """
    vectors = embeddings.where(usable(F.col("embedding"), size)).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole_components(F.col("embedding")).alias("vector")
    )
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return embeddings.sparkSession.createDataFrame([], schema)
    totals = np.zeros((len(centroids), size + 1), object)
    used = np.zeros(len(centroids))
    blocks = materialize(vectors.mapInArrow(_pack(centroids), _BLOCKS))
    for _ in range(rounds):
        gained = blocks.select(F.posexplode("gained").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
        for row in gained.collect():  # one number per centroid and component
            totals[divmod(row["at"], size + 1)] += row["n"]
        moved = np.array([[s // t[-1] for s in t[:-1]] if t[-1] else old.tolist() for t, old in zip(totals, centroids, strict=True)], np.int64)
        drift = np.sqrt(np.square((moved - centroids).astype(float)).sum(axis=1)) * (1 + 1e-9)
        farthest = np.array([np.delete(drift, i).max(initial=0) for i in range(len(drift))])
        used, centroids = used + drift + farthest, moved
        blocks = materialize(blocks.mapInArrow(_next_round(centroids, used), _BLOCKS))
    found = materialize(blocks.mapInArrow(_members(centroids), "vec_id long, cluster int, distance long"))
    per_cluster = {r["cluster"]: r["d"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    at = F.col("cluster")
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(F.array(*(F.lit(per_cluster.get(i, 0)) for i in range(len(centroids)))), at).cast("long").alias("cluster_inertia"),
        F.lit(sum(per_cluster.values())).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)), at).alias("centroid_sha256"),
    )
