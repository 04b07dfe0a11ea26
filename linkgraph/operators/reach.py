"""How many pages can be reached from each page within a few clicks.

Exact sets of reachable pages would soon hold most of the graph for every page. Each page has a
distinct-count sketch (HyperLogLog) of fixed size instead, or the hashes of the pages themselves while they are few;
every click unites it with the sketches of its link targets.

Sketches are what a round moves, so they move packed, and one page's sketch moves once to each group of pages
that link to it, however many those are. At most one packed sketch per link moves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from . import graph as G
from .rank import materialize_keyed, shuffle_partitions

#: Sketches have 2**10 registers: about 3% standard error, and nearly none for small counts.
LOG_REGISTERS = 10
#: Up to so many pages are kept as a set of hashes, each of 26 bits that choose a register and its value above them.
FEW = 96
#: Pages whose sketches are united together; a task holds those of one group.
GROUP = 30_000


def _packed(sketch: set[int] | np.ndarray) -> bytes:
    if isinstance(sketch, set):
        return b"s" + np.fromiter(sketch, np.uint32, len(sketch)).tobytes()
    packer = zlib.compressobj(6, zlib.DEFLATED, -15, 9, zlib.Z_RLE)
    return b"r" + packer.compress(sketch.tobytes()) + packer.flush()


def _unpacked(sketch: bytes) -> set[int] | np.ndarray:
    if sketch[:1] == b"s":
        return set(np.frombuffer(sketch, np.uint32, offset=1).tolist())
    return np.frombuffer(zlib.decompress(memoryview(sketch)[1:], -15), np.uint8)


def _registers(few: set[int], log_registers: int) -> np.ndarray:
    hashes, registers = np.fromiter(few, np.uint32, len(few)), np.zeros(1 << log_registers, np.uint8)
    np.maximum.at(registers, hashes % (1 << log_registers), (hashes >> 26).astype(np.uint8))
    return registers


def _union(known: set[int] | np.ndarray | None, other: set[int] | np.ndarray, log_registers: int) -> set[int] | np.ndarray:
    """Both sketches in one; ``known`` may be changed for it."""
    if known is None:
        return other.copy()
    if isinstance(known, set) and isinstance(other, set):
        known |= other
        return known if len(known) <= FEW else _registers(known, log_registers)
    known, other = (_registers(x, log_registers) if isinstance(x, set) else x for x in (known, other))
    return np.maximum(known, other, known)


def _first_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, hash`` to ``id, sketch``: each page's sketch holds the page alone."""
    for rows in batches:
        sketches = []
        for value in rows["hash"].to_pylist():
            rest = value % (1 << 64) >> 26 | 1 << 38
            sketches.append(_packed({value % (1 << 26) | (rest & -rest).bit_length() << 26}))
        yield pa.record_batch([rows["id"], pa.array(sketches, pa.binary())], ["id", "sketch"])


def _estimates(registers: np.ndarray) -> np.ndarray:
    """Distinct counts of sketches, one a row, by Ertl's estimator, which has no bias at any size."""
    size = registers.shape[1]
    empty = np.count_nonzero(registers == 0, axis=1)
    x, weight = empty / size, 1.0
    small = x.copy()
    for _ in range(64):
        x, small, weight = x * x, small + x * x * weight, 2 * weight
    powers = np.exp2(-np.arange(66.0)) * (np.arange(66) > 0)
    return size * size / (2 * np.log(2) * (powers[registers].sum(axis=1) + size * small))


def _united(batches: Iterable[pa.RecordBatch], log_registers: int) -> Iterator[pa.RecordBatch]:
    """``part, sources, sketch``, sorted by ``part``, to each source's united sketch: ``id, reachable, sketch``."""
    part, sketches = None, {}

    def results() -> Iterator[pa.RecordBatch]:
        ids = list(sketches)
        for k in range(0, len(ids), 1000):
            some = [sketches[x] for x in ids[k : k + 1000]]
            counts = np.array([len(x) for x in some])
            if many := [i for i, x in enumerate(some) if not isinstance(x, set)]:
                counts[many] = np.rint(_estimates(np.stack([some[i] for i in many])))
            columns = [pa.array(ids[k : k + 1000], pa.int64()), pa.array(counts - 1, pa.int64()), pa.array([*map(_packed, some)], pa.binary())]
            yield pa.record_batch(columns, ["id", "reachable", "sketch"])

    for rows in batches:
        for group, sources, sketch in zip(*(column.to_pylist() for column in rows.columns)):
            if group != part:
                yield from results()
                part, sketches = group, {}
            other = _unpacked(sketch)
            for source in sources:
                sketches[source] = _union(sketches.get(source), other, log_registers)
    yield from results()


def pages_within_clicks(edges: DataFrame, clicks: int = 5, log_registers: int = LOG_REGISTERS) -> DataFrame:
    """Estimated number of other vertices within 1 to ``clicks`` links of each vertex: ``page, clicks, reachable``.

    Only links between vertices are followed; repeated links and self-links don't matter. Vertices that reach no
    other have zeros.
    """
    pages = materialize(G.vertices(edges).withColumn("id", F.monotonically_increasing_id()))
    parts = max(shuffle_partitions(edges.sparkSession), pages.count() // GROUP + 1)
    links = edges.select("src", "dst").distinct().join(pages.toDF("dst", "id"), "dst").join(pages.toDF("src", "source"), "src")
    itself = pages.select("id", F.col("id").alias("source"))
    steps = links.select("id", "source").unionByName(itself).distinct()
    groups = steps.groupBy("id", F.pmod(F.xxhash64("source"), F.lit(parts)).alias("part"))
    lists = materialize_keyed(groups.agg(F.collect_list("source").alias("sources")), "id")
    first = pages.select("id", F.xxhash64("page").alias("hash"))
    reached = first.mapInArrow(_first_sketches, "id bigint, sketch binary")
    found = None
    for k in range(1, clicks + 1):
        sent = lists.join(reached.select("id", "sketch"), "id").select("part", "sources", "sketch")
        sent = sent.repartition(parts, "part").sortWithinPartitions("part")
        united = sent.mapInArrow(partial(_united, log_registers=log_registers), "id bigint, reachable bigint, sketch binary")
        reached = materialize_keyed(united if k < clicks else united.drop("sketch"), "id")
        counts = reached.select("id", F.lit(k).cast("int").alias("clicks"), "reachable")
        found = counts if found is None else found.unionByName(counts)
    return pages.join(found, "id").select("page", "clicks", "reachable")
