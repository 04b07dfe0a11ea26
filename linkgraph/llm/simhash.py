"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Fingerprints sorted by Gray rank put codes with a common prefix, and mostly
similar codes, side by side. The index factors the bits that a run of codes
shares into a masked pattern in their upper node, so a search adds up the
differing bits on its way down and drops a whole run once they exceed the limit.

On Spark the top of the index is its partitioning: codes are dealt to groups by
prefix, and a code also visits the groups whose prefix differs from its own by
no more bits than allowed. Prefixes lengthen with the number of codes, and more
where codes are dense, so a group stays small at any size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.components import connected_components
from linkgraph.llm.text import broadcast_if_small, without_ids
from linkgraph.session import materialize

GROUP_CODES = 8192
#: Longest prefix that dense groups are split by; at most 2**20 codes share it.
LONGEST_PREFIX = 44
FANOUT = 16
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is set if over half the shingle hashes have it.

    Letters A-Z are lower-cased. A text of fewer words is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``code`` (the SimHash as a signed long) of every document; null texts count as empty."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(of, "doc_id long, code long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Each document's fingerprint and near-duplicate group.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included. Returns ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, a row for each input row. Repeated rows give repeated
    rows; a null ``doc_id`` is never the smallest unless the group has no other.
    """
    coded = materialize(fingerprints(docs, shingle_words))
    codes = materialize(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(linked_codes(codes.select("code"), max_distance))
    placed = codes.join(roots, codes.code == roots.node, "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("root")
    )
    lowest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(lowest, "root").select("code", "component_id")
    return coded.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Of each near-duplicate group, the document with the smallest id, with all its columns.

    Rows that repeat an id are reduced to one; rows without an id stay.
    """
    groups = materialize(near_duplicates(docs, shingle_words, max_distance).select("doc_id", "component_id"))
    kept = without_ids(docs, groups.where("doc_id > component_id"))
    again = materialize(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if again.isEmpty():
        return kept
    repeated = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without_ids(kept, again).unionByName(repeated)


def _flips(bits: int, most: int) -> list[int]:
    """All numbers of ``bits`` bits with at most ``most`` bits set."""
    return [sum(1 << i for i in at) for k in range(most + 1) for at in combinations(range(bits), k)]


def linked_codes(codes: DataFrame, max_distance: int, group_codes: int = GROUP_CODES) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``code`` values within ``max_distance`` bits.

    Not every pair is listed: each group of the index returns a spanning forest
    of its links, so codes are connected exactly if a chain of pairs connects them.
    """
    total = codes.count()
    top = min(24, max(0, math.ceil(math.log2(max(total, 1) / group_codes))))
    prefix = lambda c, bits: F.shiftrightunsigned(F.shiftrightunsigned(c, 1), 63 - bits) if bits else F.lit(0).cast("long")
    dense = materialize(
        codes.groupBy(prefix(F.col("code"), top).alias("prefix"))
        .count()
        .where(F.col("count") > 4 * group_codes)
        .select("prefix", F.ceil(F.log2(F.col("count") / group_codes)).cast("int").alias("deeper"))
    )
    visits = codes.select(
        "code", prefix(F.col("code"), top).alias("own"), F.explode(F.lit(_flips(top, max_distance)).cast("array<long>")).alias("flip")
    ).select("code", "own", "flip", F.col("own").bitwiseXOR(F.col("flip")).alias("prefix"))
    visits = visits.where("prefix >= own")
    if not dense.isEmpty():
        most = LONGEST_PREFIX - top
        dense = dense.withColumn("deeper", F.least("deeper", F.lit(most)))
        visits = visits.join(broadcast_if_small(dense), "prefix", "left")
        rest = F.shiftrightunsigned(F.shiftleft("code", top), 1)
        below = F.expr("shiftrightunsigned(rest, 63 - deeper)")
        split = (
            visits.where("deeper is not null")
            .withColumn("rest", rest)
            .withColumn("below", below)
            .withColumn("flip2", F.explode(F.lit(_flips(most, max_distance)).cast("array<long>")))
            .where("flip2 < shiftleft(1L, deeper)")
            .where(F.bit_count("flip") + F.bit_count("flip2") <= max_distance)
            .withColumn("leaf", F.col("below").bitwiseXOR(F.col("flip2")))
            .where("flip != 0 or leaf >= below")
            .select("code", "prefix", "leaf", F.expr("flip = 0 and flip2 = 0").alias("member"))
        )
        whole = visits.where("deeper is null")
        visits = whole.select("code", "prefix", F.lit(-1).cast("long").alias("leaf"), F.expr("flip = 0").alias("member")).union(split)
    else:
        visits = visits.select("code", "prefix", F.lit(-1).cast("long").alias("leaf"), F.expr("flip = 0").alias("member"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["code"].to_numpy().view(np.uint64)
        root = link_group(values, rows["member"].to_numpy(), max_distance)
        moved = root != np.arange(len(values))
        return pd.DataFrame({"a": values[moved].view(np.int64), "b": values[root[moved]].view(np.int64)})

    return visits.groupBy("prefix", "leaf").applyInPandas(link, "a long, b long")


def link_group(codes: np.ndarray, member: np.ndarray, max_distance: int) -> np.ndarray:
    """For each code, the index of one code that stands for all it is linked with in this group.

    ``codes`` are distinct; those marked ``member`` are indexed and all are searched for.
    """
    root = np.arange(len(codes))
    inside = np.flatnonzero(member)
    if not len(inside):
        return root
    index = GrayIndex(codes[inside])
    for at in range(0, len(codes), 2048):
        query, found = index.search(codes[at : at + 2048], max_distance)
        root = _merge(root, query + at, inside[found])
    return root


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a`` and ``b`` pairwise; ``root`` maps each item to the first of its set."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the binary reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Codes in Gray order under a tree whose nodes hold the bits that all codes below them share."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes), kind="stable")
        low = high = codes[self.order]
        levels = [(~np.zeros_like(low), low)]
        while len(low) > FANOUT:
            starts = np.arange(0, len(low), FANOUT)
            low, high = np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts)
            levels.append((~(low ^ high), low))
        self.levels = []  # from the top: each node's own bits, without those its parent holds, and their pattern
        above = None
        for shared, pattern in reversed(levels):
            own = shared if above is None else shared & ~np.repeat(above, FANOUT)[: len(shared)]
            self.levels.append((own, pattern))
            above = shared

    def search(self, queries: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs (query, code) of all codes within ``max_distance`` bits."""
        top = len(self.levels[0][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        differ = np.zeros(len(query), np.uint8)
        for depth, (own, pattern) in enumerate(self.levels):
            if depth:
                query, differ = np.repeat(query, FANOUT), np.repeat(differ, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                there = node < len(own)
                query, differ, node = query[there], differ[there], node[there]
            differ = differ + np.bitwise_count((queries[query] ^ pattern[node]) & own[node])
            near = differ <= max_distance
            query, differ, node = query[near], differ[near], node[near]
        return query, self.order[node]
