"""Find benchmark items inside documents by SimHash of item-sized windows.

For each item length, a window of as many words slides over the documents. The
windows' SimHashes are looked up in a multi-index of the items' SimHashes: the
64 bits are cut into blocks, and two codes within the radius must come close in
at least one block, so no item within the radius is missed. An exact comparison
of weighted five-word shingles then decides. Only windows that hold at least one
shingle of some item are hashed, as any other has a similarity of zero.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.text import without_ids

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: SimHash radius in bits; at the least similarity the texts' words differ far less.
RADIUS = 15
BLOCKS = 8
#: Bytes of benchmark text that a task holds at a time; a larger benchmark is searched in parts.
PART_BYTES = 8 << 20

#: Lower-cases A-Z and blanks out the other ASCII characters that are neither letters nor digits.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text without ASCII punctuation."""
    return (text or b"").translate(_PLAIN).split()


def _word_hashes(words: list[bytes]) -> np.ndarray:
    """A well-mixed 64-bit number for each word."""
    h = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (29, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift)) ^ (h << np.uint64(31))) * np.uint64(factor)
    return h ^ (h >> np.uint64(32))


def _shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-dependent hash of every run of ``size`` words."""
    n = len(hashes) - size + 1
    total = np.zeros(max(n, 0), np.uint64)
    for i in range(size if n > 0 else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return total


def similarity(a: list[bytes], b: list[bytes], size: int = SHINGLE_WORDS) -> float:
    """Weighted Jaccard similarity of word shingles, each weighing its number of occurrences."""
    size = min(size, len(a), len(b))
    if not size:
        return 0.0
    x, y = (Counter(zip(*(words[i:] for i in range(size)), strict=False)) for words in (a, b))
    both = (x & y).total()
    return both / (x.total() + y.total() - both)


class ItemIndex:
    """Benchmark items by length, with a multi-index of their SimHashes."""

    def __init__(self, items: list[tuple[int | None, bytes]]):
        self.items = [(i, w) for i, text in items if (w := plain_words(text))]
        self.lengths = sorted({len(w) for _, w in self.items})
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        hashes = [_word_hashes(w) for _, w in self.items]
        sizes = np.array([len(h) for h in hashes], np.int64)
        for n in self.lengths:
            at = np.flatnonzero(sizes == n)
            codes = np.concatenate([window_codes(hashes[i], n) for i in at])
            self.by_length[n] = (at, codes, self._near_blocks(codes))
        #: Shingles that an item holds, by shingle size; short items are one shingle.
        self.shingles = {
            k: np.unique(np.concatenate([_shingle_hashes(h, k) for h in hashes if min(len(h), SHINGLE_WORDS) == k]))
            for k in sorted({min(n, SHINGLE_WORDS) for n in self.lengths})
        }

    @staticmethod
    def _near_blocks(codes: np.ndarray) -> np.ndarray:
        """For each block and each of its 256 values, which codes come within the block's share of the radius, as bits."""
        differ = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
        own = codes.view(np.uint8).reshape(-1, BLOCKS)
        return np.stack([np.packbits(differ[:, own[:, b]] <= RADIUS // BLOCKS, axis=1) for b in range(BLOCKS)])

    def within_radius(self, length: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``codes``, item) of one length within the radius."""
        at, items, near = self.by_length[length]
        blocks = codes.view(np.uint8).reshape(-1, BLOCKS)
        found = np.zeros((len(codes), near.shape[2]), np.uint8)
        for b in range(BLOCKS):
            found |= near[b][blocks[:, b]]
        window, item = np.nonzero(np.unpackbits(found, axis=1, count=len(items)))
        close = np.bitwise_count(codes[window] ^ items[item]) <= RADIUS
        return window[close], at[item[close]]


def window_codes(hashes: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the words of each window of ``length`` words."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.vstack([np.zeros((1, 64), np.int32), bits.cumsum(axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[length:] - sums[:-length]) > length, axis=1).view(np.uint64).ravel()


def _stretches(hits: np.ndarray, before: int, after: int, end: int) -> Iterator[tuple[int, int]]:
    """Merge the surroundings of sorted positions into disjoint stretches."""
    if len(hits):
        breaks = np.flatnonzero(np.diff(hits) > before + after) + 1
        for part in np.split(hits, breaks):
            yield max(0, int(part[0]) - before), min(end, int(part[-1]) + after)


def find_items(text: bytes | None, index: ItemIndex) -> list[tuple[int | None, int, float]]:
    """``(item_id, first word, similarity)`` of each item found, at its best window."""
    words = plain_words(text)
    if not words or not index.items:
        return []
    hashes = _word_hashes(words)
    best: dict[int, tuple[float, int]] = {}
    for size, known in index.shingles.items():
        runs = _shingle_hashes(hashes, size)
        hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, runs), len(known) - 1)] == runs)
        if not len(hits):
            continue
        for length in (n for n in index.lengths if min(n, SHINGLE_WORDS) == size):
            for start, end in _stretches(hits, length - size, length, len(words)):
                for at in range(start, max(end - length, start) + 1, 1 << 14):
                    part = hashes[at : min(end, at + (1 << 14) + length - 1)]
                    if len(part) < min(length, end - start):
                        continue
                    codes = window_codes(part, min(length, len(part)))
                    for window, item in zip(*index.within_radius(length, codes), strict=True):
                        first = at + int(window)
                        score = similarity(words[first : first + length], index.items[item][1])
                        if score >= MIN_SIMILARITY and score > best.get(item, (0.0, 0))[0]:
                            best[item] = (score, first)
    return [(index.items[i][0], first, score) for i, (score, first) in sorted(best.items())]


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that documents contain: ``doc_id``, ``item_id``, ``first_word``, ``similarity``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``. A document contains an item if a window of the item's length has a
    weighted similarity of ``MIN_SIMILARITY`` or more. Null, empty and wordless
    texts on either side match nothing. Repeated documents repeat their rows.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).where("text is not null")
    items = items.distinct()
    size = items.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    parts = math.ceil(size / PART_BYTES)
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    found = None
    for part in range(max(parts, 1)):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(parts, 1))) == part)
        shared = docs.sparkSession.sparkContext.broadcast([(r[0], bytes(r[1])) for r in mine.collect()])
        rows = narrow.mapInArrow(_finder(shared), "doc_id long, item_id long, first_word long, similarity double")
        found = rows if found is None else found.union(rows)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    return without_ids(docs, contaminated(docs, benchmark))


def _finder(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value)
        for batch in batches:
            rows = [(doc.as_py(), *hit) for doc, text in zip(*batch.columns, strict=True) for hit in find_items(text.as_py(), index)]
            columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "item_id", "first_word", "similarity"]
            )

    return find
