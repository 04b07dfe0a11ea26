"""Collocations: word sequences that occur together far more often than their parts apart.

Counts of all sequences of up to four words are kept in weighted acyclic automata. A
path from the start spells a sequence, and each state holds how often a sequence ends
there, so a sequence's count as a prefix is the sum over the states it leads to. Every
task turns its shard of texts into such automata, cut by the prefixes they start with.
The automata of one range of prefixes are united by adding up their weights, and only
sequences that are frequent overall leave that step. Single words and pairs are counted
first: a longer sequence can only be frequent if all pairs in it are, so the others
needn't be moved. Looking up the parts of a
phrase is a composition of the parts with the automaton of all frequent sequences.

Automata are stored level by level as arrays, so texts are handled without a loop over words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.text import numbered_words, words_of_bytes
from linkgraph.session import materialize

LONGEST = 4
#: Bytes of text that a task turns into automata at a time.
SHARD = 16 << 20
#: Bytes of text whose sequences share one range of prefixes.
RANGE = 16 << 20
#: Rows of counts and of requests in one lookup.
LOOKUP = 400_000
#: Requests for a single word are dealt to this many lookups, since common words start or end many phrases.
SPREAD = 8

#: Bits of the table that tells tasks which pairs may be frequent; if it fills up, more sequences are moved.
PAIR_BITS = 26

_KINDS = np.zeros(256, np.uint8)  # 1: between words, 2: between pieces
_KINDS[[0x20, 0x09]] = 1
_KINDS[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = 2


@dataclass
class Automaton:
    """Words, and per level the arcs in order: the state they leave, their word, and the weight that ends there."""

    words: pa.Array
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def prefix_sums(self) -> list[np.ndarray]:
        """Per level, the weight of all sequences that start with the path to each state."""
        sums, below = [], None
        for depth in range(len(self.levels) - 1, -1, -1):
            own = self.levels[depth][2]
            if below is not None:
                own = own + _add_up(self.levels[depth + 1][0], below, len(own))
            sums.append(below := own)
        return sums[::-1]

    def spell(self, depth: int, states: np.ndarray) -> pa.Array:
        """The sequences that lead to these states of a level, joined by spaces."""
        parts = []
        for parents, labels, _ in reversed(self.levels[: depth + 1]):
            parts.append(self.words.take(pa.array(labels[states])))
            states = parents[states]
        return pc.binary_join_element_wise(*parts[::-1], pa.scalar(b" ", pa.binary())) if len(parts) > 1 else parts[0]


def _add_up(at: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    sums = np.zeros(n, np.int64)
    np.add.at(sums, at, weights)
    return sums


def read_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of binary texts, and for each word in order the sequence that it starts.

    A sequence is a row of ``LONGEST`` word numbers from 1; it stops, with zeros, where its piece of text ends.
    """
    words, numbers, places, letters = numbered_words(texts, _KINDS > 0)
    new_piece = np.append(_KINDS[letters] == 2, False)
    new_piece[np.cumsum(pc.binary_length(texts.fill_null(b"")).to_numpy())] = True
    piece, numbers = np.cumsum(new_piece)[places], numbers + 1
    rows = np.zeros((len(numbers), LONGEST), np.int32)
    for k in range(min(LONGEST, len(numbers))):
        n = len(numbers) - k
        rows[:n, k] = np.where(piece[k:] == piece[:n], numbers[k:], 0)
    return words, rows


def build(words: pa.Array, rows: np.ndarray, weights: np.ndarray) -> Automaton:
    """The automaton of sequences given as rows of word numbers, level by level in sorted order."""
    used = np.unique(rows) if rows.size < len(words) else np.flatnonzero(np.bincount(rows.ravel(), minlength=len(words) + 1))
    used = used[used > 0]
    rows = np.where(rows > 0, np.searchsorted(used, rows) + 1, 0).astype(np.int32)
    levels, state = [], np.zeros(len(rows), np.int64)
    for k in range(rows.shape[1]):
        there = rows[:, k] > 0
        rows, weights, state = rows[there], weights[there], state[there]
        arcs, state = np.unique(state * (len(used) + 1) + rows[:, k], return_inverse=True)
        ends = rows[:, k + 1] == 0 if k + 1 < rows.shape[1] else np.ones(len(rows), bool)
        levels.append((arcs // (len(used) + 1), arcs % (len(used) + 1) - 1, _add_up(state[ends], weights[ends], len(arcs))))
    return Automaton(words.take(pa.array(used - 1)), levels)


def unite(automata: list[Automaton]) -> Automaton:
    """One automaton of all sequences, with their weights added up."""
    found = pa.concat_arrays([a.words for a in automata]).dictionary_encode()
    words = np.split(found.indices.to_numpy().astype(np.int64), np.cumsum([len(a.words) for a in automata])[:-1])
    levels, states = [], [np.zeros(1, np.int64)] * len(automata)
    for k in range(len(automata[0].levels)):
        here = [a.levels[k] for a in automata]
        keys = [s[parents] * len(found.dictionary) + w[labels] for s, w, (parents, labels, _) in zip(states, words, here, strict=True)]
        arcs, state = np.unique(np.concatenate(keys), return_inverse=True)
        ends = _add_up(state, np.concatenate([e for *_, e in here]), len(arcs))
        levels.append((*np.divmod(arcs, max(1, len(found.dictionary))), ends))
        states = np.split(state, np.cumsum([len(x) for x in keys])[:-1])
    return Automaton(found.dictionary, levels)


def compose(words: pa.Array, rows: np.ndarray, counts: Automaton) -> np.ndarray:
    """The weight with which ``counts`` accepts each sequence, zero if it doesn't."""
    known = pc.index_in(words, counts.words).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    state, alive, result = np.zeros(len(rows), np.int64), np.ones(len(rows), bool), np.zeros(len(rows), np.int64)
    size = max(1, len(counts.words))
    for k, (parents, labels, ends) in enumerate(counts.levels):
        at = np.flatnonzero(alive & (rows[:, k] > 0))
        word = known[rows[at, k] - 1]
        arcs, key = parents * size + labels, state[at] * size + word
        found = np.minimum(np.searchsorted(arcs, key), max(0, len(arcs) - 1))
        ok = (word >= 0) & (arcs[found] == key) if len(arcs) else np.zeros(len(at), bool)
        alive[:] = False
        alive[at[ok]] = True
        state[at[ok]] = found[ok]
        last = at[ok] if k + 1 == rows.shape[1] else at[ok][rows[at[ok], k + 1] == 0]
        result[last] = ends[state[last]]
    return result


def _narrow(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def pack(automaton: Automaton) -> bytes:
    """An automaton in few bytes; the states that arcs leave are kept as differences."""
    words = automaton.words
    levels = [(_narrow(np.diff(p, prepend=0)), _narrow(w), _narrow(e)) for p, w, e in automaton.levels]
    whole = pickle.dumps((_narrow(pc.binary_length(words).to_numpy()), b"".join(words.to_pylist()), levels), protocol=5)
    return zstandard.compress(whole, 1)


def unpack(packed: bytes) -> Automaton:
    lengths, letters, levels = pickle.loads(zstandard.decompress(packed))
    wide = [(np.cumsum(p, dtype=np.int64), w.astype(np.int64), e.astype(np.int64)) for p, w, e in levels]
    return Automaton(words_of_bytes(lengths, np.frombuffer(letters, np.uint8)), wide)


def _hashes(words: pa.Array) -> np.ndarray:
    """Spark's ``xxhash64`` of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist(), repeat(42)), np.uint64, len(words))


def _by_range(hashes: np.ndarray, rows: np.ndarray, depth: int, ranges: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sequences cut to ``depth`` words, grouped by the hash of all but the last of them."""
    key = np.zeros(len(rows), np.uint64)
    for k in range(depth - 1):
        key = (key ^ hashes[rows[:, k] - 1]) * np.uint64(0x9E3779B97F4A7C15)
    place = (key >> np.uint64(33)).astype(np.int64) % ranges
    order = np.argsort(place, kind="stable")
    cuts = np.flatnonzero(np.diff(place[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(place[part[0]]), rows[part, :depth]


def _pair_slot(lang: Column, first: Column, second: Column) -> Column:
    """Place of a pair of words in the table of ``2 ** PAIR_BITS`` bits."""
    mixed = F.shiftleft(F.xxhash64(first), 1).bitwiseXOR(F.xxhash64(second)).bitwiseXOR(F.shiftleft(F.xxhash64(lang), 2))
    return F.shiftrightunsigned(mixed, 64 - PAIR_BITS)


def frequent_pairs(counts: DataFrame) -> np.ndarray:
    """The table of bits for all pairs in ``counts``; its size is fixed."""
    words = F.split("phrase", " ")
    slots = counts.where("words = 2").select(_pair_slot(F.col("lang"), words[0], words[1]).alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    parts = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << PAIR_BITS - 6, np.int64)
    table[parts["at"].to_numpy(np.int64)] = parts["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def _with_frequent_pairs(rows: np.ndarray, lang: str, hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sequences of three or more words, cut before the first pair that isn't frequent."""
    own = np.uint64(xxhash.xxh64_intdigest(lang.encode(), 42)) << np.uint64(2)
    slot = ((hashes[rows[:, 0] - 1] << np.uint64(1)) ^ hashes[rows[:, 1] - 1] ^ own) >> np.uint64(64 - PAIR_BITS)
    pair = (rows[:, 1] > 0) & ((table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0)
    later = np.append(pair, [False, False])
    kept = np.flatnonzero(pair & later[1:-1] & (rows[:, 2] > 0))
    some = rows[kept]
    some[~later[kept + 2], 3] = 0
    return some


def _count_shard(depth: int, ranges: int, pairs=None):
    """Automata of one shard by language and range: of one or two words, or of three or four if ``pairs`` is given."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for whole in batches:
            for first in range(0, len(whole), 500):
                batch = whole.slice(first, 500)
                held.append(batch)
                size += pc.sum(pc.binary_length(batch.column(1))).as_py() or 0
                if size >= SHARD:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in shards(batches):
            for lang in pc.unique(table.column(0)).to_pylist():
                texts = table.filter(pc.equal(table.column(0), lang)).column(1).combine_chunks()
                words, rows = read_texts(texts)
                hashes = _hashes(words)
                if pairs is not None:
                    rows = _with_frequent_pairs(rows, lang, hashes, pairs.value)
                for place, part in _by_range(hashes, rows, depth, ranges):
                    packed = pack(build(words, part, np.ones(len(part), np.int64)))
                    yield pa.RecordBatch.from_pydict({"lang": [lang], "place": [place], "counts": [packed]})

    return count


def _unite_range(depth: int, least: int):
    """All frequent sequences of a range, and (as a null phrase) how many words it holds."""

    def united(key: tuple, table: pa.Table) -> pa.Table:
        counts = unite([unpack(x) for x in table.column("counts").to_pylist()])
        sums = counts.prefix_sums()
        phrases, lengths, numbers = [pa.array([], pa.binary())], [], []
        for level in (depth - 2, depth - 1):
            states = np.flatnonzero(sums[level] >= least)
            phrases.append(counts.spell(level, states))
            lengths.append(np.full(len(states), level + 1))
            numbers.append(sums[level][states])
        if depth == 2:
            phrases.append(pa.array([None], pa.binary()))
            lengths.append([0])
            numbers.append([sums[0].sum()])
        phrase = pa.concat_arrays(phrases).cast(pa.string())
        columns = [pa.repeat(key[0], len(phrase)), phrase, pa.array(np.concatenate(lengths), pa.int32()), pa.array(np.concatenate(numbers), pa.int64())]
        return pa.table(columns, ["lang", "phrase", "words", "n"])

    return united


def count_sequences(texts: DataFrame, least: int) -> DataFrame:
    """How often all sequences of 1 to 4 words occur that do so ``least`` times: ``lang, phrase, words, n``.

    ``texts`` holds ``lang`` and a binary ``text``. Rows with a null phrase add up to a language's words.
    """
    ranges = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE + 1

    def count(depth: int, pairs=None) -> DataFrame:
        parts = texts.mapInArrow(_count_shard(depth, ranges, pairs), "lang string, place long, counts binary")
        grouped = parts.groupBy("lang", "place")
        return materialize(grouped.applyInArrow(_unite_range(depth, least), "lang string, phrase string, words int, n long"))

    short = count(2)
    return short.unionByName(count(LONGEST, texts.sparkSession.sparkContext.broadcast(frequent_pairs(short))))


def _sequences(phrases: pa.ChunkedArray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Phrases as rows of word numbers."""
    phrases = phrases.combine_chunks() if isinstance(phrases, pa.ChunkedArray) else phrases
    split = pc.split_pattern(phrases.cast(pa.binary()), b" ")
    found = split.flatten().dictionary_encode()
    lengths = pc.list_value_length(split).to_numpy()
    rows = np.zeros((len(lengths), LONGEST), np.int64)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows[np.repeat(np.arange(len(lengths)), lengths), within] = found.indices.to_numpy().astype(np.int64) + 1
    return found.dictionary, rows


def _look_up(requests: pa.Table, counts: pa.Table) -> pa.Table:
    words, rows = _sequences(counts.column("part"))
    automaton = build(words, rows, counts.column("n").to_numpy())
    found = compose(*_sequences(requests.column("part")), automaton)
    return requests.select(["lang", "phrase", "a", "k"]).append_column("n", pa.array(found))


def _slot(part: Column, spread: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(part, spread), F.lit(slots))


def part_counts(counts: DataFrame) -> DataFrame:
    """Every frequent phrase cut after its first ``k`` words, with the count of one part: ``lang, phrase, a, k, n``.

    ``k`` is negative in the row that counts the words after the cut.
    """
    words = F.split("phrase", " ")
    cuts = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cut = counts.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), words.alias("w"), cuts)
    first, rest = F.slice("w", F.lit(1), F.col("k")), F.slice("w", F.col("k") + 1, F.size("w") - F.col("k"))
    sides = F.explode(F.array(F.struct(F.col("k"), first.alias("w")), F.struct((-F.col("k")).alias("k"), rest.alias("w")))).alias("side")
    requests = cut.select("lang", "phrase", "a", sides).select("lang", "phrase", "a", "side.k", F.array_join("side.w", " ").alias("part"), F.size("side.w").alias("words"))
    slots = counts.count() // LOOKUP + 1
    spread = lambda own: F.when(F.col("words") == 1, own).otherwise(0)
    asked = requests.withColumn("slot", _slot(F.col("part"), spread(F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)).cast("int")), slots))
    copies = F.explode(F.sequence(F.lit(0), spread(F.lit(SPREAD - 1)))).alias("copy")
    kept = counts.where("words between 1 and 3").select("lang", F.col("phrase").alias("part"), "n", copies)
    held = kept.select("lang", "part", "n", _slot(F.col("part"), F.col("copy"), slots).alias("slot")).distinct()
    grouped = asked.groupBy("lang", "slot").cogroup(held.groupBy("lang", "slot"))
    return grouped.applyInArrow(_look_up, "lang string, phrase string, a long, k int, n long")


def _exact(number: Column) -> Column:
    return number.cast("decimal(28,0)")


def collocations(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The strongest phrases of 2 to 4 words per language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); a null text counts as empty. Texts are cut into
    pieces at ``.,;:!?`` and line ends, and A-Z lower-cased. ``a`` is how often the phrase occurs, at least ``least``
    times, and ``n`` the language's words. A cut divides it into parts that occur ``l`` and ``r``
    times and gives the score ``floor(2000000 * a / (l + r))``; the weakest cut counts, of
    equal ones the earliest. Phrases that occur mostly (``share`` percent) inside one longer frequent phrase are left
    out. Equal scores are ordered by ``a``, then by phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    counts = count_sequences(texts, least)
    sides = part_counts(counts.where("words > 0")).groupBy("lang", "phrase", "a", F.abs("k").alias("k")).agg(
        F.max(F.when(F.col("k") > 0, F.col("n"))).alias("l"), F.max(F.when(F.col("k") < 0, F.col("n"))).alias("r")
    )
    score = F.expr("cast(2000000 as decimal(8,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = sides.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    words, k = F.split("phrase", " "), F.col("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), k - 1), lambda m: F.transform(F.sequence(F.lit(1), k - m + 1), lambda i: F.array_join(F.slice(words, i, m), " "))))
    longer = counts.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    inside = _exact(F.col("longer")) * 100 >= _exact(F.col("a")) * share
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = counts.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
