"""A hidden Markov language model, trained and applied on Spark.

States emit word classes: each common word is a class of its own, the others are
classed by their ending. A word's probability is that of its class, by the
model, times its smoothed share within the class. So the model's size is fixed,
while word counts cover the whole corpus and stay distributed: only words common
enough to be few are sent to the tasks, the others' counts are joined.

Training is Baum-Welch: each task adds up the expected counts over its texts,
Spark sums them by class, and the next round starts from the sums.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.session import materialize

STATES = 8
ROUNDS = 5
#: Words that make up at least this share of all tokens are classes of their own, and at most 2,000.
CLASS_SHARE = 1 / 2_000
ENDINGS = 1024
#: Words of at least this share are sent to all tasks with their counts, and are at most 500,000.
SHARED_SHARE = 1 / 500_000
#: Training reads long texts in stretches of this many words; scoring reads them whole.
STRETCH = 512
#: Tokens worked on at a time.
CHUNK = 1 << 19
HASH_SEED = 42


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text with A-Z lower-cased."""
    return (text or b"").lower().split()


def token_hashes(words: Iterable[bytes], n: int) -> np.ndarray:
    """Signed 64-bit hashes of ``n`` words."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(HASH_SEED)), np.uint64, n).view(np.int64)


def ending(word: bytes) -> int:
    """Which of the ``ENDINGS`` classes a word's last bytes put it in."""
    return xxhash.xxh32_intdigest(word[-3:], HASH_SEED) % ENDINGS


@dataclass
class Model:
    """State transitions, first states, class probabilities by class and state, and the lexicon's tables."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


@dataclass
class Lexicon:
    """What tasks know of the training words. Classes: endings, then common words, then the end of a text."""

    words: np.ndarray  # sorted hashes of the shared words
    counts: np.ndarray
    classes: np.ndarray  # class of each, -1 if by ending
    n_classes: int


class _Numbers(dict):
    """Numbers words in the order they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def look_up(texts: Iterable[bytes | None], lexicon: Lexicon) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text as word numbers, and by number: class, log count, whether it is shared, and hash."""
    numbers = _Numbers()
    coded = [np.fromiter(map(numbers.__getitem__, t := tokens(x)), np.int64, len(t)) for x in texts]
    hashes = token_hashes(numbers, len(numbers))
    classes = np.fromiter(map(ending, numbers), np.int64, len(numbers))
    logs, found = np.zeros(len(numbers)), np.zeros(len(numbers), bool)
    if len(lexicon.words):
        at = np.minimum(np.searchsorted(lexicon.words, hashes), len(lexicon.words) - 1)
        found = lexicon.words[at] == hashes
        logs = np.where(found, np.log10(lexicon.counts[at] + 0.5), 0.0)
        classes = np.where(found & (lexicon.classes[at] >= 0), lexicon.classes[at], classes)
    return coded, classes, logs, found, hashes


def _order(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Sequences by falling length, in groups of about ``CHUNK`` tokens."""
    order = np.argsort(-lengths, kind="stable")
    groups = np.cumsum(lengths[order]) // CHUNK
    yield from np.split(order, np.flatnonzero(np.diff(groups)) + 1)


def forward(model: Model, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Natural log likelihood of class sequences, sorted by falling length, by the scaled forward recursion."""
    total = np.zeros(len(starts))
    state = None
    for t in range(int(lengths[0]) if len(lengths) else 0):
        n = int(np.searchsorted(-lengths, -t, side="left"))
        seen = model.emit[flat[starts[:n] + t]]
        state = seen * (model.start if t == 0 else state[:n] @ model.step)
        scale = state.sum(axis=1)
        state = state / scale[:, None]
        total[:n] += np.log(scale)
        if keep is not None:
            keep.append((state, scale, seen))
    return total


def expected_counts(model: Model, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of first states, transitions and emissions over sequences sorted by falling length."""
    kept: list = []
    forward(model, flat, starts, lengths, kept)
    step, shares, seen = np.zeros_like(model.step), [], []
    after = None
    for t in range(len(kept) - 1, -1, -1):
        state = kept[t][0]
        back = np.ones_like(state)
        if after is not None:
            n = len(after)
            back[:n] = after @ model.step.T
            step += state[:n].T @ after
        shares.append(state * back)
        seen.append(flat[starts[: len(state)] + t])
        after = kept[t][2] * back / kept[t][1][:, None]
    share, classes = np.concatenate(shares), np.concatenate(seen)
    emit = np.stack([np.bincount(classes, share[:, k], len(model.emit)) for k in range(share.shape[1])], axis=1)
    return shares[-1].sum(axis=0), step * model.step, emit


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out(counts: Counter) -> pa.RecordBatch:
        columns = token_hashes(counts, len(counts)), [ending(w) for w in counts], list(counts.values())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64()), strict=True)], ["token", "ending", "n"]
        )

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens(text.as_py()))
            if len(counts) > 400_000:
                yield out(counts)
                counts = Counter()
    yield out(counts)


def train(docs: DataFrame, vocabulary: DataFrame, total: int, n_texts: int) -> tuple[Model, Lexicon, np.ndarray]:
    """Fit the model to all of ``docs`` (a binary ``text``); also returns the log share of a single count in each class."""
    shared = vocabulary.where(F.col("n") >= max(1.0, total * SHARED_SHARE)).orderBy("token").toPandas()
    own = (shared["n"] >= total * CLASS_SHARE).to_numpy()
    classes = np.where(own, ENDINGS + np.cumsum(own) - 1, -1)
    lexicon = Lexicon(shared["token"].to_numpy(np.int64), shared["n"].to_numpy(np.int64), classes, ENDINGS + int(own.sum()) + 1)
    rest = vocabulary.where(F.col("n") < total * CLASS_SHARE).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    sizes = np.zeros((ENDINGS, 2))
    sizes[rest["ending"].to_numpy(int)] = rest[["n", "v"]].to_numpy(float)
    unit = np.zeros(lexicon.n_classes)
    unit[:ENDINGS] = np.log10(sizes[:, 0] + 0.5 * (sizes[:, 1] + 1))

    frequency = np.concatenate([sizes[:, 0], shared["n"].to_numpy(float)[own], [n_texts]]) + 0.5
    noise = np.random.default_rng(7).normal(0, 1, (lexicon.n_classes, STATES))
    emit = frequency[:, None] * np.exp(noise)
    model = Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.2 / STATES) + 0.8 * np.eye(STATES), emit / emit.sum(axis=0))
    share = docs.sparkSession.sparkContext.broadcast(lexicon)
    coded = materialize(docs.select("text").mapInArrow(_code(share), "classes binary"))
    for _ in range(ROUNDS if n_texts else 0):
        columns = [f"s{k}" for k in range(STATES)]
        rows = coded.mapInArrow(_expect(model), "slot int, " + ", ".join(f"{c} double" for c in columns))
        sums = rows.groupBy("slot").agg(*(F.sum(c).alias(c) for c in columns)).toPandas().set_index("slot")
        sums = sums.reindex(range(lexicon.n_classes + STATES + 1), fill_value=0.0).to_numpy()
        emit, step, start = sums[: lexicon.n_classes], sums[lexicon.n_classes : -1] + 0.1, sums[-1] + 0.1
        emit = emit + 10 * frequency[:, None] / frequency.sum() + 1e-6
        model = Model(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model, lexicon, unit


def _code(shared):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        for whole in batches:
            for first in range(0, len(whole), 2000):
                coded, classes, *_ = look_up((x.as_py() for x in whole.column(0).slice(first, 2000)), lexicon)
                out = [np.append(classes[x], lexicon.n_classes - 1).astype(np.uint16).tobytes() for x in coded]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["classes"])

    return code


def _expect(model: Model):
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(model.emit) + STATES + 1, STATES))
        for batch in batches:
            texts = [np.frombuffer(x.as_py(), np.uint16) for x in batch.column(0)]
            cuts = [np.append(np.arange(0, len(x), STRETCH), len(x)) for x in texts]
            flat = np.concatenate(texts)
            offsets = np.cumsum([0] + [len(x) for x in texts])
            spans = np.array([(o + a, b - a) for o, c in zip(offsets, cuts, strict=False) for a, b in pairwise(c)])
            for group in _order(spans[:, 1]):
                start, step, emit = expected_counts(model, flat, spans[group, 0], spans[group, 1])
                sums += np.vstack([emit, step, start])
        slots = np.flatnonzero(sums.any(axis=1))
        columns = [pa.array(slots, pa.int32()), *(pa.array(sums[slots, k]) for k in range(STATES))]
        yield pa.RecordBatch.from_arrays(columns, ["slot", *(f"s{k}" for k in range(STATES))])

    return expect


_SCORED = "doc_id long, held_out boolean, n_tokens long, known long, logs double, score double, rare array<long>"


def _score(model: Model, shared, unit: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        for whole in batches:
            for first in range(0, len(whole), 2000):
                batch = whole.slice(first, 2000)
                at, classes, logs, found, hashes = look_up((x.as_py() for x in batch.column(2)), lexicon)
                own = classes >= ENDINGS
                parts = np.where(own, 0.0, logs - unit[np.minimum(classes, len(unit) - 1)])
                lengths = np.array([len(x) + 1 for x in at])
                flat = np.concatenate([np.append(classes[x], lexicon.n_classes - 1) for x in at])
                starts = np.cumsum(lengths) - lengths
                likelihood = np.zeros(len(at))
                for group in _order(lengths):
                    likelihood[group] = forward(model, flat, starts[group], lengths[group]) / math.log(10)
                columns = [
                    batch.column(0),
                    batch.column(1),
                    pa.array(lengths),
                    pa.array([int(found[x].sum()) for x in at], pa.int64()),
                    pa.array([float(logs[x].sum()) for x in at], pa.float64()),
                    pa.array([p + float(parts[x].sum()) for p, x in zip(likelihood, at, strict=True)], pa.float64()),
                    pa.array([hashes[x[~found[x]]] for x in at], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _SCORED.split(", ")])

    return score


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every document by a model trained on four fifths of them.

    A document is held out if the CRC-32 of its id, as text, leaves 1 when
    divided by five. Tokens are the words and one end per text. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    shares) and ``score`` (by the hidden Markov model). A null text counts as empty, a null id as not held out.
    """
    rows = docs.select(F.col("doc_id").cast("long"), _held_out().alias("held_out"), F.col("text").cast("string").cast("binary").alias("text"))
    training = rows.where("not held_out").select("text")
    counted = training.mapInArrow(_count_words, "token long, ending int, n long")
    vocabulary = materialize(counted.groupBy("token").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))
    n_texts = training.count()
    size = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total, distinct = size["n"] + n_texts, size["v"] + (n_texts > 0)
    model, lexicon, unit = train(training, vocabulary, total, n_texts)

    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    scored = materialize(rows.mapInArrow(_score(model, shared, unit), _SCORED).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("token")).join(vocabulary.select("token", "n"), "token", "left")
    added = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("seen"))
    end = math.log10(n_texts + 0.5)
    unit_all = math.log10(total + 0.5 * (distinct + 1))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(added, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("seen", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + more + end - F.col("n_tokens") * unit_all).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
