"""Language of texts, also of those that switch between languages, by a conditional random field.

Every word gets a label. Its features are the letter sequences in it, those that touch
its ends (affixes) told apart, and the lexicons it is in; learned transitions say how likely a
language is to go on with the next word. Forward-backward gives each word's
probability of every language, given the whole text, and a text has the language with the
highest mean over its words.

The field is trained on a bounded sample: texts in known languages, cut up and joined
to texts that switch. Texts are scored whole. All steps work on arrays of words: a long run of words
is folded into columns that advance together, so no loop runs over the words of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.text import numbered_words

UNKNOWN = "und"
#: Texts per language to learn from, and words of each, taken from a place set by its id.
SAMPLE = 300
STRETCH = 80
#: Words that follow each other in one language in the joined texts.
RUN = 20
#: Buckets for letter sequences of 2 to 5 bytes, the word's edges counting as one each.
BUCKETS = 1 << 17
LETTERS = (2, 3, 4, 5)
STEPS = 30
#: A word is in a language's lexicon if it occurs this often in the sample, and in this share of cases there.
LEXICON_COUNT, LEXICON_SHARE = 3, 0.8
#: Bytes of text scored at a time.
SHARD = 8 << 20

#: ASCII letters and all bytes of other characters belong to words.
_BETWEEN = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])


@dataclass
class Field:
    """Labels, feature weights by label (letter sequences, then lexicons), lexicon words, and transitions."""

    labels: list[str]
    weights: np.ndarray
    lexicon: pa.Array
    lexicon_labels: np.ndarray
    start: np.ndarray
    step: np.ndarray

    def emissions(self, words: pa.Array) -> np.ndarray:
        """How much each word speaks for each label, scaled to 1 for the best."""
        scores = np.zeros((len(words), len(self.labels)))
        for at, slots in features(words, self.lexicon, self.lexicon_labels):
            for k in range(len(self.labels)):
                scores[:, k] += np.bincount(at, self.weights[slots, k], len(words))
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True, initial=-np.inf), -50))


def features(words: pa.Array, lexicon: pa.Array, lexicon_labels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of word and feature, one kind of feature at a time."""
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    ends = np.cumsum(lengths + 2)
    text = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint64)
    inner = np.ones(len(text), bool)
    inner[ends - 1] = inner[ends - lengths - 2] = False
    text[inner] = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    word = np.repeat(np.arange(len(words)), lengths + 2)
    code = text.copy()
    for n in range(2, max(LETTERS) + 1):
        code = (code[:-1] << np.uint64(8)) | text[n - 1 :] if len(code) else code
        whole = word[: len(code)] == word[n - 1 :]
        hashed = (code[whole] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        yield word[: len(code)][whole], (hashed >> np.uint64(40)).astype(np.int64) % BUCKETS
    found = pc.index_in(words, lexicon).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    known = np.flatnonzero(found >= 0)
    yield known, BUCKETS + lexicon_labels[found[known]]


def has_letters(words: pa.Array) -> np.ndarray:
    """True for words with at least one letter; other symbols and marks don't count."""
    return np.fromiter((any(c.isalpha() for c in w.decode("utf-8", "replace")) for w in words.to_pylist()), bool, len(words))


def marginals(seen: np.ndarray, first: np.ndarray, start: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for every word, by forward-backward, and the expected transitions.

    ``seen`` holds emissions word by word, texts one after the other; ``first`` marks where a text starts.
    The run is folded into columns: what each column does to any entry state is found for all
    columns at once, then their entry states, then the states inside them.
    """
    n, k = seen.shape
    rows = max(1, int(np.ceil(np.sqrt(n))))
    columns = -(-n // rows)
    pad = np.ones((rows * columns, k))
    pad[:n] = seen
    fresh = np.ones(rows * columns, bool)  # the padding starts anew, so it says nothing about the words before
    fresh[:n] = first
    seen_at = pad.reshape(columns, rows, k).transpose(1, 0, 2)
    fresh_at = fresh.reshape(columns, rows).T

    def advance(state: np.ndarray, row: int) -> np.ndarray:
        onward = state @ step
        new = fresh_at[row]
        onward[new] = state[new].sum(axis=-1, keepdims=True) * start
        return onward * (seen_at[row] if state.ndim == 2 else seen_at[row][:, None, :])

    through = np.tile(np.eye(k), (columns, 1, 1))
    for row in range(rows):
        through = advance(through, row)
        through /= through.max(axis=(1, 2), keepdims=True)
    entry, exit_ = np.full((columns, k), 1 / k), np.full((columns, k), 1.0)
    for c in range(1, columns):
        entry[c] = entry[c - 1] @ through[c - 1]
        entry[c] /= entry[c].sum()
        exit_[-c - 1] = through[-c] @ exit_[-c]
        exit_[-c - 1] /= exit_[-c - 1].max()

    ahead, behind = np.empty((rows, columns, k)), np.empty((rows, columns, k))
    state = entry
    for row in range(rows):
        state = advance(state, row)
        ahead[row] = state = state / state.sum(axis=1, keepdims=True)
    state = exit_
    for row in range(rows - 1, -1, -1):
        behind[row] = state
        state = state * seen_at[row]
        new = fresh_at[row]
        state = np.where(new[:, None], (state * start).sum(axis=1, keepdims=True), state @ step.T)
        state = state / state.max(axis=1, keepdims=True)
    flat = lambda x: x.transpose(1, 0, 2).reshape(-1, k)[:n]
    ahead, behind = flat(ahead), flat(behind)
    share = ahead * behind
    share /= share.sum(axis=1, keepdims=True)
    later = (seen * behind)[1:]
    total = np.einsum("ij,ij->i", ahead[:-1] @ step, later)
    on = ~first[1:]
    return share, step * (ahead[:-1][on].T @ (later[on] / total[on, None]))


def train(texts: list[bytes], languages: list[str]) -> Field:
    """Fit a field to short texts of known language by ascent on the likelihood of their labels.

    Feature weights follow the gradient; transitions are scaled by how often they occur against how often the field expects them.
    """
    labels = sorted(set(languages))
    words, numbers, places, _ = numbered_words(pa.array(texts, pa.binary()), _BETWEEN)
    text = np.searchsorted(np.cumsum([len(t) for t in texts]), places, side="right")
    keep = has_letters(words)[numbers] if len(words) else np.zeros(0, bool)
    numbers, text = numbers[keep], text[keep]
    gold = np.array([labels.index(x) for x in languages], np.int64)[text]
    counts = np.zeros((len(words), len(labels)))
    np.add.at(counts, (numbers, gold), 1)
    own = (counts.sum(axis=1) >= LEXICON_COUNT) & (counts.max(axis=1, initial=0) >= LEXICON_SHARE * counts.sum(axis=1))
    field = Field(
        labels, np.zeros((BUCKETS + len(labels), len(labels))), words.filter(pa.array(own)), counts[own].argmax(axis=1) if len(labels) else gold,
        np.full(len(labels), 1 / max(1, len(labels))), np.full((len(labels), len(labels)), 1 / max(1, len(labels))),
    )
    if len(labels) < 2 or not len(numbers):
        return field

    # runs of words, shuffled and joined, so that languages meet
    new_run = np.append(True, np.diff(text) != 0)
    run = np.cumsum(new_run | (np.arange(len(text)) % RUN == 0)) - 1
    order = np.argsort(np.random.default_rng(7).permutation(run[-1] + 1)[run], kind="stable")
    numbers, gold = numbers[order], gold[order]
    first = np.arange(len(numbers)) % (10 * RUN) == 0
    pairs = list(features(words, field.lexicon, field.lexicon_labels))
    truth = np.eye(len(labels))[gold]
    on = ~first[1:]
    changes = np.zeros_like(field.step)
    np.add.at(changes, (gold[:-1][on], gold[1:][on]), 1)
    pace = np.zeros_like(field.weights)
    for _ in range(STEPS):
        share, expected = marginals(field.emissions(words)[numbers], first, field.start, field.step)
        wrong = truth - share
        by_word = np.stack([np.bincount(numbers, wrong[:, k], len(words)) for k in range(len(labels))], axis=1)
        slope = -0.1 * field.weights
        for at, slots in pairs:
            slope += np.stack([np.bincount(slots, by_word[at, k], len(slope)) for k in range(len(labels))], axis=1)
        pace += slope**2
        field.weights += 0.2 * slope / np.sqrt(pace + 1e-9)
        field.step *= ((changes + 1) / (expected + 1)) ** 0.5
    return field


def predict(field: Field, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Label number and mean probability of each text; -1 and 0 without letters."""
    words, numbers, places, _ = numbered_words(texts, _BETWEEN)
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    if not len(words) or not field.labels:
        return best, score
    ends = np.cumsum(pc.binary_length(texts.fill_null(b"")).to_numpy())
    keep = has_letters(words)[numbers]
    numbers, text = numbers[keep], np.searchsorted(ends, places[keep], side="right")
    if len(numbers):
        first = np.append(True, np.diff(text) != 0)
        share, _ = marginals(field.emissions(words)[numbers], first, field.start, field.step)
        starts = np.flatnonzero(first)
        mean = np.add.reduceat(share, starts) / np.diff(np.append(starts, len(text)))[:, None]
        best[text[starts]], score[text[starts]] = mean.argmax(axis=1), np.minimum(mean.max(axis=1), 1.0)
    return best, score


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def sample_texts(docs: DataFrame, per_language: int = SAMPLE) -> tuple[list[bytes], list[str]]:
    """At most ``per_language`` stretches of text for each language, chosen by the hash of their ids."""
    key = F.xxhash64("doc_id", F.lit(7))
    order = Window.partitionBy("lang").orderBy("key", "doc_id")
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", key.alias("key"))
    chosen = known.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("doc_id", "lang").distinct()
    words = F.split("text", r"[\x20\x09-\x0D]+")
    begin = 1 + F.pmod(key, F.greatest(F.size(words) - STRETCH + 1, F.lit(1)))
    part = F.array_join(F.slice(words, begin.cast("int"), STRETCH), " ").cast("binary")
    rows = docs.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").where("text is not null").select("lang", part.alias("text"))
    found = sorted((r["lang"], bytes(r["text"])) for r in rows.distinct().collect())
    return [t for _, t in found], [lang for lang, _ in found]


def _label(field):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*field.value.labels, UNKNOWN])
        for whole in batches:
            size = np.cumsum(pc.binary_length(whole.column(2)).fill_null(0).to_numpy())
            cuts = [0, *(np.flatnonzero(np.diff(size // SHARD)) + 1).tolist(), len(whole)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                part = whole.slice(a, b - a)
                best, score = predict(field.value, part.column(2))
                pred = names.take(pa.array(np.where(best < 0, len(names) - 1, best)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pred, pa.array(score)], ["doc_id", "held_out", "lang_pred", "score"])

    return label


def identify(docs: DataFrame) -> DataFrame:
    """Predict the language of every text: ``doc_id, held_out, lang_pred, score``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. A document is held out of the training if the
    CRC-32 of its id, as text, leaves 2 when divided by four; those without a language
    teach nothing either. ``score`` is the mean probability of the predicted language over the words.
    Texts that are null or have no letters get ``und`` and 0, and so do all if nothing can be learned.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _held_out().alias("held_out"), F.col("text").cast("string").alias("text"), "lang")
    field = train(*sample_texts(rows.where("not held_out")))
    shared = docs.sparkSession.sparkContext.broadcast(field)
    texts = rows.select("doc_id", "held_out", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_label(shared), "doc_id long, held_out boolean, lang_pred string, score double")
