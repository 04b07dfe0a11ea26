"""Collocations against a plain count on small texts made up here."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkgraph.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def plain(rows, least, share, top):
    counts, sizes = {}, Counter()
    for _, text, lang, *_ in rows:
        f = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            f.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        found = []
        for p, a in candidates.items():
            if p in inside and 100 * inside[p] >= share * a:
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_same_phrases_as_a_plain_count(spark, monkeypatch, top):
    monkeypatch.setattr(phrases, "RANGE", 5000)
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "New", "york", "é", "É", "日本", "a#b", "x y", "\U0001f600", "￮", "in", "to"]
    sentence = lambda: " ".join(rng.choices(vocabulary, [9, 3, 6] + [1] * 11, k=rng.randint(0, 12))) + rng.choice([". ", ",", "\n", "\r\n", "\t", "!? "])
    rows = [(i, "".join(sentence() for _ in range(rng.randint(0, 9))), rng.choice(["en", "en", "de", None]), "x", 1) for i in range(300)]
    rows += [(400, None, "en", "", 0), (401, "", "fr", "", 0), (402, " .\n", "fr", "", 0), *rows[:40]]
    rows += [(500 + i, "once upon a time there was " * 3, "en", "copy", 0) for i in range(20)]
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), 8, 80, top)
    assert sorted(map(tuple, got.collect())) == plain(rows, 8, 80, top)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_automata_keep_their_weights_when_packed_and_united():
    texts = [b"a b a b c", b"b a b", b"", None, b"c"]
    parts = [phrases.read_texts(pa.array([t], pa.binary())) for t in texts]
    built = [phrases.build(w, r, np.ones(len(r), np.int64)) for w, r in parts]
    both = phrases.unite([phrases.unpack(phrases.pack(a)) for a in built])
    found = {w: int(n) for level, sums in enumerate(both.prefix_sums()) for w, n in zip(both.spell(level, np.arange(len(sums))).to_pylist(), sums)}
    assert found[b"a b"] == 3 and found[b"b a b"] == 2 and found[b"c"] == 2 and found[b"a b a b"] == 1 and b"b c" in found and b"c b" not in found
