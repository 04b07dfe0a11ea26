"""Language identification: exact marginals, held-out accuracy and switching texts, all made up here."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from linkgraph.llm import word_languages as wl

SYLLABLES = {"en": "th er ing ou and wh", "de": "sch ung ei ü ß ver", "fr": "eau é ç ou eux ê"}
SCHEMA = "doc_id long, text string, lang string, score string"


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(n))


@pytest.mark.parametrize("n", [1, 2, 7])
def test_marginals_equal_the_sum_over_all_labellings(n):
    rng = np.random.default_rng(n)
    seen, step, start = rng.random((n, 3)), rng.random((3, 3)), rng.random(3)
    first = np.arange(n) % 4 == 0
    share, moves = np.zeros((n, 3)), np.zeros((3, 3))
    total = 0.0
    for labels in itertools.product(range(3), repeat=n):
        p = np.prod([seen[t, x] * (start[x] if first[t] else step[labels[t - 1], x]) for t, x in enumerate(labels)])
        total += p
        for t, x in enumerate(labels):
            share[t, x] += p
            if not first[t]:
                moves[labels[t - 1], x] += p
    got = wl.marginals(seen, first, start, step)
    assert np.allclose(got[0], share / total) and np.allclose(got[1], moves / total)


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, lang, rng.choice([5, 40, 300])), lang, "x") for i, lang in enumerate(rng.choices(list(SYLLABLES), [8, 1, 1], k=900))]
    rows += [(1000, None, "en", ""), (1001, "", None, ""), (1002, " 12 -- — \U0001f600", "de", ""), (None, "theringou", None, "")]
    rows += [rows[0], rows[0]]
    got = wl.identify(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    found = {r["doc_id"]: r for r in got}
    assert len(got) == len(rows)
    held = [(found[i]["lang_pred"], lang) for i, _, lang, _ in rows[:900] if found[i]["held_out"]]
    assert len(held) > 150 and sum(a == b for a, b in held) >= 0.97 * len(held)
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (1000, 1001, 1002))
    assert found[None]["lang_pred"] == "en" and all(0 <= r["score"] <= 1 for r in got)


def test_switches_inside_a_text_are_found():
    rng = random.Random(4)
    langs = [lang for lang in SYLLABLES for _ in range(150)]
    field = wl.train([prose(rng, lang, 60).encode() for lang in langs], langs)
    words = (prose(rng, "en", 30) + " " + prose(rng, "fr", 30)).encode().split()
    share, _ = wl.marginals(field.emissions(pa.array(words, pa.binary())), np.arange(60) == 0, field.start, field.step)
    right = share.argmax(axis=1) == np.repeat([field.labels.index("en"), field.labels.index("fr")], 30)
    assert right.mean() > 0.95 and field.step.diagonal().min() > 2 * field.step[~np.eye(3, dtype=bool)].max()


def test_nothing_to_learn_from(spark):
    rows = [(1, "some words", None, ""), (2, None, "en", "")]
    assert {r["lang_pred"] for r in wl.identify(spark.createDataFrame(rows, SCHEMA)).collect()} == {"und"}
    assert wl.identify(spark.createDataFrame([], SCHEMA)).collect() == []
