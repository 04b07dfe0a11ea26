"""Ranks after changes against a dense linear solve, on a small random graph made up here."""

import random

import numpy as np
import pytest

from linkgraph.operators import rank_update as RU
from linkgraph.operators.rank import materialize_keyed

LISTS = "page string, outlinks array<string>"
DAMPING = 0.5  # needs fewer rounds than the usual 0.85


def solve(lists):
    pages = sorted(p for p, links in lists.items() if links)
    at = {p: i for i, p in enumerate(pages)}
    m = np.zeros((len(pages), len(pages)))
    for p in pages:
        for q in lists[p]:
            if q in at:
                m[at[q], at[p]] += DAMPING / len(lists[p])
    return dict(zip(pages, np.linalg.solve(np.eye(len(pages)) - m, np.full(len(pages), (1 - DAMPING) / len(pages)))))


def close(state, shares, lists):
    got = {r["page"]: r["rank"] for r in RU.ranks(state, shares, DAMPING).collect()}
    want = solve(lists)
    assert got.keys() == want.keys()
    assert max(abs(got[p] / want[p] - 1) for p in want) < 1e-6
    assert min(got.values()) >= (1 - DAMPING) / len(got)


@pytest.fixture(scope="module")
def graph():
    rng = random.Random(8)
    pages = [f"p{i}" for i in range(60)]
    target = lambda: rng.choice([*pages[:3], *pages, "red", "later"])
    return {p: [target() for _ in range(rng.choice([1, 2, 5, 9]))] for p in pages}


def test_updates_in_batches_equal_the_new_graph(spark, graph):
    frame = lambda lists: spark.createDataFrame(list(lists.items()), LISTS)
    shares = materialize_keyed(RU.link_shares(frame(graph)), "page")
    state = RU.rank_scores(shares, DAMPING)
    close(state, shares, graph)
    first = {"p1": [], "later": ["p2", "p2", "new"], "p9": ["p9"]}
    second = {"new": ["p1", "later"], "p1": ["red", "p4"], "p5": [], "absent": []}
    for changes in (first, second):
        state, shares = RU.update_scores(state, shares, frame(changes), DAMPING)
        graph = graph | changes
        close(state, shares, graph)


def test_a_change_reaches_only_pages_that_feel_it(spark):
    chain = {f"a{i}": [f"a{i + 1}"] for i in range(5)} | {f"b{i}": [f"b{(i + 1) % 9}"] for i in range(9)}
    shares = materialize_keyed(RU.link_shares(spark.createDataFrame(list(chain.items()), LISTS)), "page")
    moved = RU.settle(spark.createDataFrame([("a3", 0.0, 1.0)], "page string, score double, rest double"), shares)
    assert {r["page"] for r in moved.collect()} == {"a3", "a4", "a5"}


def test_names_keep_their_numbers_when_changes_add_some(spark):
    frame = lambda lists: spark.createDataFrame(list(lists.items()), LISTS)
    ids = RU.numbers(frame({"a": ["b", "b", "red"], "b": ["a"]}))
    changes = frame({"a": [], "new": ["a", "later", "a"]})
    more = RU.numbers(changes, ids)
    before, after = ({r["page"]: r["id"] for r in x.collect()} for x in (ids, more))
    assert before.keys() == {"a", "b", "red"} and after.keys() == before.keys() | {"new", "later"}
    assert before.items() <= after.items() and len(set(after.values())) == 5
    lists = {r["page"]: sorted(r["outlinks"]) for r in RU.numbered(changes, more).collect()}
    assert lists == {after["a"]: [], after["new"]: sorted([after["a"], after["later"], after["a"]])}


def test_numbered_pages_are_ranked_by_number(spark):
    lists = spark.createDataFrame([("a", ["b"]), ("b", ["a", "c"])], LISTS)
    shares = RU.link_shares(RU.numbered(lists, RU.numbers(lists)))
    state = RU.rank_scores(materialize_keyed(shares, "page"), DAMPING)
    assert dict(state.dtypes)["page"] == "bigint"


def test_no_changes_and_no_graph(spark):
    empty = spark.createDataFrame([], LISTS)
    shares = RU.link_shares(empty)
    state, shares = RU.update_scores(RU.rank_scores(shares), shares, empty)
    assert RU.ranks(state, shares).collect() == []
