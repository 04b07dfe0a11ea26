"""Damped ranking on small graphs: ties, threshold, stored rows without links, empty input,
and properties checked against a direct computation."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkgraph.operators import rank as R
from linkgraph.operators import report as O
from linkgraph.plans import stored_jobs as J


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def ranks_of(df):
    return {r["page"]: r["rank"] for r in df.collect()}


def tied_hubs(spark):
    leaves = [f"L{i:02d}" for i in range(1, 19)]
    pairs = [(leaf, h) for leaf in leaves for h in ("H1", "H2")] + [("H1", "H2"), ("H2", "H1")]
    return edges_df(spark, pairs)


def test_tied_hubs(spark):
    graph = R.prepare_from_edges(tied_hubs(spark))
    assert graph.n == 20
    snaps = R.iterate(graph, 8, snapshots=[1, 8])
    for k in (1, 8):
        got = ranks_of(snaps[k])
        assert got["H1"] == pytest.approx(0.4325) and got["H2"] == pytest.approx(0.4325)
        assert got["L05"] == pytest.approx(0.0075)
        kept = O.filter_by_rank(snaps[k], graph.n)
        assert sorted(r.page for r in kept.collect()) == ["H1", "H2"]
        assert [r.page for r in O.one_per_rank(kept).collect()] == ["H1"]


def test_star(spark):
    leaves = [f"L{i:02d}" for i in range(1, 10)]
    graph = R.prepare_from_edges(edges_df(spark, [(x, "H") for x in leaves] + [("H", x) for x in leaves]))
    snaps = R.iterate(graph, 8, snapshots=[1, 2, 8])
    assert ranks_of(snaps[1])["H"] == pytest.approx(0.78)
    assert ranks_of(snaps[2])["H"] == pytest.approx(0.202)
    assert ranks_of(snaps[8])["H"] == pytest.approx(0.3674088881, abs=1e-9)
    assert [r.page for r in O.filter_by_rank(snaps[1], 10).collect()] == ["H"]
    assert O.filter_by_rank(snaps[8], 10).count() == 0
    for k in (1, 2, 8):
        assert snaps[k].agg(F.sum("rank")).first()[0] == pytest.approx(1.0)


def test_stored_row_without_links(spark):
    lines = spark.createDataFrame([("A\t0.5\tB",), ("B\t0.5",)], "line string")
    state = J.state_from_lines(lines)
    graph = R.prepare_from_state(state)
    assert graph.n == 2
    snaps = R.iterate(graph, 2, snapshots=[1, 2], start=state.select("page", "rank"))
    assert ranks_of(snaps[1]) == pytest.approx({"A": 0.075, "B": 0.5})
    assert ranks_of(snaps[2]) == pytest.approx({"A": 0.075, "B": 0.13875})


def test_threshold_is_inclusive(spark):
    ranks = spark.createDataFrame([("X", 0.5), ("Y", 0.4999)], "page string, rank double")
    assert [r.page for r in O.filter_by_rank(ranks, 10).collect()] == ["X"]


def test_empty_graph(spark):
    graph = R.prepare_from_edges(edges_df(spark, []))
    assert graph.n == 0
    snaps = R.iterate(graph, 8, snapshots=[1, 8])
    assert snaps[1].count() == 0 and snaps[8].count() == 0
    assert O.filter_by_rank(snaps[8], graph.n).count() == 0


def test_resume_equals_uninterrupted_run(spark, tmp_out):
    pairs = [("A", "B"), ("A", "B"), ("A", "C_c"), ("A", "Missing"), ("B", "A"), ("B", "D"),
             ("C_c", "A"), ("C_c", "C_c"), ("E", "A")]
    graph = R.prepare_from_edges(edges_df(spark, pairs))
    snaps = R.iterate(graph, 8, snapshots=[3, 8])
    adjacency = R.adjacency_from_pairs(graph.pairs)
    state3 = snaps[3].join(adjacency, "page")
    from linkgraph.sinks import text as S

    S.write_rank_state(state3, f"{tmp_out}/run3")
    lines = spark.read.text(f"{tmp_out}/run3").withColumnRenamed("value", "line")
    res = J.resume(spark, lines, f"{tmp_out}/resumed", start_round=3, end_round=8)
    assert res.last_round == 8
    got = ranks_of(res.state)
    want = ranks_of(snaps[8])
    assert got.keys() == want.keys()
    for p in want:
        assert got[p] == pytest.approx(want[p], rel=1e-6)  # stored ranks are decimal text
    # a second call finds round 8 finished and does no work
    again = J.resume(spark, lines, f"{tmp_out}/resumed", start_round=3, end_round=8)
    assert ranks_of(again.state) == pytest.approx(got, rel=1e-12)


def direct_ranks(pairs, rounds, damping=0.85):
    """Ranks computed directly with dense matrices, for comparison."""
    sources = sorted({s for s, _ in pairs})
    index = {p: i for i, p in enumerate(sources)}
    n = len(sources)
    deg = np.zeros(n)
    for s, _ in pairs:
        deg[index[s]] += 1
    m = np.zeros((n, n))
    for s, d in pairs:
        if d in index:
            m[index[d], index[s]] += 1.0 / deg[index[s]]
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        r = damping * m @ r + (1 - damping) / n
    return dict(zip(sources, r))


names = st.sampled_from([f"p{i}" for i in range(12)] + ["q_x", "Zz"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(names, names), min_size=1, max_size=40))
def test_matches_direct_computation(spark, pairs):
    graph = R.prepare_from_edges(edges_df(spark, pairs))
    snaps = R.iterate(graph, 8, snapshots=[8])
    got = ranks_of(snaps[8])
    want = direct_ranks(pairs, 8)
    assert got.keys() == want.keys()
    n = len(want)
    for p, v in want.items():
        assert got[p] == pytest.approx(v, rel=1e-9, abs=1e-15)
        assert got[p] >= 0.15 / n - 1e-15
    total = sum(got.values())
    assert total <= 1 + 1e-9
    if all(d in want for _, d in pairs):
        assert total == pytest.approx(1.0)


def test_partitioning_does_not_matter(spark):
    pairs = [(f"p{i % 17}", f"p{(i * 7) % 23}") for i in range(300)]
    base = ranks_of(R.iterate(R.prepare_from_edges(edges_df(spark, pairs)), 8)[8])
    shuffled = edges_df(spark, list(reversed(pairs))).repartition(5)
    other = ranks_of(R.iterate(R.prepare_from_edges(shuffled), 8)[8])
    assert other == pytest.approx(base, rel=1e-12)


def test_positions_are_gap_free(spark):
    ranks = spark.createDataFrame(
        [(f"p{i:03d}", float(i % 13)) for i in range(200)], "page string, rank double"
    ).repartition(7)
    got = O.with_positions(ranks, [F.desc("rank"), F.asc("page")]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 201))
    want = sorted(((r, p) for p, r in ((f"p{i:03d}", float(i % 13)) for i in range(200))),
                  key=lambda t: (-t[0], t[1]))
    assert [r.page for r in got] == [p for _, p in want]
