"""Queries without reference SQL, checked against exact or brute-force results."""

import os

import numpy as np
import pytest

from linkgraph.operators import rank as R
from linkgraph.plans import dump_queries as DQ
from linkgraph.plans import dump_rank_queries as RQ
from linkgraph.plans.dump_rank_sql import RANKED
from linkgraph.plans.dump_sql import EXTRACTION_CTES
from linkgraph.streaming import queries as STQ

from .compare import duck


def fixed_point_direct(pairs, damping=0.85):
    """Solve r = d * M r + (1 - d) / N exactly with a dense linear system."""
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
    r = np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))
    return dict(zip(sources, r))


def test_fixed_point_and_its_estimate(spark):
    rng = np.random.default_rng(7)
    pages = [f"p{i}" for i in range(60)]
    targets = [int(j) % 70 for j in rng.zipf(1.6, 240)]
    pairs = [
        (pages[i], pages[j] if j < 60 else f"Red{j}")
        for i in range(60) for j in targets[4 * i:4 * i + 4] if j != i
    ]
    pairs += [(p, "Missing") for p in pages[::9]]
    want = fixed_point_direct(pairs)
    graph = R.prepare_from_edges(spark.createDataFrame(pairs, "src string, dst string"))
    exact = {r.page: r.rank for r in R.iterate_to_fixed_point(graph, tolerance=1e-10).collect()}
    assert exact.keys() == want.keys()
    for p, v in want.items():
        assert exact[p] == pytest.approx(v, rel=1e-8)
    est = {
        r.page: r.rank
        for r in R.iterate_to_fixed_point(graph, tolerance=1e-2, check_every=2, floor_factor=1.0).collect()
    }
    n = len(want)
    for p, v in want.items():
        if v >= 5.0 / n:
            assert abs(est[p] - v) <= 0.1 * v
        else:
            assert 0 <= est[p] <= 5.5 / n


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_distinct_targets_estimate(spark, small):
    got = DQ.approx_distinct_targets(spark, small).first()[0]
    _, rows = duck(small, EXTRACTION_CTES + "SELECT count(DISTINCT dst) FROM edges")
    assert got == pytest.approx(rows[0][0], rel=0.05)


def test_heavy_targets_are_exact(spark, small):
    got = sorted(tuple(r) for r in DQ.approx_top_targets(spark, small).collect())
    _, rows = duck(small, EXTRACTION_CTES + """
        SELECT dst, CAST(count(*) AS BIGINT) FROM edges GROUP BY dst
        HAVING count(*) >= 0.01 * (SELECT count(*) FROM edges)""")
    assert got == sorted(rows)
    assert got


def test_rank_quantiles_estimate(spark, small):
    got = {round(r.q, 3): r.rank for r in RQ.approx_rank_quantiles(spark, small).collect()}
    _, rows = duck(small, RANKED + "SELECT rank FROM r8")
    ranks = np.sort(np.array([r[0] for r in rows]))
    for q, v in got.items():
        lo = ranks[max(0, int(np.floor((q - 0.01) * len(ranks))) - 1)]
        hi = ranks[min(len(ranks) - 1, int(np.ceil((q + 0.01) * len(ranks))))]
        assert lo - 1e-15 <= v <= hi + 1e-15, q


def test_daily_contributors_estimate(spark, small):
    got = {r.day: r.contributors for r in STQ.approx_daily_contributors(spark, small).collect()}
    _, rows = duck(small, """
        SELECT CAST(rev_ts AS DATE) AS day, count(DISTINCT contributor) FROM page_edits
        GROUP BY 1""")
    want = dict(rows)
    assert got.keys() == want.keys()
    for day, n in want.items():
        assert got[day] == pytest.approx(n, rel=0.05)


def test_rounds_between_checks_are_not_stored(spark, monkeypatch):
    graph = R.prepare_from_edges(spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "a")], "src string, dst string"))
    stored, store = [], R.materialize_round
    monkeypatch.setattr(R, "materialize_round", lambda df: stored.append(df) or store(df))
    ranks = R.iterate_to_fixed_point(graph, damping=0.5, tolerance=1e-3, check_every=5)
    assert ranks.count() == 3 and len(stored) <= 3
