"""Ranking queries over the dump's link graph (damping 0.85, start 1/N, 8 rounds)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rank as R
from ..operators import redirects as RD
from ..operators import report as O
from ..session import materialize
from . import tables as T
from .rank_job import rank_edges, reports_table

QUANTILES = [0.5, 0.9, 0.99, 0.999]


def _run(spark: SparkSession, folder: str, snapshots) -> tuple[R.PreparedGraph, dict, DataFrame]:
    edges = T.dump_edges(spark, folder)
    graph = R.prepare_from_edges(edges)
    snapshots = list(snapshots)
    return graph, R.iterate(graph, max(snapshots), R.DEFAULT_DAMPING, snapshots), edges


def published_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The job's reports after rounds 1 and 8: ``iteration, page, rank``.

    Pages with rank >= 5/N, one page per 32-bit rank value (the smallest).
    Reads the chunked dump directly; :mod:`linkgraph.plans.rank_job` runs the
    same ranking over dump files and writes its outputs.
    """
    return reports_table(rank_edges(T.dump_edges(spark, folder)))


def rank_iterate(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex with its rank after round 8 and its sorted link list."""
    graph, snaps, _ = _run(spark, folder, [8])
    adjacency = R.adjacency_from_pairs(graph.pairs)
    return snaps[8].join(adjacency, "page").select("page", "rank", "outlinks")


def rank_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of every vertex after each round 0 through 8."""
    _, snaps, _ = _run(spark, folder, range(0, 9))
    return R.snapshots_table(snaps)


def rank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total rank kept after each round 0 through 8 (leaks to non-vertices)."""
    graph, snaps, _ = _run(spark, folder, range(0, 9))
    if graph.n == 0:
        return spark.createDataFrame([], "iteration int, n bigint, total double")
    return R.snapshots_table(snaps).groupBy("iteration").agg(
        F.lit(graph.n).cast("bigint").alias("n"), F.sum("rank").alias("total")
    )


def rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank after round 1 against rank after round 8, per vertex."""
    _, snaps, _ = _run(spark, folder, [1, 8])
    r1 = snaps[1].withColumnRenamed("rank", "rank_round1")
    r8 = snaps[8].withColumnRenamed("rank", "rank_round8")
    return r1.join(r8, "page").select(
        "page", "rank_round1", "rank_round8",
        (F.col("rank_round8") - F.col("rank_round1")).alias("change"),
    )


def report_churn(spark: SparkSession, folder: str, factor: float = O.DEFAULT_FACTOR) -> DataFrame:
    """Pages that pass the ``factor / N`` threshold after round 1 or round 8."""
    graph, snaps, _ = _run(spark, folder, [1, 8])
    if graph.n == 0:
        return spark.createDataFrame(
            [], "page string, in_round1 boolean, in_round8 boolean, rank_round1 double, rank_round8 double"
        )
    limit = factor / graph.n
    r1 = snaps[1].withColumnRenamed("rank", "rank_round1")
    r8 = snaps[8].withColumnRenamed("rank", "rank_round8")
    both = r1.join(r8, "page").select(
        "page",
        (F.col("rank_round1") >= limit).alias("in_round1"),
        (F.col("rank_round8") >= limit).alias("in_round8"),
        "rank_round1",
        "rank_round8",
    )
    return both.filter(F.col("in_round1") | F.col("in_round8"))


def rank_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """How much the ranks still move in each round 1 through 8.

    ``max_change`` is the largest and ``total_change`` the summed absolute change
    of a vertex's rank from the round before; they show how many rounds a
    dump needs. Consecutive rounds share their partitioning, so each
    comparison is a join without a shuffle.
    """
    _, snaps, _ = _run(spark, folder, range(0, 9))
    frames = []
    for k in range(1, 9):
        moved = snaps[k].join(snaps[k - 1].withColumnRenamed("rank", "before"), "page")
        change = F.abs(F.col("rank") - F.col("before"))
        frames.append(
            moved.agg(F.max(change).alias("max_change"), F.sum(change).alias("total_change")).select(
                F.lit(k).cast("int").alias("iteration"), "max_change", "total_change"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _micro_order():
    return [F.desc("rank_micro"), F.asc("page")]


def positions(edges: DataFrame) -> DataFrame:
    """All vertices of an edge list ordered by round-8 rank: ``position, page, rank, rank_micro``."""
    graph = R.prepare_from_edges(edges)
    ranks = R.iterate(graph)[R.DEFAULT_ITERATIONS]
    keyed = ranks.withColumn("rank_micro", O.rank_micro(F.col("rank"), graph.n))
    return O.with_positions(keyed, _micro_order()).select("position", "page", "rank", "rank_micro")


def rank_positions(spark: SparkSession, folder: str) -> DataFrame:
    """All vertices ordered by round-8 rank with gap-free positions 1..N."""
    return positions(T.dump_edges(spark, folder))


def top_ranked_pages(spark: SparkSession, folder: str, k: int = O.DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` highest-ranked vertices after round 8."""
    graph, snaps, _ = _run(spark, folder, [8])
    keyed = snaps[8].withColumn("rank_micro", O.rank_micro(F.col("rank"), graph.n))
    return O.top_k(keyed, _micro_order(), k).select("position", "page", "rank")


def lost_rank_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Rank that each non-vertex target absorbs in the round producing round 8."""
    graph, snaps, _ = _run(spark, folder, [7])
    r7 = snaps[7].withColumnRenamed("page", "src")
    # shares are summed first, so a popular target is one row when vertices are taken out
    return (
        graph.pairs.join(graph.degrees.withColumnRenamed("page", "src"), "src")
        .join(r7, "src")
        .groupBy(F.col("dst").alias("page"))
        .agg(F.sum(F.col("rank") * F.col("m") / F.col("deg")).alias("lost"))
        .join(graph.vertices.select("page"), "page", "left_anti")
    )


def rank_fixed_point(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks iterated until stable (within 1e-9 relative per round)."""
    graph = R.prepare_from_edges(T.dump_edges(spark, folder))
    return R.iterate_to_fixed_point(graph, R.DEFAULT_DAMPING, tolerance=1e-9)


def approx_rank_fixed_point(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap fixed-point estimate: stop once no rank moves by more than 1% of
    ``max(rank, 1/N)`` in a round.

    What remains is then about 1% * d / (1 - d), under 6% of each rank above
    1/N and under 0.06/N for the rest: inside 10% for pages at or above 5/N,
    and below 5.5/N for the others.
    """
    graph = R.prepare_from_edges(T.dump_edges(spark, folder))
    return R.iterate_to_fixed_point(
        graph, R.DEFAULT_DAMPING, tolerance=1e-2, check_every=2, floor_factor=1.0
    )


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 and 0.999 of the round-8 ranks (rank error under 0.01%)."""
    _, snaps, _ = _run(spark, folder, [8])
    qs = snaps[8].agg(F.percentile_approx("rank", QUANTILES, 10000).alias("r"))
    return qs.select(
        F.posexplode("r").alias("i", "rank")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        "rank",
    )


def rank_resolved_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks with redirects resolved: ``page, rank, redirects``.

    Links to an alternative name count for the page it leads to; ``redirects``
    is the number of names that lead there.
    """
    texts = materialize(RD.page_links(T.dump_articles(spark, folder)))
    redirects = materialize(RD.redirect_pages(texts))
    ends = RD.redirect_ends(redirects)
    ranks = R.iterate(R.prepare_from_edges(RD.resolved_edges(texts, redirects, ends)))[R.DEFAULT_ITERATIONS]
    names = ends.groupBy(F.col("target").alias("page")).agg(F.count("*").alias("redirects"))
    return ranks.join(names, "page", "left").select("page", "rank", F.coalesce("redirects", F.lit(0)).cast("long").alias("redirects"))
