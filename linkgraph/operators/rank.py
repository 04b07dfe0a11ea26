"""Damped link ranking over the multigraph.

With ``m(u, v)`` the number of links from ``u`` to ``v`` and ``deg(u)`` all
links of ``u`` (targets that are not vertices included)::

    r0(v)   = 1 / N
    rk+1(v) = d * sum_u m(u, v) * rk(u) / deg(u)  +  (1 - d) / N

Shares sent to targets that are not vertices are lost, so totals can fall below
one. A vertex nothing links to keeps ``(1 - d) / N`` from round 1 on.

Execution plan. The loop-invariant graph is prepared once and materialized:
the link multiplicities ``src, dst, m`` (the only pass over the edge list),
the vertices with their out-degrees, and the weighted edges ``src, dst, w``
with ``w = m / deg`` and only vertex targets. Vertices and weighted edges are
stored hash-partitioned on the page key with ``spark.sql.shuffle.partitions``
partitions, and every round's ranks keep that partitioning, so the join of
ranks with edges never moves an edge: a round shuffles only the per-partition
partial sums of the shares (partial aggregation combines the shares of popular
targets before the exchange). Rounds are cut with ``checkpoint()`` so the plan
never grows and a lost executor only recomputes the current round.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, materialize

DEFAULT_DAMPING = 0.85
DEFAULT_ITERATIONS = 8

_ADAPTIVE = "spark.sql.adaptive.enabled"


def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back (lineage cut)."""
    return materialize(df)


@contextmanager
def _static_planning(spark: SparkSession):
    """Plan without adaptive execution for the duration of the block.

    A checkpoint records the hash partitioning of the plan that computed it
    only when that plan was made statically; an adaptive plan leaves it
    unknown, and every later join on the key would shuffle the table again.
    The setting belongs to the session, so other queries planned on the same
    session during the block are planned statically too.
    """
    old = spark.conf.get(_ADAPTIVE)
    spark.conf.set(_ADAPTIVE, "false")
    try:
        yield
    finally:
        spark.conf.set(_ADAPTIVE, old)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_keyed(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Checkpoint ``df`` hash-partitioned on ``key``, keeping that partitioning known."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    partitions = partitions or shuffle_partitions(spark)
    with _static_planning(spark):
        return df.repartition(partitions, key).checkpoint(eager=True)


def materialize_round(df: DataFrame) -> DataFrame:
    """Checkpoint a round's ranks; they inherit the vertices' partitioning (no shuffle)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    with _static_planning(spark):
        return df.checkpoint(eager=True)


@dataclass
class PreparedGraph:
    """Loop-invariant pieces of a ranking run."""

    vertices: DataFrame  # page                (partitioned on page)
    weights: DataFrame  # src, dst, w          (dst is a vertex; partitioned on src)
    n: int
    degrees: DataFrame | None = None  # page, deg (all link occurrences)
    pairs: DataFrame | None = None  # src, dst, m (every target, vertex or not)
    extra: dict = field(default_factory=dict)


def link_pairs(edges: DataFrame) -> DataFrame:
    """Link multiplicities ``src, dst, m`` of an edge list (repeats folded, none dropped)."""
    return edges.groupBy("src", "dst").agg(F.count("*").cast("bigint").alias("m"))


def adjacency_from_pairs(pairs: DataFrame) -> DataFrame:
    """``page, outlinks`` with every occurrence of every target, sorted."""
    return pairs.groupBy(F.col("src").alias("page")).agg(
        F.sort_array(F.flatten(F.collect_list(F.array_repeat("dst", F.col("m").cast("int"))))).alias(
            "outlinks"
        )
    )


def _weights(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """``src, dst, w`` for vertex targets, stored partitioned on ``src``.

    The semi-join on the target runs adaptively first, against a copy of the
    degrees whose partitioning is unknown, so both sides are shuffled and a
    popular target (a hot key there) is split by adaptive skew handling; only
    then is the result stored by source.
    """
    weights = (
        pairs.join(degrees.select(F.col("page").alias("dst")), "dst", "left_semi")
        .join(degrees.withColumnRenamed("page", "src"), "src")
        .select("src", "dst", (F.col("m") / F.col("deg")).alias("w"))
    )
    return materialize_keyed(_materialize(weights), "src")


def prepare_from_edges(edges: DataFrame) -> PreparedGraph:
    """Vertices, N and weighted vertex-to-vertex edges from an edge list ``src, dst``.

    The edge list is read once: everything else derives from the stored link
    multiplicities.
    """
    pairs = _materialize(link_pairs(edges))
    plain = _materialize(
        pairs.groupBy(F.col("src").alias("page")).agg(F.sum("m").cast("bigint").alias("deg"))
    )
    degrees = materialize_keyed(plain, "page")
    n = degrees.count()
    return PreparedGraph(
        vertices=degrees.select("page"), weights=_weights(pairs, plain), n=n,
        degrees=degrees, pairs=pairs,
    )


def prepare_from_state(state: DataFrame) -> PreparedGraph:
    """Prepare a stored state ``page, rank, outlinks`` (one row per page).

    A page with a null or empty link list is a vertex that sends nothing.
    """
    links = state.filter(F.size(F.coalesce("outlinks", F.array())) > 0).select(
        F.col("page").alias("src"), F.explode("outlinks").alias("dst")
    )
    pairs = _materialize(link_pairs(links))
    plain = _materialize(
        state.select("page", F.coalesce(F.size("outlinks"), F.lit(0)).cast("bigint").alias("deg"))
    )
    degrees = materialize_keyed(plain, "page")
    n = degrees.count()
    return PreparedGraph(
        vertices=degrees.select("page"),
        weights=_weights(pairs, plain),
        n=n, degrees=degrees, pairs=pairs,
    )


def initial_ranks(graph: PreparedGraph) -> DataFrame:
    """Round 0: every vertex at ``1 / N``."""
    if graph.n == 0:
        return graph.vertices.select("page", F.lit(0.0).alias("rank")).limit(0)
    return graph.vertices.select("page", F.lit(1.0 / graph.n).alias("rank"))


def rank_contributions(ranks: DataFrame, weights: DataFrame) -> DataFrame:
    """Messages of one round: ``src, dst, share`` with ``share = rank * m / deg``."""
    return weights.join(ranks.withColumnRenamed("page", "src"), "src").select(
        "src", "dst", (F.col("rank") * F.col("w")).alias("share")
    )


def incoming_rank(contributions: DataFrame) -> DataFrame:
    """Sum of shares per target: ``page, incoming``."""
    return contributions.groupBy(F.col("dst").alias("page")).agg(
        F.sum("share").alias("incoming")
    )


def attach_incoming(adjacency: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every vertex with its link list and incoming share, 0.0 when nothing links to it."""
    return adjacency.join(incoming, "page", "left").select(
        "page", "outlinks", F.coalesce("incoming", F.lit(0.0)).alias("incoming")
    )


def rank_step(ranks: DataFrame, graph: PreparedGraph, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """One synchronous round from ``page, rank`` to ``page, rank``."""
    incoming = incoming_rank(rank_contributions(ranks, graph.weights))
    teleport = (1.0 - damping) / graph.n if graph.n else 0.0
    return graph.vertices.join(incoming, "page", "left").select(
        "page",
        (F.lit(damping) * F.coalesce("incoming", F.lit(0.0)) + F.lit(teleport)).alias("rank"),
    )


def iterate(
    graph: PreparedGraph,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    snapshots=None,
    start: DataFrame | None = None,
) -> dict[int, DataFrame]:
    """Run ``iterations`` rounds; return the materialized ranks after each requested round.

    ``snapshots`` defaults to the last round only. Round 0 (the start state) can
    be requested too. Only the current round and requested snapshots are held.
    """
    wanted = set(snapshots) if snapshots is not None else {iterations}
    if start is not None:
        ranks = materialize_keyed(start.select("page", "rank"), "page")
    else:
        ranks = materialize_round(initial_ranks(graph))
    out: dict[int, DataFrame] = {}
    if 0 in wanted:
        out[0] = ranks
    for k in range(1, iterations + 1):
        ranks = materialize_round(rank_step(ranks, graph, damping))
        if k in wanted:
            out[k] = ranks
    return out


def iterate_with_restart(
    graph: PreparedGraph,
    restart: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Ranks whose restart goes to vertices by weight instead of evenly: ``page, weight, rank``.

    ``restart`` holds ``page, weight``, one row per page; vertices without a row weigh 0.
    Ranks start at the weights.
    """
    weights = materialize_keyed(
        graph.vertices.join(restart, "page", "left").select("page", F.coalesce("weight", F.lit(0.0)).alias("weight")), "page"
    )
    ranks = weights.select("page", F.col("weight").alias("rank"))
    for _ in range(iterations):
        incoming = incoming_rank(rank_contributions(ranks, graph.weights))
        rank = F.lit(damping) * F.coalesce("incoming", F.lit(0.0)) + F.lit(1.0 - damping) * F.col("weight")
        ranks = materialize_round(weights.join(incoming, "page", "left").select("page", rank.alias("rank")))
    return weights.join(ranks, "page")


def iterate_to_fixed_point(
    graph: PreparedGraph,
    damping: float = DEFAULT_DAMPING,
    tolerance: float = 1e-9,
    max_iterations: int = 500,
    check_every: int = 5,
    floor_factor: float = 0.0,
) -> DataFrame:
    """Repeat rounds until no rank moves by more than ``tolerance`` per round.

    A move is measured relative to ``max(rank, floor_factor / N)``: with the
    default floor of 0 every rank must settle to ``tolerance`` relative; a
    floor of 1 asks that for ranks above ``1 / N`` and settles smaller ranks to
    ``tolerance / N`` absolute, which needs far fewer rounds. Moves shrink by
    about ``damping`` per round, so what remains after the last one is about
    ``tolerance * d / (1 - d)`` on the same scale. The check is one small
    aggregate every ``check_every`` rounds; only its maximum reaches the driver.
    Raises ``RuntimeError`` if ranks still move after ``max_iterations`` rounds.
    """
    if not graph.n:
        return materialize_round(initial_ranks(graph))
    floor = floor_factor / graph.n
    pages = _materialize(graph.vertices.select("page", F.monotonically_increasing_id().alias("id")))
    links = _numbered_links(pages, graph.weights)
    ranks = links.select("id", F.lit(1.0 / graph.n).alias("rank"))
    done = 0
    while done < max_iterations:
        rounds = min(check_every, max_iterations - done)
        for _ in range(rounds):
            ranks = _numbered_step(ranks, links, damping, (1.0 - damping) / graph.n)
        ranks, done = materialize_round(ranks), done + rounds
        move = F.abs(F.col("rank") - F.col("old")) / F.greatest(F.col("rank"), F.lit(floor))
        if ranks.agg(F.max(move)).first()[0] <= tolerance:
            return pages.join(ranks, "id").select("page", "rank")
    raise RuntimeError(f"ranks still move by more than {tolerance} a round after {max_iterations} rounds")


def _numbered_links(pages: DataFrame, weights: DataFrame) -> DataFrame:
    """``id, links`` for every vertex, with numbers in place of names: each target ``id`` and its weight ``w``."""
    ends = {end: pages.select(F.col("page").alias(end), F.col("id").alias(f"{end}_id")) for end in ("src", "dst")}
    numbered = weights.join(ends["dst"], "dst").join(ends["src"], "src")
    lists = numbered.groupBy(F.col("src_id").alias("id")).agg(F.collect_list(F.struct(F.col("dst_id").alias("id"), "w")).alias("links"))
    every = pages.select("id").join(lists, "id", "left")
    return materialize_keyed(every.select("id", F.coalesce("links", F.array().cast("array<struct<id:bigint,w:double>>")).alias("links")), "id")


def _numbered_step(ranks: DataFrame, links: DataFrame, damping: float, restart: float) -> DataFrame:
    """One round over :func:`_numbered_links`: ``id, rank, old``, with the rank before the round in ``old``.

    Ranks are hashed, so that the much larger link lists need not be sorted.
    """
    row = lambda page, rank, old: F.struct(page.alias("id"), rank.alias("rank"), old.alias("old"))
    own = F.array(row(F.col("id"), F.lit(restart), F.col("rank")))
    shares = F.transform("links", lambda x: row(x["id"], damping * x["w"] * F.col("rank"), F.lit(0.0)))
    sent = links.join(ranks.select("id", "rank").hint("shuffle_hash"), "id").select(F.inline(F.concat(own, shares)))
    return sent.groupBy("id").agg(F.sum("rank").alias("rank"), F.sum("old").alias("old"))


def snapshots_table(snaps: dict[int, DataFrame]) -> DataFrame:
    """Union of snapshot frames as ``iteration, page, rank``."""
    frames = [
        df.select(F.lit(k).cast("int").alias("iteration"), "page", "rank")
        for k, df in sorted(snaps.items())
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def empty_ranks(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "page string, rank double")
