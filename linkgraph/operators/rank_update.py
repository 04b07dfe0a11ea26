"""Ranks that are kept up to date: changes spread from the pages that changed, not through the whole graph.

Ranks are stored as ``score = N * rank``, which solves ``score(v) = (1 - d) * [v is a vertex] + d * sum of
shares`` and so doesn't depend on N. Link targets that are no vertices have a score too, which
is passed on to nobody; it is ready should they become vertices.

Each page also keeps ``rest``, by how much its score still misses the equation. A page passes
its rest on only while it exceeds ``tolerance * (1 - d)``. Since scores are sums of what such restarts spread, none
is then off by more than ``tolerance`` of itself. New link lists change the rests of
the old and new targets only, and from there work goes on as far as the changes are felt.

Pages can be names or numbers. Every round moves them, so :func:`numbers` and :func:`numbered` are worth it for
larger graphs. Changes add numbers for new names only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, store
from .rank import DEFAULT_DAMPING, materialize_keyed, materialize_round

TOLERANCE = 2e-7
#: Rounds planned at once; each costs one exchange of partial sums.
ROUNDS = 4


def numbers(lists: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Numbers ``page, id`` for all pages and targets of the link lists ``page, outlinks``; those in ``known`` keep theirs."""
    names = lists.select(F.explode(F.array_append("outlinks", F.col("page"))).alias("page")).distinct()
    if known is None:
        return store(names.select("page", F.monotonically_increasing_id().alias("id")))
    first = known.agg(F.coalesce(F.max("id") + 1, F.lit(0))).first()[0]
    new = names.join(known, "page", "left_anti").select("page", (F.monotonically_increasing_id() + first).alias("id"))
    return known.unionByName(store(new))


def numbered(lists: DataFrame, ids: DataFrame) -> DataFrame:
    """Link lists ``page, outlinks`` with numbers in place of names; an empty list stays."""
    links = lists.select("page", F.explode_outer("outlinks").alias("dst"))
    counts = links.groupBy("page", "dst").agg(F.count("*").cast("int").alias("n"))
    targets = counts.join(ids.toDF("dst", "to"), "dst", "left").join(ids, "page")
    repeated = F.when(F.col("to").isNotNull(), F.array_repeat("to", F.col("n")))
    return targets.groupBy(F.col("id").alias("page")).agg(F.flatten(F.collect_list(repeated)).alias("outlinks"))


def link_shares(adjacency: DataFrame) -> DataFrame:
    """Link lists ``page, outlinks`` as ``page, shares``: each target with its part of the page's links."""
    links = adjacency.select("page", F.size("outlinks").alias("all"), F.explode("outlinks").alias("dst"))
    counts = links.groupBy("page", "all", "dst").agg(F.count("*").alias("n"))
    return counts.groupBy("page").agg(F.collect_list(F.struct("dst", (F.col("n") / F.col("all")).alias("share"))).alias("shares"))


def _rows(page: Column | str, score: Column, rest: Column) -> Column:
    page = F.col(page) if isinstance(page, str) else page
    return F.struct(page.alias("page"), score.cast("double").alias("score"), rest.cast("double").alias("rest"))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("page").agg(F.sum("score").alias("score"), F.sum("rest").alias("rest"))


def settle(state: DataFrame, shares: DataFrame, damping: float = DEFAULT_DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Pass rests on until none is too large: ``page, score, rest``, for all pages reached.

    ``shares`` is best stored partitioned on ``page``; then only the sums move in a round. The state is hashed, so
    that the much larger link lists need not be sorted.
    """
    large = lambda: F.abs("rest") > tolerance * (1 - damping)
    passed = F.when(large(), F.col("rest")).otherwise(0.0)
    own = F.array(F.struct(F.col("page").alias("dst"), F.lit(None).cast("double").alias("share")))
    ends = F.when(large() & F.col("shares").isNotNull(), F.concat(own, F.col("shares"))).otherwise(own)
    stays = F.col("share").isNull()
    score = F.when(stays, F.col("score") + passed).otherwise(0.0).alias("score")
    rest = F.when(stays, F.col("rest") - passed).otherwise(damping * F.col("share") * F.col("rest")).alias("rest")
    while state.where(large()).limit(1).count():
        for _ in range(ROUNDS):
            # an outer inline, since Spark would build the lists twice to filter empty ones
            links = state.hint("shuffle_hash").join(shares, "page", "left").select("score", "rest", F.inline_outer(ends))
            state = _summed(links.select(F.col("dst").alias("page"), score, rest))
        state = materialize_round(state)
    return state


def rank_scores(shares: DataFrame, damping: float = DEFAULT_DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Scores of a whole graph given as :func:`link_shares`: ``page, score, rest``."""
    start = materialize_keyed(shares.select(F.inline(F.array(_rows("page", F.lit(0.0), F.lit(1 - damping))))), "page")
    return settle(start, shares, damping, tolerance)


def update_scores(
    state: DataFrame, shares: DataFrame, changes: DataFrame, damping: float = DEFAULT_DAMPING, tolerance: float = TOLERANCE
) -> tuple[DataFrame, DataFrame]:
    """Bring stored scores up to date with the new link lists of some pages.

    ``changes`` holds ``page, outlinks``, one row per changed page, with an empty list if it has no links any
    more. Returns the new scores and the new shares, both stored.
    """
    changed = materialize(changes.select("page"))
    new = materialize(link_shares(changes))
    old = shares.join(changed, "page", "left_semi")
    scores = changed.join(state, "page", "left").select("page", F.coalesce("score", F.lit(0.0)).alias("score"))

    def effect(lists: DataFrame, sign: float) -> DataFrame:
        """What these lists add to the rests of their pages and targets, or take away."""
        onward = F.transform("shares", lambda x: _rows(x["dst"], F.lit(0.0), sign * damping * x["share"] * F.col("score")))
        return lists.join(scores, "page").select(F.inline(F.concat(F.array(_rows("page", F.lit(0.0), F.lit(sign * (1 - damping)))), onward)))

    shares = materialize_keyed(shares.join(changed, "page", "left_anti").unionByName(new), "page")
    open_ = materialize_keyed(_summed(effect(old, -1.0).unionByName(effect(new, 1.0))), "page")
    large = F.abs("rest") > tolerance * (1 - damping)
    while open_.limit(1).count():
        whole = materialize_round(_summed(state.unionByName(settle(open_, shares, damping, tolerance))))
        # small rests can add up to a large one, which is then passed on too
        open_ = whole.where(large).withColumn("score", F.lit(0.0))
        state = whole.withColumn("rest", F.when(large, 0.0).otherwise(F.col("rest")))
    return state, shares


def ranks(state: DataFrame, shares: DataFrame, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """``page, rank`` of the vertices."""
    n = shares.count()
    rank = F.greatest(F.col("score"), F.lit(1 - damping)) / max(1, n)
    return state.join(shares.select("page"), "page", "left_semi").select("page", rank.alias("rank"))
