"""Pages scored as authorities, which good overviews link to, and as hubs, the overviews that link to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import spread as S
from .rank import materialize_keyed, materialize_round

ROUNDS = 8


def _scaled(scores: DataFrame) -> Column:
    """``value`` divided by the root of the sum of all squares."""
    total = scores.agg(F.sum(F.col("value") * F.col("value"))).first()[0]
    return F.col("value") / F.lit(total**0.5 if total else 1.0)


def hubs_and_authorities(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``page, authority, hub`` of every vertex of an edge list ``src, dst`` after some rounds.

    In a round, a vertex's authority becomes the sum of the hub scores of the vertices that link to it, then its
    hub score the sum of the authorities it links to. Repeated links and self-links count once per
    occurrence, links to pages that are no vertices don't count. The squares of each score sum to 1, unless
    no vertex links to a vertex; then all scores are 0.
    """
    vertices, pairs = S.numbered(edges)
    forward, backward = S.links(pairs), S.links(pairs, backwards=True)

    def step(scores: DataFrame, along: S.Links) -> DataFrame:
        sums = materialize_round(S.send(scores, along).groupBy("id").agg(F.sum(F.col("value") * F.col("m")).alias("value")))
        return sums.select("id", _scaled(sums).alias("value"))

    hub = authority = materialize_keyed(vertices.select("id", F.lit(1.0).alias("value")), "id")
    for _ in range(rounds):
        authority = step(hub, forward)
        hub = step(authority, backward)
    rows = vertices.join(authority.toDF("id", "authority"), "id", "left").join(hub.toDF("id", "hub"), "id", "left")
    return rows.select("page", F.coalesce("authority", F.lit(0.0)).alias("authority"), F.coalesce("hub", F.lit(0.0)).alias("hub"))
