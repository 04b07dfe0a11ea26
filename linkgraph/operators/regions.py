"""Parts of the link graph within which every page can be reached from every other, and how they lie to the largest.

Every vertex takes the smallest number of all vertices that lead to it as its colour. The vertex
whose own number is a colour's, and those of the colour from which it can be reached, are one
part. Links that leave a colour or touch a finished part can't lie on a circle any more and
go; the rest is coloured again. As the best connected vertex has the smallest number, the first colouring
nearly always finds the largest part. Vertices without a link on either side are parts of
their own and are trimmed away first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from . import spread as S

#: Times that dead ends are trimmed away before each colouring; the colouring finds those that are left.
TRIMS = 2


def _among(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Edges with both ends in ``ids``."""
    for end in ("src", "dst"):
        edges = edges.join(ids.select(F.col("id").alias(end)), end, "left_semi")
    return edges.select("src", "dst", "m")


def strong_parts(vertices: DataFrame, pairs: DataFrame) -> DataFrame:
    """``id, part`` for every vertex; vertices with equal ``part`` can reach each other."""
    found = vertices.select("id", F.lit(None).cast("bigint").alias("part")).limit(0)
    edges = pairs.where("src <> dst")
    while True:
        for _ in range(TRIMS):
            both = edges.select(F.col("src").alias("id")).distinct().join(edges.select(F.col("dst").alias("id")), "id", "left_semi")
            edges = materialize(_among(edges, both))
        if not edges.limit(1).count():
            break
        ids = materialize(edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct())
        colours = S.lowest(ids.select("id", F.col("id").alias("value")), S.links(edges))
        tinted = edges.join(colours.toDF("src", "from"), "src").join(colours.toDF("dst", "to"), "dst")
        edges = materialize(tinted.where(F.col("from") == F.col("to")).select("src", "dst", "m"))
        part = materialize(S.reached(colours, F.col("id") == F.col("value"), S.links(edges, backwards=True)))
        found = found.unionByName(colours.join(part, "id").select("id", F.col("value").alias("part")))
        edges = _among(edges, ids.join(part, "id", "left_anti"))
    return materialize(vertices.join(found, "id", "left").select("id", F.coalesce("part", "id").alias("part")))


def navigation_regions(edges: DataFrame) -> DataFrame:
    """``page, part, pages, region`` of every vertex of an edge list ``src, dst``.

    ``part`` is the smallest page of the vertex's part and ``pages`` the part's size. The largest part (of equal
    ones, that with the smallest ``part``) is the ``core``. Pages that lead to it are ``in``, pages that
    it leads to are ``out``, all others are ``apart``.
    """
    vertices, pairs = S.numbered(edges)
    parts = strong_parts(vertices, pairs)
    named = parts.join(vertices, "id").groupBy("part").agg(F.min("page").alias("name"), F.count("*").alias("pages"))
    named = materialize(named)
    core = named.orderBy(F.desc("pages"), "name").select("part").first()
    in_core = F.col("part") == F.lit(core["part"] if core else None).cast("bigint")
    after = S.reached(parts, in_core, S.links(pairs)).withColumn("after", F.lit(True))
    before = S.reached(parts, in_core, S.links(pairs, backwards=True)).withColumn("before", F.lit(True))
    region = F.when(in_core, "core").when(F.col("before"), "in").when(F.col("after"), "out").otherwise("apart")
    rows = vertices.join(parts, "id").join(after, "id", "left").join(before, "id", "left").join(named, "part")
    return rows.select("page", F.col("name").alias("part"), "pages", region.alias("region"))
