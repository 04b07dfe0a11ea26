"""Connected components of an undirected graph by alternating star steps.

Every step is a grouped minimum and a join that Spark can split on skewed keys,
so no component, however large, is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``edges`` has two long columns ``a`` and ``b``; self-links, repeats and rows
    with a null are ignored. The result has a row ``node``, ``component`` for
    each node other than the smallest of its component. No edges, no rows.
    """
    pairs = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    seen = None
    while (state := _checksum(pairs)) != seen and state[0]:
        seen = state
        pairs = materialize(_small_star(_large_star(pairs)))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = pairs.union(pairs.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    moved = pairs.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest).distinct()


def _checksum(pairs: DataFrame) -> tuple[int, int | None]:
    row = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]
