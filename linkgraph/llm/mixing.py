"""Mix sources to target weights by repeating documents.

Words are summed per source; a source's rate is its target over its size. Each
document is taken floor(rate) times, and once more with the fraction's
probability. That draw is a hash of the document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.text import broadcast_if_small, free_name, word_count
from linkgraph.operators.report import with_positions
from linkgraph.session import materialize

#: No document is taken more often than this.
MOST_REPEATS = 3
#: Weights of the sources in code-point order, over and over; the null source comes last.
WEIGHTS = (1, 2, 3)
#: Seeds tried per source; the one whose draws come nearest the target is used.
SEEDS = 64


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from a table of ``source`` and ``size``.

    The targets share the sum of all sizes by weight. One that would pass
    ``MOST_REPEATS`` times its source's size stops there, and the other sources
    share the excess by weight, until no target is above its limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_positions(totals, [F.asc_nulls_last("source")], "rank")
    weight = F.element_at(F.lit(list(WEIGHTS)), F.pmod(F.col("rank") - 1, F.lit(len(WEIGHTS))).cast("int") + 1)
    ranked = materialize(ranked.select("source", "source_size", weight.cast("double").alias("weight")))
    limit = F.col("source_size") * float(MOST_REPEATS)
    share, full = 0.0, -1
    while True:
        at_limit = F.col("weight") * share >= limit
        r = ranked.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(at_limit, limit)).alias("taken"),
            F.sum(F.when(~at_limit, F.col("weight"))).alias("open"),
            F.count_if(at_limit).alias("full"),
        ).first()
        if r["full"] == full or not r["open"]:
            break
        full = r["full"]
        share = (r["all"] - (r["taken"] or 0.0)) / r["open"]
    return ranked.select("source", "source_size", F.least(F.col("weight") * share, limit).alias("target"))


def _draw(seed: Column | int) -> Column:
    """A number in [0, 1) from a document's hash and a seed."""
    return F.shiftrightunsigned(F.xxhash64("key", F.lit(seed) if isinstance(seed, int) else seed), 11) / F.lit(float(1 << 53))


def _copies(seed: Column | int) -> Column:
    whole = F.floor("rate")
    return whole.cast("long") + (_draw(seed) < F.col("rate") - whole).cast("long")


def _rates(docs: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``target``, ``rate`` and the ``seed`` of its draws."""
    sizes = materialize(
        docs.select(F.col("source").cast("string"), word_count(F.col("text").cast("string")).alias("size"), _key().alias("key"))
    )
    rates = source_targets(sizes).withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
    rates = materialize(rates)
    drawn = sizes.join(broadcast_if_small(rates.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    taken = drawn.groupBy("of").agg(*(F.sum(F.col("size") * _copies(k)).alias(f"s{k}") for k in range(SEEDS)))
    rates = rates.join(taken, F.col("source").eqNullSafe(F.col("of")))
    best = F.array_min(F.array(*(F.struct(F.abs(F.col(f"s{k}") - F.col("target")), F.lit(k).alias("k")) for k in range(SEEDS))))
    return materialize(rates.select("source", "source_size", "target", "rate", best["k"].alias("seed")))


def _key() -> Column:
    return F.xxhash64(F.col("doc_id"), F.col("text").cast("string"))


def repetitions(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    Returns ``row`` (all input columns), ``size`` (its words), ``source_size``,
    ``target`` (both of its source) and ``copies``. Null texts have no words;
    null sources form a source of their own, last in order. Repeated rows are
    drawn alike. A source without words is taken as it is.
    """
    rates = _rates(docs)
    rows = docs.select(F.struct("*").alias("row"), _key().alias("key"), word_count(F.col("text").cast("string")).alias("size"))
    return rows.join(broadcast_if_small(rates), F.col("row.source").cast("string").eqNullSafe(F.col("source"))).select(
        "row", "size", "source_size", "target", _copies(F.col("seed")).alias("copies")
    )


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents, with their own columns and each row as often as it is taken."""
    taken = repetitions(docs).where("copies > 0")
    copy = free_name(taken, "copy")
    return taken.withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
