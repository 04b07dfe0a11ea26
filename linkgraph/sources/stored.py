"""Readers of stored line-text graphs and rank states, with quarantine of bad lines.

* Outlink graph lines: ``page TAB t1 SPACE t2 ...``. A line needs a tab and a
  non-empty page before it; an empty rest gives an empty list.
* Rank state lines: ``page TAB rank [TAB t1 SPACE t2 ...]``. The rank must be a
  decimal number, optionally with an exponent (Java notation such as
  ``3.5E-4``). Without the third field the page has no link list (null).

Each reader has a ``*_issues`` companion that returns the rejected lines with a
reason, so a job can store them instead of silently dropping them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A rank field: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, and nothing after it, not even a line terminator.
RANK_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _split_rest(rest: Column) -> Column:
    """Split at every space; an empty text gives an empty array."""
    return F.when(rest == "", F.array().cast("array<string>")).otherwise(F.split(rest, " ", -1))


def read_lines(spark: SparkSession, path) -> DataFrame:
    """Read text files as ``line`` rows."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def adjacency_from_lines(lines: DataFrame) -> DataFrame:
    """Well-formed graph lines as ``page, outlinks`` (repeats kept, written order)."""
    line = F.col("line")
    tab = F.instr(line, "\t")
    return (
        lines.filter(tab > 1)
        .select(
            F.substring_index(line, "\t", 1).alias("page"),
            _split_rest(F.expr("substring(line, instr(line, '\t') + 1)")).alias("outlinks"),
        )
    )


def adjacency_issues(lines: DataFrame) -> DataFrame:
    """Lines a graph reader drops: ``line, reason`` (``no_tab`` or ``empty_page``)."""
    tab = F.instr(F.col("line"), "\t")
    return lines.filter(tab <= 1).select(
        "line", F.when(tab == 0, F.lit("no_tab")).otherwise(F.lit("empty_page")).alias("reason")
    )


def read_adjacency(spark: SparkSession, path) -> DataFrame:
    """Read a stored outlink graph file."""
    return adjacency_from_lines(read_lines(spark, path))


def _state_parts(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), "\t", 3)
    return lines.select(
        "line",
        (F.instr("line", "\t") > 0).alias("has_tab"),
        parts.getItem(0).alias("page"),
        F.get(parts, 1).alias("rank_text"),
        F.get(parts, 2).alias("links_text"),
    )


def state_from_lines(lines: DataFrame) -> DataFrame:
    """Well-formed state lines as ``page, rank, outlinks``."""
    p = _state_parts(lines)
    ok = F.col("has_tab") & (F.col("page") != "") & F.col("rank_text").rlike(RANK_NUMBER)
    return p.filter(ok).select(
        "page",
        F.col("rank_text").try_cast("double").alias("rank"),
        F.when(F.col("links_text").isNotNull(), _split_rest(F.col("links_text"))).alias("outlinks"),
    )


def state_issues(lines: DataFrame) -> DataFrame:
    """Lines a state reader drops: ``line, reason``."""
    p = _state_parts(lines)
    reason = (
        F.when(~F.col("has_tab"), F.lit("no_tab"))
        .when(F.col("page") == "", F.lit("empty_page"))
        .when(~F.coalesce(F.col("rank_text").rlike(RANK_NUMBER), F.lit(False)), F.lit("bad_rank"))
    )
    return p.select("line", reason.alias("reason")).filter(F.col("reason").isNotNull())


def read_rank_state(spark: SparkSession, path) -> DataFrame:
    """Read a stored rank state file."""
    return state_from_lines(read_lines(spark, path))


def dedupe_state(state_lines_df: DataFrame) -> DataFrame:
    """One state per page: the well-formed line smallest in code-point order wins.

    Input is a ``line`` table; the choice is an aggregation on the page key, so
    it is partial-aggregated before the shuffle.
    """
    good = _state_parts(state_lines_df).filter(
        F.col("has_tab") & (F.col("page") != "") & F.col("rank_text").rlike(RANK_NUMBER)
    )
    best = good.groupBy("page").agg(F.min("line").alias("line"))
    return state_from_lines(best.select("line"))


def dedupe_adjacency(adjacency: DataFrame) -> DataFrame:
    """One link list per page: the smallest in element-wise code-point order.

    Arrays of strings compare element by element, a proper prefix first, which
    is exactly Spark's ordering of ``array<string>``.
    """
    return adjacency.groupBy("page").agg(F.min("outlinks").alias("outlinks"))
