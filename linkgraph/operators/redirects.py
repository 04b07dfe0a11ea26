"""Redirect pages: alternative names whose text only points to another page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import links as L
from ..session import materialize

REDIRECT_PATTERN = rf"(?i)^{L.ASCII_WHITESPACE_CLASS}*#REDIRECT"


def page_links(articles: DataFrame) -> DataFrame:
    """``page, redirects, links`` per article text: whether it is a redirect, and its link targets in order."""
    return articles.select(
        "page", F.col("body").rlike(REDIRECT_PATTERN).alias("redirects"), L.links_of_text(F.col("body")).alias("links")
    )


def redirect_pages(texts: DataFrame) -> DataFrame:
    """Pages whose texts are all redirects, with the page they name: ``page, target``.

    If the texts name several pages, the smallest counts. Redirects without a link are left out.
    """
    per_page = texts.groupBy("page").agg(F.every("redirects").alias("only"), F.min(F.get("links", F.lit(0))).alias("target"))
    return per_page.where("only and target is not null").select("page", "target")


def redirect_ends(redirects: DataFrame) -> DataFrame:
    """Where following redirects ends: ``page, target``; those that run into a loop have no row.

    Each step doubles the distance followed, so a chain of n redirects takes log2(n)
    steps. Every step finishes some chains until only loops are left.
    """
    ends = materialize(redirects.withColumn("open", F.lit(True)))
    left = None
    while (count := ends.where("open").count()) != left and count:
        left = count
        further = ends.select(F.col("page").alias("target"), F.col("target").alias("next"))
        ends = materialize(
            ends.join(further, "target", "left").select(
                "page", F.coalesce("next", "target").alias("target"), F.col("next").isNotNull().alias("open")
            )
        )
    return ends.where("not open").select("page", "target")


def resolved_edges(texts: DataFrame, redirects: DataFrame, ends: DataFrame) -> DataFrame:
    """Edges ``src, dst`` of all other pages, with links to a redirect moved to the page where it ends."""
    edges = texts.join(redirects, "page", "left_anti").select(F.col("page").alias("src"), F.explode("links").alias("dst"))
    moved = edges.join(ends.select(F.col("page").alias("dst"), F.col("target").alias("end")), "dst", "left")
    return moved.select("src", F.coalesce("end", "dst").alias("dst"))
