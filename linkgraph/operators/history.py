"""When each link between pages appeared and vanished, so that the link graph of any past moment can be restored.

Each event's links are compared with those of the page's event before it. Only the differences go
on: a link that stays costs nothing, however often its page is edited. The changes of one
link alternate between added and removed, so each addition lasts until the next change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from . import edits as E


def link_history(edges: DataFrame, events: DataFrame) -> DataFrame:
    """One row per unbroken time in which a page has a link: ``page, target, valid_from, valid_to``.

    ``edges`` (``src, dst``) are the links at the start, with ``valid_from`` null. From each event (without
    repeats) on, its page has the links of the event's text instead, or none after a deletion. ``valid_to`` is
    null while a link is still there. Of a page's events with equal ``rev_ts`` that with the greatest
    ``rev_id`` counts. Repeated links count once. Events without ``rev_ts`` are left out.
    """
    links = F.when(F.col("action") == "delete", F.array().cast("array<string>")).otherwise(F.array_distinct(E.text_links(F.col("text"))))
    listed = E.article_events(events.where("rev_ts is not null")).select("page", "rev_ts", F.struct("rev_id", "edit_id", links.alias("links")).alias("event"))
    listed = materialize(listed.groupBy("page", "rev_ts").agg(F.max("event").alias("event")).select("page", "rev_ts", "event.*"))
    start = materialize(edges.select(F.col("src").alias("page"), F.col("dst").alias("target")).distinct())

    before = E.previous_event(listed.withColumnRenamed("page", "page_id"))
    placed = listed.join(before, "edit_id")
    later = placed.where("prev_id is not null").join(listed.select(F.col("edit_id").alias("prev_id"), F.col("links").alias("old")), "prev_id")
    first = placed.where("prev_id is null")
    lists = start.join(first.select("page"), "page", "left_semi").groupBy("page").agg(F.collect_list("target").alias("old"))
    first = first.join(lists, "page", "left").withColumn("old", F.coalesce("old", F.array().cast("array<string>")))

    compared = later.unionByName(first)
    changed = lambda new, old, added: compared.select("page", F.explode(F.array_except(new, old)).alias("target"), "rev_ts", F.lit(added).alias("added"))
    there = start.select("page", "target", F.lit(None).cast("timestamp").alias("rev_ts"), F.lit(True).alias("added"))
    changes = there.unionByName(changed("links", "old", True)).unionByName(changed("old", "links", False))
    until = F.lead("rev_ts").over(Window.partitionBy("page", "target").orderBy(F.asc_nulls_first("rev_ts")))
    return changes.withColumn("valid_to", until).where("added").select("page", "target", F.col("rev_ts").alias("valid_from"), "valid_to")


def links_at(history: DataFrame, moment: str) -> DataFrame:
    """The links ``page, target`` that were there at a moment, such as ``2026-06-03 12:00:00``."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("page", "target")
