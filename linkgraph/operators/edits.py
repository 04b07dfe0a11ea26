"""Operators over the revision event stream (``page_edits``).

Events can be delivered twice, arrive late (after newer revisions of the same
page) and delete pages. The order of a page's revisions is ``(rev_ts,
rev_id)``; arrival order never decides which revision is current.

One page can receive a large share of all events, so nothing here puts all of a
page's events into one window partition: ordered work is split into
``(page_id, time bucket)`` partitions, and the few values that cross bucket
boundaries are carried by a second, small window over the buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import links as L

EVENT_COLUMNS = [
    "edit_id", "page_id", "ns", "title", "rev_id", "parent_id", "action", "rev_ts",
    "received_ts", "contributor", "comment", "is_minor", "text",
]

CURRENT_COLUMNS = ["page_id", "ns", "title", "rev_id", "rev_ts", "text"]

# Width of the time slices that split one page's ordered events into window
# partitions. A page with a large share of all events is spread over many
# slices; the carry between slices is one row per (page, slice).
DEFAULT_BUCKET = "10 minutes"

_WS = L.ASCII_WHITESPACE_CLASS


def dedupe(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``edit_id``: the copy received first, then the smallest ``rev_id``.

    A single aggregation on ``edit_id`` with a struct minimum; repeated deliveries
    of one event are few, so groups are tiny and the choice is deterministic.
    With ``columns``, only these are read and returned, so jobs that need no page
    text never move it; the column list must hold ``edit_id``, ``received_ts`` and ``rev_id``.
    """
    wanted = columns or EVENT_COLUMNS
    rest = [c for c in wanted if c not in ("edit_id", "received_ts", "rev_id")]
    best = events.groupBy("edit_id").agg(
        F.min(F.struct("received_ts", "rev_id", *rest)).alias("e")
    )
    return best.select("edit_id", *[F.col(f"e.{c}").alias(c) for c in wanted if c != "edit_id"]).select(*wanted)


def revision_order(prefix: str = "") -> list[Column]:
    return [F.col(f"{prefix}rev_ts"), F.col(f"{prefix}rev_id")]


def latest_by(events: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The latest event per ``key`` by ``(rev_ts, rev_id)``, as ``key`` + ``columns``.

    A struct maximum aggregates partially on each partition first, so a page
    with many events costs one small row per partition in the shuffle.
    """
    cols = [c for c in columns if c not in ("rev_ts", "rev_id", key)]
    best = events.groupBy(key).agg(F.max(F.struct("rev_ts", "rev_id", *cols)).alias("e"))
    return best.select(key, *[F.col(f"e.{c}").alias(c) for c in ["rev_ts", "rev_id", *cols]])


def current_revisions(events: DataFrame) -> DataFrame:
    """Latest revision of every page, deleted pages removed (``CURRENT_COLUMNS``)."""
    latest = latest_by(events, "page_id", ["ns", "title", "rev_id", "rev_ts", "text", "action"])
    return latest.filter(F.col("action") != "delete").select(*CURRENT_COLUMNS)


STORED_COLUMNS = CURRENT_COLUMNS + ["deleted"]


def empty_revision_table(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "page_id bigint, ns int, title string, rev_id bigint, rev_ts timestamp, text string, deleted boolean"
    )


def merge_revisions(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert events into a stored revision table keyed by ``page_id``.

    The stored table keeps a tombstone (``deleted = true``) for a deleted page,
    so a late, older event cannot bring it back; a newer ``create`` does. Rows
    of pages without events pass through unchanged. Merging the same events
    twice changes nothing.
    """
    incoming = events.select(
        "page_id", "ns", "title", "rev_id", "rev_ts", "text",
        (F.col("action") == "delete").alias("deleted"),
    )
    both = stored.select(*STORED_COLUMNS).unionByName(incoming)
    return latest_by(both, "page_id", ["ns", "title", "rev_id", "rev_ts", "text", "deleted"]).select(
        *STORED_COLUMNS
    )


def visible_revisions(stored: DataFrame) -> DataFrame:
    """The current-revision view of a stored table: tombstones hidden."""
    return stored.filter(~F.col("deleted")).select(*CURRENT_COLUMNS)


def page_key(title: Column) -> Column:
    """Article key of a sent title: surrounding white space trimmed, spaces to ``_``."""
    trimmed = F.regexp_replace(title, f"^{_WS}+|{_WS}+$", "")
    return F.translate(trimmed, " ", "_")


def article_events(events: DataFrame) -> DataFrame:
    """Article events (``ns = 0``) with their page key; empty or colon keys dropped."""
    keyed = events.filter(F.col("ns") == 0).withColumn("page", page_key(F.col("title")))
    return keyed.filter((F.col("page") != "") & ~F.col("page").contains(":"))


def text_links(text: Column) -> Column:
    """Accepted link targets of a revision text (raw text: ``&`` still rejects)."""
    return L.links_of_text(text)


def edit_link_graph(events: DataFrame) -> DataFrame:
    """Current article link graph ``page, outlinks`` from deduplicated events."""
    latest = latest_by(article_events(events), "page", ["action", "text"])
    links = F.when(F.col("action") == "delete", F.array().cast("array<string>")).otherwise(
        text_links(F.col("text"))
    )
    return (
        latest.select("page", F.sort_array(links).alias("outlinks"))
        .filter(F.size("outlinks") > 0)
    )


def graph_changes(events: DataFrame) -> DataFrame:
    """The new link list of every edited page, by its latest event: ``page, outlinks`` (empty if deleted)."""
    latest = latest_by(article_events(events), "page", ["action", "text"])
    links = F.when(F.col("action") == "delete", F.array().cast("array<string>")).otherwise(
        F.sort_array(text_links(F.col("text")))
    )
    return latest.select("page", links.alias("outlinks"))


def refresh_graph(base: DataFrame, changes: DataFrame) -> DataFrame:
    """A stored graph ``page, outlinks`` as it reads with stored changes applied.

    A changed page has its new list, the others keep theirs; pages without links are dropped.
    """
    kept = base.join(changes.select("page"), "page", "left_anti")
    return kept.unionByName(changes).filter(F.size("outlinks") > 0)


def _bucketed(events: DataFrame, bucket: str) -> DataFrame:
    return events.withColumn("bucket", F.date_trunc("second", F.window("rev_ts", bucket).start))


def late_events(events: DataFrame, min_delay_seconds: int = 3600, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Events received more than ``min_delay_seconds`` after their save time.

    ``superseded`` is true when another event of the page with a greater
    ``(rev_ts, rev_id)`` was received earlier. That is a suffix minimum of
    ``received_ts`` in revision order, computed per ``(page, bucket)`` window and
    completed with the minimum of all later buckets (a small window per page).
    """
    ev = _bucketed(events.select("edit_id", "page_id", "rev_ts", "rev_id", "received_ts"), bucket)
    later_in_bucket = Window.partitionBy("page_id", "bucket").orderBy(
        F.desc("rev_ts"), F.desc("rev_id"), F.desc("edit_id")
    ).rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("min_later_in", F.min("received_ts").over(later_in_bucket))
    # events with an equal pair are not later than each other: all take what their first one has
    peers = Window.partitionBy("page_id", "bucket", "rev_ts", "rev_id").orderBy(F.desc("edit_id"))
    ev = ev.withColumn("min_later_in", F.first("min_later_in").over(peers))
    per_bucket = ev.groupBy("page_id", "bucket").agg(F.min("received_ts").alias("bucket_min"))
    later_buckets = Window.partitionBy("page_id").orderBy(F.desc("bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = per_bucket.select(
        "page_id", "bucket", F.min("bucket_min").over(later_buckets).alias("min_later_out")
    )
    delay = F.col("received_ts").cast("double") - F.col("rev_ts").cast("double")
    late = ev.filter(delay > F.lit(float(min_delay_seconds))).join(carry, ["page_id", "bucket"], "left")
    first_later = F.least("min_later_in", "min_later_out")
    return late.select(
        "edit_id", "page_id", "rev_ts", "received_ts",
        F.floor(delay).cast("bigint").alias("delay_seconds"),
        F.coalesce(first_later < F.col("received_ts"), F.lit(False)).alias("superseded"),
    )


def previous_event(events: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Each event with the ``edit_id`` of the page's preceding event (``prev_id``).

    Within a ``(page, bucket)`` partition the predecessor is a ``lag``; the
    first event of a bucket takes the last event of the nearest earlier bucket,
    found by a window over the page's buckets only.
    """
    ev = _bucketed(events.select("edit_id", "page_id", "rev_ts", "rev_id"), bucket)
    order = Window.partitionBy("page_id", "bucket").orderBy("rev_ts", "rev_id", "edit_id")
    ev = ev.withColumn("prev_in", F.lag("edit_id").over(order))
    last = ev.groupBy("page_id", "bucket").agg(
        F.max(F.struct("rev_ts", "rev_id", "edit_id")).alias("last")
    )
    prev_bucket = Window.partitionBy("page_id").orderBy("bucket")
    carry = last.select(
        "page_id", "bucket", F.lag(F.col("last.edit_id")).over(prev_bucket).alias("prev_out")
    )
    return ev.join(carry, ["page_id", "bucket"], "left").select(
        "edit_id", F.coalesce("prev_in", "prev_out").alias("prev_id")
    )


def link_churn(events: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Links added and removed by each article event against the page's previous one.

    Both revisions' links are exploded with their counts and compared per
    ``(edit_id, target)``, so a long list never becomes a quadratic comparison.
    """
    arts = events.filter(F.col("ns") == 0)
    links = arts.select(
        "edit_id",
        F.when(F.col("action") == "delete", F.array().cast("array<string>"))
        .otherwise(text_links(F.col("text")))
        .alias("links"),
    )
    prev = previous_event(arts, bucket)
    cur_counts = links.select("edit_id", F.explode("links").alias("t")).groupBy("edit_id", "t").agg(
        F.count("*").alias("c_cur")
    )
    prev_counts = (
        prev.filter(F.col("prev_id").isNotNull())
        .join(links.withColumnRenamed("edit_id", "prev_id"), "prev_id")
        .select("edit_id", F.explode("links").alias("t"))
        .groupBy("edit_id", "t")
        .agg(F.count("*").alias("c_prev"))
    )
    cc = F.coalesce("c_cur", F.lit(0))
    cp = F.coalesce("c_prev", F.lit(0))
    diff = cur_counts.join(prev_counts, ["edit_id", "t"], "full").groupBy("edit_id").agg(
        F.sum(F.greatest(cc - cp, F.lit(0))).alias("added"),
        F.sum(F.greatest(cp - cc, F.lit(0))).alias("removed"),
    )
    return arts.select("edit_id", "page_id", "rev_ts").join(diff, "edit_id", "left").select(
        "edit_id", "page_id", "rev_ts",
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
    )


def edits_per_page(events: DataFrame) -> DataFrame:
    """Per page: events, deletions, first and last save time, distinct sent titles."""
    return events.groupBy("page_id").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("action") == "delete").alias("deletes"),
        F.min("rev_ts").alias("first_ts"),
        F.max("rev_ts").alias("last_ts"),
        F.count_distinct("title").alias("titles"),
    ).select(
        "page_id",
        F.col("events").cast("bigint"),
        F.col("deletes").cast("bigint"),
        "first_ts",
        "last_ts",
        F.col("titles").cast("bigint"),
    )
