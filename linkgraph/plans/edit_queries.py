"""Batch queries over the revision event table ``page_edits``.

Every query first removes repeated deliveries (one row per ``edit_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import edits as E
from ..operators import graph as G
from ..operators import history as HI
from ..operators import rank as R
from ..operators import rank_update as RU
from ..operators import wikitext as W
from ..session import materialize, scratch_path, store
from ..sinks.page_store import PageStore, event_revisions
from . import tables as T


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return E.dedupe(T.page_edits(spark, folder))


def dedupe_page_edits(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event, repeated deliveries removed."""
    return _events(spark, folder)


def current_page_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest revision of every page: the last day's events are merged into the pages stored before."""
    events = T.page_edits(spark, folder)
    last_day = F.lit(events.agg(F.max("received_ts") - F.expr("interval 1 day")).first()[0]).cast("timestamp")
    old = F.coalesce(F.col("received_ts") <= last_day, F.lit(True))
    store = PageStore(spark, scratch_path(spark, "current-revisions"))
    for part in (old, ~old):
        store.merge(event_revisions(events.filter(part)))
    return store.pages()


def load_dump(store: PageStore, records: DataFrame, rejected_path: str) -> None:
    """Store the pages of dump records; those that can't be stored go to ``rejected_path`` with the reason."""
    pages = materialize(W.page_revisions(records))
    pages.where("reason is not null").write.parquet(rejected_path)
    revisions = pages.where("reason is null").withColumns({"deleted": F.lit(False), "received_ts": F.lit(None).cast("timestamp")})
    store.merge(revisions)


def refresh_page_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dump into a page store, then merge the edit stream into it: every page's current text."""
    base = scratch_path(spark, "page-store")
    store = PageStore(spark, f"{base}/pages")
    load_dump(store, T.dump_records(spark, folder), f"{base}/rejected")
    store.merge(event_revisions(T.page_edits(spark, folder)))
    return store.pages()


def edit_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Current article link graph, each page's links from its latest revision."""
    return E.edit_link_graph(_events(spark, folder))


def refresh_dump_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The dump's link graph with every edited page's links replaced by its latest edit.

    The graph is stored once. Edits add only the changed pages' lists beside it,
    and reading puts the two together.
    """
    path = scratch_path(spark, "link-graph")
    G.build_adjacency(T.dump_edges(spark, folder)).write.parquet(f"{path}/pages")
    E.graph_changes(_events(spark, folder)).write.parquet(f"{path}/changes")
    return E.refresh_graph(spark.read.parquet(f"{path}/pages"), spark.read.parquet(f"{path}/changes"))


def rank_refreshed_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Eight damped rounds over the refreshed graph: ``page, rank``."""
    refreshed = refresh_dump_graph(spark, folder)
    edges = refreshed.select(F.col("page").alias("src"), F.explode("outlinks").alias("dst"))
    graph = R.prepare_from_edges(edges)
    return R.iterate(graph, 8)[8]


def late_edit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events received over an hour after saving, and whether a newer one came first."""
    columns = ["edit_id", "page_id", "rev_id", "rev_ts", "received_ts"]
    return E.late_events(E.dedupe(T.page_edits(spark, folder), columns))


def edit_link_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Links each article edit adds and removes against the page's previous revision."""
    return E.link_churn(_events(spark, folder))


def edits_per_page(spark: SparkSession, folder: str) -> DataFrame:
    """Edit activity per page."""
    columns = [c for c in E.EVENT_COLUMNS if c not in ("text", "comment")]
    return E.edits_per_page(E.dedupe(T.page_edits(spark, folder), columns))


def rank_by_edit_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the dump's pages by their importance to what is being edited: ``page, weight, rank``.

    The damped restart goes to edited pages, in proportion to their events.
    """
    graph = R.prepare_from_edges(T.dump_edges(spark, folder))
    events = E.article_events(E.dedupe(T.page_edits(spark, folder), ["edit_id", "received_ts", "rev_id", "ns", "title"]))
    counts = materialize(events.groupBy("page").agg(F.count("*").alias("events")).join(graph.vertices, "page", "left_semi"))
    total = counts.agg(F.sum("events")).first()[0] or 1
    return R.iterate_with_restart(graph, counts.select("page", (F.col("events") / total).alias("weight")))


def update_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the dump graph once, then bring the stored ranks up to date with the edits: ``page, old_rank, new_rank``."""
    path = scratch_path(spark, "rank-scores")
    lists = store(G.build_adjacency(T.dump_edges(spark, folder)))
    ids = RU.numbers(lists)
    shares = R.materialize_keyed(RU.link_shares(RU.numbered(lists, ids)), "page")
    RU.rank_scores(shares).write.parquet(path)
    stored = spark.read.parquet(path)
    changes = store(E.graph_changes(_events(spark, folder)))
    ids = RU.numbers(changes, ids)
    new = RU.update_scores(stored, shares, materialize(RU.numbered(changes, ids)))
    before = RU.ranks(stored, shares).withColumnRenamed("rank", "old_rank")
    both = before.join(RU.ranks(*new).withColumnRenamed("rank", "new_rank"), "page", "full")
    return both.withColumnRenamed("page", "id").join(ids, "id").select("page", "old_rank", "new_rank")


def link_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each link of the dump or of an edit appeared and vanished."""
    columns = ["edit_id", "received_ts", "rev_id", "ns", "title", "action", "rev_ts", "text"]
    return HI.link_history(T.dump_edges(spark, folder), E.dedupe(T.page_edits(spark, folder), columns))
