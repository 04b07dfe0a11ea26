"""Structured Streaming jobs over the revision event stream.

Events are read with ``readStream`` from a folder (or file) of Parquet event
rows, in micro-batches of any size. Each job keeps its results in a stored
table that every micro-batch updates (:class:`VersionedTable`), with the
stream's checkpoint recording which input was consumed; a restart after a stop
continues where it left off, and a replayed batch has no second effect.

The results never depend on batch boundaries: repeated deliveries are
absorbed by keyed maxima or by the stored set of seen events, and a late event
older than the stored revision cannot replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import edits as E
from ..operators import rank as R
from ..sinks.page_store import PageStore, event_revisions
from .versioned import BatchLog, VersionedTable


def edit_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of event rows from Parquet files under ``path``."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A single table file: the file source takes a folder or a glob, so
        # the file becomes a glob that matches only itself, under its folder.
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
        path = f"{path[:-1]}[{path[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


# -- current revisions ---------------------------------------------------------

def revisions_table(spark: SparkSession, path: str) -> PageStore:
    return PageStore(spark, path)


def start_current_revisions(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Merge every micro-batch into a page store, which writes only the buckets of pages that change."""
    store = revisions_table(stream.sparkSession, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(event_revisions(batch))

    return _start(stream, handle, checkpoint, trigger)


def current_revisions(spark: SparkSession, table_path: str) -> DataFrame:
    """The current pages of the store."""
    return revisions_table(spark, table_path).pages()


# -- article link graph ------------------------------------------------------------

def _empty_graph(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "page string, outlinks array<string>, rev_ts timestamp, rev_id bigint, deleted boolean"
    )


def graph_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, _empty_graph)


def merge_graph(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert the latest revision of each edited page key into a stored link graph.

    Stored rows keep their revision key and a deletion flag, so an event older
    than the stored revision is ignored whenever it arrives.
    """
    latest = E.latest_by(E.article_events(events), "page", ["action", "text"])
    updates = latest.select(
        "page",
        F.when(F.col("action") == "delete", F.array().cast("array<string>"))
        .otherwise(F.sort_array(E.text_links(F.col("text"))))
        .alias("outlinks"),
        "rev_ts",
        "rev_id",
        (F.col("action") == "delete").alias("deleted"),
    )
    both = stored.unionByName(updates)
    return E.latest_by(both, "page", ["outlinks", "rev_ts", "rev_id", "deleted"]).select(
        "page", "outlinks", "rev_ts", "rev_id", "deleted"
    )


def visible_graph(stored: DataFrame) -> DataFrame:
    return stored.filter(~F.col("deleted") & (F.size("outlinks") > 0)).select("page", "outlinks")


def start_edit_link_graph(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert changed pages into the stored outlink graph every micro-batch."""
    table = graph_table(stream.sparkSession, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.apply_batch(batch_id, lambda stored: merge_graph(stored, batch))

    return _start(stream, handle, checkpoint, trigger)


def link_graph(spark: SparkSession, table_path: str) -> DataFrame:
    return visible_graph(graph_table(spark, table_path).read())


# -- ranking as edits arrive --------------------------------------------------------

def _empty_ranks(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "page string, rank double")


def rank_graph(graph: DataFrame, iterations: int = R.DEFAULT_ITERATIONS,
               damping: float = R.DEFAULT_DAMPING) -> DataFrame:
    """Rank a graph ``page, outlinks`` (each list item one link occurrence)."""
    edges = graph.select(F.col("page").alias("src"), F.explode("outlinks").alias("dst"))
    prepared = R.prepare_from_edges(edges)
    if prepared.n == 0:
        return _empty_ranks(graph.sparkSession)
    return R.iterate(prepared, iterations, damping)[iterations]


def start_rank_on_edits(
    stream: DataFrame, graph_path: str, ranks_path: str, checkpoint: str,
    trigger: dict | None = None, iterations: int = R.DEFAULT_ITERATIONS,
) -> StreamingQuery:
    """Keep the link graph current and publish a fresh ranking after every micro-batch."""
    spark = stream.sparkSession
    graph = graph_table(spark, graph_path)
    ranks = VersionedTable(spark, ranks_path, _empty_ranks)

    def handle(batch: DataFrame, batch_id: int) -> None:
        graph.apply_batch(batch_id, lambda stored: merge_graph(stored, batch))
        current = visible_graph(graph.read(before=batch_id + 1))
        ranks.apply_batch(batch_id, lambda _prev: rank_graph(current, iterations))

    return _start(stream, handle, checkpoint, trigger)


def published_ranks(spark: SparkSession, ranks_path: str) -> DataFrame:
    return VersionedTable(spark, ranks_path, _empty_ranks).read()


# -- hourly activity ------------------------------------------------------------------

def _empty_counts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "window_start timestamp, ns int, events bigint, pages bigint, contributors bigint"
    )


SEEN_SCHEMA = "edit_id bigint, window_start timestamp, ns int, page_id bigint, contributor string"


def start_hourly_edit_counts(
    stream: DataFrame, seen_path: str, counts_path: str, checkpoint: str,
    trigger: dict | None = None, window: str = "1 hour",
) -> StreamingQuery:
    """Exact hourly counts per namespace, revised whenever late events arrive.

    An append-only log of seen events (one small row per ``edit_id``, written
    sorted by hour) absorbs repeated deliveries across batches: a batch reads
    back only the hours it touches (the hour filter is a literal list, so
    Parquet statistics skip the other row groups), appends its new events,
    and recounts those hours. The counts table (one row per hour and
    namespace) gets a new version per batch.
    """
    spark = stream.sparkSession
    seen = BatchLog(spark, seen_path, SEEN_SCHEMA)
    counts = VersionedTable(spark, counts_path, _empty_counts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "edit_id",
            F.window("rev_ts", window).start.alias("window_start"),
            "ns", "page_id", "contributor",
        ).dropDuplicates(["edit_id"])
        # The hours a batch spans are few (bounded by the stream's time range).
        hours = [r[0] for r in rows.select("window_start").distinct().collect()]
        in_hours = F.col("window_start").isin(*hours) if hours else F.lit(False)
        earlier = seen.read(before=batch_id).filter(in_hours)
        new_rows = rows.join(earlier.select("edit_id"), "edit_id", "left_anti")
        seen.append(batch_id, new_rows.sortWithinPartitions("window_start"))
        touched = rows.select("window_start", "ns").distinct()
        recount = (
            seen.read(before=batch_id + 1)
            .filter(in_hours)
            .join(touched, ["window_start", "ns"], "left_semi")
            .groupBy("window_start", "ns")
            .agg(
                F.count("*").alias("events"),
                F.count_distinct("page_id").alias("pages"),
                F.count_distinct("contributor").alias("contributors"),
            )
        )
        counts.apply_batch(
            batch_id,
            lambda stored: stored.join(touched, ["window_start", "ns"], "left_anti").unionByName(
                recount.select(*stored.columns)
            ),
        )

    return _start(stream, handle, checkpoint, trigger)


def hourly_edit_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return VersionedTable(spark, counts_path, _empty_counts).read()


def windowed_counts_with_watermark(stream: DataFrame, delay: str = "1 hour", window: str = "1 hour") -> DataFrame:
    """Hourly counts that close an hour once the watermark passes it.

    The watermark trails the largest save time seen by ``delay``. A micro-batch
    drops events older than the watermark reached at the end of the batch
    before it, and emits each window once, final, in append mode, when the
    watermark passes the window's end. Repeated deliveries are dropped within
    the watermark. State stays bounded: a closed window's state is removed.
    """
    return (
        stream.withWatermark("rev_ts", delay)
        .dropDuplicatesWithinWatermark(["edit_id"])
        .groupBy(F.window("rev_ts", window), "ns")
        .agg(F.count("*").alias("events"), F.approx_count_distinct("page_id").alias("pages"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "ns",
            "events",
            "pages",
        )
    )


def daily_contributor_estimates(stream: DataFrame) -> DataFrame:
    """Estimated distinct contributors per UTC day of save time (HyperLogLog++, 1% error).

    A repeated delivery repeats its contributor and day, so it cannot change a
    distinct count; no de-duplication state is needed. Hidden contributors are
    not counted; a day that has no others gets a zero.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("rev_ts") / 86400).cast("int"))
    return (
        stream.groupBy(utc_day.alias("day"))
        .agg(F.approx_count_distinct("contributor", 0.01).cast("double").alias("contributors"))
    )


# -- bursts of edits ---------------------------------------------------------------

BURST_COLUMNS = ["page_id", "start_ts", "end_ts", "edits", "contributors"]


def edit_bursts(stream: DataFrame, gap: str = "1 hour") -> DataFrame:
    """Runs of edits to a page with no pause longer than ``gap``: ``BURST_COLUMNS``.

    Spark keeps each burst as keyed state. There is no watermark, so an event counts however late it arrives,
    and may extend a burst or join two into one. Events are combined within each
    partition before they are shuffled, so a page in the news sends few rows.
    Repeated deliveries are dropped by their event id. Hidden contributors are not counted,
    and events without a save time are in no burst.
    """
    events = stream.where("rev_ts is not null").select("edit_id", "page_id", "rev_ts", "contributor").dropDuplicates(["edit_id"])
    return (
        events.groupBy("page_id", F.session_window("rev_ts", gap))
        .agg(
            F.min("rev_ts").alias("start_ts"),
            F.max("rev_ts").alias("end_ts"),
            F.count("*").alias("edits"),
            F.size(F.collect_set("contributor")).cast("bigint").alias("contributors"),
        )
        .select(*BURST_COLUMNS)
    )


def bursts_table(spark: SparkSession, path: str) -> VersionedTable:
    schema = "page_id bigint, start_ts timestamp, end_ts timestamp, edits bigint, contributors bigint"
    return VersionedTable(spark, path, lambda s: s.createDataFrame([], schema))


def start_edit_bursts(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None, gap: str = "1 hour"
) -> StreamingQuery:
    """Store all bursts anew as a version of the table after every micro-batch."""
    table = bursts_table(stream.sparkSession, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, batch)

    return _start(edit_bursts(stream, gap), handle, checkpoint, trigger, "complete")
