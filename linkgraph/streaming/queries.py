"""Streaming queries over a data folder's ``page_edits`` table.

Each function streams the table's rows through its job until all available
input is processed (``availableNow``), then returns the stored result.
State and checkpoints go to fresh folders under the session's checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from . import edits as S
from .versioned import VersionedTable


def _source(folder: str) -> str:
    return f"{folder.rstrip('/')}/page_edits.parquet"


def stream_current_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Current-revision table kept up to date from the edit stream."""
    base = scratch_path(spark, "stream-revisions")
    q = S.start_current_revisions(S.edit_stream(spark, _source(folder)), f"{base}/table", f"{base}/ckpt")
    q.awaitTermination()
    return S.current_revisions(spark, f"{base}/table")


def stream_edit_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Article link graph maintained from the edit stream."""
    base = scratch_path(spark, "stream-graph")
    q = S.start_edit_link_graph(S.edit_stream(spark, _source(folder)), f"{base}/graph", f"{base}/ckpt")
    q.awaitTermination()
    return S.link_graph(spark, f"{base}/graph")


def stream_rank_on_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking of the article link graph after the last edit of the stream."""
    base = scratch_path(spark, "stream-rank")
    q = S.start_rank_on_edits(
        S.edit_stream(spark, _source(folder)), f"{base}/graph", f"{base}/ranks", f"{base}/ckpt"
    )
    q.awaitTermination()
    return S.published_ranks(spark, f"{base}/ranks")


def stream_hourly_edit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact hourly counts per namespace, late events included."""
    base = scratch_path(spark, "stream-hourly")
    q = S.start_hourly_edit_counts(
        S.edit_stream(spark, _source(folder)), f"{base}/seen", f"{base}/counts", f"{base}/ckpt"
    )
    q.awaitTermination()
    return S.hourly_edit_counts(spark, f"{base}/counts")


def stream_edit_windows_with_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts closed by a one-hour watermark; later events are dropped."""
    base = scratch_path(spark, "stream-watermark")
    counts = S.windowed_counts_with_watermark(S.edit_stream(spark, _source(folder)))
    q = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{base}/out")
        .option("checkpointLocation", f"{base}/ckpt")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(counts.schema).parquet(f"{base}/out")


def approx_daily_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct contributors per day of save time, from the edit stream."""
    base = scratch_path(spark, "stream-contributors")
    est = S.daily_contributor_estimates(S.edit_stream(spark, _source(folder)))
    table = VersionedTable(spark, f"{base}/out", lambda s: s.createDataFrame([], est.schema))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.apply_batch(batch_id, lambda _prev: batch)

    q = (
        est.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{base}/ckpt")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return table.read()


def stream_edit_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of edits to each page, late events included, to see which pages are in the news."""
    base = scratch_path(spark, "stream-bursts")
    q = S.start_edit_bursts(S.edit_stream(spark, _source(folder)), f"{base}/table", f"{base}/ckpt")
    q.awaitTermination()
    return S.bursts_table(spark, f"{base}/table").read()
