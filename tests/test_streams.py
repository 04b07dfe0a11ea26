"""Structured Streaming jobs: the dump-folder watcher and the watermarked hourly counts."""

import datetime as dt
import os

from linkgraph.operators import wikitext as W
from linkgraph.sources import dump as D
from linkgraph.streaming import dump_ingest as DI
from linkgraph.streaming import edits as SE

from .test_edits import SCHEMA, ev


def dump_text(pages):
    body = "".join(
        f"<page><title>{t}</title><revision><text>{text}</text></revision></page>\n" for t, text in pages
    )
    return f"<mediawiki><siteinfo>[[x]]</siteinfo>\n{body}</mediawiki>\n"


FILES = {
    "d-00000.xml": dump_text([("A", "[[B]] [[C|c]]"), ("B", "[[A]]")]),
    "d-00001.xml": dump_text([("C", "[[A]] [[A]]"), ("Talk:C", "[[A]]")]),
    "d-00002.xml": dump_text([("D d", "[[A]] [[Zürich]]")]),
}


def add_file(folder, name):
    # written beside the folder and renamed in, so the watcher never sees half a file
    tmp = os.path.join(os.path.dirname(folder), "." + name)
    with open(tmp, "w", encoding="utf-8") as f:
        f.write(FILES[name])
    os.replace(tmp, os.path.join(folder, name))


def test_each_file_once_across_restarts(spark, tmp_out):
    watch = os.path.join(tmp_out, "watch")
    os.makedirs(watch)
    edges_path, ckpt = os.path.join(tmp_out, "edges"), os.path.join(tmp_out, "ckpt")
    add_file(watch, "d-00000.xml")
    add_file(watch, "d-00001.xml")
    DI.start_dump_ingest(spark, watch, edges_path, ckpt).awaitTermination()
    first = DI.ingested_edges(spark, edges_path).count()
    add_file(watch, "d-00002.xml")
    DI.start_dump_ingest(spark, watch, edges_path, ckpt).awaitTermination()
    DI.start_dump_ingest(spark, watch, edges_path, ckpt).awaitTermination()  # nothing new
    got = sorted(tuple(r) for r in DI.ingested_edges(spark, edges_path).select("dump_file", "src", "dst").collect())
    batch = W.edges_from_records(D.read_tagged_records(spark, watch), keep=("dump_file",))
    want = sorted(tuple(r) for r in batch.select("dump_file", "src", "dst").collect())
    assert first == 5
    assert got == want
    assert ("d-00002.xml", "D_d", "Zürich") in got


def test_watermark_closes_hours_and_drops_late_events(spark, tmp_out):
    src = os.path.join(tmp_out, "events")
    # A batch drops rows older than the watermark that the batch before it ended
    # with, so the late event comes two batches after the event that moves the
    # watermark past it.
    batches = [
        [ev(1, 1, "A", 1, "create", 0, 0, "x"), ev(2, 2, "B", 2, "create", 10, 0, "x")],
        [ev(3, 1, "A", 3, "edit", 200, 0, "x")],  # 03:20 moves the watermark to 02:20
        [ev(5, 3, "C", 5, "create", 210, 0, "x")],
        [ev(4, 2, "B", 4, "edit", 20, 0, "x")],  # 00:20 is too late and is dropped
        [ev(6, 3, "C", 6, "edit", 400, 0, "x")],  # 06:40 closes the 03:00 hour
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"part={i}"))
    stream = SE.edit_stream(spark, src, max_files_per_trigger=1)
    counts = SE.windowed_counts_with_watermark(stream)
    out, ckpt = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ckpt")
    (
        counts.writeStream.format("parquet").outputMode("append").option("path", out)
        .option("checkpointLocation", ckpt).trigger(availableNow=True).start().awaitTermination()
    )
    got = {(r.window_start, r.events) for r in spark.read.schema(counts.schema).parquet(out).collect()}
    t0 = dt.datetime(2026, 6, 1)
    assert got == {(t0, 2), (t0 + dt.timedelta(hours=3), 2)}


def test_hourly_counts_in_micro_batches_equal_batch(spark, tmp_out):
    from pyspark.sql import functions as F

    from .test_edits import EVENTS

    src = os.path.join(tmp_out, "events")
    for i, (lo, hi) in enumerate([(0, 4), (4, 9), (9, 14)]):
        spark.createDataFrame(EVENTS[lo:hi], SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"part={i}"))
    seen, counts, ckpt = (os.path.join(tmp_out, x) for x in ("seen", "counts", "ckpt"))
    SE.start_hourly_edit_counts(SE.edit_stream(spark, src, max_files_per_trigger=1), seen, counts, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in SE.hourly_edit_counts(spark, counts).collect())
    events = spark.createDataFrame(EVENTS, SCHEMA).dropDuplicates(["edit_id"])
    want = sorted(
        tuple(r)
        for r in events.groupBy(F.window("rev_ts", "1 hour").start.alias("window_start"), "ns")
        .agg(F.count("*").alias("events"), F.count_distinct("page_id").alias("pages"),
             F.count_distinct("contributor").alias("contributors"))
        .collect()
    )
    assert got == want
    # a restart with no new input changes nothing
    SE.start_hourly_edit_counts(SE.edit_stream(spark, src), seen, counts, ckpt).awaitTermination()
    assert sorted(tuple(r) for r in SE.hourly_edit_counts(spark, counts).collect()) == want


def test_late_events_extend_and_join_bursts_over_restarts(spark, tmp_out):
    """Edits made up here: the third batch closes the pause between two bursts, the second repeats a delivery."""
    src, table, ckpt = (os.path.join(tmp_out, x) for x in ("events", "table", "ckpt"))
    at = lambda minutes: dt.datetime(2026, 6, 1) + dt.timedelta(minutes=minutes)
    batches = [
        [(1, 7, at(0), "a"), (2, 7, at(110), "b"), (3, 8, at(0), None)],
        [(2, 7, at(110), "b"), (4, 7, at(-60), "c"), (5, 8, at(61), "a")],
        [(6, 7, at(55), "a")],
    ]
    found = []
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "edit_id long, page_id long, rev_ts timestamp, contributor string")
        df.coalesce(1).write.mode("append").parquet(src)
        SE.start_edit_bursts(SE.edit_stream(spark, src), table, ckpt).awaitTermination()
        found.append(sorted(tuple(r) for r in SE.bursts_table(spark, table).read().where("page_id = 7").collect()))
    assert found == [
        [(7, at(0), at(0), 1, 1), (7, at(110), at(110), 1, 1)],
        [(7, at(-60), at(0), 2, 2), (7, at(110), at(110), 1, 1)],
        [(7, at(-60), at(110), 4, 3)],
    ]
    others = SE.bursts_table(spark, table).read().where("page_id = 8").collect()
    assert sorted(tuple(r) for r in others) == [(8, at(0), at(0), 1, 0), (8, at(61), at(61), 1, 1)]
