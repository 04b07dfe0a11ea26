"""The page store: merges by page, untouched files, repeated merges and rejected dump records. All rows are made up here."""

import datetime as dt
import os

from linkgraph.operators import wikitext as W
from linkgraph.plans import edit_queries
from linkgraph.sinks.page_store import SCHEMA, PageStore

T0 = dt.datetime(2026, 6, 1)


def row(page, rev, minute, text, deleted=False, received=None):
    return (page, 0, f"P{page}", rev, T0 + dt.timedelta(minutes=minute), text, deleted, received and T0 + dt.timedelta(minutes=received))


def files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet") and "data-" in d}


def texts(store):
    return {r["page_id"]: r["text"] for r in store.pages().collect()}


def test_merges_write_only_touched_buckets(spark, tmp_out):
    store = PageStore(spark, f"{tmp_out}/pages", buckets=8)
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert texts(store) == {} and store.merge(frame([])) == set()
    store.merge(frame([row(i, 10, 10, f"first {i}") for i in range(60)]))
    before, folders = files(tmp_out), store.folders()
    changes = [
        row(3, 11, 20, "new", received=21), row(3, 11, 20, "differing copy", received=90), row(3, 9, 5, "old", received=22),
        row(4, 12, 30, None, deleted=True), row(None, 1, 1, "no page"),
    ]
    written = store.merge(frame(changes))
    want = {i: f"first {i}" for i in range(60)} | {3: "new"}
    del want[4]
    assert texts(store) == want and 1 <= len(written) <= 2
    assert {b: f for b, f in store.folders().items() if b not in written} == {b: f for b, f in folders.items() if b not in written}
    assert before.items() <= files(tmp_out).items()

    versions = store.committed_versions()
    assert store.merge(frame(changes)) == set() and store.merge(frame([row(4, 11, 29, "late")])) == set()
    assert store.committed_versions() == versions and texts(store) == want
    store.merge(frame([row(4, 13, 31, "back")]))
    assert texts(store)[4] == "back"


def test_dump_records_that_cannot_be_stored_are_kept_aside(spark, tmp_out):
    revision = "<revision><id>7</id><timestamp>2026-05-01T10:00:00Z</timestamp><text>a &amp;lt; b</text></revision>"
    records = {
        "good": f"<page><title>A &amp; B</title><ns>0</ns><id>1</id>{revision}</page>",
        "title": f"<page><title></title><ns>0</ns><id>2</id>{revision}</page>",
        "ns": f"<page><title>C</title><ns>x</ns><id>3</id>{revision}</page>",
        "rev_id": "<page><title>D</title><ns>0</ns><id>4</id></page>",
        "rev_ts": "<page><title>E</title><ns>0</ns><id>5</id><revision><id>8</id><timestamp>soon</timestamp></revision></page>",
    }
    table = spark.createDataFrame(list(records.items()), "dump_file string, record string")
    reasons = {r["dump_file"]: r["reason"] for r in W.page_revisions(table).collect()}
    assert reasons == {k: None if k == "good" else k for k in records}
    store = PageStore(spark, f"{tmp_out}/pages", buckets=2)
    edit_queries.load_dump(store, table, f"{tmp_out}/rejected")
    (page,) = store.pages().collect()
    assert (page["title"], page["text"], page["rev_ts"]) == ("A & B", "a &lt; b", dt.datetime(2026, 5, 1, 10))
    assert spark.read.parquet(f"{tmp_out}/rejected").count() == 4
