"""Edit-stream operators against a direct computation over hand-made events.

All events below are made up for the test: repeated deliveries, a late event
that arrives after a newer revision, a deletion followed by a re-creation, a
talk page and a title sent with underscores and a trailing space.
"""

import datetime as dt
import os

import pytest

from linkgraph.operators import edits as E
from linkgraph.operators import history as HI
from linkgraph.streaming import edits as SE

SCHEMA = (
    "edit_id bigint, page_id bigint, ns int, title string, rev_id bigint, parent_id bigint, "
    "action string, rev_ts timestamp, received_ts timestamp, contributor string, comment string, "
    "is_minor boolean, text string"
)

T0 = dt.datetime(2026, 6, 1, 0, 0, 0)


def ev(edit_id, page_id, title, rev_id, action, minutes, delay_minutes, text, ns=0):
    saved = T0 + dt.timedelta(minutes=minutes)
    return (edit_id, page_id, ns, title, rev_id, None, action, saved,
            saved + dt.timedelta(minutes=delay_minutes), "user", None, False, text)


EVENTS = [
    ev(1, 7, "Ongoing events", 100, "create", 0, 0, "[[A]] [[B]]"),
    ev(2, 7, "Ongoing events", 101, "edit", 10, 0, "[[A]] [[A]] [[C]]"),
    ev(3, 7, "Ongoing events", 102, "edit", 20, 600, "[[D]]"),          # late, 10 hours
    ev(4, 7, "Ongoing events", 103, "edit", 30, 0, "[[A]] [[E]]"),      # received before 3
    ev(5, 8, "Old page", 200, "create", 5, 0, "[[A]]"),
    ev(6, 8, "Old page", 201, "delete", 50, 0, None),
    ev(7, 9, "Back_again ", 300, "create", 5, 0, "[[X]]"),
    ev(8, 9, "Back again", 301, "delete", 90, 0, None),
    ev(9, 9, "Back again", 302, "create", 95, 0, "[[Y]] [[Y]]"),
    ev(10, 10, "Talk:Back again", 400, "create", 7, 0, "[[Z]]", ns=1),
    ev(11, 11, "Quiet", 500, "create", 70, 0, "no links"),
]
EVENTS = EVENTS + [EVENTS[1], EVENTS[5], EVENTS[8]]  # repeated deliveries


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(EVENTS, SCHEMA)


def test_dedupe_keeps_one_row_per_event(events):
    got = E.dedupe(events)
    assert got.count() == 11
    assert sorted(r.edit_id for r in got.collect()) == list(range(1, 12))


def test_current_revisions(events):
    got = {r.page_id: (r.rev_id, r.text) for r in E.current_revisions(E.dedupe(events)).collect()}
    assert got == {7: (103, "[[A]] [[E]]"), 9: (302, "[[Y]] [[Y]]"), 10: (400, "[[Z]]"), 11: (500, "no links")}


def test_merge_in_any_split_equals_merge_at_once(spark, events):
    deduped = E.dedupe(events)
    once = E.visible_revisions(E.merge_revisions(E.empty_revision_table(spark), deduped))
    stored = E.empty_revision_table(spark)
    for lo, hi in [(1, 3), (4, 6), (7, 12)]:
        part = events.filter((events.edit_id >= lo) & (events.edit_id <= hi))
        stored = E.merge_revisions(stored, part)
    stored = E.merge_revisions(stored, events.filter(events.edit_id == 3))  # late replay
    split = E.visible_revisions(stored)
    assert sorted(split.collect()) == sorted(once.collect())


def test_edit_link_graph(events):
    got = {r.page: list(r.outlinks) for r in E.edit_link_graph(E.dedupe(events)).collect()}
    assert got == {"Ongoing_events": ["A", "E"], "Back_again": ["Y", "Y"]}


def test_refresh_graph(spark, events):
    base = spark.createDataFrame(
        [("Ongoing_events", ["Q"]), ("Old_page", ["A"]), ("Untouched", ["B", "B"])],
        "page string, outlinks array<string>",
    )
    got = {r.page: list(r.outlinks) for r in E.refresh_graph(base, E.graph_changes(E.dedupe(events))).collect()}
    assert got == {"Ongoing_events": ["A", "E"], "Untouched": ["B", "B"], "Back_again": ["Y", "Y"]}


def test_late_events(events):
    got = {r.edit_id: (r.delay_seconds, r.superseded) for r in E.late_events(E.dedupe(events)).collect()}
    assert got == {3: (36000, True)}


def test_link_churn(events):
    got = {r.edit_id: (r.added, r.removed) for r in E.link_churn(E.dedupe(events)).collect()}
    # in revision order: 1 (A B), 2 (A A C), 3 (D), 4 (A E)
    assert got[1] == (2, 0)
    assert got[2] == (2, 1)
    assert got[3] == (1, 3)
    assert got[4] == (2, 1)
    assert got[6] == (0, 1)
    assert got[9] == (2, 0)
    assert 10 not in got


def test_edits_per_page(events):
    got = {r.page_id: (r.events, r.deletes, r.titles) for r in E.edits_per_page(E.dedupe(events)).collect()}
    assert got[7] == (4, 0, 1)
    assert got[9] == (3, 1, 2)


def test_stream_in_micro_batches_equals_batch(spark, events, tmp_out):
    src = os.path.join(tmp_out, "events")
    for i, (lo, hi) in enumerate([(1, 4), (5, 8), (9, 14)]):
        rows = EVENTS[lo - 1:hi]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"part={i}"))
    stream = SE.edit_stream(spark, src, max_files_per_trigger=1)
    table, ckpt = os.path.join(tmp_out, "table"), os.path.join(tmp_out, "ckpt")
    SE.start_current_revisions(stream, table, ckpt).awaitTermination()
    got = sorted(SE.current_revisions(spark, table).collect())
    want = sorted(E.current_revisions(E.dedupe(events)).collect())
    assert got == want
    assert len(SE.revisions_table(spark, table).committed_versions()) == 3
    # a restart with no new input changes nothing
    SE.start_current_revisions(SE.edit_stream(spark, src), table, ckpt).awaitTermination()
    assert sorted(SE.current_revisions(spark, table).collect()) == want


def test_link_history_restores_past_graphs(spark):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    edges = spark.createDataFrame([("Old_page", "A"), ("Old_page", "Z"), ("Old_page", "A"), ("Untouched", "A")], "src string, dst string")
    events = [*EVENTS, ev(90, 8, "Old page", 203, "create", 60, 0, "[[A]]"), ev(91, 8, "Old page", 202, "edit", 60, 0, "[[Never]]")]
    history = HI.link_history(edges, E.dedupe(spark.createDataFrame(events, SCHEMA))).cache()
    got = {tuple(r) for r in history.where("page in ('Old_page', 'Untouched')").collect()}
    assert got == {("Old_page", "A", None, at(50)), ("Old_page", "A", at(60), None), ("Old_page", "Z", None, at(5)), ("Untouched", "A", None, None)}
    then = {tuple(r) for r in HI.links_at(history, "2026-06-01 00:25:00").collect()}
    assert then == {("Old_page", "A"), ("Untouched", "A"), ("Ongoing_events", "D"), ("Back_again", "X")}
