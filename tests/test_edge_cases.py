"""Rules that ordinary data seldom exercises, each with values worked out by hand."""

import datetime as dt
import os

import pytest

from linkgraph.operators import edits as E
from linkgraph.operators import rank as R
from linkgraph.sinks import text as S
from linkgraph.sources import dump as D
from linkgraph.streaming import edits as SE

EDGES = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "x"), ("d", "d"), ("e", "a")]


@pytest.fixture()
def edges(spark):
    return spark.createDataFrame(EDGES, "src string, dst string")


def utc(day, hour=0, minute=0):
    return dt.datetime(2026, 6, day, hour, minute, tzinfo=dt.timezone.utc)


def test_fixed_point_must_be_reached(edges):
    graph = R.prepare_from_edges(edges)
    with pytest.raises(RuntimeError, match="still move"):
        R.iterate_to_fixed_point(graph, tolerance=1e-12, max_iterations=2)


def test_state_line_without_links_has_two_fields(spark):
    state = spark.createDataFrame([("A", 0.5, []), ("B", 0.5, None), ("C", 0.5, ["A"])], "page string, rank double, outlinks array<string>")
    assert sorted(r.value for r in S.state_lines(state).collect()) == ["A\t0.5", "B\t0.5", "C\t0.5\tA"]


def test_day_with_hidden_contributors_only_counts_zero_in_utc(spark):
    rows = [(utc(1, 23, 30), "x"), (utc(1, 1), "y"), (utc(2, 0, 30), None)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = SE.daily_contributor_estimates(spark.createDataFrame(rows, "rev_ts timestamp, contributor string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.day.day: r.contributors for r in got} == {1: 2.0, 2: 0.0}


def test_an_equal_revision_does_not_supersede(spark):
    rows = [(1, 7, 5, utc(1), utc(1, 5)), (2, 7, 5, utc(1), utc(1, 4)), (3, 8, 5, utc(1), utc(1, 5)), (4, 8, 6, utc(1), utc(1, 4))]
    events = spark.createDataFrame(rows, "edit_id long, page_id long, rev_id long, rev_ts timestamp, received_ts timestamp")
    assert {r.edit_id: r.superseded for r in E.late_events(events).collect()} == {1: False, 2: False, 3: True, 4: False}


def test_dump_file_names_come_back_as_they_were(spark, tmp_out):
    name = "a b%20c+d.xml"
    with open(os.path.join(tmp_out, name), "w") as f:
        f.write("<mediawiki><page><title>T</title></page></mediawiki>")
    assert [r.dump_file for r in D.read_tagged_records(spark, tmp_out).collect()] == [name]
