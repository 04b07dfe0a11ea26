"""Dump scans at any split size, stored-graph and rank-state readers, and text sinks."""

import os

import pytest
from linkgraph.operators import wikitext as W
from linkgraph.sinks import text as S
from linkgraph.sources import dump as D
from linkgraph.sources import stored as ST


def big_dump(pages=3000):
    parts = ["<mediawiki><siteinfo>[[x]]</siteinfo>\n"]
    for i in range(pages):
        parts.append(
            f"<page><title>Zürich {i} ✓</title><revision><text>[[Page {i + 1}]] ünïcode 😀</text>"
            "</revision></page>\n"
        )
    parts.append("<page><title>Cut</title><revision><text>[[A]]")
    return "".join(parts)


@pytest.mark.parametrize("split_bytes", [1009, 20011, None])
def test_same_records_at_any_split_size(spark, tmp_out, split_bytes):
    path = os.path.join(tmp_out, "big.xml")
    with open(path, "w", encoding="utf-8") as f:
        f.write(big_dump())
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    try:
        if split_bytes:
            spark.conf.set(key, str(split_bytes))
        records = D.read_tagged_records(spark, path)
        if split_bytes:
            assert records.rdd.getNumPartitions() > 1
        assert records.count() == 3000
        assert records.select("record").distinct().count() == 3000
    finally:
        spark.conf.set(key, old)


def test_first_text_element_and_missing_parts(spark):
    records = spark.createDataFrame(
        [
            ("<page><title>Two</title><revision><text>[[A]]</text></revision>"
             "<revision><text>[[B]]</text></revision></page>",),
            ("<page><revision><text>[[A]]</text></revision></page>",),
            ("<page><title></title><revision><text>[[A]]</text></revision></page>",),
            ("<page><title>NoText</title><revision></revision></page>",),
            ("<page><title>Closed</title><revision><text bytes=\"0\" /></revision>"
             "<revision><text>[[C]]</text></revision></page>",),
        ],
        "record string",
    )
    got = {r["title"]: r["body"] for r in W.parse_pages(records).collect()}
    assert got == {"Two": "[[A]]", "NoText": "", "Closed": ""}


def test_adjacency_round_trip(spark, tmp_out):
    adjacency = spark.createDataFrame(
        [('"Q"_x', ["AT&amp;T", "B"]), ("AT&amp;T", ['"Q"_x']), ("Lonely", [])],
        "page string, outlinks array<string>",
    )
    path = os.path.join(tmp_out, "outlink")
    S.write_adjacency(adjacency, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == ['"Q"_x\tAT&amp;T B', "AT&amp;T\t\"Q\"_x", "Lonely\t"]
    back = {r.page: list(r.outlinks) for r in ST.read_adjacency(spark, path).collect()}
    assert back == {'"Q"_x': ["AT&amp;T", "B"], "AT&amp;T": ['"Q"_x'], "Lonely": []}


def test_rank_written_in_java_notation(spark, tmp_out):
    ranking = spark.createDataFrame([("A", 0.0001), ("B", 0.25)], "page string, rank double")
    path = os.path.join(tmp_out, "iter1")
    S.write_ranking(ranking, path)
    assert [r.value for r in spark.read.text(path).collect()] == ["B\t0.25", "A\t1.0E-4"]


def test_state_round_trip_and_optional_links(spark, tmp_out):
    state = spark.createDataFrame(
        [("A", 0.5, ["B", "B"]), ("B", 3.5e-4, None)], "page string, rank double, outlinks array<string>"
    )
    path = os.path.join(tmp_out, "state")
    S.write_rank_state(state, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["A\t0.5\tB B", "B\t3.5E-4"]
    back = {r.page: (r.rank, r.outlinks) for r in ST.read_rank_state(spark, path).collect()}
    assert back == {"A": (0.5, ["B", "B"]), "B": (3.5e-4, None)}


def test_bad_lines_are_reported_not_read(spark):
    # made-up damaged lines, of the kinds a stored file can hold
    lines = spark.createDataFrame(
        [("A\t0.1\tB",), ("no tab here",), ("\t0.2",), ("C\t0,3",), ("",), ("D\t1E-3",)], "line string"
    )
    assert sorted(r.page for r in ST.state_from_lines(lines).collect()) == ["A", "D"]
    issues = {r.line: r.reason for r in ST.state_issues(lines).collect()}
    assert issues == {"no tab here": "no_tab", "\t0.2": "empty_page", "C\t0,3": "bad_rank", "": "no_tab"}


def test_sink_refuses_tab_in_key(spark, tmp_out):
    adjacency = spark.createDataFrame([("A\tB", ["C"])], "page string, outlinks array<string>")
    with pytest.raises(Exception, match="tab or line break"):
        S.write_adjacency(adjacency, os.path.join(tmp_out, "bad"))


def test_sink_refuses_existing_path(spark, tmp_out):
    ranking = spark.createDataFrame([("A", 0.5)], "page string, rank double")
    path = os.path.join(tmp_out, "once")
    S.write_ranking(ranking, path)
    with pytest.raises(Exception):
        S.write_ranking(ranking, path)
    assert [r.value for r in spark.read.text(path).collect()] == ["A\t0.5"]


def test_publish_keeps_previous_outputs(spark, tmp_out):
    out = os.path.join(tmp_out, "published")
    for n in (3, 4):
        staging = S.staging_dir(out)
        S.write_count(spark, n, f"{staging}/n")
        S.publish(spark, staging, out)
    assert [r.value for r in spark.read.text(f"{out}/n").collect()] == ["N=\t4"]
    aside = [d for d in os.listdir(tmp_out) if d.startswith("published.previous-")]
    assert len(aside) == 1
    assert [r.value for r in spark.read.text(os.path.join(tmp_out, aside[0], "n")).collect()] == ["N=\t3"]


def test_count_of_stored_graph_dedupes_pages(spark):
    lines = spark.createDataFrame([("A\tB",), ("A\tB",), ("A\tC",), ("B\t",), ("x",)], "line string")
    from linkgraph.plans import stored_jobs as J

    assert J.count_pages(spark, lines) == 2
    graph = {r.page: list(r.outlinks) for r in J.graph_from_lines(lines).collect()}
    assert graph == {"A": ["B"], "B": []}
    kinds = {r.kind: r.lines for r in J.stored_graph_issues(lines).collect()}
    assert kinds == {"no_tab": 1, "empty_page": 0, "empty_list": 1, "repeated_line": 1, "conflicting_lists": 1}


def test_jobs_write_state_and_quarantine(spark, tmp_out):
    from linkgraph.plans import stored_jobs as J

    # made-up stored graph with one damaged line
    lines = spark.createDataFrame([("A\tB B C",), ("B\tA",), ("broken line",)], "line string")
    state, n = J.init_state(spark, lines, f"{tmp_out}/run0", f"{tmp_out}/bad0")
    assert n == 2
    assert sorted(r.value for r in spark.read.text(f"{tmp_out}/run0").collect()) == ["A\t0.5\tB B C", "B\t0.5\tA"]
    bad = spark.read.parquet(f"{tmp_out}/bad0").collect()
    assert [(r.line, r.reason) for r in bad] == [("broken line", "no_tab")]
    state_lines = spark.read.text(f"{tmp_out}/run0").withColumnRenamed("value", "line")
    nxt = J.round_job(spark, state_lines, f"{tmp_out}/run1", f"{tmp_out}/bad1")
    got = {r.page: r.rank for r in nxt.collect()}
    # A gets all of B's rank, B two thirds of A's; C is no vertex, so its share is lost
    assert got["A"] == pytest.approx(0.85 * 0.5 + 0.075)
    assert got["B"] == pytest.approx(0.85 * 0.5 * 2 / 3 + 0.075)
    assert sorted(r.value.split("\t")[0] for r in spark.read.text(f"{tmp_out}/run1").collect()) == ["A", "B"]


def test_dump_names_stay_text(spark, tmp_out):
    names = ["007", "1e3", "2026-06-01", "a+b c:d%41.xml", "true"]  # made up
    rows = [(name, f"<page>{name}</page>") for name in names]
    spark.createDataFrame(rows, "dump_file string, value string").write.partitionBy("dump_file").text(f"{tmp_out}/dumps")
    got = D.read_tagged_records(spark, f"{tmp_out}/dumps")
    assert sorted(map(tuple, got.collect())) == sorted(rows)


def test_ranks_followed_by_a_line_terminator_are_no_numbers(spark):
    lines = [(f"P\t0.5{end}\tA B",) for end in ("", "\r", "\x85", "\u2028", " ")]  # made up
    got = ST.state_from_lines(spark.createDataFrame(lines, "line string")).collect()
    assert [r["rank"] for r in got] == [0.5]
    assert ST.state_issues(spark.createDataFrame(lines, "line string")).where("reason = 'bad_rank'").count() == 4
