"""Link texts, redirects, and ranks whose restart follows a weight, with results worked out by hand."""

import os

import pytest
from linkgraph.operators import rank as R
from linkgraph.operators import redirects as RD
from linkgraph.operators import wikitext as W
from linkgraph.plans import dump_queries as DQ
from linkgraph.plans import dump_rank_queries as RQ
from linkgraph.plans import edit_queries as EQ
from linkgraph.sources import dump as D

from .test_small_dump import SMALL_DUMP, chunk_rows, chunks_df


@pytest.fixture()
def small(spark, tmp_out):
    """A data folder with the small dump, cut in three."""
    chunks_df(spark, chunk_rows(SMALL_DUMP, [150, 400])).write.parquet(os.path.join(tmp_out, "dump_chunks.parquet"))
    return tmp_out


def test_link_texts(spark):
    texts = ["[[New York|The  City]", "[[New York#Past]", "[[new_york]", "[[Boston|the_city ]", "[[Boston|the city]", "[[A| ]", "[#x]"]
    tokens = spark.createDataFrame([("p", i, t) for i, t in enumerate(texts)], "src string, pos int, token string")
    got = {(r.phrase, r.page): (r.links, round(r.share, 3)) for r in W.link_texts(tokens).collect()}
    assert got == {
        ("the city", "New_York"): (1, 0.333),
        ("the city", "Boston"): (2, 0.667),
        ("new york", "New_York"): (1, 0.5),
        ("new york", "new_york"): (1, 0.5),
    }


def test_redirects_are_followed_to_their_end(spark):
    rows = [
        ("R1", "#REDIRECT [[R2]]"), ("R2", "\n#redirect [[R3]] [[X]]"), ("R3", "#Redirect [[End]]"), ("R4", "#REDIRECT [[R1]]"),
        ("Loop1", "#REDIRECT [[Loop2]]"), ("Loop2", "#REDIRECT [[Loop1]]"), ("Into", "#REDIRECT [[Loop1]]"),
        ("Both", "#REDIRECT [[End]]"), ("Both", "text [[End]]"), ("Empty", "#REDIRECT"), ("Two", "#REDIRECT [[Z]]"), ("Two", "#REDIRECT [[End]]"),
        ("End", "[[R1]] [[R4]] [[R4]] [[Into]] [[Loop1]] [[Both]]"), ("Null", None),
    ]
    texts = RD.page_links(spark.createDataFrame(rows, "page string, body string"))
    redirects = RD.redirect_pages(texts)
    ends = RD.redirect_ends(redirects)
    assert {r.page: r.target for r in ends.collect()} == dict.fromkeys(["R1", "R2", "R3", "R4", "Two"], "End")
    edges = sorted((r.src, r.dst) for r in RD.resolved_edges(texts, redirects, ends).collect())
    assert edges == [("Both", "End")] * 2 + [("End", "Both")] + [("End", "End")] * 3 + [("End", "Into"), ("End", "Loop1")]


def test_no_redirects_no_ends(spark):
    assert RD.redirect_ends(spark.createDataFrame([], "page string, target string")).count() == 0


def test_ranks_with_redirects_resolved(spark, small):
    rows = {r.page: (r.rank, r.redirects) for r in RQ.rank_resolved_redirects(spark, small).collect()}
    assert {p: n for p, (_, n) in rows.items()} == {"A": 1, "B": 0, "C_c": 0}
    assert sum(rank for rank, _ in rows.values()) < 1


def test_restart_follows_the_weights(spark):
    edges = spark.createDataFrame([("A", "B"), ("B", "A"), ("B", "C"), ("C", "X")], "src string, dst string")
    graph = R.prepare_from_edges(edges)
    weights = spark.createDataFrame([("A", 1.0)], "page string, weight double")
    one = {r.page: (r.weight, r.rank) for r in R.iterate_with_restart(graph, weights, 2, 0.5).collect()}
    # round 1: A 0.5, B 0.5; round 2: A 0.5 * 0.25 + 0.5, B 0.5 * 0.5, C 0.5 * 0.25
    assert one == {"A": (1.0, 0.625), "B": (0.0, 0.25), "C": (0.0, 0.125)}
    even = spark.createDataFrame([(p, 1 / 3) for p in "ABC"], "page string, weight double")
    same = {r.page: r.rank for r in R.iterate_with_restart(graph, even).collect()}
    assert same == pytest.approx({r.page: r.rank for r in R.iterate(graph)[8].collect()})


def test_edit_interest_ignores_repeats_and_other_pages(spark, small):
    rows = [(1, 0, "A", 1, 5), (1, 0, "A", 1, 6), (2, 0, " C c ", 2, 7), (3, 0, "C_c", 3, 8), (4, 0, "Nowhere", 4, 9), (5, 1, "Talk:A", 5, 9)]
    events = spark.createDataFrame(rows, "edit_id long, ns int, title string, rev_id long, received_ts long")
    events.write.parquet(os.path.join(small, "page_edits.parquet"))
    got = {r.page: r.weight for r in EQ.rank_by_edit_interest(spark, small).collect()}
    assert got == pytest.approx({"A": 1 / 3, "B": 0, "C_c": 2 / 3, "E": 0})


def test_graph_measures_of_the_small_dump(spark, small):
    rows = lambda query: sorted(tuple(r) for r in query(spark, small).collect())
    assert rows(DQ.out_degrees) == [("A", 4), ("B", 2), ("C_c", 2), ("E", 1)]
    assert rows(DQ.in_degrees) == [("A", 3, 3), ("B", 2, 1), ("C_c", 2, 2), ("E", 0, 0)]
    assert rows(DQ.red_links) == [("D", 1, 1), ("Missing", 1, 1)]
    assert rows(DQ.orphan_pages) == [("E", 1)]
    assert rows(DQ.repeated_links) == [("A", "B", 2, False), ("C_c", "C_c", 1, True)]
    assert rows(DQ.reciprocal_links) == [("A", "B", 2, 1), ("A", "C_c", 1, 1)]
    assert rows(DQ.keep_known_targets) == [("A", "B"), ("A", "B"), ("A", "C_c"), ("B", "A"), ("C_c", "A"), ("C_c", "C_c"), ("E", "A")]


def test_shares_of_a_round(spark):
    graph = R.prepare_from_edges(spark.createDataFrame([("A", "B"), ("A", "B"), ("A", "X"), ("B", "A")], "src string, dst string"))
    ranks = spark.createDataFrame([("A", 0.6), ("B", 0.4)], "page string, rank double")
    shares = R.rank_contributions(ranks, graph.weights)
    assert {(r.src, r.dst): r.share for r in shares.collect()} == pytest.approx({("A", "B"): 0.4, ("B", "A"): 0.4})
    lists = spark.createDataFrame([("A", ["B"]), ("B", ["A"]), ("C", ["A"])], "page string, outlinks array<string>")
    got = {r.page: r.incoming for r in R.attach_incoming(lists, R.incoming_rank(shares)).collect()}
    assert got == pytest.approx({"A": 0.4, "B": 0.4, "C": 0.0})


def test_dropped_records_keep_their_text(spark, tmp_out):
    text = "<page><id>1</id></page><page><title>A</title></page><page><title>Cut"
    chunks_df(spark, chunk_rows(text, [30])).write.parquet(os.path.join(tmp_out, "dump_chunks.parquet"))
    got = {r.reason: r.record for r in DQ.dropped_records(spark, tmp_out).collect()}
    assert got == {"no_title": "<page><id>1</id></page>", "cut_off": "<page><title>Cut"}
