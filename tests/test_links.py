"""Link-token rules: which bracket tokens become edges, and with what target."""

import pytest
from pyspark.sql import functions as F

from linkgraph.functions import links as L
from linkgraph.operators import wikitext as W

CASES = [
    # token boundaries
    ("[[A]]", ["A"]),
    ("[note]", ["note"]),
    ("[[A]] [[A]]", ["A", "A"]),
    ("[[A\nB]]", []),
    ("[[A\rB]]", []),
    ("[] [[A]] [[B]]", ["B"]),
    ("[[File:x|see [[A]] and [[B]]]]", ["B"]),
    ("[[[A]]]", ["[A"]),
    # length
    ("[[]]", []),
    # first character
    ("[[.a]] [[-a]] [[#a]] [[{a]] [['a]]", []),
    # forbidden characters anywhere, label included; entities stay escaped
    ("[[Category:X]] [http://x.org y]", []),
    ("[[Paris, Texas]] [[A|b, c]] [[A|b: c]]", []),
    ("[[AT&amp;T]] [[A|&quot;b&quot;]]", []),
    # end of the target
    ("[[A|label]]", ["A"]),
    ("[[A#s]]", ["A"]),
    ("[[A#s|label]]", ["A"]),
    ("[[A|b#c]]", ["A|b"]),
    # white space
    ("[[New York]]", ["New_York"]),
    ("[[A\tB]]", ["A_B"]),
    ("[[|x]]", []),
    # case and redirects are kept as written
    ("[[a]] [[ A ]]", ["a", "_A_"]),
    ("#REDIRECT [[A]]", ["A"]),
    ("[[Zürich]]", ["Zürich"]),
    # generated cases
    ("[[A\u2028B]]", []),
    ("[[" + "x" * 97 + "]]", ["x" * 97]),
    ("[[" + "x" * 98 + "]]", []),
    ("[[" + "\U0001F600" * 48 + "]]", ["\U0001F600" * 48]),
    ("[[" + "\U0001F600" * 49 + "]]", []),
    ("[[A\x0bB]]", ["A_B"]),
    ("[[A\u00a0B]]", ["A\u00a0B"]),
]


@pytest.fixture(scope="module")
def cases_df(spark):
    rows = [(i, body) for i, (body, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "case int, body string")


def test_links_of_text(cases_df):
    got = {
        r["case"]: list(r["links"])
        for r in cases_df.select("case", L.links_of_text(F.col("body")).alias("links")).collect()
    }
    for i, (body, want) in enumerate(CASES):
        assert got[i] == want, (body, got[i], want)


def test_row_operators_agree_with_column_function(cases_df):
    pages = cases_df.select(F.concat(F.lit("P"), F.col("case").cast("string")).alias("page"), "body")
    edges = W.extract_links(W.filter_links(W.link_tokens(pages)))
    got = {}
    for r in edges.collect():
        got.setdefault(int(r["src"][1:]), []).append(r["dst"])
    for i, (body, want) in enumerate(CASES):
        assert sorted(got.get(i, [])) == sorted(want), body


def test_token_positions_are_in_order(spark):
    pages = spark.createDataFrame([("P", "x [[B]] y [C] z [[D|e]]")], "page string, body string")
    rows = W.link_tokens(pages).orderBy("pos").collect()
    assert [(r["pos"], r["token"]) for r in rows] == [(1, "[[B]"), (2, "[C]"), (3, "[[D|e]")]


def test_rejection_reasons(spark):
    tokens = spark.createDataFrame(
        [("P", 1, "[[]"), ("P", 2, "[[.a]"), ("P", 3, "[[A,b]"), ("P", 4, "[[|x]"), ("P", 5, "[[A]")],
        "src string, pos int, token string",
    )
    got = {r["pos"]: r["reason"] for r in W.token_verdicts(tokens).collect()}
    assert got == {1: "length", 2: "first_char", 3: "forbidden_char", 4: "empty_target", 5: "accepted"}
    counts = {r["reason"]: r["tokens"] for r in W.rejected_link_counts(tokens).collect()}
    assert counts == {"length": 1, "first_char": 1, "forbidden_char": 1, "empty_target": 1, "accepted": 1}


def test_null_and_empty_text_have_no_links(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "id int, body string")
    assert [list(r[0]) for r in df.orderBy("id").select(L.links_of_text(F.col("body"))).collect()] == [[], []]
