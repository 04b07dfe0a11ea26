"""Unlinked mentions against a plain search, on small texts made up here."""

import os
import re
from collections import Counter, defaultdict

import pytest
import regex

from linkgraph.operators import mentions as M
from linkgraph.operators import wikitext as W


def words(text):
    return [word.lower() for word in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text)]


def plain(articles, edge_tokens, edges, texts):
    """Rebuild the result page by page; ``edge_tokens`` lists the tokens that are links."""
    links = defaultdict(Counter)
    for phrase, page, n in texts:
        links[" ".join(words(phrase))][page] += n
    pages = {page for page, _ in articles}
    names = {}
    for phrase, counts in links.items():
        page, n = counts.most_common(1)[0]
        if phrase and 2 * n > sum(counts.values()) and page in pages:
            names[phrase] = page
    longest = max((phrase.count(" ") + 1 for phrase in names), default=0)
    out = Counter()
    for page, body in articles:
        body = re.sub(r"\[[^\n\r\x85\u2028\u2029]+?\]", lambda m: "\0" if m[0] in edge_tokens else m[0], body or "")
        for a, b in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
            body = body.replace(a, b)
        for stretch in body.split("\0"):
            left = words(stretch)
            while left:
                n = next((n for n in range(min(longest, len(left)), 0, -1) if " ".join(left[:n]) in names), None)
                if n:
                    phrase = " ".join(left[:n])
                    out[page, phrase, names[phrase]] += 1
                left = left[n or 1 :]
    return sorted((*key, n) for key, n in out.items() if key[0] != key[2] and (key[0], key[2]) not in edges)


def check(articles, got):
    kept = W.filter_links(W.link_tokens(articles))
    with_target = [(r.token, r.dst) for r in kept.selectExpr("token").distinct().select("token", M.L.link_target(M.F.col("token")).alias("dst")).collect()]
    edges = {tuple(r) for r in W.extract_links(kept).collect()}
    texts = [tuple(r)[:3] for r in W.link_texts(kept).collect()]
    want = plain([tuple(r) for r in articles.collect()], {token for token, dst in with_target if dst}, edges, texts)
    assert sorted(map(tuple, got.collect())) == want
    return want


TEXTS = [
    ("Red_Fox", "See [[Fox|the fox]] and [[Red Fox|red fox]]. The fox, the Fox! Arctic fox &amp; a red-fox."),
    ("Fox", "[[Red Fox]] red [[Dog|hound]] fox hound; new york city, new york. [[New York City]] [[York]]"),
    ("York", "[[New York|New York]] [[a:b|red fox]] [york] red fox red fox [[]] the&quot;fox &amp;quot;fox"),
    ("York", "city dog new york city\u0001red fox [x] [[Fox|hound]] [[Fox|Hound ]]"),
    ("New_York", "red fox"),
    ("Empty", ""),
    ("Null", None),
]


def suggest(articles):
    tokens = W.filter_links(W.link_tokens(articles))
    return M.suggested_links(M.mentions(articles, M.named_pages(W.link_texts(tokens), articles)), W.extract_links(tokens))


def test_same_as_a_plain_search(spark):
    articles = spark.createDataFrame(TEXTS, "page string, body string")
    want = check(articles, suggest(articles))
    assert ("York", "red fox", "Red_Fox", 4) in want and ("New_York", "red fox", "Red_Fox", 1) in want


def test_no_links(spark):
    assert suggest(spark.createDataFrame([("A", "a b a")], "page string, body string")).collect() == []
