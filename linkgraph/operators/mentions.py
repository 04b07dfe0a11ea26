"""Where texts mention pages without linking to them.

Link texts tell which phrases name a page. Both the phrases and the texts can be far larger than a
task's memory, so no task holds all phrases. Each text first learns, for its own words, how long the
phrases that start with them are; then it asks for just the phrases it has at those places. Texts stay where
they are, partitioned by number, and only words and phrases are moved. The last step reads each text from left to right.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import links as L
from ..functions.words import plain_words
from ..session import materialize
from .rank import materialize_keyed
from .wikitext import decoded

_MARK = "\u0001"


def named_pages(texts: DataFrame, pages: DataFrame) -> DataFrame:
    """Phrases that name a page, ``phrase, target``, from link texts ``phrase, page, links``.

    Phrases are compared by their words. More than half of a phrase's links must lead to the page, which must be one of ``pages``.
    """
    counts = texts.groupBy(plain_words(F.col("phrase")).alias("phrase"), F.col("page").alias("target")).agg(F.sum("links").alias("links"))
    best = counts.where("phrase != ''").groupBy("phrase").agg(
        F.max_by("target", "links").alias("target"), F.max("links").alias("most"), F.sum("links").alias("all")
    )
    known = pages.select(F.col("page").alias("target")).distinct()
    return best.where("2 * most > all").select("phrase", "target").join(known, "target", "left_semi")


def unlinked_words(body: Column) -> Column:
    """The words of a wikitext outside its links, joined by spaces, with a line break where a link was."""
    parts = F.split(F.regexp_replace(F.translate(body, _MARK, " "), f"({L.LINK_TOKEN_PATTERN})", f"{_MARK}$1{_MARK}"), _MARK)

    def without_link(part: Column, i: Column) -> Column:
        is_link = (i % 2 == 1) & L.token_accepted(part) & (L.link_target(part) != "")
        return F.when(is_link, _MARK).otherwise(part)

    stretches = F.split(decoded(F.array_join(F.transform(parts, without_link), "")), _MARK)
    return F.array_join(F.transform(stretches, plain_words), "\n")


def _starting(words: list[str], lengths: dict[str, list[int]]) -> Iterator[str]:
    """All runs of ``words`` that are as long as a phrase with the same first word."""
    for i, word in enumerate(words):
        for n in lengths.get(word, ()):
            if i + n <= len(words):
                yield " ".join(words[i : i + n])


def _longest(words: list[str], lengths: dict[str, list[int]], phrases: set[str]) -> Iterator[str]:
    """Phrases from left to right: the longest at each place, going on after it."""
    i = 0
    while i < len(words):
        for n in lengths.get(words[i], ()):
            if i + n <= len(words) and (phrase := " ".join(words[i : i + n])) in phrases:
                yield phrase
                i += n
                break
        else:
            i += 1


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("id", pa.int64()), ("phrase", pa.string())])
    for batch in batches:
        for row in batch.to_pylist():
            lengths = dict(row["lengths"])
            runs = list({run for line in row["words"].split("\n") for run in _starting(line.split(), lengths)})
            yield pa.RecordBatch.from_arrays([pa.array([row["id"]] * len(runs), pa.int64()), pa.array(runs, pa.string())], schema=schema)


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page", pa.string()), ("phrase", pa.string()), ("target", pa.string()), ("mentions", pa.int64())])
    for batch in batches:
        for row in batch.to_pylist():
            targets = dict(row["targets"])
            lengths: dict[str, list[int]] = {}
            for n, first in sorted({(phrase.count(" ") + 1, phrase.split(" ", 1)[0]) for phrase in targets}, reverse=True):
                lengths.setdefault(first, []).append(n)
            counts = Counter(phrase for line in row["words"].split("\n") for phrase in _longest(line.split(), lengths, targets.keys()))
            rows = [{"page": row["page"], "phrase": p, "target": targets[p], "mentions": n} for p, n in counts.items()]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _collected(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    return rows.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct(key, value))).alias(name))


def mentions(articles: DataFrame, names: DataFrame) -> DataFrame:
    """How often texts ``page, body`` have phrases ``phrase, target`` outside links: ``page, phrase, target, mentions``.

    From left to right, the longest phrase that starts at a word counts, and the search goes on after it. No phrase runs
    across a link. A null text has no words.
    """
    texts = articles.select(F.monotonically_increasing_id().alias("id"), "page", unlinked_words(F.col("body")).alias("words"))
    texts = materialize_keyed(materialize(texts).where("words != ''"), "id")
    names = materialize(names)

    phrase_words = F.split("phrase", " ")
    starts = names.groupBy(F.get(phrase_words, F.lit(0)).alias("word")).agg(F.collect_set(F.size(phrase_words)).alias("lengths"))
    words = texts.select("id", F.explode(F.array_distinct(F.split("words", r"[ \n]"))).alias("word"))
    lengths = _collected(words.join(starts, "word"), "word", "lengths", "lengths")
    possible = texts.join(lengths, "id").select("id", "words", "lengths").mapInArrow(_possible, "id bigint, phrase string")

    targets = _collected(possible.join(names, "phrase"), "phrase", "target", "targets")
    found = texts.join(targets, "id").select("page", "words", "targets")
    found = found.mapInArrow(_found, "page string, phrase string, target string, mentions bigint")
    return found.groupBy("page", "phrase", "target").agg(F.sum("mentions").alias("mentions"))


def suggested_links(mentioned: DataFrame, edges: DataFrame) -> DataFrame:
    """Mentions of pages that the mentioning page neither is nor links to."""
    linked = edges.select(F.col("src").alias("page"), F.col("dst").alias("target")).distinct()
    return mentioned.where("page != target").join(linked, ["page", "target"], "left_anti").select("page", "phrase", "target", "mentions")
