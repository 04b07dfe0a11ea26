"""The word index: what counts as a word, positions across blocks, and reading one word's pages."""

import os

import pytest
from pyspark.sql import functions as F

from linkgraph.functions.words import plain_words, words
from linkgraph.operators import word_index as WI
from linkgraph.sinks import word_index as store


@pytest.fixture(scope="module")
def articles(spark):
    rows = [("Big_Cat", "A cat&amp;dog, the CAT's café_3."), ("Big_Cat", "cat &amp;lt;"), ("Dog", ""), ("Æon", None), ("!!", "dog")]
    return spark.createDataFrame(rows, "page string, body string")


@pytest.fixture(scope="module")
def order(spark, articles):
    return WI.page_order(articles, spark.createDataFrame([("Dog", 1), ("Big_Cat", 2)], "page string, position bigint"))


def test_pages_without_a_rank_come_last_by_name(order):
    assert sorted(map(tuple, order.collect())) == [("!!", 3), ("Big_Cat", 2), ("Dog", 1), ("Æon", 4)]


@pytest.mark.parametrize("block", [1, 2, 100])
def test_words_and_positions(articles, order, block):
    rows = {(r.word, r.position): (r.page, r.occurrences) for r in WI.word_index(articles, order, block).collect()}
    assert rows == {
        ("big", 1): ("Big_Cat", 1), ("a", 1): ("Big_Cat", 1), ("cat", 1): ("Big_Cat", 4), ("the", 1): ("Big_Cat", 1),
        ("s", 1): ("Big_Cat", 1), ("café", 1): ("Big_Cat", 1), ("3", 1): ("Big_Cat", 1), ("lt", 1): ("Big_Cat", 1),
        ("dog", 1): ("Dog", 1), ("dog", 2): ("Big_Cat", 1), ("dog", 3): ("!!", 1), ("æon", 1): ("Æon", 1),
    }


def test_counted_words_move_once(articles, order):
    plan = WI.word_index(articles, order)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_stored_files_are_sorted(spark, articles, order, tmp_out):
    path = os.path.join(tmp_out, "index")
    store.write_word_index(WI.word_index(articles, order, 1, buckets=2), path)
    files = {}
    for r in spark.read.parquet(path).select("*", "_metadata.file_path").collect():
        files.setdefault(r.file_path, []).append((r.word, r.position))
    assert sum(map(len, files.values())) == 12 and all(rows == sorted(rows) for rows in files.values())


def test_plain_words_are_the_words_in_order(spark):
    texts = [("",), (None,), (" _A\u0301É--3x\n",), ("ΟΔΟΣ'Α ΣΑΣ. İ",), ("...",)]
    rows = spark.createDataFrame(texts, "text string").select(plain_words(F.col("text")).alias("plain"), F.array_join(words(F.col("text")), " ").alias("joined"))
    assert all(r.plain == r.joined for r in rows.collect())


def test_reading_one_word_lists_one_bucket(spark, articles, order, tmp_out):
    path = os.path.join(tmp_out, "index")
    store.write_word_index(WI.word_index(articles, order), path)
    found = store.find_word(spark, path, "DOG")
    assert [r.page for r in found.collect()] == ["Dog", "Big_Cat", "!!"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,dog)" in plan
    assert store.find_word(spark, path, "bird").collect() == []


def test_no_articles(spark):
    none = spark.createDataFrame([], "page string, body string")
    order = WI.page_order(none, spark.createDataFrame([], "page string, position bigint"))
    assert WI.word_index(none, order).collect() == []
