"""Which pages hold each word, most important pages first.

Texts are brought together by page, with the page's place, and their words are counted as they pass. What moves by
word is one row per word and page, once.

A word that is on nearly every page has as many rows as there are pages, so its positions are not counted in
one window: words on more than ``BLOCK`` pages are cut into blocks by the pages' order, rows are numbered within each
block, and the sizes of the blocks before it are added.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.words import BUCKETS, plain_words, word_bucket
from ..session import store
from .report import with_positions
from .wikitext import decoded

BLOCK = 100_000
#: Counts handed over at once, and those of one more page.
ROWS = 50_000


def page_order(articles: DataFrame, ranked: DataFrame) -> DataFrame:
    """Every page with its place: first those of ``ranked`` by ``position``, then the others by name."""
    ranked = ranked.select("page", F.col("position").alias("place"))
    others = articles.select("page").distinct().join(ranked, "page", "left_anti")
    after = ranked.agg(F.coalesce(F.max("place"), F.lit(0)).alias("last"))
    placed = with_positions(others, [F.asc("page")], "place").crossJoin(F.broadcast(after))
    return ranked.unionByName(placed.select("page", (F.col("place") + F.col("last")).alias("place")))


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the words of each page's texts; a page's rows follow each other, the one with its place first."""
    columns, page, place, counts = ([], [], [], []), None, None, Counter()

    def close() -> None:
        if place is not None:
            for column, values in zip(columns, ([page] * len(counts), [place] * len(counts), counts.keys(), counts.values())):
                column.extend(values)

    def batch() -> pa.RecordBatch:
        kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["page", "place", "word", "occurrences"])

    for rows in batches:
        for name, number, text in zip(*(column.to_pylist() for column in rows.columns)):
            if name != page:
                close()
                page, place, counts = name, number, Counter()
                if len(columns[0]) >= ROWS:
                    yield batch()
                    columns = ([], [], [], [])
            if text:
                counts.update(text.split(" "))
    close()
    yield batch()


def word_counts(articles: DataFrame, order: DataFrame) -> DataFrame:
    """How often each word is in a page's name and texts together: ``page, place, word, occurrences``."""
    names = order.select("page", F.col("place").cast("bigint").alias("place"), F.col("page").alias("text"))
    texts = names.unionByName(articles.select("page", F.lit(None).cast("bigint").alias("place"), F.col("body").alias("text")))
    by_page = texts.repartition("page").sortWithinPartitions("page", F.asc_nulls_last("place"))
    found = by_page.select("page", "place", plain_words(decoded(F.col("text"))).alias("words"))
    return found.mapInArrow(_counted, "page string, place bigint, word string, occurrences bigint")


def word_index(articles: DataFrame, order: DataFrame, block: int = BLOCK, buckets: int = BUCKETS) -> DataFrame:
    """Index the words of ``articles`` (``page, body``): ``bucket, word, page, occurrences, position``.

    ``order`` gives every page its ``place``. Positions count from 1 among the pages that hold the word. Each
    partition holds a range of the index, sorted by bucket, word and position.
    """
    counts = store(word_counts(articles, order))
    common = store(counts.groupBy("word").agg(F.count("*").alias("pages")).where(F.col("pages") > block).select("word"))
    number = F.floor((F.col("place") - 1) / block)
    sizes = counts.join(F.broadcast(common), "word").groupBy("word", number.alias("block")).agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("word").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = store(sizes.select("word", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")))
    marked = counts.join(F.broadcast(common.withColumn("common", F.lit(True))), "word", "left")
    blocks = marked.withColumn("block", F.when(F.col("common"), number).otherwise(F.lit(0))).drop("common")
    group = ["bucket", "word", "block"]
    ranges = blocks.withColumn("bucket", word_bucket(F.col("word"), buckets)).repartitionByRange(*group)
    inside = F.row_number().over(Window.partitionBy(*group).orderBy("place"))
    numbered = ranges.withColumn("inside", inside).join(F.broadcast(before), ["word", "block"], "left")
    position = F.coalesce("before", F.lit(0)) + F.col("inside")
    return numbered.select("bucket", "word", "page", "occurrences", position.alias("position"))
