"""Stored word index: one word's pages can be read, in order, without reading the rest.

Words are spread over bucket folders by their hash, and each file holds a sorted range of words and positions.
A search lists one folder, and the value ranges kept in the files skip all blocks without the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.words import BUCKETS, word_bucket


def write_word_index(index: DataFrame, path: str) -> None:
    """Write the rows of :func:`linkgraph.operators.word_index.word_index`, ranged and sorted as they are, to a new folder."""
    index.write.partitionBy("bucket").parquet(path)


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    schema = "word string, page string, occurrences bigint, position bigint, bucket int"
    return spark.read.schema(schema).parquet(path).drop("bucket")


def find_word(spark: SparkSession, path: str, word: str, buckets: int = BUCKETS) -> DataFrame:
    """The pages that hold ``word``, most important first: ``page, occurrences, position``.

    ``buckets`` must be what the index was made with.
    """
    wanted = F.lower(F.lit(word))
    rows = spark.read.parquet(path).where((F.col("bucket") == word_bucket(wanted, buckets)) & (F.col("word") == wanted))
    return rows.select("page", "occurrences", "position").orderBy("position")
