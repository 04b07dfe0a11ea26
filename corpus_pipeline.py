"""Prepare a corpus for training: filter, de-duplicate, decontaminate and mix documents.

Each stage takes the session, the documents and the folder that holds ``labels``
and ``benchmark``. ``run`` stores every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm import decontaminate, line_dedup, mixing, quality, simhash
from linkgraph.llm.queries import trusted_documents
from linkgraph.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, trusted_documents(spark, folder))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out that an earlier document has; documents that have no line of their own go."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    cleaned = cleaned.where((F.col(cleaned.columns[-1]) == 0) | (F.trim("text") != ""))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that sources reach their weights."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
