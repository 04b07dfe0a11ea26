"""Loading the input tables of a data folder.

A data folder holds one Parquet table per input: ``dump_chunks`` (XML dump files
delivered as ordered pieces), ``page_edits`` (revision events), ``outlink_lines``
(a stored outlink graph) and ``rank_lines`` (a stored rank state). Column pruning
and filters reach the Parquet scan, since everything downstream is declarative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import wikitext as W
from ..sources import dump as D


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def dump_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "dump_chunks").select("dump_file", "chunk_no", "chunk")


def page_edits(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "page_edits")


def outlink_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "outlink_lines").select("line")


def rank_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "rank_lines").select("line")


def dump_records(
    spark: SparkSession,
    folder: str,
    start_tag: str = D.DEFAULT_START_TAG,
    end_tag: str = D.DEFAULT_END_TAG,
) -> DataFrame:
    """``dump_file, record`` for every record of the chunked dump files."""
    return D.records_from_chunks(dump_chunks(spark, folder), start_tag, end_tag)


def dump_pages(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return W.parse_pages(dump_records(spark, folder), keep)


def dump_articles(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return W.normalize_titles(W.filter_articles(dump_pages(spark, folder, keep)), keep)


def dump_tokens(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return W.link_tokens(dump_articles(spark, folder, keep), keep)


def dump_edges(spark: SparkSession, folder: str, keep=(), max_length: int = 100) -> DataFrame:
    """The dump's edge list ``src, dst`` (plus ``keep`` columns such as ``dump_file``)."""
    return W.extract_links(W.filter_links(dump_tokens(spark, folder, keep), max_length), keep)
