"""The text-preparation jobs over a folder of Parquet tables.

Each function takes the session and the folder that holds ``documents``,
``pages``, ``labels`` and ``benchmark``, and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm import (
    centroids,
    decontaminate,
    hidden_markov,
    html_text,
    line_dedup,
    mixing,
    phrases,
    quality,
    simhash,
    url_rules,
    warc,
    word_languages,
)
from linkgraph.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled good and not toxic."""
    return _table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.measures(_table(spark, folder, "documents"), trusted_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mixing.repetitions(_table(spark, folder, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document, or its own text, already has."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives under the checkpoint folder, and list the records read back."""
    archives = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).drop("payload", "url")


#: Host, start of path and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page; more rules are mined from the pages that the given ones allow or block."""
    pages = _table(spark, folder, "pages")
    return url_rules.judge_urls(pages, url_rules.decided_by_rules(pages, URL_RULES), URL_RULES)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a hidden Markov model and by plain word shares."""
    return hidden_markov.score_documents(_table(spark, folder, "documents"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with its distance and the clusters' spread."""
    return centroids.cluster(_table(spark, folder, "embeddings"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return word_languages.identify(_table(spark, folder, "documents"))
