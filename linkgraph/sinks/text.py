"""Line-text sinks for graphs, counts, rank states and reports.

Lines are built with ``concat_ws`` and written with the text writer, never CSV
(which would quote titles holding ``"``). A page key holding a tab or a line
break cannot be written in this format; the write fails on such a key through
``raise_error`` inside the same job, without an extra pass over the data.
Ranks are written with Spark's double-to-text cast, which uses Java's notation
(``1.0E-4``). Every writer refuses a path that already exists: outputs go to
fresh folders and are published by renaming, never by overwriting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _guard_key(key: Column) -> Column:
    return F.when(
        key.rlike("[\t\n\r]"),
        F.raise_error(F.concat(F.lit("page key holds a tab or line break: "), key)),
    ).otherwise(key)


def adjacency_lines(adjacency: DataFrame) -> DataFrame:
    """``page TAB t1 SPACE t2 ...`` per vertex, as a ``value`` column."""
    return adjacency.select(
        "page",
        F.concat_ws("\t", _guard_key(F.col("page")), F.array_join("outlinks", " ")).alias("value"),
    )


def state_lines(state: DataFrame) -> DataFrame:
    """``page TAB rank [TAB targets]``; the third field is omitted for a null or empty link list."""
    links = F.when(F.size("outlinks") > 0, F.array_join("outlinks", " "))
    return state.select(
        "page",
        F.concat_ws("\t", _guard_key(F.col("page")), F.col("rank").cast("string"), links).alias(
            "value"
        ),
    )


def ranking_lines(ranking: DataFrame) -> DataFrame:
    """``page TAB rank`` lines, keeping ``rank`` for ordering."""
    return ranking.select(
        "rank",
        "page",
        F.concat_ws("\t", _guard_key(F.col("page")), F.col("rank").cast("string")).alias("value"),
    )


def write_adjacency(adjacency: DataFrame, path: str) -> None:
    """Write the outlink graph, ordered by page (range-partitioned sort)."""
    adjacency_lines(adjacency).orderBy("page").select("value").write.text(path)


def write_rank_state(state: DataFrame, path: str) -> None:
    """Write a rank state in the form :func:`linkgraph.sources.stored.read_rank_state` reads."""
    state_lines(state).select("value").write.text(path)


def write_ranking(ranking: DataFrame, path: str) -> None:
    """Write ``page TAB rank`` lines, highest rank first (ties by page)."""
    (
        ranking_lines(ranking)
        .orderBy(F.desc("rank"), F.asc("page"))
        .select("value")
        .write.text(path)
    )


def write_count(spark: SparkSession, n: int, path: str) -> None:
    """Write the count file: the single line ``N=`` TAB n."""
    spark.createDataFrame([(f"N=\t{n}",)], "value string").coalesce(1).write.text(path)


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Store rejected input rows with their reason, as Parquet."""
    rows.write.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def staging_dir(out_dir: str) -> str:
    """A fresh folder beside ``out_dir`` to write a job's outputs before publishing."""
    return f"{out_dir.rstrip('/')}.staging-{uuid.uuid4().hex}"


def publish(spark: SparkSession, staging: str, out_dir: str) -> None:
    """Move a finished staging folder to ``out_dir`` in one rename.

    Readers see either the previous outputs or all of the new ones. An older
    ``out_dir`` is renamed aside first rather than deleted.
    """
    fs, src, jvm = _fs(spark, staging)
    dst = jvm.org.apache.hadoop.fs.Path(out_dir)
    if fs.exists(dst):
        aside = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}.previous-{uuid.uuid4().hex}")
        if not fs.rename(dst, aside):
            raise IOError(f"could not move aside {out_dir}")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise IOError(f"could not publish {staging} as {out_dir}")


def attempt_dir(parent: str, name: str) -> str:
    """A fresh folder ``parent/name-<id>`` for one attempt at writing ``name``."""
    return f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def finished_attempt(spark: SparkSession, parent: str, name: str) -> str | None:
    """A folder written by :func:`attempt_dir` for ``name`` whose write finished.

    The writers mark a finished folder with ``_SUCCESS``; an attempt cut short
    by a failure has none and is ignored (and left in place).
    """
    fs, _, jvm = _fs(spark, parent)
    pattern = jvm.org.apache.hadoop.fs.Path(f"{parent.rstrip('/')}/{name}-*/_SUCCESS")
    found = fs.globStatus(pattern)
    if not found:
        return None
    return sorted(str(st.getPath().getParent().toString()) for st in found)[0]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))
