"""Reports over ranks: threshold, one page per rank value, orderings and positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

DEFAULT_FACTOR = 5.0
DEFAULT_TOP_K = 100


def filter_by_rank(ranks: DataFrame, n: int, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Pages with ``rank >= factor / N`` (inclusive): ``page, rank``. Empty when N is 0."""
    if n <= 0:
        return ranks.select("page", "rank").limit(0)
    return ranks.select("page", "rank").filter(F.col("rank") >= F.lit(factor / n))


def one_per_rank(ranking: DataFrame, key: Column | None = None) -> DataFrame:
    """Keep one page per rank value, the smallest page in code-point order.

    The default key compares ranks as 32-bit floats. Each group is one rank
    value, and a report holds at most N / factor pages, so groups stay small.
    """
    key = key if key is not None else F.col("rank").cast("float")
    return (
        ranking.groupBy(key.alias("_key"))
        .agg(F.min(F.struct("page", "rank")).alias("best"))
        .select("best.page", "best.rank")
    )


def order_by_rank(ranking: DataFrame) -> DataFrame:
    """Total order, highest rank first, ties by page (range-partitioned sort)."""
    return ranking.orderBy(F.desc("rank"), F.asc("page"))


def rank_micro(rank: Column, n: Column | int) -> Column:
    """``floor(rank * N * 1e6 + 0.50007)``: an integer rank key that damps float noise."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.floor(rank * n_col * F.lit(1e6) + F.lit(0.50007)).cast("bigint")


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Attach a 1-based position in a total order without a single-task window.

    The frame is range-partitioned and sorted, then each partition's row count
    gives the offset of its first row (a table with one row per partition,
    small enough to broadcast), and rows are numbered within their partition.
    """
    sorted_df = df.sort(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    checkpoint_dir(df.sparkSession)
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count("*").alias("_cnt"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid",
        "_first",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    )
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .select(
            "*",
            (F.coalesce("_off", F.lit(0)) + F.col("_mid") - F.col("_first") + 1)
            .cast("bigint")
            .alias(name),
        )
        .drop("_pid", "_mid", "_first", "_off")
    )


def top_k(df: DataFrame, order: list[Column], k: int = DEFAULT_TOP_K, name: str = "position") -> DataFrame:
    """First ``k`` rows of a total order with 1-based positions (per-partition top-k first)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(name), "*")
