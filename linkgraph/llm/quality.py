"""Quality rules: does a text read more like the trusted texts than like the raw corpus?

Words and word pairs are hashed into buckets. The buckets' shares among trusted
documents and among all documents form two multinomials; a document's score is
the mean log ratio of the two over its words and pairs. A few bad words hardly
move the mean of a long text, so its worst five-word window counts too. Repetition and length
rules reject documents that no such model should judge. Everything is built from
Spark's own expressions and runs next to the scan, without a shuffle of texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.text import BLANKS, words

#: Enough that rare bad words seldom share a bucket with ordinary ones.
BUCKETS = 1 << 19
#: Trusted documents used, those with the smallest hash of their id; they are broadcast.
TRUSTED_MOST = 20_000
#: Least mean log ratio of a kept document.
THRESHOLD = -0.15
#: Least mean log ratio of the words in a kept document's worst window.
WORST_THRESHOLD = -1.0
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
#: Most letters that the session keeps of a plan's description.
PLAN_LETTERS = 100_000

_POSITION_BITS = 28


def _next(array: Column, i: Column, step: int = 1) -> Column:
    return F.get(array, i + step)


def _hashed(docs: DataFrame) -> DataFrame:
    """``row`` (all input columns), ``words``, ``w`` (their hashes) and ``pairs`` (those of each word and the next).

    Hashes of words are odd and those of pairs even, so that they never share a bucket.
    """
    return (
        docs.select(F.struct("*").alias("row"))
        .withColumn("words", words(F.col("row.text").cast("string")))
        .withColumn("w", F.transform("words", lambda x: F.xxhash64(x).bitwiseOR(F.lit(1).cast("long"))))
        .withColumn("pairs", F.transform("w", lambda x, i: F.xxhash64(x, _next(F.col("w"), i)).bitwiseAND(F.lit(-2).cast("long"))))
    )


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """For each bucket, the log of its share in trusted documents over its share in all documents.

    ``trusted`` holds a column ``doc_id``. The trusted count and the one expected
    from all documents are raised by one, so rare words say little; without trusted
    documents all ratios are zero.
    """
    ids = trusted.select(F.col("doc_id").cast("long").alias("trusted_id")).where("trusted_id is not null").distinct()
    ids = ids.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(TRUSTED_MOST)
    counts = (
        _hashed(docs)
        .select(F.col("row.doc_id").cast("long").alias("id"), F.concat("w", "pairs").alias("grams"))
        .join(F.broadcast(ids), F.col("id") == F.col("trusted_id"), "left")
        # explode() would add a filter on the array, which Spark then computes anew for every word
        .select("trusted_id", F.explode_outer("grams").alias("gram"))
        .where("gram is not null")
        .groupBy(F.col("gram").bitwiseAND(BUCKETS - 1).cast("int").alias("bucket"))
        .agg(F.count("*").alias("raw"), F.count("trusted_id").alias("good"))
        .toArrow()
    )
    bucket, raw, good = (counts[c].to_numpy() for c in ("bucket", "raw", "good"))
    ratios = np.zeros(BUCKETS)
    ratios[bucket] = np.log((good + 1) / (raw * (good.sum() / max(1, raw.sum())) + 1))
    return ratios


def _judged(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``row`` with its measures and ``kept``."""
    # The plan holds all ratios, and Spark's driver keeps the descriptions of finished plans.
    docs.sparkSession.conf.set("spark.sql.maxPlanStringLength", str(PLAN_LETTERS))
    packed = np.char.mod("%d", np.rint(ratios * 10_000)).tolist()
    ratio = F.split(F.lit(",".join(packed)), ",").cast("array<int>")  # folded to a constant
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)
    place = F.lit((1 << _POSITION_BITS) - 1).cast("long")
    gram_at = lambda packed: F.get(F.col("grams"), packed.bitwiseAND(place).cast("int"))
    step = F.lit(WINDOW).cast("long")
    total = lambda array, zero: F.aggregate(array, zero, lambda a, x: a + x)

    rated = lambda x: F.get(ratio, x.bitwiseAND(BUCKETS - 1).cast("int")) / 10_000
    window = lambda x, i: sum((_next(F.col("rates"), i, k) for k in range(1, WINDOW)), x)

    df = (
        _hashed(docs)
        .withColumn("n_words", F.size("w").cast("long"))
        .withColumn("word_chars", F.aggregate("words", F.lit(0).cast("long"), lambda a, x: a + F.length(x)))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
        .withColumn("lines", lines)
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("rates", F.transform("w", rated))
        .withColumn("score", F.aggregate("pairs", total("rates", F.lit(0.0)), lambda a, x: a + rated(x)) / F.greatest(2 * F.col("n_words"), F.lit(1)))
        # windows that reach past the end are null, which array_min() skips
        .withColumn("worst", F.coalesce(F.array_min(F.transform("rates", window)) / WINDOW, F.lit(0.0)))
        .withColumn(
            "grams",
            F.slice(
                F.transform("pairs", lambda x, i: F.xxhash64(x, _next(F.col("pairs"), i, 2), _next(F.col("w"), i, 4))),
                F.lit(1),
                F.greatest(F.size("w") - 4, F.lit(0)),
            ),
        )
        .drop("words", "w", "pairs", "lines", "rates")
        # Windows with equal text lie side by side once sorted by hash and position.
        .withColumn(
            "packed",
            F.when(
                F.size(F.array_distinct("grams")) < F.size("grams"),
                F.sort_array(F.transform("grams", lambda g, i: g.bitwiseAND(F.bitwise_not(place)).bitwiseOR(i.cast("long")))),
            ),
        )
        .withColumn(
            "repeats",
            F.sort_array(
                F.filter(
                    F.transform(
                        "packed",
                        lambda x, i: F.when(
                            (gram_at(x) == gram_at(_next(F.col("packed"), i))) | ((i > 0) & (gram_at(x) == gram_at(_next(F.col("packed"), i, -1)))),
                            x.bitwiseAND(place),
                        ),
                    ),
                    lambda x: x.isNotNull(),
                )
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                total(
                    F.transform("repeats", lambda x, i: F.coalesce(F.least(_next(F.col("repeats"), i) - x, step), step)),
                    F.lit(0).cast("long"),
                ),
                F.lit(0).cast("long"),
            ),
        )
        .drop("grams", "packed", "repeats")
        # A filter on the verdict stops at this column instead of pulling the array work into its condition.
        .withColumn("part", F.spark_partition_id())
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return df.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= THRESHOLD) & (F.col("worst") >= WORST_THRESHOLD))


def measures(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The measures and the verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in five-word windows that the text holds more than
    once), ``score``, ``base_failed`` and ``kept``. A null text counts as empty and fails.
    Repeated rows give repeated rows.
    """
    return _judged(docs, log_ratios(docs, trusted)).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept"
    )


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return _judged(docs, log_ratios(docs, trusted)).where("kept and part >= 0").select("row.*")
