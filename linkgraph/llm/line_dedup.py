"""Drop repeated lines across documents, also if one word differs.

Two lines are the same if they are equal, or if both have at least
``MIN_WORDS`` words and one word was added, dropped or replaced. Such lines
become equal once the word that differs is deleted, so each line is entered under
the hashes of its deletion variants and an equality join brings the pairs together.

Most lines have no near twin. A changed word leaves the line's first or last half
as it was, so lines that share no half with another are done before any variants are
listed. A variant's hash combines one hash for each word and its place, so all variants
of a line come from one running total, in time linear in its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.text import BLANKS, broadcast_if_small, free_name
from linkgraph.session import materialize

#: Shorter lines are only dropped if equal.
MIN_WORDS = 8
#: Rows (of five numbers) up to which the lines to look at closely are broadcast.
BROADCAST_LINES = 500_000
#: Line numbers, with five for each document, up to which the lines to drop are broadcast.
BROADCAST_NUMBERS = 2_000_000

_LAST = (1 << 63) - 1


def _lines(docs: DataFrame) -> DataFrame:
    """``at`` (document, its text's hash, line number), ``line`` and its hash in two parts; blank lines are left out."""
    text = F.col("text").cast("string")
    return (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), F.xxhash64(text).alias("copy"), text.alias("text"))
        .select("doc", "copy", F.posexplode_outer(F.split("text", "\n")).alias("no", "raw"))
        .select(F.struct("doc", "copy", "no").alias("at"), F.btrim("raw", F.lit(BLANKS)).alias("line"))
        .where("line != ''")
        .select("at", "line", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    )


def _halves(line: Column) -> Column:
    """Hashes of a line's first and last half, also of the halves it would have with one word less; null for short lines."""
    n = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    words = lambda k: F.call_function("substring_index", line, F.lit(" "), k.cast("int"))
    half = lambda k: [F.xxhash64(F.lit(0), words(k)), F.xxhash64(F.lit(1), words(-k))]
    return F.when(n >= MIN_WORDS, F.array_distinct(F.array(*half(F.floor(n / 2)), *half(F.floor((n - 1) / 2)))))


def _without(words: Column, i: Column) -> Column:
    """The words but the one at 0-based position ``i``; all of them for -1."""
    return F.when(i < 0, words).otherwise(F.concat(F.slice(words, F.lit(1), i), F.slice(words, i + 2, F.size(words))))


def _variants(near: DataFrame) -> DataFrame:
    """Each line's own ``key`` and, for each ``gap``, those with that word left out and with it replaced.

    Lines with the same rest and gap differ in that one word; a line equal to another's rest lacks one word.
    """
    here, before = F.xxhash64("word", "gap"), F.xxhash64("word", F.col("gap") - 1)
    words = near.select("h1", "h2", "at", F.posexplode(F.split("line", " ")).alias("gap", "word"))
    words = words.select("h1", "h2", "at", "gap", here.alias("here"), before.alias("before"))
    in_line = Window.partitionBy("h1", "h2").orderBy("gap")
    whole_line = in_line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = F.bit_xor(F.col("here").bitwiseXOR(F.col("before"))).over(in_line.rowsBetween(Window.unboundedPreceding, 0))
    words = words.select(
        "h1",
        "h2",
        "at",
        "gap",
        so_far.bitwiseXOR(F.col("here")).bitwiseXOR(F.bit_xor("before").over(whole_line)).alias("rest"),
        F.bit_xor("here").over(whole_line).alias("all"),
    )
    entry = lambda key, gap, whole: F.struct(key.alias("key"), gap.cast("int").alias("gap"), F.lit(whole).alias("whole"))
    both = [entry(F.xxhash64("rest", "gap"), F.col("gap"), True), entry(F.col("rest"), F.col("gap"), False)]
    itself = entry(F.col("all"), F.lit(-1), True)
    return words.select("h1", "h2", "at", F.when(F.col("gap") == 0, F.array(*both, itself)).otherwise(F.array(*both)).alias("entries")).select(
        "h1", "h2", "at", F.inline("entries")
    )


def _near_repeats(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """``h1``, ``h2`` of the lines that differ in one word from an earlier line."""
    halves = firsts.where("halves is not null").select("h1", "h2", "first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    look = materialize(halves.join(shared, "half").select("h1", "h2", F.col("first").alias("at")).distinct())
    near = materialize(_lines(docs).select("at", "line").join(broadcast_if_small(look, BROADCAST_LINES), "at").dropDuplicates(["at"]))

    entries = _variants(near)
    keys = entries.groupBy("key").agg(F.min("h1").alias("low"), F.max("h1").alias("high")).where("low < high").select("key")
    entries = materialize(entries.join(broadcast_if_small(materialize(keys), BROADCAST_LINES), "key"))
    line = F.struct("at", "h1", "h2", "gap")
    earliest = entries.groupBy("key").agg(F.min(line).alias("any"), F.min(F.when(F.col("whole"), line)).alias("full"), F.max("at").alias("last"))
    earliest = earliest.where("any.at < last")
    pairs = (
        entries.join(earliest, "key")
        .withColumn("other", F.when(F.col("whole"), F.col("any")).otherwise(F.col("full")))
        .where("other.at < at")
        .groupBy("h1", "h2")
        .agg(F.min(F.struct("other", "gap")).alias("m"))
        .select("h1", "h2", "m.gap", F.col("m.other.h1").alias("o1"), F.col("m.other.h2").alias("o2"), F.col("m.other.gap").alias("other_gap"))
    )
    texts = near.select("h1", "h2", F.split("line", " ").alias("words")).dropDuplicates(["h1", "h2"])
    others = texts.select(F.col("h1").alias("o1"), F.col("h2").alias("o2"), F.col("words").alias("other_words"))
    return (
        pairs.join(texts, ["h1", "h2"])
        .join(others, ["o1", "o2"])
        .where(_without(F.col("words"), F.col("gap")) == _without(F.col("other_words"), F.col("other_gap")))
        .select("h1", "h2")
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to drop: ``doc``, ``copy`` (id and text hash of the document) and ``dropped``, their 0-based numbers.

    Of each set of same lines, the one in the document with the smallest id stays,
    and there the first. Documents without repeated lines have no row.
    """
    lines = _lines(docs)
    firsts = materialize(
        lines.withColumn("halves", _halves(F.col("line")))
        .groupBy("h1", "h2")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.any_value("halves").alias("halves"))
    )
    near = materialize(_near_repeats(docs, firsts).withColumn("near", F.lit(True)))
    again = firsts.join(near, ["h1", "h2"], "left").where("near or first < last").select("h1", "h2", "first", "near")
    return (
        lines.select("at", "h1", "h2")
        .join(again, ["h1", "h2"])
        .where("near or at != first")
        .groupBy("at.doc", "at.copy")
        .agg(F.collect_set("at.no").alias("dropped"))
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated lines taken out of ``text``, and ``n_dropped``, the number of lines taken out.

    All input columns stay as they are otherwise. Null and blank texts stay; blank
    lines are never dropped. A document may lose all its lines and is then left
    with an empty text. Rows that repeat both id and text count as one document.
    """
    text = F.col("row.text").cast("string")
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.coalesce(F.col("row.doc_id").cast("long"), F.lit(_LAST)).alias("doc"), F.xxhash64(text).alias("copy")
    )
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("dropped", i)), "\n")
    repeated = materialize(repeated_lines(docs))
    numbers = repeated.agg(F.sum(F.size("dropped") + 5)).first()[0] or 0
    joined = rows.join(F.broadcast(repeated) if numbers <= BROADCAST_NUMBERS else repeated, ["doc", "copy"], "left")
    cleaned = F.when(F.col("dropped").isNull(), text).otherwise(kept)
    others = [F.col("row")[c].alias(c) if c != "text" else cleaned.alias("text") for c in docs.columns]
    return joined.select(*others, F.coalesce(F.size("dropped"), F.lit(0)).alias(free_name(docs, "n_dropped")))
