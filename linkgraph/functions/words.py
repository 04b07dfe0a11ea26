"""Words of a text: runs of letters, combining marks and digits, in lower case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"

#: Parts that a stored index of words is cut into.
BUCKETS = 64


def words(text: Column) -> Column:
    """The words of ``text`` in order, as an array."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), lambda word: F.lower(word))


def plain_words(text: Column) -> Column:
    """The words of ``text`` in order, joined by single spaces."""
    return F.lower(F.trim(F.regexp_replace(text, WORD_PATTERN.replace("[", "[^", 1), " ")))


def word_bucket(word: Column, buckets: int = BUCKETS) -> Column:
    """The part of a stored index that holds ``word``."""
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")
