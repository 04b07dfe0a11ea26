"""Words and row keys shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Python's ``bytes.split`` uses the same rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.session import materialize

BLANKS = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text, in order; null and blank texts have none."""
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(bare) > 0, F.split(bare, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>")
    )


def word_count(text: Column) -> Column:
    """How many words a text has, as a long; null counts as an empty text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (case-insensitively)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, most_rows: int = 50_000) -> DataFrame:
    """Mark a stored table for broadcasting if it has few enough rows; else leave the join to Spark."""
    return F.broadcast(df) if df.count() <= most_rows else df


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``ids``; those with a null id stay."""
    gone = materialize(ids.select("doc_id").distinct())
    return docs.join(broadcast_if_small(gone, 500_000), "doc_id", "left_anti")


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words_of_bytes(lengths: np.ndarray, letters: np.ndarray) -> pa.Array:
    """Cut a run of bytes into binary words of these lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(letters))])


def numbered_words(texts: pa.Array, between: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Words of binary texts with A-Z lower-cased, found without a loop over them.

    ``between`` marks the byte values that separate words. Returns the distinct words, the
    number of each word in order, the place where it starts in the joined texts, and those as bytes.
    """
    texts = texts.fill_null(b"")
    letters = _LOWER[np.frombuffer(b"".join(texts.to_pylist()), np.uint8)]
    inside = ~between[letters]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begin = np.cumsum(pc.binary_length(texts).to_numpy())[:-1]
    begin = begin[begin < len(letters)]
    first[begin] = inside[begin]
    starts = np.append(np.flatnonzero(first[inside]), inside.sum())
    found = words_of_bytes(np.diff(starts), letters[inside]).dictionary_encode()
    return found.dictionary, found.indices.to_numpy().astype(np.int64), np.flatnonzero(first), letters
