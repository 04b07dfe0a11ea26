"""Reading tag-delimited page records out of XML dump files.

Two entry points produce the same ``(dump_file, record)`` rows:

* :func:`read_tagged_records` reads dump files from storage. The text source
  splits on the *start* tag (``lineSep``), so every split of a large file is read
  by its own task and a record belongs to the split where its start tag begins.
* :func:`records_from_chunks` reads a dump that arrives as ordered pieces
  (``dump_file, chunk_no, chunk``) cut at arbitrary places. It never puts a whole
  file into one row or one task: each chunk is split on the start tag where it
  lies, a start tag cut by a chunk boundary is repaired with one join against the
  neighbouring chunk, and only records that run across a boundary are regrouped.

A record is the text from a start tag to the first end tag after it, both tags
included, provided no other start tag lies between. Text outside records is
ignored, and a start tag with no end tag after it (a cut-off last record) gives
no record. Nothing is decoded or trimmed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_START_TAG = "<page>"
DEFAULT_END_TAG = "</page>"


def _record_from_piece(piece, start_tag: str, end_tag: str):
    """``start_tag + text up to the first end tag + end_tag`` (null if there is none)."""
    return F.when(
        piece.contains(end_tag),
        F.concat(F.lit(start_tag), F.substring_index(piece, end_tag, 1), F.lit(end_tag)),
    )


def _boundary_shift(tail, head, tag: str):
    """Characters of ``head`` that complete a start tag begun in ``tail``.

    ``tail`` and ``head`` are each one character shorter than the tag, so any
    occurrence in ``tail + head`` crosses the boundary.
    """
    found = F.locate(tag, F.concat(tail, head))
    return F.when(
        tail.isNotNull() & head.isNotNull() & (found > 0),
        found - 1 + F.lit(len(tag)) - F.length(tail),
    ).otherwise(F.lit(0))


def pieces_from_chunks(
    chunks: DataFrame, start_tag: str = DEFAULT_START_TAG
) -> DataFrame:
    """Split chunked dump files into the pieces that follow each start tag.

    Returns ``dump_file, chunk_no, piece_no, piece`` where ``piece`` is the text
    between one start tag and the next start tag (or the end of the file), and
    ``(chunk_no, piece_no)`` orders the pieces of a file. Chunk numbers must run
    0, 1, 2, ... without gaps, and a start tag may be cut by at most one chunk
    boundary (chunks at least as long as the tag).

    Plan: every chunk row is sent, in one shuffle keyed by ``(dump_file,
    chunk_no)``, to itself and (as short tails and heads) to its neighbours, so
    each chunk sees the few characters around its two boundaries. A start tag cut
    by a boundary is moved whole into the earlier chunk; each chunk is then split
    on the tag where it lies. Only pieces still open at the end of their chunk
    are regrouped, keyed by the chunk whose tag starts them.
    """
    keep = len(start_tag) - 1
    tag_re = re.escape(start_tag)
    # Null keys cannot be placed in a file; filtering them here, once, also keeps
    # the scan identical in every branch below (so it is shared, not repeated).
    c = chunks.select("dump_file", "chunk_no", "chunk").filter(
        F.col("dump_file").isNotNull() & F.col("chunk_no").isNotNull() & F.col("chunk").isNotNull()
    )

    # 1. One shuffle: own text, the previous chunk's tail, the next chunk's head.
    routed = c.select(
        "dump_file",
        F.explode(
            F.array(
                F.struct(
                    F.col("chunk_no").alias("key"), F.lit(0).alias("role"),
                    F.col("chunk").alias("text"), F.lit(None).cast("boolean").alias("flag"),
                ),
                F.struct(
                    (F.col("chunk_no") + 1).alias("key"), F.lit(1).alias("role"),
                    F.expr(f"right(chunk, {keep})").alias("text"),
                    (F.instr("chunk", start_tag) > 0).alias("flag"),
                ),
                F.struct(
                    (F.col("chunk_no") - 1).alias("key"), F.lit(2).alias("role"),
                    F.expr(f"left(chunk, {keep})").alias("text"),
                    F.lit(None).cast("boolean").alias("flag"),
                ),
            )
        ).alias("r"),
    ).select("dump_file", "r.*")
    # The rows of one key are gathered into a single array column: every later
    # branch then reads the same exchange, so the text is scanned and shuffled
    # once however many branches follow.
    gathered = routed.groupBy("dump_file", F.col("key").alias("chunk_no")).agg(
        F.collect_list(F.struct("role", "text", "flag")).alias("items")
    )

    def pick(role: int, name: str):
        return F.get(F.filter("items", lambda x: x["role"] == role), 0)[name]

    per_chunk = gathered.select(
        "dump_file",
        "chunk_no",
        pick(0, "text").alias("own"),
        pick(1, "text").alias("prev_tail"),
        pick(1, "flag").alias("prev_full_tag"),
        pick(2, "text").alias("next_head"),
    ).filter(F.col("own").isNotNull())
    shift = _boundary_shift(F.col("prev_tail"), F.expr(f"left(own, {keep})"), start_tag)
    shift_next = _boundary_shift(F.expr(f"right(own, {keep})"), F.col("next_head"), start_tag)
    adjusted = per_chunk.select(
        "dump_file",
        "chunk_no",
        F.concat(
            F.col("own").substr(shift + 1, F.lit(2147483647)),
            F.coalesce(F.col("next_head").substr(F.lit(1), shift_next), F.lit("")),
        ).alias("text"),
        F.col("next_head").isNotNull().alias("has_next"),
        # the previous chunk holds a tag: a whole one, or the one cut by our boundary
        (F.col("prev_full_tag") | (shift > 0)).alias("prev_has_tag"),
    )

    # 2. Split every adjusted chunk on the start tag. Part 0 continues the piece
    #    of an earlier tag; parts 1.. start pieces of this chunk. Only the pieces that
    #    end in their chunk need the whole split; the first and last parts are cut off alone.
    ends = adjusted.select(
        "dump_file", "chunk_no", "has_next", "prev_has_tag",
        F.col("text").contains(start_tag).alias("has_tag"), "text",
    )
    parts = adjusted.select(
        "dump_file", "chunk_no", "has_next", F.split(F.col("text"), tag_re, -1).alias("parts")
    ).select(
        "dump_file", "chunk_no", "has_next",
        F.size("parts").alias("n_parts"),
        F.posexplode("parts").alias("piece_no", "piece"),
    )

    # Pieces that end inside their chunk are final at once: every piece but the
    # last one of a chunk, and the last one when the file ends there.
    own = F.col("piece_no") >= 1
    last = F.col("piece_no") == F.col("n_parts") - 1
    closed = own & (~last | ~F.col("has_next"))
    final_pieces = parts.filter(closed).select("dump_file", "chunk_no", "piece_no", "piece")

    # 3. A piece still open at the end of its chunk continues through the
    #    leading parts of later chunks, up to the next chunk holding a tag. The
    #    owner of a chunk's leading part is the nearest earlier chunk with a tag:
    #    the previous chunk, or, after a run of chunks without tags (inside a
    #    record longer than a chunk), the chunk before that run.
    tagless = ends.filter(~F.col("has_tag")).select("dump_file", "chunk_no")
    island = Window.partitionBy("dump_file").orderBy("chunk_no")
    run_owner = (
        tagless.withColumn("grp", F.col("chunk_no") - F.row_number().over(island))
        .withColumn("start", F.min("chunk_no").over(Window.partitionBy("dump_file", "grp")))
        .select(
            "dump_file",
            (F.col("chunk_no") + 1).alias("chunk_no"),
            F.when(F.col("start") > 0, F.col("start") - 1).alias("run_owner"),
        )
    )
    lead_rows = ends.filter(F.col("chunk_no") > 0).withColumn("piece", F.substring_index("text", start_tag, 1))
    direct = lead_rows.filter(F.col("prev_has_tag")).select(
        "dump_file", (F.col("chunk_no") - 1).alias("owner"), F.col("chunk_no").alias("seq"), "piece"
    )
    chained = (
        lead_rows.filter(~F.coalesce(F.col("prev_has_tag"), F.lit(False)))
        .select("dump_file", "chunk_no", "piece")
        .join(run_owner, ["dump_file", "chunk_no"])
        .filter(F.col("run_owner").isNotNull())
        .select("dump_file", F.col("run_owner").alias("owner"), F.col("chunk_no").alias("seq"), "piece")
    )
    tags = (F.length("text") - F.length(F.replace("text", F.lit(start_tag), F.lit("")))) / len(start_tag)
    open_tails = ends.filter(F.col("has_tag") & F.col("has_next")).select(
        "dump_file",
        F.col("chunk_no").alias("owner"),
        F.lit(0).cast("int").alias("seq"),
        F.substring_index("text", start_tag, -1).alias("piece"),
        tags.cast("int").alias("piece_no"),
    )
    spanning = (
        open_tails.unionByName(direct, allowMissingColumns=True)
        .unionByName(chained, allowMissingColumns=True)
        .groupBy("dump_file", "owner")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("piece_no").alias("piece_no"),
            F.array_sort(F.collect_list(F.struct("seq", "piece"))).alias("frags"),
        )
        .filter(F.col("first_seq") == 0)
        .select(
            "dump_file",
            F.col("owner").alias("chunk_no"),
            "piece_no",
            F.array_join(F.transform("frags", lambda x: x["piece"]), "").alias("piece"),
        )
    )
    return final_pieces.unionByName(spanning)


def file_name(rows: DataFrame) -> Column:
    """Name of the dump file that text rows were read from, always as text.

    A dump stored as a folder ``dump_file=NAME`` of part files has that name. Otherwise it is
    the file's own name. Spark reports paths percent-encoded, and writes such folders so too; its
    own partition column would turn a name like ``007`` into a number.
    """
    decoded = lambda text: F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    path = F.col("_metadata.file_path")
    folder = F.regexp_extract(path, r"/dump_file=([^/]*)/[^/]*$", 1)
    return F.when(folder != "", decoded(decoded(folder))).otherwise(decoded(F.regexp_extract(path, r"([^/]*)$", 1)))


def records_from_chunks(
    chunks: DataFrame,
    start_tag: str = DEFAULT_START_TAG,
    end_tag: str = DEFAULT_END_TAG,
) -> DataFrame:
    """One row ``(dump_file, record)`` per tag-delimited record of a chunked dump."""
    pieces = pieces_from_chunks(chunks, start_tag)
    return pieces.select(
        "dump_file", _record_from_piece(F.col("piece"), start_tag, end_tag).alias("record")
    ).filter(F.col("record").isNotNull())


def read_tagged_records(
    spark: SparkSession,
    paths,
    start_tag: str = DEFAULT_START_TAG,
    end_tag: str = DEFAULT_END_TAG,
) -> DataFrame:
    """Read dump files in parallel splits; one row ``(dump_file, record)`` per record.

    ``paths`` is a path, a glob or a list of them. The text source cuts the files
    at every start tag, so a split may begin anywhere and still yield whole
    records. ``dump_file`` is the file name without its folder; a dump may also be a
    folder of parts, see :func:`file_name`. Known limit: the
    text before a file's first start tag is read as a piece too, and would count
    as a record if it held an end tag (a dump's preamble never does).
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.option("lineSep", start_tag).text(list(paths))
    return raw.select(
        file_name(raw).alias("dump_file"),
        _record_from_piece(F.col("value"), start_tag, end_tag).alias("record"),
    ).filter(F.col("record").isNotNull())

