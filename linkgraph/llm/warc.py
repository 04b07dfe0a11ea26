"""Web archives (WARC 1.1) with dictionary compression.

Each record is a Zstandard frame of its own, so readers can fetch single records.
All frames use one dictionary, built from records of the same archive and kept in
a skippable frame at the start of every file.

Spark's text writer and reader handle the files, so any store that Spark reaches
will do and lost tasks are written anew. The line separator is an empty skippable
frame: to a Zstandard reader it is nothing, to Spark it is where a record ends.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.text import broadcast_if_small
from linkgraph.session import materialize

#: Starts the skippable frame that holds the dictionary.
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
#: An empty skippable frame; all its bytes are ASCII.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_BYTES = 64 << 10
#: Records that the dictionary is built from, those with the smallest hash of their id, and the bytes used of each.
SAMPLE_RECORDS = 400
SAMPLE_BYTES = 16 << 10
LEVEL = 3
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAME = re.compile(rb"<urn:page:(-?\d*)>")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` is given."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else name(refers_to),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of a record that ``record`` made.

    Length and digest of a response are those of the payload found; a revisit has no payload (null), so they
    are those that it declares.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    block = rest[: int(fields[b"Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda field: int(m[1]) if (m := _NAME.search(fields.get(field, b""))) and m[1] else None
    kind = fields[b"WARC-Type"].decode()
    if kind == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest())
    else:
        size, digest = int(http.rpartition(b"Content-Length: ")[2]), fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:")
    return {
        "page_id": number(b"WARC-Record-ID"),
        "url": fields[b"WARC-Target-URI"].decode() if b"WARC-Target-URI" in fields else None,
        "record_type": kind,
        "payload_bytes": size,
        "payload_digest": digest.decode(),
        "refers_to": number(b"WARC-Refers-To"),
        "payload": payload if kind == "response" else None,
    }


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary of the samples; their plain bytes if they are too few to train on."""
    samples = [s.replace(SEPARATOR, b"") for s in samples]
    try:
        data = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        data = b"WARC/1.1\r\n" + b"".join(samples)[-DICTIONARY_BYTES:]
    return data if SEPARATOR not in data else b"WARC/1.1\r\n"


def compress(data: bytes, compressor: zstandard.ZstdCompressor) -> bytes:
    """One frame that doesn't hold the separator; a block ends within each place where the data has it."""
    frame = compressor.compress(data)
    if SEPARATOR not in frame:
        return frame
    for cut in range(1, len(SEPARATOR)):
        writer, out = compressor.compressobj(), []
        for part in re.split(b"(?<=%s)(?=%s)" % (re.escape(SEPARATOR[:cut]), re.escape(SEPARATOR[cut:])), data):
            out += [writer.compress(part), writer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)]
        frame = b"".join([*out, writer.flush()])
        if SEPARATOR not in frame:
            return frame
    raise ValueError("a record can't be compressed without the bytes that end records")


def _samples(rows: DataFrame, date: str) -> list[bytes]:
    """The records that the dictionary is built from: chosen by narrow columns, so that only their own pages are fetched."""
    key = F.xxhash64("page_id", "url")
    chosen = materialize(rows.select(key.alias("key")).distinct().orderBy("key").limit(SAMPLE_RECORDS))
    keys = [r["key"] for r in chosen.collect()]
    start = F.substring("payload", 1, SAMPLE_BYTES).alias("start")
    pages = rows.where(key.isin(keys)).groupBy("page_id", "url").agg(F.min(F.struct("sha1", start)).alias("page"))
    found = pages.select("page_id", "url", "page.*").orderBy("page_id", "url").collect()
    return [record(r["page_id"], r["url"], bytes(r["start"]), r["sha1"][:32], None, date) for r in found]


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Archive ``page_id``, ``url`` and ``html`` of every page in ``folder``, which must not exist.

    Of the pages with equal html, the one with the largest id is stored as a
    response and the others as revisits of it. A null html is an empty payload.
    Pages without an id, and repeated rows of the largest id, are responses.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    dictionary = build_dictionary(_samples(rows, date))
    copies = rows.groupBy("sha1").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    marked = rows.join(broadcast_if_small(materialize(copies.select("sha1", "first"))), "sha1", "left").select(
        "page_id", "url", "payload", F.unhex("sha1").alias("sha1"), F.when(F.col("page_id") < F.col("first"), F.col("first")).alias("refers_to")
    )

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        yield pa.record_batch([pa.array([DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary], pa.binary())], ["frame"])
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            out = [compress(record(i, url, p, base64.b32encode(h).decode(), to, date), compressor) for i, url, p, h, to in rows]
            yield pa.record_batch([pa.array(out, pa.binary())], ["frame"])

    lines = marked.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    lines.write.option("lineSep", SEPARATOR.decode()).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives that one ``write_archives`` call made.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and
    ``payload_digest`` (both of the full payload), ``refers_to`` and ``payload``.
    """
    lines = spark.read.option("lineSep", SEPARATOR.decode()).text(folder).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    first = lines.where(is_dictionary).first()
    dictionary = bytes(first["frame"])[8:] if first else b""
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        unpack = lambda frame: reader.decompressobj().decompress(frame)
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        fields = pa.schema(list(zip((x.split()[0] for x in schema.split(", ")), types, strict=True)))
        for batch in batches:
            yield pa.RecordBatch.from_pylist([parse_record(unpack(x.as_py())) for x in batch.column(0)], fields)

    return lines.where(~is_dictionary).mapInArrow(records, schema)
