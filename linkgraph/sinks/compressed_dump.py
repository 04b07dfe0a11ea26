"""Dump files in the compressed form in which wikis publish them, with an index.

``NAME.bz2`` is one bzip2 file of many streams: the text before the first record, then a hundred
records at a time. ``NAME.index.txt`` has a line ``offset:page id:title`` for every record, where
offset is the byte at which its stream begins, so that streams can be read on their own.
"""

from __future__ import annotations

import bz2
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from ..session import local_path
from ..sources.dump import DEFAULT_END_TAG, DEFAULT_START_TAG

RECORDS_PER_STREAM = 100
#: Pieces of a dump that a task holds at once.
ROWS_AT_ONCE = 32


class _DumpWriter:
    """Writes one dump as its text comes in; at most a stream's text is held."""

    def __init__(self, folder: str, name: str, per_stream: int):
        self.files, self.folder = pafs.FileSystem.from_uri(folder)
        self.files.create_dir(self.folder)
        self.name, self.per_stream, self.attempt = name, per_stream, uuid.uuid4().hex
        self.data, self.index = (self.files.open_output_stream(self._part(kind), compression=None) for kind in ("bz2", "index.txt"))
        self.text, self.offset, self.records = [], 0, 0
        self.open_piece = ""

    def _part(self, kind: str) -> str:
        return f"{self.folder}/_{self.attempt}.{kind}"

    def add(self, text: str) -> None:
        *whole, self.open_piece = re.split(f"(?={re.escape(DEFAULT_START_TAG)})", self.open_piece + text)
        for piece in whole:
            self._piece(piece)

    def _piece(self, piece: str) -> None:
        if piece.startswith(DEFAULT_START_TAG) and DEFAULT_END_TAG in piece:
            if self.records % self.per_stream == 0:
                self._end_stream()
            self.records += 1
            page, title = (re.search(f"<{tag}>(.*?)</{tag}>", piece, re.S) for tag in ("id", "title"))
            line = f"{self.offset}:{page[1] if page else ''}:{title[1] if title else ''}"
            self.index.write((line.replace("\n", " ").replace("\r", " ") + "\n").encode())
        self.text.append(piece)

    def _end_stream(self) -> None:
        if text := "".join(self.text):
            packed = bz2.compress(text.encode())
            self.data.write(packed)
            self.offset += len(packed)
        self.text = []

    def close(self) -> None:
        """Finish both files and put them in place, the index last."""
        self._piece(self.open_piece)
        self._end_stream()
        for stream, kind in ((self.data, "bz2"), (self.index, "index.txt")):
            stream.close()
            self.files.move(self._part(kind), f"{self.folder}/{self.name}.{kind}")


@contextmanager
def few_rows_at_a_time(spark: SparkSession, rows: int = ROWS_AT_ONCE) -> Iterator[None]:
    """Hand rows to Python functions in small batches, for rows with long texts."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_compressed_dumps(chunks: DataFrame, folder: str, per_stream: int = RECORDS_PER_STREAM) -> int:
    """Write dumps given as ordered pieces ``dump_file, chunk_no, chunk`` to ``folder``; returns how many.

    Each dump is one file and so written by one task, piece by piece. Tasks open the folder themselves: it
    must lie on storage that all of them reach.
    """
    folder = local_path(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if writer is None or writer.name != name:
                    if writer:
                        writer.close()
                        yield pa.RecordBatch.from_pydict({"dump_file": [writer.name]})
                    writer = _DumpWriter(folder, name, per_stream)
                writer.add(text)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"dump_file": [writer.name]})

    ordered = chunks.where("dump_file is not null and chunk is not null").repartition("dump_file").sortWithinPartitions("dump_file", "chunk_no")
    with few_rows_at_a_time(chunks.sparkSession):
        return ordered.select("dump_file", "chunk").mapInArrow(write, "dump_file string").count()
