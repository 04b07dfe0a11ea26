"""Reading compressed dumps in parallel: every stream of a file is read and unpacked on its own."""

from __future__ import annotations

import bz2
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .dump import DEFAULT_END_TAG, DEFAULT_START_TAG, file_name

_INDEX = ".index.txt"


def stream_table(spark: SparkSession, folder: str) -> DataFrame:
    """Streams of all dumps in a folder by their indexes: ``dump_file, uri, stream, begin, end``.

    ``end`` is null for a file's last stream. An index has one line or more for each stream, which start with the
    byte where it begins; streams are numbered from 1 in that order.
    """
    lines = spark.read.option("pathGlobFilter", f"*{_INDEX}").text(folder)
    name, uri = (F.regexp_replace(c, r"\.index\.txt$", end) for c, end in ((file_name(lines), ""), (F.col("_metadata.file_path"), ".bz2")))
    begins = lines.select(name.alias("dump_file"), uri.alias("uri"), F.regexp_extract("value", r"^(\d+)", 1).try_cast("long").alias("begin"))
    in_file = Window.partitionBy("uri").orderBy("begin")
    numbered = begins.where("begin is not null").distinct().withColumn("stream", F.row_number().over(in_file))
    return numbered.select("dump_file", "uri", "stream", "begin", F.lead("begin").over(in_file).alias("end"))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            files, path = pafs.FileSystem.from_uri(row["uri"])
            with files.open_input_file(path) as data:
                size = (row["end"] or data.size()) - row["begin"]
                text = bz2.decompress(data.read_at(size, row["begin"])).decode()
            pieces = text.split(DEFAULT_START_TAG)[1:]
            found = [DEFAULT_START_TAG + p[: p.index(DEFAULT_END_TAG)] + DEFAULT_END_TAG for p in pieces if DEFAULT_END_TAG in p]
            columns = [pa.array([row["dump_file"]] * len(found), pa.string()), pa.array([row["stream"]] * len(found), pa.int32()), pa.array(found, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["dump_file", "stream", "record"])


def read_compressed_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all compressed dumps in a folder: ``dump_file, stream, record``, exactly as written.

    Streams are dealt to tasks one by one, whatever file they are in, and only the bytes of a stream are
    read for it. Dumps without an index aren't read. Tasks open the files themselves, so these must lie on storage that all of them reach.
    """
    streams = stream_table(spark, folder).repartition("uri", "stream")
    return streams.mapInArrow(_records, "dump_file string, stream int, record string")
