"""Watch a folder for new XML dump files and append their link edges.

The file source lists the folder on every trigger and hands each new file to
exactly one micro-batch; its checkpoint remembers which files were consumed, so
a restart neither skips nor repeats a file. Files are read in parallel splits
cut at the start tag, as in the batch reader, and the file sink appends edges
with its own commit log (exactly once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import wikitext as W
from ..sources import dump as D


def dump_file_stream(
    spark: SparkSession, watch_dir: str, start_tag: str = D.DEFAULT_START_TAG,
    end_tag: str = D.DEFAULT_END_TAG, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records ``dump_file, record`` of the files arriving in ``watch_dir``."""
    reader = spark.readStream.option("lineSep", start_tag)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(watch_dir)
    return raw.select(
        D.file_name(raw).alias("dump_file"),
        D._record_from_piece(F.col("value"), start_tag, end_tag).alias("record"),
    ).filter(F.col("record").isNotNull())


def start_dump_ingest(
    spark: SparkSession, watch_dir: str, edges_path: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append ``dump_file, src, dst`` for every accepted link of every new file."""
    records = dump_file_stream(spark, watch_dir, max_files_per_trigger=max_files_per_trigger)
    edges = W.edges_from_records(records, keep=("dump_file",)).select("dump_file", "src", "dst")
    writer = edges.writeStream.format("parquet").option("checkpointLocation", checkpoint).option(
        "path", edges_path
    )
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def ingested_edges(spark: SparkSession, edges_path: str) -> DataFrame:
    """The edge table written by the stream (only committed files are read)."""
    return spark.read.parquet(edges_path)
