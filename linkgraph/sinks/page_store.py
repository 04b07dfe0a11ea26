"""A store of pages' current texts that takes in edits without being written anew.

Pages lie in buckets by the hash of their id. A merge first compares narrow columns to find
the pages that really change, then writes only their buckets to new folders. A small
versioned table says which folder holds each bucket, so readers always see one complete
state, files of untouched buckets stay as they are, and a merge that is repeated or was cut
short has no further effect.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..streaming.versioned import VersionedTable

SCHEMA = "page_id bigint, ns int, title string, rev_id bigint, rev_ts timestamp, text string, deleted boolean, received_ts timestamp"
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]
PAGE_COLUMNS = COLUMNS[:6]


def _order() -> Column:
    """Later revisions win; of copies of one revision, the one received first (a dump's page counts as first)."""
    return F.struct("rev_ts", "rev_id", (-F.coalesce(F.unix_micros("received_ts"), F.lit(0))).alias("early"))


def event_revisions(events: DataFrame) -> DataFrame:
    """Edit events as rows that :meth:`PageStore.merge` takes."""
    deleted = (F.col("action") == "delete").alias("deleted")
    return events.select(*PAGE_COLUMNS, deleted, "received_ts")


class PageStore:
    """``buckets`` is fixed for a store: choose it so that a bucket is a file of about 100 to 500 MB."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets
        self._index = VersionedTable(spark, f"{self.path}/index", lambda s: s.createDataFrame([], "bucket int, folder string"))

    def committed_versions(self) -> list[int]:
        return self._index.committed_versions()

    def folders(self) -> dict[int, str]:
        """The folder that holds each bucket now; empty buckets have none."""
        return {r["bucket"]: r["folder"] for r in self._index.read().collect()}

    def stored(self, buckets: set[int] | None = None) -> DataFrame:
        """All rows of these buckets (by default of all), deleted pages included."""
        paths = [f"{self.path}/{f}" for b, f in sorted(self.folders().items()) if buckets is None or b in buckets]
        return self.spark.read.schema(SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMA)

    def pages(self) -> DataFrame:
        """The current pages: ``page_id, ns, title, rev_id, rev_ts, text``."""
        return self.stored().where("not deleted").select(*PAGE_COLUMNS)

    def merge(self, revisions: DataFrame) -> set[int]:
        """Insert, update and delete pages by the latest revision of each; returns the buckets written.

        ``revisions`` has the columns of :data:`SCHEMA`, in any order and with repeats; rows without a page id are
        ignored. A deleted page keeps its row, so that older revisions arriving later can't bring it back.
        """
        revisions = revisions.select(*COLUMNS).where("page_id is not null")
        bucket = F.pmod(F.xxhash64("page_id"), F.lit(self.buckets)).cast("int").alias("bucket")
        latest = materialize(revisions.groupBy("page_id").agg(F.max(_order()).alias("latest")).select("page_id", "latest", bucket))
        asked = {r["bucket"] for r in latest.select("bucket").distinct().collect()}
        held = self.stored(asked).select("page_id", _order().alias("held"))
        newer = materialize(latest.join(held, "page_id", "left").where("held is null or latest > held").select("page_id", "latest", "bucket"))
        written = {r["bucket"] for r in newer.select("bucket").distinct().collect()}
        if not written:
            return written
        chosen = revisions.join(newer.select("page_id", "latest"), "page_id").where(_order() == F.col("latest"))
        kept = self.stored(written).join(newer.select("page_id"), "page_id", "left_anti").select(*COLUMNS)
        folder = f"data-{uuid.uuid4().hex}"
        rows = kept.unionByName(chosen.select(*COLUMNS).dropDuplicates(["page_id"])).withColumn("bucket", bucket)
        rows.repartition(len(written), "bucket").write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        index = self.folders() | {b: f"{folder}/bucket={b}" for b in written}
        version = max(self.committed_versions(), default=-1) + 1
        self._index.commit(version, self.spark.createDataFrame(sorted(index.items()), "bucket int, folder string").coalesce(1))
        return written
