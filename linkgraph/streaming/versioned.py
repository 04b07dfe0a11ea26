"""A table stored as numbered versions, updated once per streaming micro-batch.

Version ``v<batch_id>`` is computed from the newest committed version below it
and the batch's rows, written to a fresh folder ``v<batch_id>-<attempt>``, and
committed by Spark's ``_SUCCESS`` marker. A batch that is replayed after a
failure recomputes the same version from the same inputs; a committed version
is never rewritten, and an attempt cut short is ignored rather than removed,
so each event's effect is applied exactly once together with the stream's own
checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, empty: Callable[[SparkSession], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.empty = empty

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root.getFileSystem(conf), root, jvm

    def _committed(self) -> dict[int, str]:
        fs, root, jvm = self._fs()
        if not fs.exists(root):
            return {}
        found: dict[int, str] = {}
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            number = name[1:].split("-", 1)[0]
            if name.startswith("v") and number.isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    found.setdefault(int(number), status.getPath().toString())
        return found

    def committed_versions(self) -> list[int]:
        return sorted(self._committed())

    def version_path(self, version: int) -> str:
        """The committed folder of ``version``."""
        return self._committed()[version]

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version (below ``before`` when given)."""
        versions = [v for v in self.committed_versions() if before is None or v < before]
        if not versions:
            return self.empty(self.spark)
        return self.spark.read.parquet(self.version_path(versions[-1]))

    def commit(self, version: int, df: DataFrame) -> bool:
        """Write ``df`` as ``version`` unless that version is already committed."""
        if version in self.committed_versions():
            return False
        df.write.parquet(f"{self.path}/v{version}-{uuid.uuid4().hex}")
        return True

    def apply_batch(self, batch_id: int, update: Callable[[DataFrame], DataFrame]) -> bool:
        """Commit ``update(previous version)`` as version ``batch_id`` (idempotent)."""
        if batch_id in self.committed_versions():
            return False
        return self.commit(batch_id, update(self.read(before=batch_id)))


class BatchLog:
    """An append-only table: each micro-batch adds only its own rows.

    Batch ``b`` writes its rows to a fresh folder ``b<b>-<attempt>``, committed
    by Spark's ``_SUCCESS`` marker; a replayed batch whose rows are committed
    adds nothing, and an attempt cut short is ignored. Reads take the union of
    the committed folders, so a batch costs the rows it adds, not the history.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _committed(self) -> dict[int, str]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return {}
        found: dict[int, str] = {}
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            number = name[1:].split("-", 1)[0]
            if name.startswith("b") and number.isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    found.setdefault(int(number), status.getPath().toString())
        return found

    def read(self, before: int | None = None) -> DataFrame:
        """All committed rows (of batches below ``before`` when given)."""
        paths = [p for b, p in sorted(self._committed().items()) if before is None or b < before]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(self, batch_id: int, df: DataFrame) -> bool:
        """Add ``df`` as batch ``batch_id`` unless that batch is already committed."""
        if batch_id in self._committed():
            return False
        df.write.parquet(f"{self.path}/b{batch_id}-{uuid.uuid4().hex}")
        return True
