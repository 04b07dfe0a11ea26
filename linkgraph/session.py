"""Session helpers: checkpoint folder, scratch folders and recommended settings.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which writes to
the folder the cluster names in ``spark.checkpoint.dir``. That folder is read
from the session; only a local session that has none gets a private one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings worth having for the jobs in this package. AQE re-plans shuffles at
# run time (coalescing small partitions, splitting skewed join partitions).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder to "
            "checkpoint to"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkgraph-ckpt-"))
    return sc.getCheckpointDir()


def materialize(df):
    """Write ``df`` to the checkpoint folder and read it back, cutting its lineage.

    The folder is the shared one the session names, so the result survives the
    loss of any executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _write(df, path: str) -> None:
    """Write a step's result; what was shuffled for it is removed as soon as it is written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = df.sparkSession.conf.get(name, "false")
    df.sparkSession.conf.set(name, "true")
    try:
        df.write.parquet(path)
    finally:
        df.sparkSession.conf.set(name, before)


def store(df):
    """Write ``df`` to a fresh scratch folder as compressed columns and read it back, cutting its lineage.

    Takes a fraction of the room of :func:`materialize`, but forgets how rows were partitioned.
    """
    path = scratch_path(df.sparkSession, "stored")
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rounds:
    """The latest result of a loop, stored like :func:`store`; what it replaces is removed."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.last = spark, scratch_path(spark, "rounds"), 0

    def put(self, df):
        self.last += 1
        path = f"{self.folder}/{self.last}"
        _write(df, path)
        self._remove(self.last - 1)
        return self.spark.read.schema(df.schema).parquet(path)

    def _remove(self, number: int) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{number}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with the standard library."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path

