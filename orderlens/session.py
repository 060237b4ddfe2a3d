"""Session settings the jobs rely on, and the shared folder for intermediate tables.

All times in the feeds are UTC and every "day" in the data model is a UTC day,
so jobs pin the session time zone to UTC. Intermediate tables and streaming
checkpoints live under the folder the cluster names in ``spark.checkpoint.dir``;
that folder must be on shared storage, so it is only invented here when the
session runs in local mode and nothing was configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Make day and hour functions work on UTC, as the feeds do."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables.

    Read from the session's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh local folder; a cluster session without it
    is an error, since executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="orderlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_collectors: list[list[str]] = []


@contextmanager
def tables_written() -> Iterator[list[str]]:
    """The folders of all tables that ``materialize`` writes inside the block, to drop them later."""
    written: list[str] = []
    _collectors.append(written)
    try:
        yield written
    finally:
        # By identity: nested blocks may hold equal lists.
        _collectors[:] = [other for other in _collectors if other is not written]


def drop_tables(spark: SparkSession, folders: list[str], needed_by: DataFrame) -> list[str]:
    """Deletes tables that ``materialize`` wrote, but for those that a DataFrame still reads; returns these."""
    files = needed_by.inputFiles()
    kept = [f for f in folders if any(f"/{f.rsplit('/', 1)[-1]}/" in file for file in files)]
    for folder in set(folders).difference(kept):
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return kept


def materialize(spark: SparkSession, df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Writes ``df`` once as a Parquet table under the shared folder and reads it back.

    Used where a result feeds several branches of a plan: it is computed once,
    its lineage is cut (a lost executor re-reads files instead of re-running
    the joins), and unlike an eager ``checkpoint()`` it is not computed twice.
    """
    path = fresh_dir(spark, label)
    for written in _collectors:
        written.append(path)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def cluster_settings(advisory_partition_mb: int = 256, max_file_partition_mb: int = 256) -> dict[str, str]:
    """Session settings the jobs are planned for, to pass to ``SparkSession.builder.config``.

    AQE coalesces small shuffle partitions to the advisory size, splits skewed
    partitions (the best-selling product, wholesale buyers) in sort-merge joins
    and turns joins whose side proves small at run time into broadcasts; the
    scan split size keeps input partitions to a size a task holds comfortably.
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.files.maxPartitionBytes": f"{max_file_partition_mb}m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    }
