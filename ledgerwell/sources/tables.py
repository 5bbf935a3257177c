"""Versioned table publishing.

A table is a folder of versions, ``<table>/version=<id>``. A run writes a new
version and Spark's job commit marks it with ``_SUCCESS`` only when every task
has committed. Readers take the newest committed version, so a failed or
stopped run never replaces the previous table, and a rerun writes a fresh
version of its own. Works on any file system Spark can write to.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="
COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def new_version_id(order: int | None = None) -> str:
    """A version id that sorts after earlier ones: a zero-padded ordinal (a
    stream batch id, say) or the current time, plus a random suffix."""
    ordinal = order if order is not None else time.time_ns()
    return f"{ordinal:020d}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, table_dir: str, version: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``.

    Returns the version's path. If the write fails, the partial version this
    call created is removed and the error is raised; the previous version
    stays current.
    """
    spark = df.sparkSession
    path = f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{version or new_version_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(path)
    except Exception:
        delete_version(spark, path)
        raise
    return path


def delete_version(spark: SparkSession, path: str) -> None:
    """Remove a version that the calling run wrote itself."""
    fs, jpath, _ = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    """Path of the newest committed version of a table, or None. With
    ``before``, only versions whose ordinal is smaller count."""
    fs, jpath, jvm = _fs(spark, table_dir.rstrip("/"))
    if not fs.exists(jpath):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]
    # Newest first, so that old versions cost no look at their marker.
    for name in sorted((n for n in names if n.startswith(VERSION_PREFIX)), reverse=True):
        ordinal = int(name[len(VERSION_PREFIX):].split("-", 1)[0])
        if before is None or ordinal < before:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{name}/{COMMIT_MARKER}")):
                return f"{table_dir.rstrip('/')}/{name}"
    return None


def committed_batches(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Paths of a table's committed versions by their ordinal, for tables that
    gain one version per stream batch."""
    fs, pattern, _ = _fs(spark, f"{table_dir.rstrip('/')}/{VERSION_PREFIX}*/{COMMIT_MARKER}")
    names = sorted(status.getPath().getParent().getName() for status in fs.globStatus(pattern) or [])
    return {int(name[len(VERSION_PREFIX):].split("-", 1)[0]): f"{table_dir.rstrip('/')}/{name}" for name in names}


def read_published(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """Read the current version of a published table."""
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
