"""Versioned tables on a shared file system: each committed state is a new folder.

A table lives under ``root`` as ``v=00000000``, ``v=00000001`` ... folders.  A
version counts only once its write has finished (Spark's ``_SUCCESS``
marker), so a crash mid-write leaves the previous version current, and
writing version ``n`` again replaces it with the same rows.  Streaming and
scheduled jobs use this to make every batch's commit idempotent without a
table format beyond Parquet.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from raincab.sources.stages import SUCCESS_MARKER, is_complete, join_path, write_parquet

_VERSION = re.compile(r"^v=(\d+)$")


def version_path(root: str, version: int) -> str:
    """Folder of one version of the table under ``root``."""
    return join_path(root, f"v={version:08d}")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write finished, ascending."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                found.append(int(m.group(1)))
    return sorted(found)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Newest committed version, or the newest below ``before`` when given.

    The version right before ``before`` is looked up first: a job that commits
    one version after the other never has to list the older ones.
    """
    if before and is_complete(spark, version_path(root, before - 1)):
        return before - 1
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Rows of one committed version."""
    return spark.read.parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the newest committed version (below ``before``), or no rows; ``schema`` is that of the table."""
    v = latest_version(spark, root, before)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, v))


def write_version(df: DataFrame, root: str, version: int) -> DataFrame:
    """Commit ``df`` as ``version`` (replacing an unfinished or equal earlier write); returns it read back."""
    path = version_path(root, version)
    return write_parquet(df, path)
