"""Stored stage outputs: where jobs write, and how a finished stage is recognised.

Jobs write their tables under the folder the cluster names in
``spark.checkpoint.dir``, a shared file system every executor can reach.
Writing a stage and reading it back also cuts the lineage, so a lost
executor never forces a recompute from the raw files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join_path(*parts: str) -> str:
    """Join path parts with ``/`` (also right for hdfs:// and s3a:// locations)."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def stage_root(spark: SparkSession) -> str:
    """The shared folder for stored stages: the session's checkpoint directory.

    When the session names none and runs in local mode, a fresh local folder
    is created and registered as the checkpoint directory; on a cluster an
    unset checkpoint directory is an error, since a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")
    root = tempfile.mkdtemp(prefix="raincab-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name``."""
    return join_path(stage_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a stage folder holds the commit marker of a finished write."""
    return path_exists(spark, join_path(path, SUCCESS_MARKER))


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the stored table read back.

    It is read with the schema it was written with, so a table without rows
    reads as an empty one.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

