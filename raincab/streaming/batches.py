"""Building blocks shared by the streaming jobs' micro-batch commits.

Every micro-batch is committed through ``foreachBatch`` into folders keyed
by its batch id, so when Spark re-runs a batch after a restart (it replays
the same input for the same id, as logged in the checkpoint) the commit
rewrites the same folders with the same rows.  Nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.sources import versions
from raincab.sources.stages import join_path, write_parquet

LANDING_SCHEMA = "source_file string, line_no bigint, line string"
LINE_KEY = ["source_file", "line_no"]
FILES_SCHEMA = "source_file string, batch bigint, is_new boolean"


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of raw lines from Parquet files dropped into ``landing_dir``.

    Each landed file holds the lines of one delivered raw file; Spark takes
    new files oldest first, ``files_per_batch`` at a time.
    """
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one batch's output under ``root``."""
    return join_path(root, f"batch={batch_id:08d}")


def batch_files(batch: DataFrame, ledger_root: str, batch_id: int) -> DataFrame:
    """Record which raw files a micro-batch brought; returns them as (source_file, batch, is_new).

    ``is_new`` is false for files that an earlier batch brought too.  The record has
    one row per file and batch, so it stays small however many lines the files have.
    """
    root = join_path(ledger_root, "files")
    before = versions.read_latest(batch.sparkSession, root, FILES_SCHEMA, before=batch_id)
    known = before.select("source_file", F.lit(False).alias("is_new")).distinct()
    own = batch.select("source_file").distinct().join(known, "source_file", "left").select(
        "source_file", F.lit(batch_id).cast("bigint").alias("batch"), F.coalesce("is_new", F.lit(True)).alias("is_new")
    )
    files = versions.write_version(before.unionByName(own).coalesce(1), root, batch_id)
    return files.filter(F.col("batch") == batch_id)


def fresh_lines(batch: DataFrame, files: DataFrame, ledger_root: str, batch_id: int) -> DataFrame:
    """Lines of the batch that no earlier batch recorded in the ledger.

    ``files`` are the batch's files from ``batch_files``.  Only the earlier batches
    that brought some of them too are opened; mostly there are none, and ``batch``
    is returned as it is.
    """
    spark = batch.sparkSession
    again = files.filter(~F.col("is_new")).select("source_file")
    before = versions.read_latest(spark, join_path(ledger_root, "files"), FILES_SCHEMA, before=batch_id)
    opened = before.join(again, "source_file", "left_semi").select("batch").distinct().collect()
    if not opened:
        return batch
    folders = [batch_folder(join_path(ledger_root, "lines"), r.batch) for r in opened]
    seen = spark.read.schema(batch.select(*LINE_KEY).schema).parquet(*folders)
    return batch.join(seen.join(again, "source_file", "left_semi"), LINE_KEY, "left_anti")


def record_lines(lines: DataFrame, ledger_root: str, batch_id: int) -> DataFrame:
    """Record a batch's lines in the ledger; returns them read back.

    A batch that is repeated replaces its own folder only.
    """
    return write_parquet(lines, batch_folder(join_path(ledger_root, "lines"), batch_id))


def add_totals(current: DataFrame, delta: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Add a batch's totals to the stored totals, key by key; new keys get rows."""
    cols = [*keys, *measures]
    both = current.select(*cols).unionByName(delta.select(*cols))
    return both.groupBy(*keys).agg(*[F.sum(m).cast(t).alias(m) for m, t in measures.items()])
