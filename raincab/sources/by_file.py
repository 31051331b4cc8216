"""Raw lines stored by delivered file, for jobs that take a few files at a time.

The lines lie in one folder per source file.  A filter on ``source_file`` then opens
the folders of those files only, so a scheduled job costs what was delivered since its
last run, however many files came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.sources import versions
from raincab.sources.stages import join_path

LINES_PER_PART = 1_000_000
LINES_SCHEMA = "line_no bigint, line string, source_file string"


def store_by_file(spark: SparkSession, lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Bring the files of ``lines`` that aren't stored yet into ``folder``; returns (lines, files), both as stored.

    ``files`` has one row per source_file and is written last, so a call that
    stopped half way stores its files again.
    """
    names = join_path(folder, "files")
    known = versions.read_latest(spark, names, "source_file string")
    new = lines.select("source_file").distinct().join(known, "source_file", "left_anti")
    found = [r.source_file for r in new.collect()]
    if found or versions.latest_version(spark, names) is None:
        added = spark.createDataFrame([(f,) for f in sorted(found)], "source_file string")
        part = F.floor(F.col("line_no") / LINES_PER_PART)
        # The names are few, so the lines are shuffled only once, by file.
        rows = lines.join(F.broadcast(added), "source_file", "left_semi").repartition("source_file", part)
        writer = rows.select("line_no", "line", "source_file").write.mode("overwrite").partitionBy("source_file")
        writer.option("partitionOverwriteMode", "dynamic").parquet(join_path(folder, "lines"))
        version = versions.latest_version(spark, names)
        versions.write_version(known.unionByName(added), names, 0 if version is None else version + 1)
    stored = spark.read.schema(LINES_SCHEMA).parquet(join_path(folder, "lines"))
    return stored.select("source_file", "line_no", "line"), versions.read_latest(spark, names, "source_file string")


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the given files, named one by one so that Spark opens no others."""
    return lines.filter(F.col("source_file").isin([r.source_file for r in files.select("source_file").distinct().collect()]))
