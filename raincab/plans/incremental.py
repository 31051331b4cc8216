"""Scheduled incremental loading of trip files into the stored zone-day table.

Each run has a cut-off time.  It takes the trip files delivered at or before
the cut-off that no earlier run processed, cleans only their lines, and adds
their zone-day totals to the stored table.  A run commits a new version of
two tables together: the zone-day totals and the cumulative list of
processed files (with the cut-off of the run that took each one).  A version
counts only when both are written, so a run that crashed half way is simply
redone, and repeating a finished run finds no new files and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.functions.calendar import wall_clock
from raincab.operators import trips as T
from raincab.sources import tables, versions
from raincab.sources.by_file import store_by_file
from raincab.sources.stages import join_path, new_run_dir
from raincab.streaming.batches import add_totals
from raincab.streaming.trip_streams import ZONE_DAY_MEASURES, ZONE_DAY_SCHEMA

PROCESSED_SCHEMA = "source_file string, run_cutoff timestamp_ntz, version int"


def _committed(spark: SparkSession, table_dir: str) -> int | None:
    both = set(versions.committed_versions(spark, join_path(table_dir, "zone_day"))) & set(
        versions.committed_versions(spark, join_path(table_dir, "processed_files"))
    )
    return max(both) if both else None


def stored_zone_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """The zone-day table as of the last committed run."""
    v = _committed(spark, table_dir)
    if v is None:
        return spark.createDataFrame([], ZONE_DAY_SCHEMA)
    return versions.read_version(spark, join_path(table_dir, "zone_day"), v).select("day", "zone", *ZONE_DAY_MEASURES)


def processed_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every trip file loaded so far, with the cut-off of the run that loaded it."""
    v = _committed(spark, table_dir)
    if v is None:
        return spark.createDataFrame([], PROCESSED_SCHEMA)
    return versions.read_version(spark, join_path(table_dir, "processed_files"), v)


def merge_new_files(
    spark: SparkSession, lines: DataFrame, arrivals: DataFrame, table_dir: str, cutoff: dt.datetime, **limits
) -> DataFrame:
    """One scheduled run: load trip files delivered by ``cutoff`` that no run loaded yet.

    Returns the processed-files rows of this run (empty when there was
    nothing new).  Only the new files' lines are read, and where ``lines`` are
    stored by file, no other file is opened.
    """
    last = _committed(spark, table_dir)
    done = processed_files(spark, table_dir)
    due = arrivals.filter(
        (F.col("dataset") == "trips") & (F.col("arrived_at").cast("timestamp_ntz") <= wall_clock(cutoff))
    ).select("source_file").distinct()
    new_files = [r[0] for r in due.join(done.select("source_file"), "source_file", "left_anti").collect()]
    if not new_files:
        return spark.createDataFrame([], PROCESSED_SCHEMA)
    version = 0 if last is None else last + 1
    new_lines = lines.filter(F.col("source_file").isin(new_files))
    delta = T.zone_day_totals(T.narrow_clean_trips(new_lines, **limits))
    merged = add_totals(stored_zone_day(spark, table_dir), delta, ["day", "zone"], ZONE_DAY_MEASURES)
    versions.write_version(merged, join_path(table_dir, "zone_day"), version)
    this_run = spark.createDataFrame(
        [(f, cutoff, version) for f in sorted(new_files)], PROCESSED_SCHEMA
    )
    # The processed-files version is written last: it is what commits the run.
    versions.write_version(done.unionByName(this_run), join_path(table_dir, "processed_files"), version)
    return this_run


def cutoff_schedule(arrivals: DataFrame, every_days: int = 180) -> list[dt.datetime]:
    """Cut-offs every ``every_days`` from the first trip delivery, ending at the last delivery."""
    span = arrivals.filter(F.col("dataset") == "trips").agg(
        F.min(F.col("arrived_at").cast("timestamp_ntz")).alias("lo"),
        F.max(F.col("arrived_at").cast("timestamp_ntz")).alias("hi"),
    ).first()
    if span is None or span["lo"] is None:
        return []
    out, t = [], span["lo"]
    while t < span["hi"]:
        out.append(t)
        t += dt.timedelta(days=every_days)
    out.append(span["hi"])
    return out


def incremental_zone_day_merge(spark: SparkSession, base_dir: str, every_days: int = 180) -> DataFrame:
    """Run the scheduled loads over the whole delivery history, then return the stored zone-day table.

    The last run is repeated once, as a scheduler retry would, and changes
    nothing.
    """
    table_dir = new_run_dir(spark, "incremental_zone_day")
    lines, _ = store_by_file(spark, tables.trip_lines(spark, base_dir), join_path(table_dir, "raw"))
    arrivals = tables.file_arrivals(spark, base_dir)
    schedule = cutoff_schedule(arrivals, every_days)
    for cutoff in schedule + schedule[-1:]:
        merge_new_files(spark, lines, arrivals, table_dir, cutoff)
    return stored_zone_day(spark, table_dir)
