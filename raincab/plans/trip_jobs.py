"""Trip cleaning jobs: raw trip lines to stored, typed tables.

``stage_trip_lines`` is the one pass over the raw trip text.  It classifies
every distinct line, keeps the text only for rejected lines, and writes a
single table partitioned by line class.  Everything else
(valid trips by month, the rejects quarantine, the day roll-ups, the audit)
reads that table with partition pruning instead of rescanning the raw files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.functions.calendar import month_start
from raincab.operators import trips as T
from raincab.sources.stages import join_path, write_parquet


TYPED_COLUMNS = ["pickup", "dropoff", "day", "zone", "minutes", "passengers", "distance", "fare", "tip", "month"]


def tagged_trip_lines(lines: DataFrame, typed: Sequence[str] = TYPED_COLUMNS, **limits) -> DataFrame:
    """One narrow row per distinct trip line with its class; text kept for rejects only.

    ``typed`` names the typed trip columns to keep.  Every line is checked in full
    whichever they are, but fewer columns make the removal of copies cheaper.
    """
    month = F.when(F.col("line_class") == T.KEPT, month_start(F.col("day")))
    tagged = T.tag_trip_lines(lines, **limits).withColumn("month", month).select(
        "source_file", "line_no", "line_class", "reason",
        F.when(F.col("line_class") == T.REJECTED, F.col("line")).alias("line"), *typed,
    )
    return T.distinct_lines(tagged)


def stage_trip_lines(lines: DataFrame, out_dir: str, **limits) -> DataFrame:
    """Write the classified trip lines under ``out_dir/trip_lines_tagged`` and read them back."""
    path = join_path(out_dir, "trip_lines_tagged")
    return write_parquet(tagged_trip_lines(lines, **limits), path, partition_by=["line_class"])


def kept_trips(tagged: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Valid trips from a classified table, with the trip columns that it keeps and its ``extra`` columns."""
    kept = [c for c in T.CLEAN_COLUMNS if c in tagged.columns]
    return tagged.filter(F.col("line_class") == T.KEPT).select(*kept, *extra)


def rejected_lines(tagged: DataFrame) -> DataFrame:
    """Quarantined lines from a classified table, with their original text and reason."""
    return tagged.filter(F.col("line_class") == T.REJECTED).select("source_file", "line_no", "line", "reason")


def write_clean_trips(tagged: DataFrame, out_dir: str) -> DataFrame:
    """Store valid trips partitioned by pickup month, and the rejects beside them."""
    write_parquet(rejected_lines(tagged), join_path(out_dir, "trip_rejects"))
    trips = kept_trips(tagged).withColumn("month", month_start(F.col("day")))
    stored = write_parquet(trips, join_path(out_dir, "trips"), partition_by=["month"])
    return stored.select(*T.CLEAN_COLUMNS)


def run_clean_trips(spark: SparkSession, lines: DataFrame, out_dir: str, **limits) -> DataFrame:
    """Clean raw trip lines into stored valid trips by month; returns the stored trips."""
    tagged = stage_trip_lines(lines, out_dir, **limits)
    return write_clean_trips(tagged, out_dir)


def run_trip_rejects(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine unparseable trip lines under ``out_dir/trip_rejects``; returns them."""
    rejects = T.distinct_lines(
        T.tag_trip_lines(lines).filter(F.col("line_class") == T.REJECTED)
        .select("source_file", "line_no", "line", "reason")
    )
    return write_parquet(rejects, join_path(out_dir, "trip_rejects"))


def run_zone_day(spark: SparkSession, lines: DataFrame, out_dir: str, **limits) -> DataFrame:
    """The trip cleaning job: stored zone-day totals, with rejects quarantined beside them."""
    tagged = stage_trip_lines(lines, out_dir, **limits)
    write_parquet(rejected_lines(tagged), join_path(out_dir, "trip_rejects"))
    return write_parquet(T.zone_day_totals(kept_trips(tagged)), join_path(out_dir, "zone_day"))


def run_city_day(spark: SparkSession, lines: DataFrame, out_dir: str, **limits) -> DataFrame:
    """The citywide cleaning job: stored citywide day totals, rejects quarantined beside them."""
    tagged = stage_trip_lines(lines, out_dir, **limits)
    write_parquet(rejected_lines(tagged), join_path(out_dir, "trip_rejects"))
    return write_parquet(T.city_day_totals(kept_trips(tagged)), join_path(out_dir, "city_day"))
