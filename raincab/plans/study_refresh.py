"""Quarterly refresh of the study: the correlations as they were known at each cut-off.

A refresh takes in the trip and weather files delivered before its cut-off that
no earlier refresh took.  All it stores lies in folders named by the cut-off:
the new files' zone-day totals, their rain reports, their names, and last the
dated result, which commits the refresh.  A refresh that stopped half way
replaces its own folders when it is run again, and a finished one is left alone.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.functions.calendar import wall_clock
from raincab.operators import analysis as A, scaling, trips as T, weather as W
from raincab.plans import building_blocks as B
from raincab.sources import tables
from raincab.sources.by_file import lines_of, store_by_file
from raincab.sources.stages import is_complete, join_path, new_run_dir, write_parquet
from raincab.streaming.batches import add_totals
from raincab.streaming.trip_streams import ZONE_DAY_MEASURES, ZONE_DAY_SCHEMA

RAIN_SCHEMA = "station string, day date, rain decimal(18,2)"
RESULT_SCHEMA = "zone int, rides bigint, n bigint, r double"


def quarter_cutoffs(arrivals: DataFrame) -> list[dt.date]:
    """First days of quarters, from the first one after the earliest delivery to the first one after the latest."""
    quarter = F.add_months(F.trunc(F.col("arrived_at").cast("timestamp_ntz").cast("date"), "quarter"), 3)
    span = arrivals.select(F.min(quarter).alias("first"), F.max(quarter).alias("last"))
    days = span.filter("first IS NOT NULL").select(F.explode(F.expr("sequence(first, last, interval 3 months)")))
    return [r[0] for r in days.collect()]


def _folder(run_dir: str, table: str, cutoff: dt.date) -> str:
    return join_path(run_dir, table, f"cutoff={cutoff}")


def _stored(spark: SparkSession, run_dir: str, table: str, schema: str, cutoffs: list[dt.date]) -> DataFrame:
    """Rows that the refreshes of the given cut-offs stored, with the cut-off."""
    if not cutoffs:
        return spark.createDataFrame([], f"{schema}, cutoff date")
    folders = [_folder(run_dir, table, c) for c in cutoffs]
    return spark.read.schema(f"{schema}, cutoff date").option("basePath", join_path(run_dir, table)).parquet(*folders)


class Deliveries(NamedTuple):
    """Raw lines stored by file, and when each file arrived."""

    trips: DataFrame
    weather: DataFrame
    arrivals: DataFrame


def refresh(spark: SparkSession, raw: Deliveries, run_dir: str, lookup: DataFrame, cutoff: dt.date, earlier: list[dt.date]) -> None:
    """Bring the study in ``run_dir`` up to ``cutoff``; ``earlier`` names the refreshes before it."""
    if is_complete(spark, _folder(run_dir, "result", cutoff)):
        return
    midnight = wall_clock(dt.datetime.combine(cutoff, dt.time()))
    delivered = raw.arrivals.filter(F.col("arrived_at").cast("timestamp_ntz") < midnight)
    taken = _stored(spark, run_dir, "files", "source_file string", earlier)
    new = delivered.select("source_file").distinct().join(taken, "source_file", "left_anti")
    new = write_parquet(new, _folder(run_dir, "files", cutoff))

    trips = T.narrow_clean_trips(lines_of(raw.trips, new))
    write_parquet(T.zone_day_totals(trips), _folder(run_dir, "zone_day", cutoff))
    used = lookup.select(F.explode(F.array("w1", "w2", "w3")).alias("station"))
    kept = W.keep_used_station_lines(lines_of(raw.weather, new), used)
    write_parquet(W.clean_weather(kept).select("station", "day", "rain"), _folder(run_dir, "rain", cutoff))

    so_far = [*earlier, cutoff]
    totals = _stored(spark, run_dir, "zone_day", ZONE_DAY_SCHEMA, so_far)
    days = add_totals(totals, totals.limit(0), ["day", "zone"], ZONE_DAY_MEASURES)
    joined = A.zone_rain_join(scaling.normalise_zone_day(days), lookup, _stored(spark, run_dir, "rain", RAIN_SCHEMA, so_far))
    known = A.rain_correlation(A.first_reported_rain(joined))
    rides = days.groupBy("zone").agg(F.sum("rides").alias("rides"))
    write_parquet(known.join(rides, "zone").select("zone", "rides", "n", "r"), _folder(run_dir, "result", cutoff))


def refresh_study(spark: SparkSession, base_dir: str, run_dir: str) -> DataFrame:
    """Run every refresh that is due and not done yet; returns all dated results: cutoff, zone, rides, n, r."""
    place = join_path(run_dir, "lookup")
    if not is_complete(spark, place):
        write_parquet(B.lookup(spark, base_dir), place)
    lookup = spark.read.parquet(place)
    trips, _ = store_by_file(spark, tables.trip_lines(spark, base_dir), join_path(run_dir, "raw_trips"))
    weather, _ = store_by_file(spark, tables.weather_lines(spark, base_dir), join_path(run_dir, "raw_weather"))
    raw = Deliveries(trips, weather, tables.file_arrivals(spark, base_dir))
    cutoffs = quarter_cutoffs(raw.arrivals)
    for i, cutoff in enumerate(cutoffs):
        refresh(spark, raw, run_dir, lookup, cutoff, cutoffs[:i])
    return _stored(spark, run_dir, "result", RESULT_SCHEMA, cutoffs).select("cutoff", "zone", "rides", "n", "r")


def scheduled_study_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each zone's rain correlation as known at the start of every quarter, in a fresh run folder."""
    return refresh_study(spark, base_dir, new_run_dir(spark, "study_refresh"))
