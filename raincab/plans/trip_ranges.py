"""Trips of any range of dates, answered from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raincab.functions.calendar import study_days
from raincab.operators import trip_summaries as S
from raincab.operators.hourly import hourly_trips
from raincab.plans.trip_reports import VALID_TRIPS_SQL
from raincab.plans.weather_reports import delivery_years, new_deliveries
from raincab.sources import tables, versions
from raincab.sources.by_file import lines_of, store_by_file
from raincab.sources.stages import join_path, new_run_dir, write_parquet


def add_deliveries(
    spark: SparkSession, lines: DataFrame, files: DataFrame, arrivals: DataFrame, table_dir: str, until_year: int | None = None
) -> int:
    """Add the trips of files delivered up to the end of a year (all if None) that no earlier call took.

    Only the summaries of those trips' days change.  The list of files taken is
    written last and commits the call, so one that stopped half way is redone and a
    file delivered again changes nothing.  Returns the number of files added.
    """
    files_dir, days_dir = join_path(table_dir, "files"), join_path(table_dir, "days")
    last = versions.latest_version(spark, files_dir)
    version = 0 if last is None else last + 1
    done = versions.read_latest(spark, files_dir, "source_file string")
    new = write_parquet(new_deliveries(files, arrivals, done, until_year), join_path(table_dir, "due", f"v={version}"))
    if not (found := new.count()):
        return 0
    trips = write_parquet(
        hourly_trips(lines_of(lines, new)).select("day", "zone", "dropoff_zone", "minutes"), join_path(table_dir, "trips", f"v={version}")
    )
    stored = versions.read_latest(spark, days_dir, S.SUMMARY_SCHEMA, before=version)
    versions.write_version(S.merge_summaries(stored, S.daily_summaries(trips)), days_dir, version)
    versions.write_version(done.unionByName(new), files_dir, version)
    return found


def stored_summaries(spark: SparkSession, table_dir: str) -> DataFrame:
    """The daily summaries as of the last committed call."""
    last = versions.latest_version(spark, join_path(table_dir, "files"))
    if last is None:
        return spark.createDataFrame([], S.SUMMARY_SCHEMA)
    return versions.read_version(spark, join_path(table_dir, "days"), last)


def trip_sketch_ranges(spark: SparkSession, base_dir: str, ranges: DataFrame | None = None) -> DataFrame:
    """Trips, different routes and typical minutes of every month, quarter and year, or of the given ranges.

    The deliveries of each year are added to the stored summaries in turn.
    """
    table_dir = new_run_dir(spark, "trip_ranges")
    arrivals = tables.file_arrivals(spark, base_dir).filter("dataset = 'trips'")
    lines, files = store_by_file(spark, tables.trip_lines(spark, base_dir), join_path(table_dir, "raw"))
    for year in delivery_years(arrivals):
        add_deliveries(spark, lines, files, arrivals, table_dir, year)
    if ranges is None:
        ranges = S.calendar_ranges(study_days(spark))
    return S.range_answers(stored_summaries(spark, table_dir), ranges)


# Exact answers over the same ranges.
EXACT_RANGES_SQL = VALID_TRIPS_SQL + """,
days AS (SELECT d::DATE AS d FROM generate_series(DATE '2017-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS t(d)),
ranges AS (
  SELECT min(d) AS first_day, max(d) AS last_day FROM days
  GROUP BY GROUPING SETS ((date_trunc('month', d)), (date_trunc('quarter', d)), (date_trunc('year', d)), ())),
trips AS (SELECT *, try_cast(nullif(string_split(regexp_replace(line, ',+$', ''), ',')[9], '') AS INTEGER) AS dropoff_zone FROM valid)
SELECT first_day, last_day, count(*) AS trips,
       count(DISTINCT (zone, dropoff_zone)) FILTER (dropoff_zone IS NOT NULL) AS routes,
       quantile_disc(minutes, 0.5) AS p50, quantile_disc(minutes, 0.9) AS p90
FROM ranges JOIN trips ON day BETWEEN first_day AND last_day GROUP BY ALL
"""
