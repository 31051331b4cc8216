"""Checks of the study: how far its findings hang on single choices, and how well rain and history foretell demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.operators import analysis, forecast, robustness, scaling, weather as W
from raincab.plans import building_blocks as B
from raincab.plans.rain_reports import STUDY_CTES
from raincab.plans.weather_reports import WEATHER_LATEST_REPORTS_SQL
from raincab.sources import tables
from raincab.sources.stages import join_path, new_run_dir, write_parquet


def study_robustness(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each zone's correlation of rides with rain, with one choice behind the study changed at a time.

    The correlations are stored as ``correlations`` in ``run_dir``, and as
    ``sign_changes`` how many zones change the sign of theirs in each variant.
    """
    run_dir = run_dir or new_run_dir(spark, "study_robustness")
    days = robustness.zone_days_both_ways(tables.trip_lines(spark, base_dir))
    days = write_parquet(days, join_path(run_dir, "zone_day"))
    scaled = scaling.normalise_zone_day(days)
    m = B.matching(spark, base_dir)
    latest = W.latest_reports(B.parsed_weather(spark, base_dir), tables.file_arrivals(spark, base_dir))
    pairs = robustness.variant_pairs(
        analysis.zone_rain_join(scaled, m.lookup, B.weather(spark, base_dir, m.usage)),
        robustness.ride_scores(days, scaling.zone_fixed_bounds(spark)),
        analysis.zone_rain_join(scaled, m.lookup, latest),
    )
    found = write_parquet(robustness.variant_correlations(pairs), join_path(run_dir, "correlations"))
    write_parquet(robustness.sign_changes(found), join_path(run_dir, "sign_changes"))
    return found


def zone_ride_forecast(
    spark: SparkSession, base_dir: str, run_dir: str | None = None, first_month: dt.date = dt.date(2018, 1, 1)
) -> DataFrame:
    """Each zone's daily rides as forecast before the month began, given the day's rain.

    Stored in ``run_dir``: the model of each month as ``models``, the result as
    ``forecasts``, and the monthly errors of the forecast and of the usual rides as
    ``errors``.
    """
    run_dir = run_dir or new_run_dir(spark, "zone_ride_forecast")
    days = write_parquet(B.zone_day(spark, base_dir).select("day", "zone", "rides"), join_path(run_dir, "zone_day"))
    rows = forecast.with_terms(forecast.histories(days), B.daily_rain(spark, base_dir))
    rows = write_parquet(rows, join_path(run_dir, "rows"))
    models = write_parquet(forecast.monthly_models(rows), join_path(run_dir, "models"))
    found = forecast.forecasts(rows.filter(F.col("month") >= first_month), models)
    found = write_parquet(found, join_path(run_dir, "forecasts"))
    write_parquet(forecast.monthly_errors(found), join_path(run_dir, "errors"))
    return found


def _score_sql(rides: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {hi} <> {lo} THEN printf('%.5f', ({rides} - {lo})::DOUBLE / ({hi} - {lo})::DOUBLE)::DOUBLE END"


STUDY_ROBUSTNESS_SQL = STUDY_CTES + f""",
singles AS (SELECT day, zone, count(DISTINCT line) AS rides FROM valid GROUP BY ALL),
counted AS (
  SELECT z.day, z.zone, z.rides, s.rides AS single_rides,
         min(z.rides) OVER own AS own_lo, max(z.rides) OVER own AS own_hi,
         min(s.rides) OVER pooled AS single_lo, max(s.rides) OVER pooled AS single_hi,
         {scaling.ZONE_FIXED_RIDE_MIN} AS fixed_lo, {scaling.ZONE_FIXED_RIDE_MAX}[dayofweek(z.day) + 1] AS fixed_hi
  FROM zone_day z JOIN singles s USING (day, zone)
  WINDOW own AS (PARTITION BY z.zone, dayofweek(z.day)), pooled AS (PARTITION BY dayofweek(z.day))),
latest AS (
  SELECT n.zone, l.day, arg_min(l.rain, n.rank) AS rain
  FROM nearest n JOIN ({WEATHER_LATEST_REPORTS_SQL}) l USING (station) GROUP BY ALL),
pairs AS (
  SELECT 'as_is' AS variant, zone, rain, rides_norm AS score FROM first_rain
  UNION ALL SELECT 'nearest_only', zone, r1, rides_norm FROM joined
  UNION ALL SELECT 'latest_reports', zone, rain, rides_norm FROM zone_day_norm JOIN latest USING (day, zone)
  UNION ALL SELECT 'fixed_bounds', zone, rain, {_score_sql("rides", "fixed_lo", "fixed_hi")} FROM first_rain JOIN counted USING (day, zone)
  UNION ALL SELECT 'own_bounds', zone, rain, {_score_sql("rides", "own_lo", "own_hi")} FROM first_rain JOIN counted USING (day, zone)
  UNION ALL SELECT 'single_trips', zone, rain, {_score_sql("single_rides", "single_lo", "single_hi")}
  FROM first_rain JOIN counted USING (day, zone)),
found AS (
  SELECT variant, zone, count(*)::BIGINT AS n,
         CASE WHEN min(rain) < max(rain) AND min(score) < max(score) THEN corr(rain::DOUBLE, score) END AS r
  FROM pairs WHERE rain IS NOT NULL AND score IS NOT NULL GROUP BY ALL)
SELECT f.variant, f.zone, f.n, f.r, b.r AS base_r
FROM found f LEFT JOIN found b ON b.zone = f.zone AND b.variant = 'as_is'
"""
