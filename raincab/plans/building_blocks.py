"""The study's intermediate tables, built lazily from the raw tables in ``base_dir``.

These compose the operators the same way the stored study run does; the report
functions build on them.  The daily trip tables are stored when something reads
them more than once, so that raw trips are parsed once a query.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from raincab.operators import geo, scaling, trips as T, weather as W
from raincab.sources import tables
from raincab.sources.stages import join_path, new_run_dir, write_parquet


def centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone centres, one per shape record."""
    return geo.zone_centres(tables.zone_shapes(spark, base_dir))


def stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory stations with a position."""
    return geo.located_stations(tables.station_inventory(spark, base_dir))


def nearest(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k nearest stations of each located zone centre."""
    return geo.nearest_stations(centres(spark, base_dir), stations(spark, base_dir), k)


class StationMatching(NamedTuple):
    """Zone centres, their ranked nearest stations, the lookup and the station usage."""

    centres: DataFrame
    nearest: DataFrame
    lookup: DataFrame
    usage: DataFrame


def matching(spark: SparkSession, base_dir: str, k: int = 3) -> StationMatching:
    """Run the nearest-station search once and derive the lookup and usage from it."""
    c = centres(spark, base_dir)
    n = geo.nearest_stations(c, stations(spark, base_dir), k)
    return StationMatching(c, n, geo.station_lookup(n, c), geo.station_usage(n))


def lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone to w1, w2, w3."""
    return matching(spark, base_dir).lookup


def usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Picks per station."""
    return matching(spark, base_dir).usage


def kept_weather_lines(spark: SparkSession, base_dir: str, used: DataFrame | None = None) -> DataFrame:
    """Raw report lines of used stations (``used`` defaults to the stations some zone picked)."""
    used = usage(spark, base_dir) if used is None else used
    return W.keep_used_station_lines(tables.weather_lines(spark, base_dir), used)


def weather(spark: SparkSession, base_dir: str, used: DataFrame | None = None) -> DataFrame:
    """Cleaned reports of used stations with a rain value."""
    return W.clean_weather(kept_weather_lines(spark, base_dir, used))


def daily_rain(spark: SparkSession, base_dir: str, used: DataFrame | None = None) -> DataFrame:
    """Total and average rain per day over used stations."""
    return W.daily_rain(weather(spark, base_dir, used))


def parsed_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """All parseable report lines, before station or rain filters."""
    return W.parse_weather_lines(tables.weather_lines(spark, base_dir))


def zone_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trip totals per pickup day and zone."""
    return T.zone_day_totals(T.narrow_clean_trips(tables.trip_lines(spark, base_dir)))


def city_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trip totals per pickup day."""
    return T.city_day_totals(T.narrow_clean_trips(tables.trip_lines(spark, base_dir)))


def zone_day_norm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone-days scaled against per-weekday bounds, which are fitted to the stored zone-days."""
    days = write_parquet(zone_day(spark, base_dir), join_path(new_run_dir(spark, "zone_day"), "zone_day"))
    return scaling.normalise_zone_day(days)


def city_day_norm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Citywide days scaled against per-weekday bounds, which are fitted to the stored days."""
    days = write_parquet(city_day(spark, base_dir), join_path(new_run_dir(spark, "city_day"), "city_day"))
    return scaling.normalise_city_day(days)
