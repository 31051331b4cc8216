"""The whole study as one resumable run: raw files to per-zone rain correlations.

Every stage is written under one run folder and read back by the next, so
each stage reads stored Parquet (lineage is cut at every step, and a lost
executor never sends work back to the raw files).  A stage whose folder
holds a finished write is reused, so calling the run again on the same
folder after a stop resumes where it stopped and returns the same rows.
Raw trips are read once, by the first stage.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from raincab.operators import analysis as A, geo, scaling, trips as T, weather as W
from raincab.plans.trip_jobs import kept_trips, rejected_lines, tagged_trip_lines
from raincab.sources import tables
from raincab.sources.stages import is_complete, join_path, new_run_dir, write_parquet

STAGES = [
    "trip_lines_tagged", "trip_rejects", "zone_day", "bounds", "zone_day_norm", "zone_centres",
    "nearest_stations", "lookup", "station_usage", "station_coverage", "weather_retention",
    "kept_weather_lines", "weather_rejects", "weather", "joined", "first_rain", "correlation",
]


class StopRun(Exception):
    """Raised when a run is asked to stop after a given stage."""


def run_study(
    spark: SparkSession,
    base_dir: str,
    run_dir: str | None = None,
    first_year: int = 2017,
    last_year: int = 2019,
    min_minutes: int = 2,
    max_minutes: int = 1439,
    k: int = 3,
    until: str | None = None,
) -> DataFrame:
    """Run (or resume) the study in ``run_dir`` with the ``k`` nearest stations of each zone; returns zone, n, r.

    ``until`` names a stage after which the run stops (raising ``StopRun``);
    a later call on the same folder carries on from there.  A folder that
    was begun with other inputs or limits is refused.
    """
    run_dir = run_dir or new_run_dir(spark, "rain_study")
    limits = dict(first_year=first_year, last_year=last_year, min_minutes=min_minutes, max_minutes=max_minutes)

    settings = spark.createDataFrame([(base_dir, *limits.values(), k)], ["base_dir", *limits, "k"])
    begun = join_path(run_dir, "settings")
    if not is_complete(spark, begun):
        write_parquet(settings, begun)
    elif (found := spark.read.parquet(begun).first()) != settings.first():
        raise ValueError(f"{run_dir} holds a run with other settings: {found}")

    def stage(name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        path, columns = join_path(run_dir, name), join_path(run_dir, "schemas", name)
        if is_complete(spark, path):  # a stage without rows has no file to take the schema from
            schema = StructType.fromJson(json.loads(spark.read.parquet(columns).first()[0]))
            out = spark.read.schema(schema).parquet(path).select(*schema.names)
        else:
            built = build()
            write_parquet(spark.createDataFrame([(built.schema.json(),)], "schema string"), columns)
            out = write_parquet(built, path, partition_by)
        if name == until:
            raise StopRun(name)
        return out

    shapes = tables.zone_shapes(spark, base_dir)
    inventory = tables.station_inventory(spark, base_dir)
    weather_lines = tables.weather_lines(spark, base_dir)

    tagged = stage(
        "trip_lines_tagged", lambda: tagged_trip_lines(tables.trip_lines(spark, base_dir), **limits),
        ["line_class"],
    )
    stage("trip_rejects", lambda: rejected_lines(tagged))
    zone_day = stage("zone_day", lambda: T.zone_day_totals(kept_trips(tagged)))
    bounds = stage(
        "bounds", lambda: scaling.combined_bounds(scaling.zone_ride_bounds(zone_day), scaling.zone_minute_bounds(zone_day))
    )
    zone_day_norm = stage("zone_day_norm", lambda: scaling.normalise_zone_day(zone_day, bounds))
    centres = stage("zone_centres", lambda: geo.zone_centres(shapes))
    nearest = stage("nearest_stations", lambda: geo.nearest_stations(centres, geo.located_stations(inventory), k))
    lookup = stage("lookup", lambda: geo.station_lookup(nearest, centres, k))
    usage = stage("station_usage", lambda: geo.station_usage(nearest))
    stage("station_coverage", lambda: geo.station_coverage(inventory, usage))
    stage("weather_retention", lambda: W.retention_counts(weather_lines, usage))
    kept = stage("kept_weather_lines", lambda: W.keep_used_station_lines(weather_lines, usage))
    stage("weather_rejects", lambda: W.weather_rejects(kept))
    weather = stage("weather", lambda: W.clean_weather(kept))
    joined = stage("joined", lambda: A.zone_rain_join(zone_day_norm, lookup, weather))
    first = stage("first_rain", lambda: A.first_reported_rain(joined))
    return stage("correlation", lambda: A.rain_correlation(first, "rides_norm"))


def rain_study_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole study in a fresh run folder: per-zone correlation of first-reported rain with scaled rides."""
    return run_study(spark, base_dir)
