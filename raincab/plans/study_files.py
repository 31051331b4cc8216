"""The study's hand-over files, for tools that read plain text.

Each step reads what the step before it wrote, so the files alone are enough to
repeat the station matching, the weather filter and the correlations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.operators import analysis as A, geo
from raincab.plans import building_blocks as B
from raincab.plans.rain_reports import STUDY_CTES
from raincab.sources import sinks
from raincab.sources.stages import join_path, new_run_dir, write_parquet


def export_study_files(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the station allow-list and the joined zone-rain table as text; returns (file, line) of both.

    The folder ``out`` then holds ``centres`` (zone,lat,lon), ``stations`` (one
    id a line), ``joined`` (zone-days on which a nearby station reported) and
    ``correlation`` (a Parquet table computed from ``joined`` alone).  Earlier
    output there is replaced; without a folder, a fresh one is taken.
    """
    out = out or new_run_dir(spark, "study_files")
    centres_file, stations_file, joined_file = (join_path(out, name) for name in ("centres", "stations", "joined"))

    sinks.write_stage(geo.located_centres(B.centres(spark, base_dir)).select("zone", "lat", "lon"), centres_file)
    centres = sinks.read_points(spark, centres_file).withColumn("zone", F.col("zone").cast("int"))
    nearest = geo.nearest_stations(centres, B.stations(spark, base_dir))
    sinks.write_station_list(geo.station_usage(nearest), stations_file)

    reports = B.weather(spark, base_dir, sinks.read_station_list(spark, stations_file))
    joined = A.zone_rain_join(B.zone_day_norm(spark, base_dir), geo.station_lookup(nearest, centres), reports)
    sinks.write_joined(joined.filter("coalesce(r1, r2, r3) IS NOT NULL"), joined_file)
    write_parquet(study_file_correlation(spark, out), join_path(out, "correlation"))

    files = [("stations", stations_file), ("joined", joined_file)]
    stations, rows = (spark.read.text(path).select(F.lit(name).alias("file"), F.col("value").alias("line")) for name, path in files)
    return stations.unionByName(rows)


def study_file_correlation(spark: SparkSession, out: str) -> DataFrame:
    """Per zone, Pearson r of rain and scaled rides, from the exported joined table alone."""
    return A.rain_correlation(A.first_reported_rain(sinks.read_joined(spark, join_path(out, "joined"))))


def _score_text(score: str) -> str:
    """SQL for a five-place score as text; those below a thousandth have an exponent."""
    n = f"round({score} * 100000)::INTEGER"
    return f"""CASE WHEN {score} IS NULL THEN 'NULL' WHEN {score} = 0 OR {score} >= 0.001 THEN {score}::VARCHAR
        WHEN {n} < 10 THEN {n} || '.0E-5' ELSE ({n} // 10) || '.' || ({n} % 10) || 'E-4' END"""


EXPORT_STUDY_FILES_SQL = STUDY_CTES + f"""
SELECT 'stations' AS file, station AS line FROM usage
UNION ALL
SELECT 'joined', concat_ws(',', day, weekday, zone, {_score_text("rides_norm")}, {_score_text("minutes_norm")},
  coalesce(r1::DOUBLE::VARCHAR, 'NULL'), coalesce(r2::DOUBLE::VARCHAR, 'NULL'), coalesce(r3::DOUBLE::VARCHAR, 'NULL'))
FROM joined WHERE coalesce(r1, r2, r3) IS NOT NULL
"""
