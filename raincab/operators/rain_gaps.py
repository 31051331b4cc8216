"""Rain of station-days without a report, estimated from stations nearby.

Every station-day is estimated, reported ones too, from the other stations alone.
So the reported days show how far the estimates are off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.operators.geo import nearest_stations
from raincab.sources.stages import join_path, new_run_dir, write_parquet

SOURCES = 3
FIRST_NEIGHBOURS = 8


def nearest_sources(spark: SparkSession, wanted: DataFrame, stations: DataFrame, reports: DataFrame) -> DataFrame:
    """(station, day, sources): up to three nearest other stations with a report that day, with distance and rain.

    Each station first looks at its few nearest neighbours.  Only station-days
    that find too few reports among them, though there are others that day, look
    further, at twice as many each time.
    """
    folder = new_run_dir(spark, "rain_gaps")
    known = reports.join(stations.select("station"), "station", "left_semi").select("station", "day", "rain")
    per_day = known.groupBy("day").agg(F.count(F.lit(1)).alias("on_day"))
    own = known.select("station", "day", F.lit(1).alias("own"))
    others = F.col("on_day") - F.coalesce("own", F.lit(0))
    pending = wanted.join(per_day, "day").join(own, ["station", "day"], "left").select(
        "station", "day", F.least(others, F.lit(SOURCES)).alias("needed")
    )
    pending = write_parquet(pending.filter("needed > 0"), join_path(folder, "wanted"))
    source = known.select(F.col("station").alias("source"), "day", "rain")
    neighbours, found = FIRST_NEIGHBOURS, None
    while found is None or not pending.isEmpty():
        asking = stations.join(pending.select("station").distinct(), "station", "left_semi")
        near = nearest_stations(asking.withColumnRenamed("station", "zone"), stations, neighbours + 1)
        near = near.select(F.col("zone").alias("station"), F.col("station").alias("source"), "distance").filter("station != source")
        near = write_parquet(near, join_path(folder, f"neighbours={neighbours}"))
        met = pending.join(near, "station").join(source, ["source", "day"])
        nearest = F.slice(F.sort_array(F.collect_list(F.struct("distance", "source", "rain"))), 1, SOURCES)
        met = met.groupBy("station", "day", "needed").agg(nearest.alias("sources")).filter(F.size("sources") >= F.col("needed"))
        met = write_parquet(met.drop("needed"), join_path(folder, f"found={neighbours}"))
        found = met if found is None else found.unionByName(met)
        pending = write_parquet(pending.join(met, ["station", "day"], "left_anti"), join_path(folder, f"left={neighbours}"))
        neighbours *= 2
    return found


def gap_estimates(spark: SparkSession, stations: DataFrame, reports: DataFrame, days: DataFrame) -> DataFrame:
    """One row per station with any report and day: rain, sources, estimate, nearest.

    ``estimate`` is the mean rain of the sources weighted by one over squared
    distance; sources at the very same place decide alone.  It is NULL, like
    ``nearest``, where no other station reported.
    """
    reporting = stations.join(reports.select("station").distinct(), "station", "left_semi")
    each_day = days.agg(F.sort_array(F.collect_set("day")).alias("days"))  # the days of the study
    wanted = reporting.select("station").join(F.broadcast(each_day)).select("station", F.explode("days").alias("day"))
    found = nearest_sources(spark, wanted, reporting, reports)
    rain = F.transform("sources", lambda s: s["rain"].cast("double"))
    here = F.filter("sources", lambda s: s["distance"] == 0)

    def total(values, amount):
        return F.aggregate(values, F.lit(0.0), lambda sum_, s: sum_ + amount(s))

    def weight(s):
        return 1 / (s["distance"] * s["distance"])

    mean_here = total(here, lambda s: s["rain"].cast("double")) / F.size(here)
    weighted = total(F.col("sources"), lambda s: s["rain"].cast("double") * weight(s)) / total(F.col("sources"), weight)
    estimate = F.when(F.size(here) > 0, mean_here).otherwise(weighted)
    return (
        wanted.join(reports.select("station", "day", "rain"), ["station", "day"], "left")
        .join(found, ["station", "day"], "left")
        .select(
            "station", "day", "rain",
            F.coalesce(F.size("sources"), F.lit(0)).alias("sources"),
            F.greatest(F.array_min(rain), F.least(F.array_max(rain), estimate)).alias("estimate"),
            F.get("sources", F.lit(0))["rain"].alias("nearest"),
        )
    )


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """Mean absolute error of estimate and of nearest on reported days, per station, and over all as station NULL."""
    both = estimates.filter("rain IS NOT NULL AND sources > 0")

    def error(column: str):
        return F.avg(F.abs(F.col("rain").cast("double") - F.col(column).cast("double"))).alias(f"{column}_error")

    return both.rollup("station").agg(F.count(F.lit(1)).alias("days"), error("estimate"), error("nearest"))
