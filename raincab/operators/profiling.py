"""Profiling roll-ups over the daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zone_rides(zone_day: DataFrame) -> DataFrame:
    """Total valid rides per pickup zone over the whole period."""
    return zone_day.groupBy("zone").agg(F.sum("rides").cast("bigint").alias("rides"))


def top_zones(rides: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` zones with the most rides, ties by zone ascending, with their 1-based place.

    The limit is the feature here.  Spark plans the ordered limit as a
    per-partition top-n followed by a merge of at most ``n`` rows per task.
    """
    ranked = rides.orderBy(F.col("rides").desc(), F.col("zone").asc()).limit(n)
    place = F.row_number().over(Window.orderBy(F.col("rides").desc(), F.col("zone").asc()))
    return ranked.select(place.cast("int").alias("place"), "zone", "rides")


def unusual_zone_days(zone_day: DataFrame, bounds: DataFrame, spreads: float = 5.0) -> DataFrame:
    """Zone-days more than ``spreads`` median deviations from the zone's median rides on that weekday.

    ``bounds`` holds the smallest and largest rides per weekday that scale all
    demand; ``sets_bound`` tells whether an unusual day is one of them.  A group
    holds one row per week of the study, so exact medians are cheap.
    """
    days = zone_day.select("day", "zone", (F.dayofweek("day") - 1).alias("weekday"), "rides")
    usual = days.join(days.groupBy("zone", "weekday").agg(F.median("rides").alias("usual")), ["zone", "weekday"])
    away = F.abs(F.col("rides") - F.col("usual"))
    spread = usual.groupBy("zone", "weekday").agg(F.median(away).alias("spread"))
    found = usual.join(spread, ["zone", "weekday"]).filter((F.col("spread") > 0) & (away > spreads * F.col("spread")))
    return found.join(F.broadcast(bounds), "weekday").select(
        "day", "zone", "weekday", "rides", "usual", "spread",
        ((F.col("rides") - F.col("usual")) / F.col("spread")).alias("score"),
        ((F.col("rides") == F.col("lo")) | (F.col("rides") == F.col("hi"))).alias("sets_bound"),
    )
