"""Daily summaries of trips from which any range of dates is answered.

A day's summary has its number of trips, how many took each number of minutes, and a
sketch of its routes.  All three add up over days, so a range never needs the trips
again.  A summary takes at most a few ten kilobytes, whatever the day's trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "day date, trips bigint, minutes map<bigint, bigint>, routes binary"
ROUTE_ACCURACY = 14  # 2^14 registers: a standard error of 0.8%
SHARES = {"p50": 0.5, "p90": 0.9}


def daily_summaries(trips: DataFrame) -> DataFrame:
    """One summary per pickup day of trips (day, zone, dropoff_zone, minutes); trips without a drop-off zone have no route."""
    route = F.when(F.col("dropoff_zone").isNotNull(), F.col("zone").cast("bigint") * (1 << 32) + F.col("dropoff_zone"))
    routes = trips.groupBy("day").agg(F.hll_sketch_agg(route, ROUTE_ACCURACY).alias("routes"))
    counts = trips.groupBy("day", "minutes").agg(F.count(F.lit(1)).alias("n"))
    return _by_day(counts).join(routes, "day").select("day", "trips", "minutes", "routes")


def _by_day(counts: DataFrame) -> DataFrame:
    """(day, trips, minutes) of counts per day and minutes."""
    minutes = F.map_from_entries(F.sort_array(F.collect_list(F.struct("minutes", "n"))))
    return counts.groupBy("day").agg(F.sum("n").alias("trips"), minutes.alias("minutes"))


def merge_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored summaries with those of newly arrived trips added to their days; other days stay as they are."""
    touched = stored.join(new.select("day"), "day", "left_semi").unionByName(new)
    counts = touched.select("day", F.explode("minutes").alias("minutes", "n")).groupBy("day", "minutes").agg(F.sum("n").alias("n"))
    routes = touched.groupBy("day").agg(F.hll_union_agg("routes").alias("routes"))
    merged = _by_day(counts).join(routes, "day").select("day", "trips", "minutes", "routes")
    return stored.join(new.select("day"), "day", "left_anti").unionByName(merged)


def calendar_ranges(days: DataFrame) -> DataFrame:
    """(first_day, last_day) of every month, quarter and year of the given days, and of all of them together."""
    units = {"month": 1, "quarter": 3, "year": 12}
    starts = [F.trunc("day", unit) for unit in units]
    spans = [F.struct(s.alias("first_day"), F.date_sub(F.add_months(s, n), 1).alias("last_day")) for s, n in zip(starts, units.values())]
    whole = days.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return days.select(F.inline(F.array(*spans))).unionByName(whole).distinct()


def range_answers(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per range with a trip: trips, routes, p50 and p90 of whole minutes.

    ``routes`` is the sketch's estimate of the different pairs of pickup and drop-off
    zone; all else is exact.  Both days of a range (first_day, last_day) belong to it.
    """
    key = ["first_day", "last_day"]
    inside = F.broadcast(ranges.select(*key).distinct())  # the list of questions
    days = summaries.join(inside, F.col("day").between(F.col("first_day"), F.col("last_day")))
    totals = days.groupBy(*key).agg(
        F.sum("trips").alias("trips"), F.hll_sketch_estimate(F.hll_union_agg("routes")).cast("bigint").alias("routes")
    )
    counts = days.select(*key, F.explode("minutes").alias("minutes", "n")).groupBy(*key, "minutes").agg(F.sum("n").alias("n"))
    of_range = Window.partitionBy(*key)
    ranked = counts.withColumn("up_to", F.sum("n").over(of_range.orderBy("minutes"))).withColumn("all", F.sum("n").over(of_range))
    quantiles = ranked.groupBy(*key).agg(
        *[F.min(F.when(F.col("up_to") >= F.col("all") * share, F.col("minutes"))).alias(name) for name, share in SHARES.items()]
    )
    return totals.join(quantiles, key).select(*key, "trips", "routes", *SHARES)
