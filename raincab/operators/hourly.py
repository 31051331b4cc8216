"""Rain by the hour against trips: demand, earnings and trip times in wet and dry hours.

A zone's rain in an hour is the reading of its nearest station with one.  It is
kept as one row per zone and day with an array of 24 flags, a table bounded by
zones and days.  Trips are summed per zone, day and hour before they meet it, so
no join carries single trips and a busy zone is summed in every task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincab.functions.calendar import STUDY_FIRST_DAY, STUDY_LAST_DAY
from raincab.functions.text import field, is_integer_text, split_fields
from raincab.operators.trips import DROPOFF_ZONE, LINE_KEY, distinct_lines, valid_trips

HOURS = 24


def study_rain(hourly_rain: DataFrame) -> DataFrame:
    """The hourly rain of the study's days."""
    return hourly_rain.filter(F.col("day").between(F.lit(STUDY_FIRST_DAY), F.lit(STUDY_LAST_DAY)))


def zone_wet_hours(lookup: DataFrame, hourly_rain: DataFrame) -> DataFrame:
    """(zone, day, wet): per hour of the day whether it rained in the zone, NULL without a reading.

    Every hour takes the zone's nearest, else second, else third station with
    a reading.  Copies of a station-day count once.  The lookup has one row per
    zone record and is broadcast.
    """
    picks = F.array(*[F.struct(F.lit(i).alias("rank"), F.col(f"w{i}").alias("station_id")) for i in (1, 2, 3)])
    picked = lookup.select("zone", F.inline(picks)).filter("station_id IS NOT NULL")
    ranked = hourly_rain.join(F.broadcast(picked), "station_id").groupBy("zone", "day").agg(
        *[F.max(F.when(F.col("rank") == i, F.col("hundredths"))).alias(f"r{i}") for i in (1, 2, 3)]
    )
    rain = [F.coalesce(*[F.get(f"r{i}", F.lit(h)) for i in (1, 2, 3)]) for h in range(HOURS)]
    return ranked.select("zone", "day", F.array(*[r > 0 for r in rain]).alias("wet"))


def hourly_trips(lines: DataFrame) -> DataFrame:
    """Valid trips, one row each, with pickup hour and drop-off zone (NULL where it isn't a whole number)."""
    to = field(split_fields(F.col("line")), DROPOFF_ZONE)
    trips = valid_trips(lines, extra=["line"]).select(
        *LINE_KEY, "day", F.hour("pickup").alias("hour"), "zone", "minutes", "passengers", "distance", "fare", "tip",
        F.when(is_integer_text(to), to.try_cast("int")).alias("dropoff_zone"),
    )
    return distinct_lines(trips)


def _with_class(sums: DataFrame, wet_hours: DataFrame) -> DataFrame:
    """Add ``wet`` to sums per zone, day and hour: true, false, or NULL without a reading."""
    return sums.join(wet_hours, ["zone", "day"], "left").withColumn("wet", F.get("wet", F.col("hour")))


def hourly_rain_demand(trips: DataFrame, lookup: DataFrame, wet_hours: DataFrame) -> DataFrame:
    """Per zone of the lookup and hour: days and rides while that hour was wet or dry, and rides per such day."""
    flags = wet_hours.select("zone", F.posexplode("wet").alias("hour", "wet"))
    days = flags.groupBy("zone", "hour").agg(
        F.count_if("wet").alias("wet_days"), F.count_if(~F.col("wet")).alias("dry_days")
    )
    rides = _with_class(trips.groupBy("zone", "day", "hour").agg(F.count(F.lit(1)).alias("n")), wet_hours)
    rides = rides.groupBy("zone", "hour").agg(
        F.sum(F.when(F.col("wet"), F.col("n"))).alias("wet_rides"),
        F.sum(F.when(~F.col("wet"), F.col("n"))).alias("dry_rides"),
        F.sum(F.when(F.col("wet").isNull(), F.col("n"))).alias("unknown_rides"),
    )
    hours = lookup.select("zone", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("hour"))
    counts = ["wet_days", "dry_days", "wet_rides", "dry_rides", "unknown_rides"]
    return hours.join(days, ["zone", "hour"], "left").join(rides, ["zone", "hour"], "left").fillna(0, counts).select(
        "zone", "hour", *counts,
        F.try_divide(F.col("wet_rides"), F.col("wet_days")).alias("wet_per_day"),
        F.try_divide(F.col("dry_rides"), F.col("dry_days")).alias("dry_per_day"),
    )


def _ratio(a: str, b: str) -> Column:
    return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))


def earnings_in_rain(trips: DataFrame, wet_hours: DataFrame) -> DataFrame:
    """Per zone and class of hour ('wet', 'dry'): what a ride brings in, and how far and with how many it goes."""
    measures = ["fare", "tip", "distance", "passengers", "minutes"]
    sums = trips.groupBy("zone", "day", "hour").agg(F.count(F.lit(1)).alias("rides"), *[F.sum(m).alias(m) for m in measures])
    known = _with_class(sums, wet_hours).filter("wet IS NOT NULL")
    totals = known.groupBy("zone", F.when(F.col("wet"), "wet").otherwise("dry").alias("class")).agg(
        *[F.sum(m).alias(m) for m in ["rides", *measures]]
    )
    return totals.select(
        "zone", "class", "rides",
        _ratio("fare", "rides").alias("fare_per_ride"),
        _ratio("tip", "rides").alias("tip_per_ride"),
        _ratio("distance", "rides").alias("miles_per_ride"),
        _ratio("passengers", "rides").alias("passengers_per_ride"),
        _ratio("fare", "minutes").alias("fare_per_minute"),
        _ratio("tip", "fare").alias("tip_share"),
    )


def route_minutes(trips: DataFrame, wet_hours: DataFrame) -> DataFrame:
    """Per route with both wet and dry trips: mean minutes in each class of hour, and the slowdown in rain."""
    routes = trips.filter("dropoff_zone IS NOT NULL").groupBy("zone", "dropoff_zone", "day", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("minutes").alias("minutes")
    )
    wet, dry = F.col("wet"), ~F.col("wet")
    totals = _with_class(routes, wet_hours).groupBy(F.col("zone").alias("pickup_zone"), "dropoff_zone").agg(
        *[F.sum(F.when(c, F.col(m))).alias(f"{name}_{m}") for name, c in (("wet", wet), ("dry", dry)) for m in ("n", "minutes")]
    )
    means = totals.filter("wet_n > 0 AND dry_n > 0").select(
        "pickup_zone", "dropoff_zone", F.col("wet_n").alias("wet_trips"), F.col("dry_n").alias("dry_trips"),
        _ratio("wet_minutes", "wet_n").alias("wet_minutes"), _ratio("dry_minutes", "dry_n").alias("dry_minutes"),
    )
    return means.withColumn("slowdown", F.col("wet_minutes") / F.col("dry_minutes") - 1)
