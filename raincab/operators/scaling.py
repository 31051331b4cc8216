"""Per-weekday bounds and min-max scaling of daily demand.

Bounds are one aggregate over the daily table, pooled over zones, giving at
most seven rows.  That bound is structural (there are seven weekdays), so the
bounds table is broadcast back to the daily rows and the scaling itself never
shuffles the daily table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.functions.calendar import weekday_index
from raincab.functions.numbers import min_max_scale, round_score

# Bounds pasted into the zoned scaling job: rides and total minutes, Sunday
# (0) to Saturday (6).  Minima are the same for every weekday.
ZONE_FIXED_RIDE_MIN = 1
ZONE_FIXED_RIDE_MAX = [15676, 15357, 16278, 17775, 17436, 15820, 17956]
ZONE_FIXED_MINUTE_MIN = 2
ZONE_FIXED_MINUTE_MAX = [488456, 487911, 464889, 489405, 526725, 539402, 394615]

# Bounds pasted into the citywide scaling job, Sunday (0) to Saturday (6).
CITY_FIXED_RIDE_MIN = [144426, 131351, 97378, 98824, 119342, 138490, 148841]
CITY_FIXED_RIDE_MAX = [325826, 328616, 337905, 350292, 365289, 386707, 393858]
CITY_FIXED_MINUTE_MIN = [2564032, 2102594, 1153594, 1635574, 1852994, 2262217, 2525442]
CITY_FIXED_MINUTE_MAX = [6981589, 5262114, 5879430, 6324135, 7020230, 6865047, 6295390]


def weekday_bounds(daily: DataFrame, measure: str) -> DataFrame:
    """Smallest and largest ``measure`` per weekday (0 = Sunday), pooled over all rows."""
    return daily.groupBy(weekday_index(F.col("day")).alias("weekday")).agg(
        F.min(measure).cast("bigint").alias("lo"), F.max(measure).cast("bigint").alias("hi")
    )


def zone_ride_bounds(zone_day: DataFrame) -> DataFrame:
    """Ride bounds per weekday over all zone-days."""
    return weekday_bounds(zone_day, "rides")


def zone_minute_bounds(zone_day: DataFrame) -> DataFrame:
    """Total-minute bounds per weekday over all zone-days."""
    return weekday_bounds(zone_day, "minutes")


def city_ride_bounds(city_day: DataFrame) -> DataFrame:
    """Ride bounds per weekday over citywide days."""
    return weekday_bounds(city_day, "rides")


def city_minute_bounds(city_day: DataFrame) -> DataFrame:
    """Total-minute bounds per weekday over citywide days."""
    return weekday_bounds(city_day, "minutes")


def fixed_bounds(spark: SparkSession, lo: list[int] | int, hi: list[int]) -> DataFrame:
    """A seven-row bounds table from constants; a single ``lo`` applies to every weekday."""
    los = lo if isinstance(lo, list) else [lo] * 7
    rows = [(w, int(los[w]), int(hi[w])) for w in range(7)]
    return spark.createDataFrame(rows, "weekday int, lo bigint, hi bigint")


def combined_bounds(ride_bounds: DataFrame, minute_bounds: DataFrame) -> DataFrame:
    """One row per weekday with ride and minute bounds side by side."""
    rides = ride_bounds.select("weekday", F.col("lo").alias("rides_lo"), F.col("hi").alias("rides_hi"))
    minutes = minute_bounds.select("weekday", F.col("lo").alias("minutes_lo"), F.col("hi").alias("minutes_hi"))
    return rides.join(minutes, "weekday", "full")


def normalise(daily: DataFrame, bounds: DataFrame, keys: list[str]) -> DataFrame:
    """Scale rides and minutes of each daily row against its weekday's bounds.

    ``bounds`` holds weekday, rides_lo, rides_hi, minutes_lo, minutes_hi (at
    most seven rows, so it is broadcast).  Scores are not clamped, are NULL
    when a weekday's range is empty, and are rounded to five places.
    """
    with_weekday = daily.withColumn("weekday", weekday_index(F.col("day")))
    joined = with_weekday.join(F.broadcast(bounds), "weekday", "left")
    out = [F.col("day"), F.col("weekday")] + [F.col(k) for k in keys if k != "day"]
    return joined.select(
        *out,
        round_score(min_max_scale(F.col("rides"), F.col("rides_lo"), F.col("rides_hi"))).alias("rides_norm"),
        round_score(min_max_scale(F.col("minutes"), F.col("minutes_lo"), F.col("minutes_hi"))).alias("minutes_norm"),
    )


def normalise_zone_day(zone_day: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Zone-day scores: day, weekday, zone, rides_norm, minutes_norm.

    Without ``bounds`` the bounds are fitted from ``zone_day`` itself.
    """
    if bounds is None:
        bounds = combined_bounds(zone_ride_bounds(zone_day), zone_minute_bounds(zone_day))
    return normalise(zone_day, bounds, ["day", "zone"])


def normalise_city_day(city_day: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Citywide day scores: day, weekday, rides_norm, minutes_norm."""
    if bounds is None:
        bounds = combined_bounds(city_ride_bounds(city_day), city_minute_bounds(city_day))
    return normalise(city_day, bounds, ["day"])


def zone_fixed_bounds(spark: SparkSession) -> DataFrame:
    """The zoned job's pasted bounds as a combined bounds table."""
    return combined_bounds(
        fixed_bounds(spark, ZONE_FIXED_RIDE_MIN, ZONE_FIXED_RIDE_MAX),
        fixed_bounds(spark, ZONE_FIXED_MINUTE_MIN, ZONE_FIXED_MINUTE_MAX),
    )


def city_fixed_bounds(spark: SparkSession) -> DataFrame:
    """The citywide job's pasted bounds as a combined bounds table."""
    return combined_bounds(
        fixed_bounds(spark, CITY_FIXED_RIDE_MIN, CITY_FIXED_RIDE_MAX),
        fixed_bounds(spark, CITY_FIXED_MINUTE_MIN, CITY_FIXED_MINUTE_MAX),
    )
