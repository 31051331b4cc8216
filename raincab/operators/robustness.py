"""Whether a zone's finding on rain hangs on one choice in preparing the data.

Each variant of the study changes one choice and keeps the rest.  Trips are cleaned
once: the daily totals carry both ways of counting rides, and every further table has
one row per zone and day at most, however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincab.functions.calendar import weekday_index
from raincab.functions.numbers import min_max_scale, round_score
from raincab.operators import analysis, scaling, trips as T

AS_IS = "as_is"


def zone_days_both_ways(lines: DataFrame) -> DataFrame:
    """Per day and zone: rides and minutes, and ``single_rides``, where trips with the same line text count once.

    Texts are told apart by their SHA-256, so that no text is shuffled.  Lines with
    the same text agree in day, zone and minutes.
    """
    trips = T.valid_trips(lines.withColumn("text", F.unhex(F.sha2("line", 256))), extra=["text"])
    trips = T.distinct_lines(trips.select(*T.LINE_KEY, "day", "zone", "minutes", "text"))
    texts = trips.groupBy("day", "zone", "minutes", "text").agg(F.count(F.lit(1)).alias("n"))
    return texts.groupBy("day", "zone").agg(
        F.sum("n").alias("rides"), F.sum(F.col("n") * F.col("minutes")).alias("minutes"), F.count(F.lit(1)).alias("single_rides")
    )


def _scaled(days: DataFrame, rides: str, bounds: DataFrame, keys: list[str], score: str) -> DataFrame:
    """Add ``score``: the rides between the bounds of the row's weekday, and of its zone if the bounds have one."""
    found = days.join(F.broadcast(bounds), keys, "left")
    return found.withColumn(score, round_score(min_max_scale(F.col(rides), F.col("lo"), F.col("hi")))).drop("lo", "hi")


def ride_scores(days: DataFrame, fixed_bounds: DataFrame) -> DataFrame:
    """Per day and zone the scaled rides of each variant that scales them differently.

    All bounds tables have a row per weekday, or per weekday and zone, so they are broadcast.
    """
    days = days.withColumn("weekday", weekday_index(F.col("day")))
    own = days.groupBy("zone", "weekday").agg(F.min("rides").alias("lo"), F.max("rides").alias("hi"))
    fixed = fixed_bounds.select("weekday", F.col("rides_lo").alias("lo"), F.col("rides_hi").alias("hi"))
    found = _scaled(days, "rides", fixed, ["weekday"], "fixed_bounds")
    found = _scaled(found, "rides", own, ["zone", "weekday"], "own_bounds")
    found = _scaled(found, "single_rides", scaling.weekday_bounds(days, "single_rides"), ["weekday"], "single_trips")
    return found.select("day", "zone", "fixed_bounds", "own_bounds", "single_trips")


def variant_pairs(joined: DataFrame, scores: DataFrame, joined_latest: DataFrame) -> DataFrame:
    """(variant, zone, rain, score) of every variant.

    ``joined`` has the scaled zone-days with all reports of their stations,
    ``joined_latest`` the same with the latest report of each station and day.
    """
    first = F.coalesce("r1", "r2", "r3")
    variants = {
        AS_IS: (first, "rides_norm"),
        "fixed_bounds": (first, "fixed_bounds"),
        "own_bounds": (first, "own_bounds"),
        "nearest_only": (F.col("r1"), "rides_norm"),
        "single_trips": (first, "single_trips"),
    }
    pairs = [F.struct(F.lit(v).alias("variant"), rain.alias("rain"), F.col(s).alias("score")) for v, (rain, s) in variants.items()]
    several = joined.join(scores, ["day", "zone"]).select("zone", F.inline(F.array(*pairs)))
    latest = joined_latest.select("zone", F.lit("latest_reports").alias("variant"), first.alias("rain"), F.col("rides_norm").alias("score"))
    return several.unionByName(latest)


def variant_correlations(pairs: DataFrame) -> DataFrame:
    """Per variant and zone: n, r and ``base_r``, the zone's r with nothing changed (NULL if it has none)."""
    found = analysis.correlation_by(pairs, ["variant", "zone"], "rain", "score")
    base = found.filter(F.col("variant") == AS_IS).select("zone", F.col("r").alias("base_r"))
    return found.join(base, "zone", "left").select("variant", "zone", "n", "r", "base_r")


def sign_changes(correlations: DataFrame) -> DataFrame:
    """Per variant: the zones with a correlation both ways, and how many of them change its sign."""
    both = F.col("r").isNotNull() & F.col("base_r").isNotNull()
    return correlations.groupBy("variant").agg(
        F.count_if(both).alias("zones"), F.count_if(both & (F.signum("r") != F.signum("base_r"))).alias("changed")
    )
