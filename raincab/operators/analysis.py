"""Joining rain to demand, and the statistics of the study.

After the day roll-ups every table here is bounded by days x zones (a few
hundred thousand rows for three years, whatever the trip volume), and the
lookup by the zone table, so the joins are cheap.  The per-group statistics
are plain aggregates: Spark combines moment sums map-side, so a large zone
never gathers its rows in one task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincab.functions.numbers import pearson

# Zones charted by the study, in its order.
SCATTER_ZONES = [132, 170, 88, 114]


def _ranked(df: DataFrame, letter: str) -> list[str]:
    """The columns for the nearest, second, third ... station, such as w1, w2, w3."""
    return [c for c in df.columns if re.fullmatch(rf"{letter}\d+", c)]


def attach_stations(zone_day_norm: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join each zone-day to its zone's stations w1, w2 ...; zones without a lookup row keep NULLs.

    The lookup holds one row per zone record, so it is broadcast.
    """
    return zone_day_norm.join(F.broadcast(lookup.select("zone", *_ranked(lookup, "w"))), "zone", "left")


def attach_station_rain(with_stations: DataFrame, weather: DataFrame) -> DataFrame:
    """A left join on (station, day) per neighbour rank, giving r1, r2 ...

    Several reports for one station-day multiply the row, as a plain left
    join does.  The weather side is cut to (station, day, rain) before the
    joins.
    """
    rain = weather.select("station", "day", "rain")
    out = with_stations
    ranks = range(1, len(_ranked(with_stations, "w")) + 1)
    for i in ranks:
        side = rain.select(F.col("station").alias(f"_s{i}"), F.col("day").alias(f"_d{i}"), F.col("rain").alias(f"r{i}"))
        out = out.join(side, (F.col(f"w{i}") == F.col(f"_s{i}")) & (F.col("day") == F.col(f"_d{i}")), "left")
    return out.select("day", "weekday", "zone", "rides_norm", "minutes_norm", *[f"r{i}" for i in ranks])


def zone_rain_join(zone_day_norm: DataFrame, lookup: DataFrame, weather: DataFrame) -> DataFrame:
    """Each scaled zone-day with the rain its nearest stations reported that day."""
    return attach_station_rain(attach_stations(zone_day_norm, lookup), weather)


def first_reported_rain(joined: DataFrame) -> DataFrame:
    """Rain of the nearest station that reported, and which rank it came from.

    Rows where none of the stations reported are dropped, never read as dry.
    """
    reports = _ranked(joined, "r")
    rank = F.coalesce(*[F.when(F.col(c).isNotNull(), i) for i, c in enumerate(reports, 1)])
    return joined.filter(F.coalesce(*reports).isNotNull()).select(
        "day", "zone", "rides_norm", "minutes_norm",
        F.coalesce(*reports).alias("rain"), rank.cast("int").alias("source_rank"),
    )


def correlation_by(pairs: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Pearson r per group over pairs with a non-NULL ``y``: keys, n, r."""
    valid = pairs.filter(F.col(y).isNotNull() & F.col(x).isNotNull())
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    n = F.count(F.lit(1))
    return valid.groupBy(*keys).agg(n.alias("n"), pearson(xd, yd, n).alias("r"))


def rain_correlation(first_rain: DataFrame, metric: str = "rides_norm") -> DataFrame:
    """Per zone, Pearson r between first-reported rain and a scaled metric."""
    return correlation_by(first_rain, ["zone"], "rain", metric)


def rain_regression(first_rain: DataFrame, metric: str = "rides_norm") -> DataFrame:
    """Per zone, the least-squares line of ``metric`` on rain: n, slope, intercept."""
    valid = first_rain.filter(F.col(metric).isNotNull() & F.col("rain").isNotNull())
    x, y = F.col("rain").cast("double"), F.col(metric).cast("double")
    stats = valid.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("_cov"), F.var_pop(x).alias("_var"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
    )
    slope = F.when(F.col("n") >= 2, F.try_divide(F.col("_cov"), F.when(F.col("_var") > 0, F.col("_var"))))
    return stats.select(
        "zone", "n", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept")
    )


def join_daily_rain(daily: DataFrame, rain: DataFrame) -> DataFrame:
    """Inner join of scaled days (or zone-days) with daily rain on day."""
    return daily.join(rain.select("day", "rain_total", "rain_avg"), "day", "inner")


def zone_series(first_rain: DataFrame) -> DataFrame:
    """Per zone, its day-ordered points (day, rain, rides_norm, minutes_norm) and their number.

    The array is the requested output; its length is bounded by the days of
    the study times the station-day repeats.  Structs sort field by field
    with NULLs first.
    """
    point = F.struct("day", "rain", "rides_norm", "minutes_norm")
    return first_rain.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(point)).alias("points")
    )


def zone_scatter(first_rain: DataFrame, zones: list[int] = SCATTER_ZONES) -> DataFrame:
    """The charted points: rain against scaled rides for the chosen zones."""
    return first_rain.filter(F.col("zone").isin(zones)).select("zone", "day", "rain", "rides_norm")


def city_scatter(city_joined: DataFrame) -> DataFrame:
    """Daily rain against each scaled citywide metric, in long form (two rows per day)."""
    return city_joined.select(
        "day", "rain_total", "rain_avg",
        F.explode(F.array(
            F.struct(F.lit("rides_norm").alias("metric"), F.col("rides_norm").alias("value")),
            F.struct(F.lit("minutes_norm").alias("metric"), F.col("minutes_norm").alias("value")),
        )).alias("_m"),
    ).select("day", "rain_total", "rain_avg", "_m.metric", "_m.value")


SUMMARY_COLUMNS = ["rides_norm", "minutes_norm", "r1", "r2", "r3"]


def summary_stats(joined: DataFrame, columns: list[str] = SUMMARY_COLUMNS) -> DataFrame:
    """Count of non-NULL values, min, max and mean of each column, one row per column.

    All statistics come from one aggregate over the table; the single result
    row is then turned into one row per column.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max"), F.avg(v).alias(f"{c}__avg")]
    one = joined.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").cast("bigint").alias("n"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"), F.col(f"{c}__avg").alias("avg"))
        for c in columns
    ])).alias("_s")
    return one.select(rows).select("_s.*")


def _means(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"), F.avg("rides_norm").alias("rides_mean"), F.avg("minutes_norm").alias("minutes_mean")
    )


def rainy_vs_dry_city(city_joined: DataFrame) -> DataFrame:
    """Mean scaled citywide rides and minutes on wet days (total rain above 0) and dry days."""
    cls = F.when(F.col("rain_total") > 0, "wet").otherwise("dry")
    return _means(city_joined, [cls.alias("class")])


def rain_band(rain_avg) -> F.Column:
    """Band of average daily rain: dry (0), light (to 0.10), moderate (to 0.50), heavy."""
    return (
        F.when(rain_avg <= 0, "dry").when(rain_avg <= 0.10, "light").when(rain_avg <= 0.50, "moderate")
        .otherwise("heavy")
    )


def rain_bucket_demand(city_joined: DataFrame) -> DataFrame:
    """Mean scaled citywide demand per band of average daily rain."""
    return _means(city_joined, [rain_band(F.col("rain_avg")).alias("band")])


def rainy_vs_dry_zone(first_rain: DataFrame) -> DataFrame:
    """Per zone, mean scaled rides on wet and on dry days, and their difference."""
    wet, dry = F.col("rain") > 0, F.col("rain") == 0
    agg = first_rain.groupBy("zone").agg(
        F.count_if(wet).cast("bigint").alias("wet_days"), F.count_if(dry).cast("bigint").alias("dry_days"),
        F.avg(F.when(wet, F.col("rides_norm"))).alias("wet_mean"),
        F.avg(F.when(dry, F.col("rides_norm"))).alias("dry_mean"),
    )
    return agg.withColumn("difference", F.col("wet_mean") - F.col("dry_mean"))


def city_rain_correlation(city_joined: DataFrame) -> DataFrame:
    """Pearson r of total daily rain against scaled citywide rides and against minutes."""
    long = city_scatter(city_joined)
    return correlation_by(long, ["metric"], "rain_total", "value")


def borough_day_totals(zone_day: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Valid rides and minutes per (day, borough), with the number of zones that had trips.

    ``boroughs`` has one row per zone id, bounded by the zone table, so it is
    broadcast.
    """
    tagged = zone_day.join(F.broadcast(boroughs), "zone", "left").withColumn(
        "borough", F.coalesce(F.col("borough"), F.lit("Unknown"))
    )
    return tagged.groupBy("day", "borough").agg(
        F.count_distinct("zone").alias("zones"),
        F.sum("rides").cast("bigint").alias("rides"),
        F.sum("minutes").cast("bigint").alias("minutes"),
    )


def borough_rain_correlation(borough_days: DataFrame, rain: DataFrame) -> DataFrame:
    """Per borough, Pearson r over days of total daily rain against raw ride counts."""
    pairs = borough_days.join(rain.select("day", "rain_total"), "day", "inner")
    return correlation_by(pairs, ["borough"], "rain_total", "rides")


def lagged_rain_correlation(zone_day_norm: DataFrame, first_rain: DataFrame, lag_days: int = 1) -> DataFrame:
    """Per zone, Pearson r between scaled rides and the first-reported rain ``lag_days`` earlier.

    The earlier day's rain is that zone-day's first-reported value (the mean
    when repeated reports give several); each scaled zone-day pairs with it
    through an equi-join on (zone, shifted day), one row per zone-day.
    """
    earlier = first_rain.groupBy("zone", "day").agg(F.avg(F.col("rain").cast("double")).alias("earlier_rain"))
    shifted = earlier.select("zone", F.date_add(F.col("day"), lag_days).alias("day"), "earlier_rain")
    pairs = zone_day_norm.select("zone", "day", "rides_norm").join(shifted, ["zone", "day"])
    return correlation_by(pairs, ["zone"], "earlier_rain", "rides_norm")


def station_rain_agreement(lookup: DataFrame, weather: DataFrame) -> DataFrame:
    """Per pair of stations picked for the same zone, how often they disagree about rain.

    A station-day is wet when any of its reports shows rain above zero.  For
    every unordered pair among a zone's w1, w2 and w3 (named with the smaller
    id first) the days both stations reported are counted by outcome;
    ``disagreement`` is the share of those days on which exactly one was wet,
    NULL when they never reported on the same day.  The pairs come from the
    zone table (at most three per zone), so that side is broadcast; the
    station-days are joined on (station, day) and spread over all days of a
    busy station.
    """
    ranks = [("w1", "w2"), ("w1", "w3"), ("w2", "w3")]
    picked = lookup.select("zone", F.explode(F.array(*[
        F.struct(F.least(a, b).alias("station_a"), F.greatest(a, b).alias("station_b")) for a, b in ranks
    ])).alias("_p")).select("zone", "_p.*").filter(
        F.col("station_a").isNotNull() & F.col("station_b").isNotNull() & (F.col("station_a") != F.col("station_b"))
    )
    pairs = picked.groupBy("station_a", "station_b").agg(F.count_distinct("zone").alias("zones"))
    wet = weather.filter(F.col("rain").isNotNull()).groupBy("station", "day").agg((F.max("rain") > 0).alias("wet"))
    a = wet.select(F.col("station").alias("station_a"), "day", F.col("wet").alias("wet_a"))
    b = wet.select(F.col("station").alias("station_b"), "day", F.col("wet").alias("wet_b"))
    both = a.join(F.broadcast(pairs.select("station_a", "station_b")), "station_a").join(b, ["station_b", "day"])
    counts = both.groupBy("station_a", "station_b").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("wet_a") & F.col("wet_b")).alias("both_wet"),
        F.count_if(~F.col("wet_a") & ~F.col("wet_b")).alias("both_dry"),
        F.count_if(F.col("wet_a") & ~F.col("wet_b")).alias("only_a_wet"),
        F.count_if(~F.col("wet_a") & F.col("wet_b")).alias("only_b_wet"),
    )
    out = pairs.join(counts, ["station_a", "station_b"], "left")
    n = ["days", "both_wet", "both_dry", "only_a_wet", "only_b_wet"]
    return out.select(
        "station_a", "station_b", "zones", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in n],
        F.try_divide(F.col("only_a_wet") + F.col("only_b_wet"), F.col("days").cast("double")).alias("disagreement"),
    )


def rained(rain: str) -> Column:
    """Aggregate: whether any value of ``rain`` is above zero."""
    return F.coalesce(F.max(rain) > 0, F.lit(False))


def matched_rain_effect(days: DataFrame, weeks: int = 4) -> DataFrame:
    """Per zone, rides on wet days against its dry days whole weeks away, up to ``weeks`` before or after.

    ``days`` has zone, day, rides and wet, one row per zone-day.  Comparing
    with the same weekday nearby keeps season and trend out of the effect of
    rain.  Each wet day looks up two days a week of distance, so the join grows
    with the wet days only.
    """
    away = F.array(*[F.lit(7 * w) for w in range(-weeks, weeks + 1) if w])
    asked = days.filter("wet").select("zone", "day", "rides", F.explode(away).alias("away"))
    asked = asked.withColumn("other", F.date_add("day", F.col("away")))
    dry = days.filter(~F.col("wet")).select("zone", F.col("day").alias("other"), F.col("rides").alias("control"))
    matched = asked.join(dry, ["zone", "other"], "left").groupBy("zone", "day", "rides").agg(F.avg("control").alias("usual"))
    has = F.col("usual").isNotNull()
    sums = matched.groupBy("zone").agg(
        F.count(F.lit(1)).alias("wet_days"), F.count("usual").alias("matched_days"),
        F.sum(F.when(has, F.col("rides"))).alias("rides"), F.sum("usual").alias("expected"),
    )
    return sums.withColumn("effect", F.col("rides") / F.col("expected") - 1)
