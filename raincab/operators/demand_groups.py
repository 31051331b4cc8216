"""Grouping zones by when in the week their rides start.

Trips are first counted per zone and hour of the week, so everything after that
works on one row of 168 shares per zone.  Groups are settled by k-means rounds,
in which every zone counts the same.  Each new group begins at a zone that fits
its present group badly and has many rides, so that zones with a handful of
trips don't claim groups of their own.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincab.functions.calendar import weekday_index
from raincab.operators import trips as T

WEEK_HOURS = 7 * 24
GROUPS = 6
SETTLED = 1e-9


def weekly_profiles(lines: DataFrame) -> DataFrame:
    """Per zone its valid trips and the share of them picked up in each hour of the week (0 = Sunday midnight)."""
    hour = (weekday_index(F.col("day")) * 24 + F.hour("pickup")).alias("hour")
    trips = T.distinct_lines(T.valid_trips(lines).select(*T.LINE_KEY, "zone", hour))
    hours = trips.groupBy("zone", "hour").agg(F.count(F.lit(1)).alias("n"))
    zones = hours.groupBy("zone").agg(
        F.sum("n").alias("rides"), F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour")
    )
    share = F.transform(
        F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)),
        lambda h: F.coalesce(F.try_element_at("by_hour", h), F.lit(0)) / F.col("rides"),
    )
    return zones.select("zone", "rides", share.alias("profile"))


def _distance(profile: Column, centre: np.ndarray) -> Column:
    squares = F.zip_with(profile, F.lit(centre), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _nearest(profiles: DataFrame, centres: list[np.ndarray]) -> DataFrame:
    """Add each zone's nearest centre as ``near`` (distance, group_id)."""
    ways = [F.struct(_distance(F.col("profile"), c).alias("distance"), F.lit(i + 1).alias("group_id")) for i, c in enumerate(centres)]
    return profiles.withColumn("near", F.array_min(F.array(*ways)))


def demand_groups(profiles: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Split zones into ``groups`` groups of similar profiles: zone, rides, group_id, distance to the group's mean.

    ``profiles`` is read once a round and should be stored.  With fewer
    different profiles than groups, each of them is a group.
    """
    groups = min(groups, profiles.select("profile").distinct().count())
    points = profiles.withColumn("features", array_to_vector("profile"))
    moved, change = [np.zeros(WEEK_HOURS)], np.inf
    while groups and change > SETTLED:
        centres, split = moved, _nearest(points, moved)
        means = split.groupBy("near.group_id").agg(Summarizer.mean(F.col("features")).alias("mean"))
        moved = [r["mean"].toArray() for r in sorted(means.collect())]  # one row per group
        if len(moved) < groups:
            misfit = F.col("rides") * F.col("near.distance") * F.col("near.distance")
            moved.append(np.array(split.orderBy(misfit.desc(), "zone").first().profile))
        if len(moved) == len(centres):
            change = max(np.abs(a - b).max() for a, b in zip(moved, centres))
    found = _nearest(profiles, moved)
    return found.select("zone", "rides", "near.group_id", "near.distance")
