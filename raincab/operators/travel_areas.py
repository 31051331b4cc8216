"""Groups of zones that exchange many trips.

Trips are summed per pair of zones first.  What is left is bounded by the zone table,
a few ten thousand pairs whatever the number of trips, and is split in one task.  The
split is as good as more trips lie within its groups than their sizes alone would
give.  Zones move to the group that gains most until none gains; the groups then move
as one, and the zones once more.  Several orders of moving are tried.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STARTS = 12
SETTLED = 1e-11


def quality(ends: np.ndarray, group: np.ndarray) -> float:
    """Share of trips within groups less what their sizes give; ``ends`` counts trip ends between each two zones."""
    member = np.equal.outer(np.unique(group), group).astype(float)
    between = member @ ends @ member.T / ends.sum()
    return float(np.trace(between) - (between.sum(1) ** 2).sum())


def _settled(ends: np.ndarray, group: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Move one zone after another to its best group, or one of its own, until none gains."""
    total, size = ends.sum(), ends.sum(1)
    group = np.unique(group, return_inverse=True)[1]
    n = len(group)
    held = np.bincount(group, size, n + 1)
    moved = True
    while moved:
        moved = False
        for i in order:
            own = group[i]
            held[own] -= size[i]
            links = np.bincount(group, ends[i], n + 1)
            links[own] -= ends[i, i]
            gain = 2 * (links / total - size[i] * held / total**2)
            empty = np.flatnonzero(np.bincount(group, minlength=n + 1) == 0)[0]
            gain[np.bincount(group, minlength=n + 1) == 0] = -np.inf
            gain[empty] = 0.0
            best = int(np.argmax(gain))
            if gain[best] > gain[own] + SETTLED and not (best == empty and np.count_nonzero(group == own) == 1):
                group[i], moved = best, True
            held[group[i]] += size[i]
    return group


def split_zones(ends: np.ndarray) -> np.ndarray:
    """Group of every zone, named by its first member; the same for the same trips."""
    best, found = -np.inf, np.arange(len(ends))
    for start in range(STARTS):
        rng = np.random.default_rng(start)
        group = _settled(ends, np.arange(len(ends)), rng.permutation(len(ends)))
        while True:
            names, group = np.unique(group, return_inverse=True)
            member = np.equal.outer(np.arange(len(names)), group).astype(float)
            merged = _settled(member @ ends @ member.T, np.arange(len(names)), rng.permutation(len(names)))
            joined = _settled(ends, merged[group], rng.permutation(len(ends)))
            if quality(ends, joined) <= quality(ends, group) + SETTLED:
                break
            group = joined
        if (now := quality(ends, group)) > best + SETTLED:
            best, found = now, group
    first = {g: i for i, g in reversed(list(enumerate(found)))}
    return np.array([first[g] for g in found])


def travel_areas(flows: DataFrame) -> DataFrame:
    """Per zone with a trip end: group_id, trips, inside.

    ``flows`` has one row per pair: zone, dropoff_zone and trips.  Moving any single
    zone elsewhere doesn't make the split better.  ``inside`` counts the zone's
    trips that stay in its group.
    """

    def split(pairs: pd.DataFrame) -> pd.DataFrame:
        zones, places = np.unique(pairs[["zone", "dropoff_zone"]].to_numpy(), return_inverse=True)
        a, b = places.reshape(-1, 2).T
        ends = np.zeros((len(zones), len(zones)))
        np.add.at(ends, (a, b), pairs["trips"])
        return pd.DataFrame({"zone": zones, "group_id": zones[split_zones(ends + ends.T)]})

    groups = flows.withColumn("city", F.lit(0)).groupBy("city").applyInPandas(split, "zone int, group_id int")
    other = groups.select(F.col("zone").alias("dropoff_zone"), F.col("group_id").alias("to_group"))
    tagged = flows.join(groups, "zone").join(other, "dropoff_zone")
    touched = F.array_distinct(F.array(F.struct("zone", "group_id"), F.struct(F.col("dropoff_zone").alias("zone"), F.col("to_group").alias("group_id"))))
    each = tagged.select(F.inline(touched), "trips", (F.col("group_id") == F.col("to_group")).alias("stays"))
    stays = F.coalesce(F.sum(F.when(F.col("stays"), F.col("trips"))), F.lit(0))
    return each.groupBy("zone", "group_id").agg(F.sum("trips").alias("trips"), stays.alias("inside"))
