"""Which correlations of rides with rain are real.

Rain comes in runs of days and demand has trends, so single days can't be shuffled
to learn what chance gives.  Instead a zone's rain is shifted as a whole against its
rides, by every number of days: the runs stay, the link to the rides is lost.  A
zone's series is bounded by the days of the study, so each is one small group.
Testing many zones finds some by chance alone; the share of such findings is kept
down by the step-up procedure for false discoveries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincab.functions.calendar import STUDY_DAYS, STUDY_FIRST_DAY

FALSE_SHARE = 0.05
EQUAL = 1e-9
CONSTANT = 1e-12  # spread below this share of the squares is rounding


def shifted_correlations(rain: np.ndarray, rides: np.ndarray) -> np.ndarray:
    """Pearson r of the rides with the rain shifted by 0, 1, 2 ... days, around the end of the series.

    Missing days are NaN.  So is r for under two common days or a constant side.
    """
    days = np.flatnonzero(~np.isnan(rides))
    if np.isnan(rain).all() or not len(days):
        return np.full(len(rain), np.nan)
    known = ~np.isnan(rain)
    x = np.where(known, rain - np.nanmean(rain), 0.0)
    y = rides[days] - rides[days].mean()
    met = (days + np.arange(len(rain))[:, None]) % len(rain)  # [shift, day] -> the day whose rain it meets
    x, known = x[met], known[met].astype(float)
    n = np.maximum(known.sum(1), 1)
    sum_x, sum_y, square_x, square_y = x.sum(1), known @ y, (x * x).sum(1), known @ (y * y)
    spread_x, spread_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
    varies = (spread_x > CONSTANT * square_x) & (spread_y > CONSTANT * square_y)
    spread = np.sqrt(np.where(varies, spread_x * spread_y, 1.0))
    return np.where(varies, (x @ y - sum_x * sum_y / n) / spread, np.nan)


def shift_test(rain: np.ndarray, rides: np.ndarray) -> tuple[float, float]:
    """(r, p) of two series of equal length with NaN for missing days."""
    r, *by_chance = shifted_correlations(rain, rides)
    known = np.abs([c for c in by_chance if not np.isnan(c)])
    return r, (1 + np.count_nonzero(known > abs(r) - EQUAL)) / (1 + len(known))


def rain_effect_significance(first_rain: DataFrame) -> DataFrame:
    """Per zone with a correlation: days, r, p, q, is_real.

    ``first_rain`` has zone, day, rain and rides_norm; several rows of a day count
    once, with their mean rain.  ``p`` is the share of shifts that give at least this
    correlation, ``q`` the share of false findings if all zones up to this p are
    taken for real.
    """
    number = F.datediff("day", F.lit(STUDY_FIRST_DAY)).alias("number")
    days = first_rain.filter("rides_norm IS NOT NULL AND rain IS NOT NULL").groupBy("zone", "day").agg(
        F.avg(F.col("rain").cast("double")).alias("rain"), F.max("rides_norm").alias("rides")
    )

    def test(zone: pd.DataFrame) -> pd.DataFrame:
        series = np.full((2, STUDY_DAYS), np.nan)
        series[:, zone["number"]] = zone[["rain", "rides"]].to_numpy(float).T
        r, p = shift_test(*series)
        return pd.DataFrame({"zone": zone["zone"].iloc[:1], "days": len(zone), "r": r, "p": p})

    tested = days.select("zone", number, "rain", "rides").groupBy("zone").applyInPandas(test, "zone int, days bigint, r double, p double")
    tested = tested.filter("r IS NOT NULL AND NOT isnan(r)")
    by_p = Window.orderBy("p")  # one row per zone
    up_to = F.count(F.lit(1)).over(by_p.rangeBetween(Window.unboundedPreceding, 0))
    ranked = tested.withColumn("found", F.col("p") * F.count(F.lit(1)).over(Window.partitionBy()) / up_to)
    q = F.min("found").over(by_p.rangeBetween(0, Window.unboundedFollowing))
    return ranked.withColumn("q", q).select("zone", "days", "r", "p", "q", (F.col("q") <= FALSE_SHARE).alias("is_real"))
