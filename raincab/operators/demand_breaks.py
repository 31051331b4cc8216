"""Weeks in which a zone's demand changed for good.

A zone's weekly trips are cut into periods with a steady level each.  Every cut has
to pay for itself: it must lower the squared distances of the weeks from their
period's mean by more than the usual change from week to week explains.  The best cuts
are found by dynamic programming on one series a zone, which has as many weeks as
the study.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincab.functions.calendar import STUDY_DAYS, STUDY_FIRST_DAY

WEEKS = STUDY_DAYS // 7
LEAST_WEEKS = 13
CUT_COST = 10.0
EQUAL = 1e-9


def _spreads(weeks: list[int], least: int) -> np.ndarray:
    """[a, b]: sum of squared differences of the weeks a to b - 1 from their mean; infinite for too few weeks."""
    sums, squares = [0], [0]
    for trips in weeks:
        sums.append(sums[-1] + trips)
        squares.append(squares[-1] + trips * trips)
    n = len(weeks)
    found = np.full((n + 1, n + 1), np.inf)
    for a in range(n):
        for b in range(a + least, n + 1):  # in whole numbers, so that ties are exact
            found[a, b] = ((b - a) * (squares[b] - squares[a]) - (sums[b] - sums[a]) ** 2) / (b - a)
    return found


def period_starts(weeks: list[int], least: int = LEAST_WEEKS, cut_cost: float = CUT_COST) -> list[int]:
    """First week of every period of the cheapest split; of equal ones that with the fewest, then the earliest cuts."""
    weeks = [int(w) for w in weeks]
    usual = sum((b - a) ** 2 for a, b in zip(weeks, weeks[1:])) / max(len(weeks) - 1, 1) / 2
    if not usual or len(weeks) < 2 * least:
        return [0]
    spread = _spreads(weeks, least)
    to_end = [spread[:, -1]]  # [cuts][week]: least spread from a week to the end
    for _ in range(len(weeks) // least - 1):
        to_end.append((spread + to_end[-1]).min(1))
    costs = [rest[0] / usual + cut_cost * cuts for cuts, rest in enumerate(to_end)]
    limit = min(costs) + EQUAL
    cuts = next(i for i, cost in enumerate(costs) if cost <= limit)
    starts, so_far = [0], 0.0
    while cuts:
        ways = (so_far + spread[starts[-1]] + to_end[cuts - 1]) / usual + cut_cost * (len(starts) - 1 + cuts)
        week = int(np.argmax(ways <= limit))
        so_far += spread[starts[-1], week]
        starts.append(week)
        cuts -= 1
    return starts


def demand_breaks(zone_days: DataFrame) -> DataFrame:
    """Per zone and period of steady demand: period, first_week, rides, change.

    ``zone_days`` has zone, day and rides.  Weeks start on Sundays; the days after the
    last whole week of the study belong to none, and weeks without trips count as 0.
    ``change`` compares trips per week with the period before.
    """

    def split(zone: pd.DataFrame) -> pd.DataFrame:
        weeks = np.zeros(WEEKS, np.int64)
        weeks[zone["week"]] = zone["rides"]
        starts = period_starts(weeks.tolist())
        rides = np.add.reduceat(weeks, starts)
        level = rides / np.diff([*starts, WEEKS])
        change = [None, *(b / a - 1 if a else None for a, b in zip(level, level[1:]))]
        return pd.DataFrame(
            {"zone": zone["zone"].iloc[0], "period": range(1, len(starts) + 1), "start": starts, "rides": rides, "change": change}
        ).astype({"change": "float64"})

    week = F.floor(F.datediff("day", F.lit(STUDY_FIRST_DAY)) / 7).alias("week")
    weekly = zone_days.select("zone", week, "rides").filter(F.col("week").between(0, WEEKS - 1)).groupBy("zone", "week").agg(F.sum("rides").alias("rides"))
    found = weekly.groupBy("zone").applyInPandas(split, "zone int, period int, start int, rides bigint, change double")
    first = F.date_add(F.lit(STUDY_FIRST_DAY), F.col("start") * 7)
    change = F.when(~F.isnan("change"), F.col("change"))
    return found.select("zone", "period", first.alias("first_week"), "rides", change.alias("change"))
