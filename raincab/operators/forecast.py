"""Forecasts of a zone's daily rides, a month ahead, by a model that is trained anew each month.

Every row is a day and zone with what was known of the zone when the month began:
its usual rides over several stretches of time.  The model is a linear regression of
the day's rides on these, on the calendar and on the day's rain.  The rows of a month
enter as sums of products, so the model of a month is solved from the sums of all
months before it, and no row is read again.  The tables are bounded by zones and days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincab.functions.calendar import STUDY_FIRST_DAY, STUDY_LAST_DAY, month_start, weekday_index

WEEKS = 4  # same weekdays that make up the usual rides
RIDGE = 1e-6  # keeps the solution defined where terms never vary, such as in the first months

TERMS = [
    "constant", "usual", "same_weekday_12", "all_days_28", "all_days",
    *[f"weekday_{i}" for i in range(1, 7)], "spring_autumn", "summer_winter", "days_ahead", "wet", "rain",
]
MODEL_SCHEMA = "month date, term string, estimate double"


def _known_at_start(value: Column, keys: list[str]) -> Column:
    """A running value as it stood on the first of the month's days in its group."""
    return F.first(value).over(Window.partitionBy(*keys, "month").orderBy("day"))


def histories(zone_day: DataFrame, first: dt.date = STUDY_FIRST_DAY, last: dt.date = STUDY_LAST_DAY) -> DataFrame:
    """A row per zone and day from ``first`` to ``last``, with its rides and the zone's rides per day before the month.

    Days without a row in ``zone_day`` have 0 rides.  Zones without a ride before the
    month are left out of it.
    """
    grid = zone_day.select("zone").distinct().withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    rides = grid.join(zone_day.select("zone", "day", "rides"), ["zone", "day"], "left").fillna(0, ["rides"])
    rides = rides.withColumns({"month": month_start(F.col("day")), "weekday": weekday_index(F.col("day"))})
    alike, own = Window.partitionBy("zone", "weekday").orderBy("day"), Window.partitionBy("zone").orderBy("day")
    running = {
        "usual": (F.sum("rides").over(alike.rowsBetween(-WEEKS, -1)) / WEEKS, ["zone", "weekday"]),
        "same_weekday_12": (F.avg("rides").over(alike.rowsBetween(-12, -1)), ["zone", "weekday"]),
        "all_days_28": (F.avg("rides").over(own.rowsBetween(-28, -1)), ["zone"]),
        "all_days": (F.avg("rides").over(own.rowsBetween(Window.unboundedPreceding, -1)), ["zone"]),
    }
    rides = rides.withColumns({name: value for name, (value, _) in running.items()})
    rides = rides.withColumns({name: _known_at_start(F.col(name), keys) for name, (_, keys) in running.items()})
    return rides.filter("all_days > 0")


def with_terms(history: DataFrame, daily_rain: DataFrame) -> DataFrame:
    """Add ``x``, the values of ``TERMS``.

    Calendar and rain act in proportion to the zone's rides.  A day on which no station
    reported is taken as dry.
    """
    rain = F.coalesce(F.col("rain_avg").cast("double"), F.lit(0.0))
    level, season = F.col("all_days_28"), 2 * np.pi * F.dayofyear("day") / 365.25
    terms = [
        F.lit(1.0), F.col("usual"), F.col("same_weekday_12"), level, F.col("all_days"),
        *[level * (F.col("weekday") == i).cast("double") for i in range(1, 7)],
        level * F.sin(season), level * F.cos(season), level * (F.dayofmonth("day") / 31), level * (rain > 0).cast("double"), level * rain,
    ]
    return history.join(daily_rain.select("day", "rain_avg"), "day", "left").withColumn("x", F.array(*terms)).drop("rain_avg")


def monthly_models(rows: DataFrame) -> DataFrame:
    """(month, term, estimate): the model of each month, trained on the months before it.

    Months follow each other in one task, which holds a matrix of ``TERMS`` by
    ``TERMS`` and no rows.  The same rows give the same models to the last digit.
    """
    size = len(TERMS)

    def products(key: tuple, month: pd.DataFrame) -> pd.DataFrame:
        month = month.sort_values(["zone", "day"])
        x, y = np.stack(month["x"]), month["rides"].to_numpy(float)
        return pd.DataFrame({"month": [key[0]], "xx": [(x.T @ x).ravel()], "xy": [x.T @ y]})

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        xx, xy = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            for month, more_xx, more_xy in zip(batch["month"], batch["xx"], batch["xy"]):
                if xx.any():
                    scale = np.sqrt(np.maximum(np.diag(xx), 1e-12))
                    estimates = np.linalg.solve(xx / np.outer(scale, scale) + RIDGE * np.eye(size), xy / scale) / scale
                    yield pd.DataFrame({"month": month, "term": TERMS, "estimate": estimates})
                xx += np.reshape(more_xx, (size, size))
                xy += more_xy

    sums = rows.select("month", "zone", "day", "rides", "x").groupBy("month")
    sums = sums.applyInPandas(products, "month date, xx array<double>, xy array<double>")
    return sums.repartition(1).sortWithinPartitions("month").mapInPandas(solve, MODEL_SCHEMA)


def forecasts(rows: DataFrame, models: DataFrame) -> DataFrame:
    """day, zone, rides, usual and ``forecast``, by the model of the day's month; months without a model are left out."""
    found = models.groupBy("month").agg(F.map_from_entries(F.collect_list(F.struct("term", "estimate"))).alias("of"))
    weights = found.select("month", F.array(*[F.col("of")[t] for t in TERMS]).alias("w"))  # a row a month
    expected = F.aggregate(F.zip_with("x", "w", lambda x, w: x * w), F.lit(0.0), lambda total, part: total + part)
    joined = rows.join(F.broadcast(weights), "month")
    return joined.select("day", "zone", "rides", "usual", F.greatest(expected, F.lit(0.0)).alias("forecast"))


def monthly_errors(found: DataFrame) -> DataFrame:
    """Per month: rows, and the root mean squared error of the forecast and of the usual rides."""

    def error(column: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(column) - F.col("rides"), 2)))

    return found.groupBy(month_start(F.col("day")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), error("forecast").alias("forecast_error"), error("usual").alias("usual_error")
    )
