"""Variants of the study on small built rows, and the monthly forecasts of rides."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from raincab.operators import forecast, robustness
from raincab.plans import study_checks
from raincab.sources.stages import join_path, new_run_dir


def test_sign_changes_need_a_correlation_both_ways(spark):
    pairs = [
        (v, zone, rain, score)
        for v, up in (("as_is", 1), ("nearest_only", -1))
        for zone, ys in ((1, (0.1, 0.5)), (2, (0.3, 0.3)))
        for rain, score in zip((0.0, 1.0), ys[::up])
    ]
    pairs += [("as_is", 3, 0.5, 0.5), ("nearest_only", 3, None, 0.5), ("own_bounds", 4, 0.5, 0.1), ("own_bounds", 4, 0.7, 0.2)]
    found = robustness.variant_correlations(spark.createDataFrame(pairs, "variant string, zone int, rain double, score double"))
    rows = {(r.variant, r.zone): (r.n, r.r and round(r.r), r.base_r and round(r.base_r)) for r in found.collect()}
    assert rows == {
        ("as_is", 1): (2, 1, 1), ("as_is", 2): (2, None, None), ("as_is", 3): (1, None, None),
        ("nearest_only", 1): (2, -1, 1), ("nearest_only", 2): (2, None, None), ("own_bounds", 4): (2, 1, None),
    }
    changes = {r.variant: (r.zones, r.changed) for r in robustness.sign_changes(found).collect()}
    assert changes == {"as_is": (1, 0), "nearest_only": (1, 1), "own_bounds": (0, 0)}


def _demand(spark, days, altered_from=None):
    """Rides of three zones that fall on wet days; zone 3 opens late; from a day on they may be altered."""
    rng = np.random.default_rng(4)
    first, rows, rain = dt.date(2017, 1, 1), [], []
    for i in range(days):
        day = first + dt.timedelta(i)
        wet = rng.random() < 0.3
        rain.append((day, 0.5 if wet else 0.0))
        for zone, level in ((1, 40), (2, 10), (3, 20)):
            rides = int(rng.poisson(level * (0.5 if wet else 1.0) * (1.3 if day.weekday() == 4 else 1.0)))
            if altered_from and day >= altered_from:
                rides = 3 * rides + 7
            if rides and (zone != 3 or i >= 100):
                rows.append((day, zone, rides))
    return spark.createDataFrame(rows, "day date, zone int, rides bigint"), spark.createDataFrame(rain, "day date, rain_avg double")


def _forecasts(zone_day, rain, last):
    rows = forecast.with_terms(forecast.histories(zone_day, last=last), rain)
    return {(r.day, r.zone): r for r in forecast.forecasts(rows, forecast.monthly_models(rows)).collect()}


def test_forecasts_know_nothing_of_their_month(spark):
    last, altered = dt.date(2017, 10, 31), dt.date(2017, 9, 1)
    zone_day, rain = _demand(spark, 304)
    found = _forecasts(zone_day, rain, last)
    rides = defaultdict(int, {(r.day, r.zone): r.rides for r in zone_day.collect()})
    for (day, zone), row in found.items():
        before = [d for i in range(1, 60) if (d := day.replace(day=1) - dt.timedelta(i)).weekday() == day.weekday()][:4]
        assert row.usual == sum(rides[d, zone] for d in before) / 4 and row.rides == rides[day, zone] and row.forecast >= 0
    assert min(day for day, zone in found if zone == 3) == dt.date(2017, 5, 1)  # its first ride is in April
    late = [r for (day, _), r in found.items() if day >= dt.date(2017, 6, 1)]
    assert sum((r.forecast - r.rides) ** 2 for r in late) < 0.6 * sum((r.usual - r.rides) ** 2 for r in late)

    other = _forecasts(_demand(spark, 304, altered)[0].repartition(5), rain, last)
    same = {key for key in found if key[0] < dt.date(2017, 10, 1)}
    assert {key for key in other if key[0] < dt.date(2017, 10, 1)} == same
    assert all(found[key].forecast == other[key].forecast for key in same)
    assert any(found[key].forecast != other[key].forecast for key in found.keys() - same)


def test_forecast_run_stores_models_and_errors(spark, sf001):
    run_dir = new_run_dir(spark, "forecast_test")
    found = study_checks.zone_ride_forecast(spark, sf001, run_dir)
    squares = found.agg(*[F.sum(F.pow(F.col(c) - F.col("rides"), 2)).alias(c) for c in ("forecast", "usual")]).first()
    assert squares.forecast < squares.usual
    assert found.count() == found.select("day", "zone").distinct().count()
    assert spark.read.parquet(join_path(run_dir, "errors")).count() == 24
    assert spark.read.parquet(join_path(run_dir, "models")).filter("month >= '2018-01-01'").select("month").distinct().count() == 24


def test_no_trips_give_no_forecasts(spark):
    zone_day, rain = _demand(spark, 40)
    assert _forecasts(zone_day.limit(0), rain, dt.date(2017, 3, 1)) == {}
