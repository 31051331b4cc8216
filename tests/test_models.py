"""The demand regression against NumPy least squares, and the bootstrap's intervals."""

from __future__ import annotations

import datetime as dt
import decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from raincab.operators import sketches
from raincab.operators.modeling import bootstrap_correlation, model_features, rain_demand_model


def _zone_days(spark, n_days=400, rain_effect=-0.2, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    start = dt.date(2017, 1, 1)
    for i in range(n_days):
        day = start + dt.timedelta(days=i)
        for zone in (1, 2, 3):
            rain = float(rng.choice([0.0, 0.0, 0.0, 0.1, 0.5, 1.2]))
            y = 0.3 + 0.05 * ((day.isoweekday() % 7) == 6) + rain_effect * rain + rng.normal(0, 0.02)
            rows.append((day, zone, round(y, 5), decimal.Decimal(str(rain))))
    # Odd rows: no rain report, no score; both must be left out of the fit.
    rows += [(start, 9, None, decimal.Decimal("0.20")), (start, 9, 0.5, None)]
    return spark.createDataFrame(rows, "day date, zone int, rides_norm double, rain decimal(18,2)")


def test_model_matches_numpy_least_squares(spark):
    df = _zone_days(spark)
    out = {r.term: r for r in rain_demand_model(df).collect()}
    feats, names = model_features(df)
    pdf = feats.select("label", "features").toPandas()
    x = np.array([v.toArray() for v in pdf["features"]])
    x = np.column_stack([np.ones(len(x)), x])
    beta, *_ = np.linalg.lstsq(x, pdf["label"].to_numpy(), rcond=None)
    for term, b in zip(["intercept"] + names, beta):
        assert abs(out[term].estimate - b) < 1e-6, term
    assert out["rows_all"].estimate == 1200
    assert abs(out["rain_inches"].estimate + 0.2) < 0.02
    assert out["rmse_held_out"].estimate < 0.05


def test_bootstrap_interval_brackets_and_is_repeatable(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(200):
        x = float(rng.random())
        rows.append(("noisy", i, x, x + float(rng.normal(0, 0.5))))
        rows.append(("exact", i, x, 2 * x + 1))
        rows.append(("flat", i, x, 0.25))
    rows.append(("single", 0, 1.0, 1.0))
    df = spark.createDataFrame(rows, "zone string, day int, rain double, rides_norm double")
    a = {r.zone: r for r in bootstrap_correlation(df, "zone", "rain", "rides_norm", replicates=100).collect()}
    b = {r.zone: r for r in bootstrap_correlation(df.repartition(7), "zone", "rain", "rides_norm", replicates=100).collect()}
    for zone, row in a.items():
        for field, value in row.asDict().items():
            other = b[zone][field]
            if isinstance(value, float):
                assert abs(value - other) < 1e-9, (zone, field)
            else:
                assert value == other, (zone, field)
    assert a["noisy"].r_lo <= a["noisy"].r <= a["noisy"].r_hi and a["noisy"].replicates == 100
    assert a["exact"].r_lo > 0.999999 and a["exact"].excludes_zero
    assert a["flat"].r is None and a["flat"].r_lo is None and a["flat"].replicates == 0
    assert a["single"].r is None and a["single"].n == 1


def test_bootstrap_weights_average_one(spark):
    from raincab.operators.modeling import _uniform, poisson_one_weight

    w = spark.range(200000).select(poisson_one_weight(_uniform(F.col("id"), F.lit(5))).alias("w"))
    stats = w.agg(F.avg("w").alias("m"), F.variance("w").alias("v")).first()
    assert abs(stats.m - 1) < 0.01 and abs(stats.v - 1) < 0.02


def test_one_month_of_data_leaves_out_absent_seasons(spark):
    terms = {r.term: r for r in rain_demand_model(_zone_days(spark, n_days=31)).collect()}
    assert "rain_inches" in terms and not any(t.startswith("season_") for t in terms)
    assert "r2_held_out" not in terms


def test_zone_level_carries_over_to_held_out_days(spark):
    rows = _zone_days(spark, n_days=500).withColumn("rides_norm", F.col("rides_norm") + F.col("zone") / 5)
    terms = {r.term: r for r in rain_demand_model(rows).collect()}
    assert terms["r2_held_out"].estimate > 0.9


@pytest.mark.parametrize("accuracy", [200, 2000])
def test_approximate_quantiles_stay_within_their_limits(spark, accuracy):
    rng = np.random.default_rng(accuracy)
    first = dt.date(2018, 1, 7)  # a Sunday
    minutes = {0: [5] * 3000 + [900], 1: rng.integers(2, 1440, 40_000).tolist(), 2: [7], 5: rng.geometric(0.02, 20_000).tolist()}
    rows = [(first + dt.timedelta(day), int(m)) for day, found in minutes.items() for m in found]
    found = sketches.minutes_quantiles_by_weekday(spark.createDataFrame(rows, "day date, minutes bigint").repartition(20), accuracy).collect()
    assert {r.weekday: r.trips for r in found} == {day: len(m) for day, m in minutes.items()}
    for row in found:
        all_minutes = np.array(minutes[row.weekday])
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (all_minutes < value).mean() <= q + 0.01 and (all_minutes <= value).mean() >= q - 0.01
