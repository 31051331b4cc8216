"""Answers from daily summaries against exact ones. The trips are made up for the test, besides the stored tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from helpers import duck
from raincab.operators import trip_summaries as S
from raincab.plans import trip_ranges

FIRST = dt.date(2018, 3, 1)
TRIPS = "day date, zone int, dropoff_zone int, minutes bigint"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_calendar_ranges_equal_exact_answers(spark, name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], name)
    exact = {r[:2]: r[2:] for r in duck(base).execute(trip_ranges.EXACT_RANGES_SQL).fetchall()}
    found = {(r.first_day, r.last_day): r for r in trip_ranges.trip_sketch_ranges(spark, base).collect()}
    assert set(found) == set(exact) and len(found) == 52
    for key, (trips, routes, p50, p90) in exact.items():
        got = found[key]
        assert got.trips == trips and abs(got.routes - routes) <= 0.05 * routes
        for q, value, want in ((0.5, got.p50, p50), (0.9, got.p90, p90)):
            assert abs(value - want) <= 1, (key, q)


def test_later_trips_change_their_days_only(spark):
    rng = np.random.default_rng(4)
    rows = [(FIRST + dt.timedelta(int(d)), int(z), None if z == 5 else int(t), int(m)) for d, z, t, m in rng.integers((0, 1, 1, 2), (9, 200, 200, 90), (4000, 4))]
    late = [r for r in rows if r[0] == FIRST + dt.timedelta(3)][::2]
    early = list(rows)
    for r in late:
        early.remove(r)
    stored = S.daily_summaries(spark.createDataFrame(early, TRIPS))
    merged = S.merge_summaries(stored, S.daily_summaries(spark.createDataFrame(late, TRIPS)))
    before, after = ({r.day: r for r in t.collect()} for t in (stored, merged))
    assert [d for d in after if after[d] != before[d]] == [FIRST + dt.timedelta(3)]
    ranges = spark.createDataFrame([(FIRST, FIRST), (FIRST + dt.timedelta(2), FIRST + dt.timedelta(5)), (dt.date(2020, 1, 1),) * 2], "first_day date, last_day date")
    found = S.range_answers(merged, ranges).collect()
    assert len(found) == 2
    for r in found:
        inside = [x for x in rows if r.first_day <= x[0] <= r.last_day]
        minutes, routes = np.array([x[3] for x in inside]), {x[1:3] for x in inside if x[2]}
        assert r.trips == len(inside) and abs(r.routes - len(routes)) <= 0.05 * len(routes)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            assert (minutes < value).mean() <= q + 0.01 and (minutes <= value).mean() >= q - 0.01
    assert S.range_answers(spark.createDataFrame([], S.SUMMARY_SCHEMA), ranges).count() == 0
