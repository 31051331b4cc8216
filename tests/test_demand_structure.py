"""Travel areas, lasting changes of demand and the significance of rain, against exhaustive search on small cases."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from raincab.operators import demand_breaks, significance, travel_areas
from raincab.plans import rain_reports, trip_reports

FIRST = dt.date(2017, 1, 1)


def _splits(n):
    """All ways to group n zones."""
    if not n:
        yield ()
        return
    for rest in _splits(n - 1):
        for g in range(max(rest, default=-1) + 2):
            yield (*rest, g)


@pytest.mark.parametrize("seed", range(8))
def test_split_is_settled_and_close_to_the_best(seed):
    rng = np.random.default_rng(seed)
    flows = rng.poisson(3, (7, 7)) * rng.integers(0, 2, (7, 7)) + np.kron(np.eye(4), np.full((2, 2), 9))[:7, :7].astype(int) * (seed % 2)
    ends = (flows + flows.T).astype(float)
    group = travel_areas.split_zones(ends)
    now = travel_areas.quality(ends, group)
    moves = [np.where(np.arange(7) == i, g, group) for i in range(7) for g in range(8)]
    assert all(travel_areas.quality(ends, m) <= now + 1e-9 for m in moves)
    assert now >= 0.8 * max(travel_areas.quality(ends, np.array(s)) for s in _splits(7)) - 1e-12
    assert all(group[g] == g and g <= i for i, g in enumerate(group))


def test_travel_areas_count_each_trip_once_a_zone(spark):
    rows = [(1, 2, 10), (2, 1, 5), (1, 1, 3), (8, 9, 20), (9, 9, 1), (2, 8, 1)]
    found = travel_areas.travel_areas(spark.createDataFrame(rows, "zone int, dropoff_zone int, trips bigint")).collect()
    assert {tuple(r) for r in found} == {(1, 1, 18, 18), (2, 1, 16, 15), (8, 8, 21, 20), (9, 8, 21, 21)}


def _plain_starts(weeks, least, cost):
    v = np.mean(np.diff(weeks) ** 2) / 2
    ways = []
    for cuts in range(len(weeks) // least):
        for at in itertools.combinations(range(1, len(weeks)), cuts):
            parts = np.split(np.array(weeks, float), at)
            if min(map(len, parts)) >= least:
                ways.append((sum(((p - p.mean()) ** 2).sum() for p in parts) / v + cost * cuts, cuts, at))
    lowest = min(ways)[0]
    return [0, *min(w[1:] for w in ways if w[0] <= lowest + 1e-9)[1]]


def test_breaks_equal_an_exhaustive_search():
    rng = np.random.default_rng(5)
    for i in range(60):
        weeks = np.concatenate([rng.integers(a, a + 4, rng.integers(2, 6)) for a in rng.integers(0, 12, 3)]).tolist()
        if i % 3 == 0:
            weeks = [w // 4 for w in weeks]  # many ties
        if len(set(weeks)) > 1:
            assert demand_breaks.period_starts(weeks, 2, 1.5) == _plain_starts(weeks, 2, 1.5)
    assert demand_breaks.period_starts([5] * 40) == [0] and demand_breaks.period_starts([]) == [0]


def test_periods_of_a_zone(spark):
    rows = [(4, FIRST + dt.timedelta(7 * w), 10 + w % 2) for w in range(50)]
    rows += [(4, FIRST + dt.timedelta(7 * w + 6), 30 + w % 2) for w in range(50, 156)] + [(4, dt.date(2019, 12, 30), 999), (5, FIRST, 1)]
    found = {tuple(r) for r in demand_breaks.demand_breaks(spark.createDataFrame(rows, "zone int, day date, rides bigint")).collect()}
    early, late = 50 * 10 + 25, 106 * 30 + 53
    assert {r for r in found if r[0] == 4} == {(4, 1, FIRST, early, None), (4, 2, FIRST + dt.timedelta(350), late, late / 106 / (early / 50) - 1)}
    assert sorted(r[1:] for r in found if r[0] == 5) == [(1, FIRST, 1, None), (2, FIRST + dt.timedelta(7 * 13), 0, -1.0)]


def _plain_r(pairs):
    x, y = np.array(pairs).T if len(pairs) > 1 else ([0, 0], [0, 0])
    return None if len(set(x)) < 2 or len(set(y)) < 2 else float(np.corrcoef(x, y)[0, 1])


def test_shifted_rain_gives_the_chance_level():
    rng = np.random.default_rng(7)
    rain, rides = np.round(rng.exponential(1, 40)), rng.integers(0, 5, 40).astype(float)
    rain[rng.integers(0, 40, 9)] = np.nan
    rides[rng.integers(0, 40, 9)] = np.nan

    def shifted(s):
        pairs = [(rain[(i + s) % 40], rides[i]) for i in range(40)]
        return _plain_r([p for p in pairs if not np.isnan(p).any()])

    r, p = significance.shift_test(rain, rides)
    chance = [abs(c) for c in map(shifted, range(1, 40)) if c is not None]
    assert r == pytest.approx(shifted(0)) and p == (1 + sum(c > abs(r) - 1e-9 for c in chance)) / (1 + len(chance))
    assert np.isnan(significance.shift_test(np.ones(9), np.arange(9.0))[0])


def test_only_real_effects_are_found(spark):
    rng = np.random.default_rng(3)
    rain = np.convolve(rng.exponential(1, 1097), [1, 1, 1], "valid").round(2)  # runs of wet days
    rows = []
    for zone in range(30):
        noise = np.convolve(rng.normal(size=1097), [1, 1, 1], "valid")
        rides = noise + (rain if zone < 6 else 0)
        rows += [(zone, FIRST + dt.timedelta(i), float(rain[i]), float(rides[i])) for i in range(1095)]
    rows += [(40, FIRST, 1.0, 1.0), (41, FIRST, 0.0, None)]
    table = spark.createDataFrame(rows, "zone int, day date, rain double, rides_norm double")
    found = {r.zone: r for r in significance.rain_effect_significance(table).collect()}
    assert set(found) == set(range(30)) and all(found[z].is_real for z in range(6))
    assert sum(r.is_real for z, r in found.items() if z >= 6) <= 1
    ps = sorted(r.p for r in found.values())
    assert all(r.q == pytest.approx(min(p * 30 / sum(x <= p for x in ps) for p in ps if p >= r.p)) for r in found.values())


def test_reports_over_the_stored_tables(spark, sf001):
    areas = trip_reports.zone_flow_communities(spark, sf001).collect()
    assert all(0 <= r.inside <= r.trips and r.group_id <= r.zone for r in areas) and len({r.zone for r in areas}) == len(areas)
    periods = trip_reports.zone_demand_breaks(spark, sf001).toPandas()
    rides = trip_reports.clean_trips(spark, sf001).filter("day < DATE '2019-12-29'").groupBy("zone").count().toPandas()
    assert periods.groupby("zone").rides.sum().to_dict() == rides.set_index("zone")["count"].to_dict()
    r = {x.zone: x.r for x in rain_reports.zone_rain_correlation(spark, sf001).collect() if x.r is not None}
    real = rain_reports.rain_effect_significance(spark, sf001).collect()
    assert {x.zone for x in real} == set(r) and sum(abs(x.r - r[x.zone]) < 0.05 for x in real) > 0.8 * len(real)
