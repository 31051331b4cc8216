"""Wet and dry hours on small rows made up for the test."""

from __future__ import annotations

import datetime as dt

from raincab.operators import analysis as A, hourly
from raincab.plans import rain_reports, study_files
from raincab.sources.stages import join_path, new_run_dir

MONDAY = dt.date(2018, 3, 5)


def _hours(**readings):
    """24 readings: 0 unless given as h<hour>."""
    return [readings.get(f"h{h}", 0) for h in range(24)]


def _wet_hours(spark):
    lookup = spark.createDataFrame([(1, "A", "B", None), (2, None, None, None)], "zone int, w1 string, w2 string, w3 string")
    rain = spark.createDataFrame(
        [
            ("A", MONDAY, _hours(h8=5, h9=None)),
            ("A", MONDAY, _hours(h8=5, h9=None)),  # a copy
            ("B", MONDAY, _hours(h8=0, h9=7)),
            ("A", MONDAY + dt.timedelta(1), None),
            ("C", MONDAY, _hours(h1=9)),
        ],
        "station_id string, day date, hundredths array<int>",
    )
    return lookup, hourly.zone_wet_hours(lookup, rain)


def _line(pickup, minutes, to="7", fare="10.00"):
    start = dt.datetime.combine(MONDAY, dt.time(pickup))
    end = start + dt.timedelta(minutes=minutes)
    return f"1,{start},{end},1,2.00,1,N,1,{to},1,{fare},0,0.5,1.00,0,0.3,12.00"


def _trips(spark):
    lines = [_line(8, 20), _line(8, 30), _line(9, 10, to=""), _line(10, 20), _line(10, 10, to="x7", fare="-10.00")]
    rows = [("f.csv", i, line) for i, line in enumerate(lines)]
    return hourly.hourly_trips(spark.createDataFrame(rows + rows[:1], "source_file string, line_no bigint, line string"))


def test_next_station_fills_in_for_missing_hours(spark):
    _, wet = _wet_hours(spark)
    flags = {r.day: r.wet for r in wet.collect()}
    assert flags[MONDAY] == [h in (8, 9) for h in range(24)]
    assert flags[MONDAY + dt.timedelta(1)] == [None] * 24


def test_demand_earnings_and_routes(spark):
    lookup, wet = _wet_hours(spark)
    trips = _trips(spark)
    demand = {(r.zone, r.hour): tuple(r)[2:] for r in hourly.hourly_rain_demand(trips, lookup, wet).collect()}
    assert len(demand) == 48
    assert demand[1, 8] == (1, 0, 2, 0, 0, 2.0, None) and demand[1, 10] == (0, 1, 0, 2, 0, None, 2.0)
    assert demand[2, 8] == (0, 0, 0, 0, 0, None, None)
    earned = {r["class"]: r for r in hourly.earnings_in_rain(trips, wet).collect()}
    assert earned["wet"].rides == 3 and earned["wet"].fare_per_minute == 0.5 and earned["wet"].tip_share == 0.1
    assert earned["dry"].fare_per_ride == 0 and earned["dry"].tip_share is None
    routes = [tuple(r) for r in hourly.route_minutes(trips, wet).collect()]
    assert routes == [(1, 7, 2, 1, 25.0, 20.0, 0.25)]


def test_wet_days_are_matched_with_dry_days_of_their_weekday(spark):
    def day(n):
        return MONDAY + dt.timedelta(n)

    rows = [(1, day(0), 80, True), (1, day(7), 100, False), (1, day(-28), 60, False), (1, day(35), 999, False),
            (1, day(1), 50, True), (1, day(2), 999, False), (2, day(0), 5, True), (3, day(0), 5, False)]
    out = A.matched_rain_effect(spark.createDataFrame(rows, "zone int, day date, rides bigint, wet boolean"))
    assert {tuple(r) for r in out.collect()} == {(1, 2, 1, 80, 80.0, 0.0), (2, 1, 0, None, None, None)}


def test_exported_table_gives_the_same_correlations(spark, sf001):
    out = join_path(new_run_dir(spark, "export"), "files")
    study_files.export_study_files(spark, sf001, out)
    study_files.export_study_files(spark, sf001, out)
    got = {r.zone: (r.n, r.r and round(r.r, 9)) for r in study_files.study_file_correlation(spark, out).collect()}
    assert got == {r.zone: (r.n, r.r and round(r.r, 9)) for r in rain_reports.zone_rain_correlation(spark, sf001).collect()}
