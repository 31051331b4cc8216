"""Literal expected rows for cases that whole-table comparisons don't show."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from raincab.functions.text import parse_weather_csv
from raincab.operators import analysis, geo, weather
from raincab.plans import incremental, rain_reports, station_reports, study_run, trip_reports, weather_reports
from raincab.plans.sql_views import join_in_sql
from raincab.sources import tables
from raincab.sources.stages import join_path, new_run_dir, write_parquet

DAY = dt.date(2018, 5, 1)


def test_rain_join_repeats_a_zone_day_for_repeated_reports(spark):
    scaled = spark.createDataFrame([(DAY, 2, 7, 0.5, 0.25), (DAY, 2, 8, 0.1, 0.2)], "day date, weekday int, zone int, rides_norm double, minutes_norm double")
    stations = spark.createDataFrame([(7, "a", "b", "c")], "zone int, w1 string, w2 string, w3 string")
    reports = spark.createDataFrame(
        [("a", DAY, Decimal("0.10")), ("a", DAY, Decimal("0.20")), ("c", DAY, Decimal("0.00"))],
        "station string, day date, rain decimal(18,2)",
    )
    rows = sorted(tuple(r) for r in join_in_sql(spark, scaled, stations, reports).select("zone", "r1", "r2", "r3").collect())
    assert rows[:2] == [(7, Decimal("0.10"), None, Decimal("0.00")), (7, Decimal("0.20"), None, Decimal("0.00"))]
    assert rows[2:] == [(8, None, None, None)]


def test_doubled_quotes_stay_in_their_field(spark):
    # Lines made up for this test.
    lines = spark.createDataFrame([('"X1","A ""B"", QX US","40.1"',), ('"X2","END \\","40.2"',)], "line string")
    rows = lines.select(parse_weather_csv("line").alias("f")).select("f.*").collect()
    assert [tuple(r)[:3] for r in rows] == [("X1", 'A "B", QX US', "40.1"), ("X2", "END \\", "40.2")]


def test_a_partitioned_table_without_rows_reads_back(spark):
    empty = spark.createDataFrame([], "a int, month string")
    back = write_parquet(empty, join_path(new_run_dir(spark, "empty"), "t"), ["month"])
    assert back.columns == ["a", "month"] and back.count() == 0


def test_scheduled_loads_ignore_the_session_time_zone(spark, sf001):
    rides = {}
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            merged = incremental.incremental_zone_day_merge(spark, sf001, every_days=400)
            rides[zone] = merged.agg(F.sum("rides")).first()[0]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert set(rides.values()) == {trip_reports.clean_trips_zone_day(spark, sf001).agg(F.sum("rides")).first()[0]}


def test_a_used_run_folder_refuses_other_limits(spark, sf001):
    folder = new_run_dir(spark, "study_limits")
    with pytest.raises(study_run.StopRun):
        study_run.run_study(spark, sf001, run_dir=folder, until="zone_centres")
    with pytest.raises(ValueError, match="other settings"):
        study_run.run_study(spark, sf001, run_dir=folder, min_minutes=20)


@pytest.mark.parametrize("report", ["zone_rain_correlation", "zone_rain_lag_correlation", "city_rain_join"])
def test_raw_trips_are_parsed_by_one_job_and_not_by_the_result(spark, sf001, report, monkeypatch):
    reads = []
    read = tables.trip_lines
    monkeypatch.setattr(tables, "trip_lines", lambda *a: reads.append(a) or read(*a))
    result = getattr(rain_reports, report)(spark, sf001)
    assert len(reads) == 1 and not any("trip_lines" in f for f in result.inputFiles())


def test_zone_series_is_ordered_by_day(spark):
    first = spark.createDataFrame(
        [(DAY + dt.timedelta(d), 7, d / 10, d / 20, Decimal(d), 1) for d in (2, 0, 1)],
        "day date, zone int, rides_norm double, minutes_norm double, rain decimal(18,2), source_rank int",
    )
    row = analysis.zone_series(first).first().asDict(recursive=True)
    series = next(v for v in row.values() if isinstance(v, list))
    assert row["zone"] == 7 and 3 in row.values()
    assert [p["day"] for p in series] == [DAY + dt.timedelta(d) for d in range(3)]


def test_sketches_are_close_to_exact_counts(spark, sf01):
    zones = {r.zone: r.rides for r in trip_reports.most_used_zones(spark, sf01).collect()}
    total = sum(zones.values())
    found = {r[0]: r[1] for r in trip_reports.approx_zone_heavy_hitters(spark, sf01).collect()}
    assert {z for z, n in zones.items() if n >= 0.011 * total} <= set(found)
    assert all(abs(n - zones[z]) <= 0.01 * total for z, n in found.items())


def test_weather_deliveries_merge_once_each(spark, sf001):
    folder, lines, arrivals = new_run_dir(spark, "upsert"), tables.weather_lines(spark, sf001), tables.file_arrivals(spark, sf001)
    assert weather_reports.merge_weather_deliveries(spark, lines, arrivals, folder, 2018) > 0
    assert weather_reports.merge_weather_deliveries(spark, lines, arrivals, folder, 2018) == 0
    merged = {tuple(r) for r in weather_reports.weather_latest_reports(spark, sf001).collect()}
    batch = weather.latest_reports(weather.parse_weather_lines(lines), arrivals)
    assert merged == {tuple(r) for r in batch.collect()}


def test_lookup_output_is_replaced_and_kept_lines_are_appended(spark, sf001):
    folder = new_run_dir(spark, "outputs")
    lookup, kept = join_path(folder, "lookup"), join_path(folder, "kept")
    for run in (1, 2):
        rows = station_reports.station_lookup(spark, sf001, lookup).count()
        lines = weather_reports.keep_used_station_lines(spark, sf001, kept).count()
        assert spark.read.text(lookup).count() == rows
        assert spark.read.text(kept).count() == run * lines


def test_zone_centres_read_each_outline_once(spark):
    outline = F.format_string("MULTIPOLYGON (((0 %d, 2 1, 2 4, 0 0)))", F.col("id") - 2)
    shapes = spark.range(1).select(
        F.col("id").cast("int").alias("object_id"), F.lit(7).alias("location_id"), outline.alias("geometry_wkt")
    )
    centres = geo.located_centres(geo.zone_centres(shapes))
    assert [tuple(r) for r in centres.collect()] == [(0, 1.0, 1.0)]
    plan = centres._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 2  # one for the latitudes, one for the longitudes
