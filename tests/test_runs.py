"""Resumable and incremental runs: reruns reuse or repeat work without changing results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from raincab.operators import analysis
from raincab.plans import building_blocks, incremental, rain_reports, study_run, trip_reports, weather_reports
from raincab.sources import tables
from raincab.sources.by_file import store_by_file
from raincab.sources.stages import is_complete, join_path, new_run_dir, write_parquet


def _same(a, b, cols, tol=1e-9):
    ra = sorted(a.select(*cols).collect(), key=lambda r: tuple(str(v) for v in r))
    rb = sorted(b.select(*cols).collect(), key=lambda r: tuple(str(v) for v in r))
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) < tol
            else:
                assert u == v


def _success_time(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(join_path(path, "_SUCCESS"))
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).getModificationTime()


def test_study_run_resumes_after_a_stop(spark, sf001):
    run_dir = new_run_dir(spark, "study_test")
    with pytest.raises(study_run.StopRun):
        study_run.run_study(spark, sf001, run_dir=run_dir, until="zone_day_norm")
    assert is_complete(spark, join_path(run_dir, "zone_day_norm"))
    assert not is_complete(spark, join_path(run_dir, "lookup"))
    before = _success_time(spark, join_path(run_dir, "trip_lines_tagged"))
    resumed = study_run.run_study(spark, sf001, run_dir=run_dir)
    assert _success_time(spark, join_path(run_dir, "trip_lines_tagged")) == before
    again = study_run.run_study(spark, sf001, run_dir=run_dir)
    direct = rain_reports.zone_rain_correlation(spark, sf001)
    _same(resumed, direct, ["zone", "n", "r"])
    _same(again, direct, ["zone", "n", "r"])
    for name in ["trip_rejects", "bounds", "lookup", "weather", "joined", "station_coverage", "weather_retention"]:
        assert is_complete(spark, join_path(run_dir, name))


def test_study_run_takes_as_many_stations_as_asked(spark, sf001):
    two = study_run.run_study(spark, sf001, run_dir=(run_dir := new_run_dir(spark, "two_stations")), k=2)
    lookup = building_blocks.lookup(spark, sf001).withColumn("w3", F.lit(None).cast("string"))
    joined = analysis.zone_rain_join(building_blocks.zone_day_norm(spark, sf001), lookup, building_blocks.weather(spark, sf001))
    _same(two, analysis.rain_correlation(analysis.first_reported_rain(joined)), ["zone", "n", "r"])
    with pytest.raises(ValueError, match="other settings"):
        study_run.run_study(spark, sf001, run_dir=run_dir)


def test_study_run_without_trips_resumes(spark, sf001):
    base = new_run_dir(spark, "no_trips")
    for name in ("trip_lines", "weather_lines", "zone_shapes", "station_inventory"):
        rows = tables.read_table(spark, sf001, name)
        write_parquet(rows.limit(0) if name == "trip_lines" else rows, tables.table_path(base, name))
    run_dir = new_run_dir(spark, "no_trips_study")
    with pytest.raises(study_run.StopRun):
        study_run.run_study(spark, base, run_dir=run_dir, until="lookup")
    assert study_run.run_study(spark, base, run_dir=run_dir).count() == 0
    assert study_run.run_study(spark, base, run_dir=run_dir).columns == ["zone", "n", "r"]


def test_only_the_folders_of_due_files_are_opened(spark, tmp_path):
    rows = [(f"f{i}.csv", n, f'"S{i}","N","1","2","3","2018-01-0{n + 1}","1","0.{n}1",,,,') for i in range(3) for n in range(2)]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    arrivals = spark.createDataFrame([(f"f{i}.csv", dt.datetime(2017 + i, 5, 1)) for i in range(3)], "source_file string, arrived_at timestamp_ntz")
    stored, files = store_by_file(spark, lines, str(tmp_path / "raw"))
    for part in (tmp_path / "raw" / "lines" / "source_file=f1.csv").glob("*.parquet"):
        part.write_bytes(b"can't be read")  # made up: fails any job that opens this file
    for year, taken in ((2017, 1), (2017, 0)):
        assert weather_reports.merge_weather_deliveries(spark, stored, arrivals, str(tmp_path / "out"), year, files) == taken
    with pytest.raises(Exception, match="f1.csv"):
        weather_reports.merge_weather_deliveries(spark, stored, arrivals, str(tmp_path / "out"), 2018, files)
    again, files = store_by_file(spark, lines.union(spark.createDataFrame([("new.csv", 1, "x")], lines.schema)), str(tmp_path / "raw"))
    assert files.count() == 4 and again.filter("source_file IN ('new.csv', 'f0.csv')").count() == 3


def test_new_lines_are_read_once_for_their_files_and_once_to_be_stored(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)
    rows = [(f"f{i % 3}.csv", i // 3, f"made-up line {i}") for i in range(30)] * 2  # every row comes twice

    def note(row):
        read.add(1)
        return row

    lines = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(note), "source_file string, line_no bigint, line string")
    stored, files = store_by_file(spark, lines, str(tmp_path / "raw"))
    assert read.value == 2 * len(rows)
    assert sorted(map(tuple, stored.collect())) == sorted(rows)
    assert sorted(r.source_file for r in files.collect()) == ["f0.csv", "f1.csv", "f2.csv"]


def test_incremental_runs_are_idempotent_and_end_equal(spark, sf001):
    lines = tables.trip_lines(spark, sf001)
    arrivals = tables.file_arrivals(spark, sf001)
    table_dir = new_run_dir(spark, "incremental_test")
    schedule = incremental.cutoff_schedule(arrivals, every_days=365)
    first = incremental.merge_new_files(spark, lines, arrivals, table_dir, schedule[0])
    assert first.count() >= 1
    snapshot = incremental.stored_zone_day(spark, table_dir)
    rows_after_first = snapshot.count()
    repeat = incremental.merge_new_files(spark, lines, arrivals, table_dir, schedule[0])
    assert repeat.count() == 0
    assert incremental.stored_zone_day(spark, table_dir).count() == rows_after_first
    for cutoff in schedule[1:]:
        incremental.merge_new_files(spark, lines, arrivals, table_dir, cutoff)
    done = incremental.processed_files(spark, table_dir)
    assert done.count() == done.select("source_file").distinct().count()
    assert done.count() == arrivals.filter(F.col("dataset") == "trips").count()
    cols = ["day", "zone", "rides", "minutes", "passengers", "distance", "fare", "tips"]
    _same(incremental.stored_zone_day(spark, table_dir), trip_reports.zone_day(spark, sf001), cols)


def test_incremental_run_before_any_delivery_does_nothing(spark, sf001):
    lines = tables.trip_lines(spark, sf001)
    arrivals = tables.file_arrivals(spark, sf001)
    table_dir = new_run_dir(spark, "incremental_empty")
    out = incremental.merge_new_files(spark, lines, arrivals, table_dir, dt.datetime(2000, 1, 1))
    assert out.count() == 0
    assert incremental.stored_zone_day(spark, table_dir).count() == 0
