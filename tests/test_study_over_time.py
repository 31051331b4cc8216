"""Rain history, quarterly refreshes and demand groups."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from raincab.operators import demand_groups as G, trips as T
from raincab.plans import rain_history, rain_reports, study_refresh
from raincab.sources import tables
from raincab.sources.stages import is_complete, join_path, new_run_dir, write_parquet

DAY = dt.date(2018, 3, 5)
LINES = "source_file string, line_no bigint, line string"


def _report(file, line_no, station, rain):
    return (file, line_no, f'"{station}","NAME, XX US","40.1","-73.9","3.0","{DAY}","1.0","{rain}",,,,')


def test_corrections_and_nearer_stations_begin_new_versions(spark):
    def at(day):
        return dt.datetime(2018 + day // 10, 4, 1 + day % 10)

    lookup = spark.createDataFrame([(1, "A", "B", "C"), (2, "B", None, None), (3, None, None, None)], "zone int, w1 string, w2 string, w3 string")
    rows = [
        _report("unknown", 1, "C", "0.00"),  # no arrival: before all others
        _report("f1", 1, "B", "0.10"), _report("f1", 2, "B", "0.20"), _report("f1", 3, "A", ""),
        _report("f2", 1, "A", "0.00"), _report("f3", 1, "B", "0.30"),  # B is hidden by A in zone 1
        _report("f4", 1, "A", "0.00"),  # repeats what is known
        _report("f5", 1, "A", "0.50"),
    ]
    lines = spark.createDataFrame(rows + rows[:2], LINES)
    arrivals = spark.createDataFrame([(f"f{i}", at(n)) for i, n in [(1, 1), (2, 2), (3, 11), (4, 12), (5, 21)]], "source_file string, arrived_at timestamp_ntz")
    want = [
        (1, 1, "0.00", "C", None, at(1)), (1, 2, "0.20", "B", at(1), at(2)), (1, 3, "0.00", "A", at(2), at(21)),
        (1, 4, "0.50", "A", at(21), None), (2, 1, "0.20", "B", at(1), at(11)), (2, 2, "0.30", "B", at(11), None),
    ]
    for years in ([None], [2018, 2018, 2019, None, None]):
        store = new_run_dir(spark, "history_test")
        taken = [rain_history.apply_deliveries(spark, lines, arrivals, lookup, store, y) for y in years]
        assert sum(taken) == 6
        found = rain_history.stored_history(spark, store).orderBy("zone", "version").collect()
        assert [(r.zone, r.version, str(r.rain), r.station, r.valid_from, r.valid_to) for r in found] == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_equals_its_sql(spark, name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], name)
    assert_same_rows(rain_history.zone_rain_history(spark, base), duck(base).execute(rain_history.ZONE_RAIN_HISTORY_SQL).fetchall())


def _rounded(df):
    return sorted((r.zone, r.n, r.r and round(r.r, 9)) for r in df.collect())


def test_refreshes_equal_the_study_over_the_files_delivered_by_then(spark, sf001):
    run_dir = new_run_dir(spark, "refresh_test")
    found = study_refresh.refresh_study(spark, sf001, run_dir)
    cutoffs = study_refresh.quarter_cutoffs(tables.file_arrivals(spark, sf001))
    stored = found.collect()
    middle = cutoffs[len(cutoffs) // 2]
    files = tables.file_arrivals(spark, sf001).filter(F.col("arrived_at") < F.lit(str(middle)).cast("timestamp_ntz")).select("source_file")
    part = new_run_dir(spark, "delivered")
    for table in ("trip_lines", "weather_lines"):
        write_parquet(tables.read_table(spark, sf001, table).join(files, "source_file", "left_semi"), tables.table_path(part, table))
    for table in ("zone_shapes", "station_inventory"):
        write_parquet(tables.read_table(spark, sf001, table), tables.table_path(part, table))
    for cutoff, base in ((middle, part), (cutoffs[-1], sf001)):
        assert _rounded(found.filter(F.col("cutoff") == F.lit(cutoff))) == _rounded(rain_reports.zone_rain_correlation(spark, base))
    rides = {r.zone: r.n for r in T.clean_trips(tables.trip_lines(spark, part)).groupBy("zone").agg(F.count("*").alias("n")).collect()}
    assert all(r.rides == rides[r.zone] for r in stored if r.cutoff == middle)
    assert is_complete(spark, join_path(run_dir, "result", f"cutoff={middle}"))
    assert sorted(study_refresh.refresh_study(spark, sf001, run_dir).collect()) == sorted(stored)


def _check_groups(profiles, rows, groups):
    """Every zone is nearest to the mean of its own group, and no group is empty."""
    shares = {r.zone: np.array(r.profile) for r in profiles.collect()}
    members = {g: [shares[r.zone] for r in rows if r.group_id == g] for g in range(1, groups + 1)}
    means = {g: np.mean(m, axis=0) for g, m in members.items()}
    assert sorted(r.zone for r in rows) == sorted(shares)
    for r in rows:
        away = {g: np.linalg.norm(shares[r.zone] - m) for g, m in means.items()}
        assert abs(away[r.group_id] - r.distance) < 1e-9 and away[r.group_id] <= min(away.values()) + 1e-6


def test_demand_groups_are_settled(spark, sf001):
    profiles = write_parquet(G.weekly_profiles(tables.trip_lines(spark, sf001)), join_path(new_run_dir(spark, "groups"), "profiles"))
    assert all(abs(sum(r.profile) - 1) < 1e-9 and len(r.profile) == 168 for r in profiles.collect())
    rows = G.demand_groups(profiles).collect()
    _check_groups(profiles, rows, 6)
    assert sorted(rows) == sorted(G.demand_groups(profiles).collect())


@pytest.mark.parametrize("different", [0, 1, 2, 4])
def test_few_different_profiles_are_a_group_each(spark, different):
    def profile(i):
        return [1.0 if h == i else 0.0 for h in range(168)]

    rows = [(z, 5 + z, profile(z % different)) for z in range(9)] if different else []
    profiles = spark.createDataFrame(rows, "zone int, rides bigint, profile array<double>")
    found = G.demand_groups(profiles).collect()
    assert len({r.group_id for r in found}) == different and all(r.distance < 1e-9 for r in found)
    _check_groups(profiles, found, different)
