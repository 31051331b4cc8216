"""Text sinks and readers: write-then-read round trips in fresh folders, odd rows included."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

from raincab.sources import versions
from raincab.sources.sinks import (
    append_lines,
    read_joined,
    read_key_counts,
    read_points,
    read_stage,
    read_station_list,
    write_joined,
    write_key_counts,
    write_lines,
    write_stage,
    write_station_list,
)


def _fresh():
    return tempfile.mkdtemp(prefix="raincab-io-")


def test_stage_round_trip_and_trailing_tab(spark):
    path = os.path.join(_fresh(), "stage")
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, None)], "zone int, w1 string, x double")
    write_stage(df, path)
    back = read_stage(spark, path, "zone int, w1 string, x double")
    assert sorted(back.collect(), key=lambda r: r.zone) == sorted(df.collect(), key=lambda r: r.zone)
    # A key-only text output ends every line with a tab; the last number must still parse.
    tabbed = os.path.join(_fresh(), "tabbed")
    os.makedirs(tabbed)
    with open(os.path.join(tabbed, "part-00000"), "w") as f:
        f.write("2017-01-01,132,17\t\n2017-01-02,1,3\t\n")
    got = read_stage(spark, tabbed, "day date, zone int, rides bigint").orderBy("day").collect()
    assert [r.rides for r in got] == [17, 3]


def test_key_counts_round_trip(spark):
    path = os.path.join(_fresh(), "counts")
    df = spark.createDataFrame([(132, 10**12), (1, 0)], "zone int, rides bigint")
    write_key_counts(df, path)
    assert sorted(read_key_counts(spark, path).collect()) == sorted(df.collect())
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-"))
    assert "132\t1000000000000" in text


def test_lines_append_twice_doubles(spark):
    path = os.path.join(_fresh(), "lines")
    df = spark.createDataFrame([('"A","B, C"',), ("",)], "line string")
    append_lines(df, path)
    append_lines(df, path)
    assert spark.read.text(path).count() == 4
    over = os.path.join(_fresh(), "over")
    write_lines(df.withColumnRenamed("line", "value"), over, single_file=True)
    write_lines(df.withColumnRenamed("line", "value"), over, single_file=True)
    assert spark.read.text(over).count() == 2


def test_points_station_list_and_joined(spark):
    d = _fresh()
    pts = os.path.join(d, "pts.csv")
    with open(pts, "w") as f:
        f.write("7,40.5,-73.9\n8,,-74.0\n")
    got = {r.zone: (r.lat, r.lon) for r in read_points(spark, pts).collect()}
    assert got == {"7": (40.5, -73.9), "8": (None, -74.0)}
    ids = spark.createDataFrame([("USW1",), ("USC2",)], "station string")
    path = os.path.join(d, "list")
    write_station_list(ids, path)
    with open(os.path.join(path, "extra.txt"), "w") as f:
        f.write("  USW3 \n\n")
    assert sorted(r.station for r in read_station_list(spark, path).collect()) == ["USC2", "USW1", "USW3"]
    joined = spark.createDataFrame(
        [(dt.date(2017, 1, 1), 0, 132, 1.0e-5, None, decimal.Decimal("0.10"), None, None)],
        "day date, weekday int, zone int, rides_norm double, minutes_norm double, "
        "r1 decimal(18,2), r2 decimal(18,2), r3 decimal(18,2)",
    )
    jpath = os.path.join(d, "joined")
    write_joined(joined, jpath)
    text = "".join(open(os.path.join(jpath, f)).read() for f in os.listdir(jpath) if f.startswith("part-"))
    assert "NULL" in text and "1.0E-5" in text
    assert read_joined(spark, jpath).collect() == joined.collect()


def test_opening_a_stored_version_starts_no_job(spark):
    root = os.path.join(tempfile.mkdtemp(), "table")
    spark.sparkContext.setJobGroup("write a version", "")
    versions.write_version(spark.range(3), root, 0)
    written = len(spark.sparkContext.statusTracker().getJobIdsForGroup("write a version"))
    spark.sparkContext.setJobGroup("open a version", "")
    stored = versions.read_latest(spark, root, "id bigint")
    opened = len(spark.sparkContext.statusTracker().getJobIdsForGroup("open a version"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (written, opened) == (1, 0) and sorted(r.id for r in stored.collect()) == [0, 1, 2]
