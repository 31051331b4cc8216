"""Scalar expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
import decimal

import numpy as np
from pyspark.sql import functions as F

from raincab.functions.calendar import trip_minutes, weekday_index
from raincab.functions.geo import box_midpoint, polygon_count, vertex_count, vertex_lats, vertex_lons
from raincab.functions.numbers import mean_to_cents, pearson, round_score
from raincab.functions.text import clean_station_name, field, parse_timestamp, split_fields


def test_split_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a,b,,",), ("a,,b",), ("",), (",,,",)], "line string")
    got = [r[0] for r in df.select(F.size(split_fields(F.col("line")))).collect()]
    assert got[0] == 2 and got[1] == 3
    assert got[2] <= 1 and got[3] <= 1
    out = df.select(field(split_fields(F.col("line")), 5).alias("x")).collect()
    assert all(r.x is None for r in out)


def test_split_drops_commas_before_a_line_break_too(spark):
    df = spark.createDataFrame([("a,b,,\r",), ("a,b,\n",), ("a,b,, ",), ("a,b\r",), (None,)], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert got == [["a", "b\r"], ["a", "b\n"], ["a", "b", "", " "], ["a", "b\r"], None]


def test_timestamp_needs_a_time_part(spark):
    df = spark.createDataFrame(
        [("2018-03-01 10:00:00",), ("2018-03-01",), ("2018-02-30 10:00:00",), ("garbage",), (None,)], "t string"
    )
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2018, 3, 1, 10, 0, 0)
    assert got[1:] == [None, None, None, None]


def test_minutes_truncate_and_ignore_daylight_saving(spark):
    rows = [
        (dt.datetime(2019, 3, 10, 2, 30), dt.datetime(2019, 3, 10, 3, 10)),
        (dt.datetime(2018, 1, 1, 0, 0, 0), dt.datetime(2018, 1, 1, 0, 1, 59)),
        (dt.datetime(2018, 1, 1, 0, 5, 0), dt.datetime(2018, 1, 1, 0, 0, 30)),
    ]
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz")
    got = [r[0] for r in df.select(trip_minutes(F.col("p"), F.col("d"))).collect()]
    assert got == [40, 1, -4]


def test_weekday_starts_on_sunday(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),), (dt.date(2017, 1, 7),), (dt.date(2019, 12, 31),)], "d date")
    assert [r[0] for r in df.select(weekday_index(F.col("d"))).collect()] == [0, 6, 2]


def test_round_score_rounds_exact_binary_value(spark):
    df = spark.createDataFrame([(1 / 320,), (0.5,), (1.0,), (0.0,), (None,), (2 / 3,)], "x double")
    got = [r[0] for r in df.select(round_score(F.col("x"))).collect()]
    assert got == [0.00313, 0.5, 1.0, 0.0, None, 0.66667]


def test_mean_to_cents_rounds_halves_up(spark):
    rows = [(decimal.Decimal("0.25"), 2), (decimal.Decimal("0.01"), 3), (decimal.Decimal("0.05"), 2),
            (decimal.Decimal("0.00"), 4)]
    df = spark.createDataFrame(rows, "t decimal(18,2), n bigint")
    got = [r[0] for r in df.select(mean_to_cents(F.col("t"), F.col("n"))).collect()]
    assert got == [decimal.Decimal("0.13"), decimal.Decimal("0.00"), decimal.Decimal("0.03"), decimal.Decimal("0.00")]


def test_pearson_matches_numpy_and_is_null_when_undefined(spark):
    rng = np.random.default_rng(7)
    xs, ys = rng.random(50), rng.random(50)
    rows = [("a", float(x), float(y)) for x, y in zip(xs, ys)]
    rows += [("const", 0.0, float(y)) for y in ys[:5]]
    rows += [("one", 1.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    out = {r.g: r.r for r in df.groupBy("g").agg(pearson(F.col("x"), F.col("y"), F.count(F.lit(1))).alias("r")).collect()}
    assert abs(out["a"] - np.corrcoef(xs, ys)[0, 1]) < 1e-9
    assert out["const"] is None and out["one"] is None


def test_wkt_vertices_and_box(spark):
    wkt = (
        "MULTIPOLYGON (((-74.1 40.5, -74.0 40.6, -73.9 40.5, -74.1 40.5), (-74.05 40.52, -74.0 40.55, -74.05 40.52)),"
        " ((-1.5e1 4.0E1, -15 41, -14 40, -1.5e1 4.0E1)))"
    )
    df = spark.createDataFrame([(wkt,), ("MULTIPOLYGON EMPTY",), (None,)], "w string")
    out = df.select(
        box_midpoint(vertex_lons(F.col("w"))).alias("x"), box_midpoint(vertex_lats(F.col("w"))).alias("y"),
        polygon_count(F.col("w")).alias("p"), vertex_count(F.col("w")).alias("v"),
    ).collect()
    assert abs(out[0].x - (-74.1 + -14) / 2) < 1e-12 and abs(out[0].y - (40.0 + 41) / 2) < 1e-12
    assert out[0].p == 2 and out[0].v == 11
    assert out[1].x is None and out[1].p == 0 and out[1].v == 0
    assert out[2].x is None


def test_station_name_loses_quotes_and_commas(spark):
    df = spark.createDataFrame([('"CENTRAL PARK, NY US"',), ("A, B, C",), ("PLAIN",)], "n string")
    assert [r[0] for r in df.select(clean_station_name(F.col("n"))).collect()] == [
        "CENTRAL PARK NY US", "A B C", "PLAIN"]
