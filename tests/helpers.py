"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["trip_lines", "weather_lines", "station_inventory", "zone_shapes", "file_arrivals", "hourly_rain"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``base_dir`` as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalise_rows(rows) -> list[tuple]:
    """Rows as sorted tuples of plain, rounded values, comparable across engines."""
    return sorted((tuple(_value(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, duck_rows, columns=None):
    cols = columns or spark_df.columns
    ours = normalise_rows(spark_df.select(*cols).collect())
    theirs = normalise_rows(duck_rows)
    assert len(ours) == len(theirs), (len(ours), len(theirs))
    diffs = [(a, b) for a, b in zip(ours, theirs) if a != b]
    assert not diffs, diffs[:5]
