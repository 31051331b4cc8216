"""Readers for the stored raw tables of the study.

Each raw input is kept as one Parquet table.  The readers select the columns
by name so Spark prunes the scan to what the caller needs, and nothing is
inferred beyond the Parquet footer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column lists of the raw tables, in stored order.
TABLE_COLUMNS = {
    "trip_lines": ["source_file", "line_no", "line"],
    "weather_lines": ["source_file", "line_no", "line"],
    "station_inventory": [
        "station_id", "latitude", "longitude", "elevation", "name", "network",
        "first_year", "last_year",
    ],
    "zone_shapes": [
        "object_id", "shape_length", "geometry_wkt", "shape_area", "zone_name",
        "location_id", "borough",
    ],
    "hourly_rain": ["station_id", "day", "hundredths"],
    "file_arrivals": ["source_file", "dataset", "period_start", "arrived_at"],
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table by name from ``base_dir``."""
    df = spark.read.parquet(table_path(base_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def trip_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw trip file lines: source_file, line_no, line."""
    return read_table(spark, base_dir, "trip_lines")


def weather_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw weather export lines: source_file, line_no, line."""
    return read_table(spark, base_dir, "weather_lines")


def hourly_rain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rain per hour of each station-day, in hundredths of an inch."""
    return read_table(spark, base_dir, "hourly_rain")


def station_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known weather stations with their inventory position."""
    return read_table(spark, base_dir, "station_inventory")


def zone_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taxi zone outline records as WKT."""
    return read_table(spark, base_dir, "zone_shapes")


def file_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery time of every raw file."""
    return read_table(spark, base_dir, "file_arrivals")
