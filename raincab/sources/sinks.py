"""Text sinks in the layouts the study exchanges between its jobs.

Stage tables between our own jobs are Parquet (``raincab.sources.stages``);
these writers produce the plain-text forms other tools read: headerless
comma-separated rows, ``key<TAB>count`` lines, and raw line appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_stage(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headerless comma-separated rows, no quoting of plain values."""
    df.write.mode(mode).option("header", "false").option("quoteAll", "false").csv(path)


def read_stage(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless comma-separated rows with a fixed schema.

    A trailing tab after the last value (as written by key-only text
    outputs) is tolerated instead of turning the value into NULL.
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("ignoreTrailingWhiteSpace", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_key_counts(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write two columns as ``key<TAB>value`` text lines."""
    df.write.mode(mode).option("sep", "\t").option("header", "false").csv(path)


def read_key_counts(spark: SparkSession, path: str, key: str = "zone", value: str = "rides") -> DataFrame:
    """Read ``key<TAB>value`` lines back as an int key and a bigint value."""
    return spark.read.schema(f"{key} int, {value} bigint").option("sep", "\t").csv(path)


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write a one-column DataFrame of text as lines.

    ``single_file`` funnels the rows into one output file; use it only for
    outputs of bounded size (one line per zone, for example).
    """
    out = lines.coalesce(1) if single_file else lines
    out.write.mode(mode).text(path)


def append_lines(lines: DataFrame, path: str) -> None:
    """Append text lines unchanged to a folder; a rerun appends them again."""
    lines.select(F.col(lines.columns[0]).alias("value")).write.mode("append").text(path)


def read_points(
    spark: SparkSession, path: str, id_col: int = 0, lat_col: int = 1, lon_col: int = 2, id_name: str = "zone"
) -> DataFrame:
    """Read headerless comma-separated points, taking id, latitude and longitude by position.

    Zone centres and station locations are exchanged in this form; the
    positions are parameters because the files differ in layout.
    """
    raw = spark.read.option("header", "false").option("ignoreTrailingWhiteSpace", "true").csv(path)
    cols = raw.columns
    return raw.select(
        F.col(cols[id_col]).alias(id_name),
        F.col(cols[lat_col]).try_cast("double").alias("lat"),
        F.col(cols[lon_col]).try_cast("double").alias("lon"),
    )


def write_station_list(stations: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write station ids one per line (the weather filter's allow-list)."""
    stations.select(F.col("station").alias("value")).write.mode(mode).text(path)


def read_station_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one station id per line, trimmed, dropping blank lines."""
    ids = spark.read.text(path).select(F.trim(F.col("value")).alias("station"))
    return ids.filter(F.col("station") != "")


# Layout of the exported joined zone-rain table.
JOINED_SCHEMA = (
    "day date, weekday int, zone int, rides_norm double, minutes_norm double, "
    "r1 decimal(18,2), r2 decimal(18,2), r3 decimal(18,2)"
)


def write_joined(joined: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Export the joined table as headerless CSV: ``NULL`` for a missing value, numbers in their shortest form."""
    rain = {c: F.col(c).cast("double") for c in ("r1", "r2", "r3")}
    joined.select(*[c.split()[0] for c in JOINED_SCHEMA.split(", ")]).withColumns(rain).write.mode(mode).option(
        "nullValue", "NULL"
    ).option("header", "false").csv(path)


def read_joined(spark: SparkSession, path: str) -> DataFrame:
    """Read the joined export: ``NULL`` markers become NULL, exponent forms such as ``1.0E-5`` parse."""
    return (
        spark.read.schema(JOINED_SCHEMA).option("header", "false").option("nullValue", "NULL")
        .option("ignoreTrailingWhiteSpace", "true").csv(path)
    )
