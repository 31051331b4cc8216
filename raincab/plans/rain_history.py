"""The stored history of each zone-day's rain, for reproducing earlier study results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.operators import rain_history as H, weather as W
from raincab.plans import building_blocks as B
from raincab.plans.station_reports import GEO_CTES
from raincab.plans.weather_reports import PARSED_CTE, WEATHER_CTES, delivery_years, new_deliveries
from raincab.sources import tables, versions
from raincab.sources.by_file import lines_of, store_by_file
from raincab.sources.stages import join_path, new_run_dir, write_parquet


def apply_deliveries(
    spark: SparkSession,
    lines: DataFrame,
    arrivals: DataFrame,
    lookup: DataFrame,
    table_dir: str,
    until_year: int | None = None,
    files: DataFrame | None = None,
) -> int:
    """Apply the files delivered up to the end of a year (all if None) that no earlier call took.

    Ended versions are written once, beside those of earlier calls; only the
    current ones are stored anew.  The list of applied files is written last
    and commits the call, so a call that stopped half way is redone and a file
    delivered again changes nothing.  Calls must follow the order of arrival.
    ``files`` names the files of ``lines``, where they are known without reading
    these.  Returns the number of files applied.
    """
    files_dir = join_path(table_dir, "files")
    last = versions.latest_version(spark, files_dir)
    version = 0 if last is None else last + 1
    done = versions.read_latest(spark, files_dir, "source_file string")
    new = write_parquet(new_deliveries(lines if files is None else files, arrivals, done, until_year), join_path(table_dir, "due", f"v={version}"))
    if not (found := new.count()):
        return 0
    parsed = W.parse_weather_lines(lines_of(lines, new))
    current = versions.read_latest(spark, join_path(table_dir, "current"), H.HISTORY_SCHEMA, before=version)
    changed = H.next_versions(current, H.delivered_reports(parsed, arrivals, lookup))
    changed = write_parquet(changed, join_path(table_dir, "changed", f"v={version}"))
    versions.write_version(changed.filter("valid_to IS NOT NULL"), join_path(table_dir, "ended"), version)
    versions.write_version(changed.filter("valid_to IS NULL"), join_path(table_dir, "current"), version)
    versions.write_version(done.unionByName(new), files_dir, version)
    return found


def stored_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """All versions as of the last committed call."""
    last = versions.latest_version(spark, join_path(table_dir, "files"))
    if last is None:
        return spark.createDataFrame([], H.HISTORY_SCHEMA).select(*H.HISTORY_COLUMNS)
    folders = [versions.version_path(join_path(table_dir, "ended"), v) for v in range(last + 1)]
    folders.append(versions.version_path(join_path(table_dir, "current"), last))
    return spark.read.schema(H.HISTORY_SCHEMA).parquet(*folders).select(*H.HISTORY_COLUMNS)


def zone_rain_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which rain each zone-day had at what time; the deliveries of each year are applied in turn."""
    table_dir = new_run_dir(spark, "zone_rain_history")
    lines, files = store_by_file(spark, tables.weather_lines(spark, base_dir), join_path(table_dir, "raw"))
    arrivals = tables.file_arrivals(spark, base_dir).filter("dataset = 'weather'")
    lookup = write_parquet(B.lookup(spark, base_dir), join_path(table_dir, "lookup"))
    for year in delivery_years(arrivals):
        apply_deliveries(spark, lines, arrivals, lookup, table_dir, year, files)
    return stored_history(spark, table_dir)


# The same history in SQL: what was known at each moment of delivery, then the moments at which it changed.
ZONE_RAIN_HISTORY_SQL = "WITH " + GEO_CTES + "," + WEATHER_CTES + PARSED_CTE + """,
reports AS (
  SELECT p.station, p.day, a.arrived_at AS moment, arg_max(p.rain, (p.line_no, p.source_file)) AS rain
  FROM parsed p LEFT JOIN file_arrivals a USING (source_file) WHERE p.rain IS NOT NULL GROUP BY ALL),
picks AS (SELECT zone, unnest([1, 2, 3]) AS rank, unnest([w1, w2, w3]) AS station FROM lookup),
zone_reports AS (SELECT zone, rank, station, day, moment, rain FROM picks JOIN reports USING (station)),
moments AS (SELECT DISTINCT zone, day, moment FROM zone_reports),
known AS (
  SELECT m.zone, m.day, m.moment, r.rank, r.station,
         arg_max(r.rain, coalesce(r.moment, TIMESTAMP '0001-01-01')) AS rain
  FROM moments m JOIN zone_reports r ON r.zone = m.zone AND r.day = m.day AND (r.moment IS NULL OR r.moment <= m.moment)
  GROUP BY ALL),
seen AS (
  SELECT zone, day, moment, arg_min(rain, rank) AS rain, arg_min(station, rank) AS station FROM known GROUP BY ALL),
changed AS (
  SELECT * FROM seen
  WINDOW w AS (PARTITION BY zone, day ORDER BY moment NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR rain <> lag(rain) OVER w OR station <> lag(station) OVER w)
SELECT zone, day, (row_number() OVER w)::INTEGER AS version, rain, station, moment AS valid_from, lead(moment) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY zone, day ORDER BY moment NULLS FIRST)
"""
