"""Weather reports: each function takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.functions.calendar import study_days
from raincab.operators import rain_gaps, weather as W
from raincab.plans import building_blocks as B
from raincab.sources import tables, versions
from raincab.sources.by_file import lines_of, store_by_file
from raincab.sources.sinks import append_lines
from raincab.sources.stages import join_path, new_run_dir, write_parquet


def parse_weather_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed station-day reports of every parseable line, before station or rain filters."""
    return B.parsed_weather(spark, base_dir)


def weather_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of report lines with an unparseable date, coordinate or rain value."""
    rejects = W.weather_rejects(tables.weather_lines(spark, base_dir))
    return write_parquet(rejects, join_path(new_run_dir(spark, "weather_rejects"), "weather_rejects"))


def keep_used_station_lines(spark: SparkSession, base_dir: str, kept_lines: str | None = None) -> DataFrame:
    """Report lines of used stations, appended unchanged to the folder ``kept_lines`` (a fresh one if not given)."""
    kept = B.kept_weather_lines(spark, base_dir)
    run = new_run_dir(spark, "keep_used_station_lines")
    stored = write_parquet(kept, join_path(run, "kept_keys"))
    append_lines(stored.select("line"), kept_lines or join_path(run, "kept_lines"))
    return stored


def station_retention_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report lines kept by the station filter against all lines read."""
    return W.retention_counts(tables.weather_lines(spark, base_dir), B.usage(spark, base_dir))


def clean_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weather cleaning job: typed reports of used stations with rain, stored; rejects beside."""
    run = new_run_dir(spark, "clean_weather")
    kept = B.kept_weather_lines(spark, base_dir)
    write_parquet(W.weather_rejects(kept), join_path(run, "weather_rejects"))
    return write_parquet(W.clean_weather(kept), join_path(run, "weather"))


def daily_rain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rain count job: total, average and number of reports per day, stored."""
    return write_parquet(B.daily_rain(spark, base_dir), join_path(new_run_dir(spark, "daily_rain"), "daily_rain"))


def daily_rain_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study days on which no used station reported rain."""
    return W.daily_rain_gaps(study_days(spark), B.daily_rain(spark, base_dir))


def rain_station_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, how far the used stations' rain reports disagree."""
    return W.rain_station_spread(B.weather(spark, base_dir))


def weather_duplicate_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-days reported more than once, and whether their rain values disagree."""
    return W.duplicate_reports(B.parsed_weather(spark, base_dir))


def weather_field_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, reports carrying each measurement."""
    return W.field_completeness(tables.weather_lines(spark, base_dir))


def weather_station_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reporting station, span and share of study days with a rain report."""
    return W.station_coverage_days(B.parsed_weather(spark, base_dir))


RANKED_SCHEMA = (
    "station string, day date, latest struct<t: timestamp_ntz, l: bigint, s: string, rain: decimal(18,2), "
    "name: string, lat: double, lon: double>, reports bigint"
)


def new_deliveries(files: DataFrame, arrivals: DataFrame, done: DataFrame, until_year: int | None) -> DataFrame:
    """Those of ``files`` that arrived up to the end of a year (all if None) and aren't in ``done``.

    Files without a known arrival count as the earliest.
    """
    files = files.select("source_file").distinct().join(arrivals.select("source_file", "arrived_at"), "source_file", "left")
    if until_year is not None:
        files = files.filter(F.col("arrived_at").isNull() | (F.year("arrived_at") <= until_year))
    return files.select("source_file").distinct().join(done, "source_file", "left_anti")


def delivery_years(arrivals: DataFrame) -> list[int | None]:
    """The years with deliveries in order, then None for whatever is left."""
    years = [r[0] for r in arrivals.filter("arrived_at IS NOT NULL").select(F.year("arrived_at")).distinct().collect()]
    return [*sorted(years), None]


def merge_weather_deliveries(
    spark: SparkSession,
    lines: DataFrame,
    arrivals: DataFrame,
    table_dir: str,
    until_year: int | None = None,
    files: DataFrame | None = None,
) -> int:
    """Upsert the files delivered up to the end of a year (all if None) that no earlier call took.

    ``files`` names the files of ``lines``, where they are known without reading these.

    The list of merged files is written last and commits the call, so a call
    that stopped half way is redone, and delivering a file again changes
    nothing.  Returns the number of files merged.
    """
    reports_dir, files_dir = join_path(table_dir, "reports"), join_path(table_dir, "files")
    last = versions.latest_version(spark, files_dir)
    done = versions.read_latest(spark, files_dir, "source_file string")
    version = 0 if last is None else last + 1
    new = write_parquet(new_deliveries(lines if files is None else files, arrivals, done, until_year), join_path(table_dir, "due", f"v={version}"))
    if not (found := new.count()):
        return 0
    delivered = W.ranked_reports(W.parse_weather_lines(lines_of(lines, new)), arrivals)
    stored = versions.read_latest(spark, reports_dir, RANKED_SCHEMA, before=version)
    versions.write_version(W.merge_ranked(stored, delivered), reports_dir, version)
    versions.write_version(done.unionByName(new), files_dir, version)
    return found


def rain_gap_estimates(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rain of every station-day as estimated from other stations, beside its own report.

    The estimates and their errors are stored as ``estimates`` and ``errors`` in ``run_dir``.
    """
    run_dir = run_dir or new_run_dir(spark, "rain_gap_estimates")
    reports = W.latest_reports(B.parsed_weather(spark, base_dir), tables.file_arrivals(spark, base_dir))
    reports = write_parquet(reports.select("station", "day", "rain"), join_path(run_dir, "reports"))
    found = rain_gaps.gap_estimates(spark, B.stations(spark, base_dir), reports, study_days(spark))
    found = write_parquet(found, join_path(run_dir, "estimates"))
    write_parquet(rain_gaps.estimate_errors(found), join_path(run_dir, "errors"))
    return found


def rain_gap_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far estimated rain is off on reported days, against taking the nearest station; station NULL is all."""
    return rain_gaps.estimate_errors(rain_gap_estimates(spark, base_dir))


def weather_latest_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current report per station-day: the latest delivered line wins.

    The deliveries of each year are merged into a stored table in turn.
    """
    table_dir = new_run_dir(spark, "weather_latest_reports")
    arrivals = tables.file_arrivals(spark, base_dir).filter("dataset = 'weather'")
    lines, files = store_by_file(spark, tables.weather_lines(spark, base_dir), join_path(table_dir, "raw"))
    for year in delivery_years(arrivals):
        merge_weather_deliveries(spark, lines, arrivals, table_dir, year, files)
    return W.current_reports(versions.read_latest(spark, join_path(table_dir, "reports"), RANKED_SCHEMA))


def station_position_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations whose reported position differs from their inventory position."""
    from raincab.operators import geo

    return geo.station_position_drift(B.parsed_weather(spark, base_dir), tables.station_inventory(spark, base_dir))


def station_rain_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station pair picked for the same zone, days both reported and how often exactly one was wet."""
    from raincab.operators.analysis import station_rain_agreement as agreement

    m = B.matching(spark, base_dir)
    return agreement(m.lookup, B.weather(spark, base_dir, m.usage))


def file_delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole days from the start of each file's period to its arrival date."""
    arr = tables.file_arrivals(spark, base_dir)
    return arr.select(
        "source_file", "dataset", "period_start",
        F.datediff(F.to_date("arrived_at"), F.col("period_start")).cast("int").alias("lag_days"),
    )


# Weather cleaning in plain SQL over the raw tables: quoted fields are split
# with a pattern (a quoted field may hold commas), lines of used stations
# with a good date, good coordinates and a rain value are kept, and every
# distinct (file, line) counts once.  Needs the GEO_CTES of station_reports.
WEATHER_CTES = r"""
wl AS (SELECT DISTINCT source_file, line_no, line FROM weather_lines),
wf AS (
  SELECT source_file, line_no, line,
         list_transform(regexp_extract_all(line, '(?:^|,)("[^"]*"|[^,"]*)', 1),
                        lambda x: nullif(regexp_replace(x, '^"(.*)"$', '\1'), '')) AS f
  FROM wl),
wt AS (
  SELECT source_file, line_no, line, f[1] AS station, f[2] AS name, f[3] AS lat_t, f[4] AS lon_t,
         f[6] AS date_t, f[8] AS rain_t,
         coalesce(f[1] = 'STATION', false) AS is_header
  FROM wf),
wr AS (
  SELECT *,
    CASE WHEN NOT coalesce(regexp_full_match(date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           AND try_cast(date_t AS DATE) IS NOT NULL, false) THEN 'bad_date'
         WHEN (lat_t IS NOT NULL AND NOT (regexp_full_match(lat_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                          AND try_cast(lat_t AS DOUBLE) IS NOT NULL))
           OR (lon_t IS NOT NULL AND NOT (regexp_full_match(lon_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                          AND try_cast(lon_t AS DOUBLE) IS NOT NULL)) THEN 'bad_coordinate'
         WHEN rain_t IS NOT NULL AND NOT (regexp_full_match(rain_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                                          AND try_cast(rain_t AS DECIMAL(18,2)) IS NOT NULL) THEN 'bad_rain'
    END AS reason
  FROM wt),
weather AS (
  SELECT day, rain, station, name, lat, lon FROM (
    SELECT DISTINCT source_file, line_no, try_cast(date_t AS DATE) AS day,
           try_cast(rain_t AS DECIMAL(18,2)) AS rain, station,
           replace(replace(name, '"', ''), ',', '') AS name,
           try_cast(lat_t AS DOUBLE) AS lat, try_cast(lon_t AS DOUBLE) AS lon
    FROM wr
    WHERE NOT is_header AND reason IS NULL AND rain_t IS NOT NULL
      AND station IN (SELECT station FROM usage WHERE station <> 'STATION'))),
daily AS (
  SELECT day, sum(rain)::DECIMAL(18,2) AS rain_total,
         (((CAST(sum(rain) * 100 AS BIGINT) * 2 + count(*)) // (2 * count(*)))::DECIMAL(18,0) * 0.01)::DECIMAL(18,2) AS rain_avg,
         count(*)::BIGINT AS n
  FROM weather GROUP BY day)
"""


def _with_geo(select: str) -> str:
    from raincab.plans.station_reports import GEO_CTES

    return "WITH " + GEO_CTES + "," + WEATHER_CTES + select


CLEAN_WEATHER_SQL = _with_geo("SELECT day, rain, station, name, lat, lon FROM weather")
DAILY_RAIN_SQL = _with_geo("SELECT day, rain_total, rain_avg, n FROM daily")

DAILY_RAIN_GAPS_SQL = _with_geo("""
SELECT d.day::DATE AS day, dayofweek(d.day)::INTEGER AS weekday
FROM (SELECT unnest(generate_series(DATE '2017-01-01', DATE '2019-12-31', INTERVAL 1 DAY)) AS day) d
WHERE d.day::DATE NOT IN (SELECT day FROM daily)
""")
RAIN_STATION_SPREAD_SQL = _with_geo("""
SELECT day, count(*)::BIGINT AS reports, count(DISTINCT station)::BIGINT AS stations,
       min(rain) AS min_rain, max(rain) AS max_rain,
       count(DISTINCT CASE WHEN rain > 0 THEN station END)::BIGINT AS wet_stations
FROM weather GROUP BY day
""")

# Parsing, quarantine and the station filter over all report lines, in SQL.
PARSED_CTE = r""",
parsed AS (
  SELECT DISTINCT w.source_file, w.line_no, w.station, w.name,
    CASE WHEN regexp_full_match(w.lat_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(w.lat_t AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(w.lon_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(w.lon_t AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(f.f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(f.f[5] AS DOUBLE) END AS elevation,
    try_cast(w.date_t AS DATE) AS day,
    CASE WHEN regexp_full_match(f.f[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(f.f[7] AS DOUBLE) END AS wind,
    try_cast(w.rain_t AS DECIMAL(18,2)) AS rain
  FROM wr w JOIN wf f ON w.source_file = f.source_file AND w.line_no = f.line_no
  WHERE NOT w.is_header AND w.reason IS NULL)
"""

WEATHER_REJECTS_SQL = _with_geo("""
SELECT DISTINCT source_file, line_no, line, reason FROM wr WHERE NOT is_header AND reason IS NOT NULL
""")
KEEP_USED_STATION_LINES_SQL = _with_geo("""
SELECT DISTINCT source_file, line_no, line FROM wt
WHERE station IN (SELECT station FROM usage WHERE station <> 'STATION')
""")
STATION_RETENTION_COUNTS_SQL = _with_geo("""
SELECT count(*) FILTER (WHERE station IN (SELECT station FROM usage))::BIGINT AS kept, count(*)::BIGINT AS total
FROM (SELECT DISTINCT source_file, line_no, station FROM wt WHERE coalesce(station <> 'STATION', true))
""")
PARSE_WEATHER_LINES_SQL = _with_geo(PARSED_CTE + """
SELECT source_file, line_no, station, name, lat, lon, elevation, day, wind, rain FROM parsed
""")
WEATHER_DUPLICATE_REPORTS_SQL = _with_geo(PARSED_CTE + """
SELECT station, day, count(*)::BIGINT AS reports, count(DISTINCT rain)::BIGINT AS rain_values,
       min(rain) AS min_rain, max(rain) AS max_rain, count(DISTINCT source_file)::BIGINT AS files
FROM parsed GROUP BY station, day HAVING count(*) >= 2
""")

FILE_DELIVERY_LAG_SQL = """
SELECT source_file, dataset, period_start, date_diff('day', period_start, arrived_at::DATE)::INTEGER AS lag_days
FROM file_arrivals
"""

WEATHER_FIELD_COMPLETENESS_SQL = _with_geo("""
SELECT f[1] AS station, count(*)::BIGINT AS reports,
       count(f[7])::BIGINT AS wind, count(f[8])::BIGINT AS rain, count(f[9])::BIGINT AS snow,
       count(f[10])::BIGINT AS snow_depth, count(f[11])::BIGINT AS tmax, count(f[12])::BIGINT AS tmin
FROM wf WHERE coalesce(f[1] <> 'STATION', true) GROUP BY f[1]
""")
WEATHER_STATION_COVERAGE_SQL = _with_geo(PARSED_CTE + """
SELECT station, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::BIGINT AS days,
       count(DISTINCT day)::DOUBLE / 1095.0 AS coverage
FROM parsed WHERE rain IS NOT NULL AND day BETWEEN DATE '2017-01-01' AND DATE '2019-12-31'
GROUP BY station
""")
WEATHER_LATEST_REPORTS_SQL = _with_geo(PARSED_CTE + """,
delivered AS (
  SELECT p.*, a.arrived_at,
         count(*) OVER (PARTITION BY p.station, p.day) AS reports,
         row_number() OVER (PARTITION BY p.station, p.day
                            ORDER BY a.arrived_at DESC NULLS LAST, p.line_no DESC, p.source_file DESC) AS pick
  FROM parsed p LEFT JOIN file_arrivals a ON p.source_file = a.source_file
  WHERE p.rain IS NOT NULL)
SELECT station, day, rain, replace(replace(name, '"', ''), ',', '') AS name, lat, lon, reports::BIGINT AS reports
FROM delivered WHERE pick = 1
""")
RAIN_GAP_ESTIMATES_SQL = f"""
WITH latest AS ({WEATHER_LATEST_REPORTS_SQL}),
places AS (
  SELECT station_id AS station, latitude AS lat, longitude AS lon FROM station_inventory
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND station_id IN (SELECT station FROM latest)),
distances AS (
  SELECT a.station, b.station AS source, sqrt((a.lat - b.lat) ** 2 + (a.lon - b.lon) ** 2) AS d
  FROM places a JOIN places b ON a.station <> b.station),
ranked AS (
  SELECT p.station, r.day, d, r.rain, row_number() OVER (PARTITION BY p.station, r.day ORDER BY d, source) AS nth
  FROM distances p JOIN latest r ON r.station = p.source),
estimates AS (
  SELECT station, day, count(*)::INTEGER AS sources, arg_min(rain, nth) AS nearest,
         CASE WHEN min(d) = 0 THEN avg(rain) FILTER (d = 0) ELSE sum(rain / (d * d)) / sum(1 / (d * d)) END AS estimate
  FROM ranked WHERE nth <= 3 GROUP BY ALL)
SELECT p.station, d::DATE AS day, r.rain, coalesce(sources, 0) AS sources, estimate, nearest
FROM places p CROSS JOIN generate_series(DATE '2017-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS days(d)
LEFT JOIN latest r ON r.station = p.station AND r.day = d
LEFT JOIN estimates e ON e.station = p.station AND e.day = d
"""
RAIN_GAP_ERRORS_SQL = f"""
SELECT station, count(*) AS days, avg(abs(rain - estimate)) AS estimate_error, avg(abs(rain - nearest)) AS nearest_error
FROM ({RAIN_GAP_ESTIMATES_SQL}) WHERE rain IS NOT NULL AND sources > 0 GROUP BY ROLLUP (station)
"""
STATION_POSITION_DRIFT_SQL = _with_geo(PARSED_CTE + """
SELECT p.station, count(*)::BIGINT AS reports,
       max(sqrt((p.lat - s.lat) * (p.lat - s.lat) + (p.lon - s.lon) * (p.lon - s.lon))) AS max_shift
FROM parsed p JOIN stations s ON p.station = s.station
WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
GROUP BY p.station
""")
STATION_RAIN_AGREEMENT_SQL = _with_geo(""",
picked AS (
  SELECT zone, least(a, b) AS station_a, greatest(a, b) AS station_b
  FROM (SELECT zone, w1 AS a, w2 AS b FROM lookup UNION ALL SELECT zone, w1, w3 FROM lookup
        UNION ALL SELECT zone, w2, w3 FROM lookup)
  WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b),
pairs AS (SELECT station_a, station_b, count(DISTINCT zone)::BIGINT AS zones FROM picked GROUP BY 1, 2),
wet AS (SELECT station, day, max(rain) > 0 AS wet FROM weather WHERE rain IS NOT NULL GROUP BY 1, 2),
counts AS (
  SELECT p.station_a, p.station_b, count(*) AS days,
         count(*) FILTER (WHERE x.wet AND y.wet) AS both_wet,
         count(*) FILTER (WHERE NOT x.wet AND NOT y.wet) AS both_dry,
         count(*) FILTER (WHERE x.wet AND NOT y.wet) AS only_a_wet,
         count(*) FILTER (WHERE NOT x.wet AND y.wet) AS only_b_wet
  FROM pairs p JOIN wet x ON x.station = p.station_a JOIN wet y ON y.station = p.station_b AND y.day = x.day
  GROUP BY 1, 2)
SELECT p.station_a, p.station_b, p.zones,
       coalesce(c.days, 0)::BIGINT AS days, coalesce(c.both_wet, 0)::BIGINT AS both_wet,
       coalesce(c.both_dry, 0)::BIGINT AS both_dry, coalesce(c.only_a_wet, 0)::BIGINT AS only_a_wet,
       coalesce(c.only_b_wet, 0)::BIGINT AS only_b_wet,
       (c.only_a_wet + c.only_b_wet)::DOUBLE / c.days::DOUBLE AS disagreement
FROM pairs p LEFT JOIN counts c ON p.station_a = c.station_a AND p.station_b = c.station_b
""")
