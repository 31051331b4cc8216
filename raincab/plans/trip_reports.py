"""Trip reports over the raw tables: each function takes (spark, base_dir).

``base_dir`` is a folder holding the raw tables (see ``raincab.sources.tables``).
Jobs that the study stores (valid trips, rejects, zone-day and city-day
tables) write into a fresh folder under the session's checkpoint directory
and return the stored table; reports are returned as lazy DataFrames.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables registered as views under their names; the tests run them in DuckDB
as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.functions.calendar import STUDY_DAYS, month_start, weekday_index
from raincab.operators import demand_breaks, demand_groups, sketches, travel_areas, trips as T
from raincab.operators.hourly import hourly_trips
from raincab.plans import trip_jobs
from raincab.sources import tables
from raincab.sources.stages import join_path, new_run_dir, write_parquet


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.trip_lines(spark, base_dir)


def parse_trip_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed trip records of every parseable data line, before the year, duration and zone filters."""
    return T.parse_trip_lines(_lines(spark, base_dir))


def trip_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of unparseable trip lines, written to a fresh run folder."""
    return trip_jobs.run_trip_rejects(spark, _lines(spark, base_dir), new_run_dir(spark, "trip_rejects"))


def clean_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trips stored by pickup month, rejects beside them."""
    return trip_jobs.run_clean_trips(spark, _lines(spark, base_dir), new_run_dir(spark, "clean_trips"))


def clean_trips_zone_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trip cleaning job: stored totals per pickup day and zone."""
    return trip_jobs.run_zone_day(spark, _lines(spark, base_dir), new_run_dir(spark, "zone_day"))


def clean_trips_city_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The citywide cleaning job: stored totals per pickup day."""
    return trip_jobs.run_city_day(spark, _lines(spark, base_dir), new_run_dir(spark, "city_day"))


def zone_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone-day totals computed lazily from the raw lines (no stored output)."""
    return T.zone_day_totals(T.narrow_clean_trips(_lines(spark, base_dir)))


def city_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Citywide day totals computed lazily from the raw lines (no stored output)."""
    return T.city_day_totals(T.narrow_clean_trips(_lines(spark, base_dir)))


def trip_line_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trip file, counts of lines by class: the cleaning job's validation report."""
    return T.trip_line_audit(_lines(spark, base_dir))


def trip_field_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each raw trip field is empty over all data lines."""
    return T.trip_field_completeness(_lines(spark, base_dir))


def late_trip_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trips filed under a month other than their pickup month, per file."""
    return T.late_trip_lines(T.clean_trips(_lines(spark, base_dir)))


def repeated_trip_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data line texts found at two or more places in the raw files."""
    return T.repeated_trip_lines(_lines(spark, base_dir))


def trip_minutes_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed in-period trips by band of whole minutes."""
    return T.trip_minutes_histogram(T.parse_trip_lines(_lines(spark, base_dir)))


def most_used_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profiling job: valid rides per pickup zone, also written as tab-separated text."""
    from raincab.operators.profiling import zone_rides
    from raincab.sources.sinks import read_key_counts, write_key_counts

    out = new_run_dir(spark, "most_used_zones")
    write_key_counts(zone_rides(zone_day(spark, base_dir)), out)
    return read_key_counts(spark, out, key="zone", value="rides")


def top_zones(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n pickup zones with the most valid rides, ranked."""
    from raincab.operators.profiling import top_zones as top, zone_rides

    return top(zone_rides(zone_day(spark, base_dir)), n)


def zone_demand_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zones grouped by when in the week their rides start: commuter, night-life and airport zones fall apart."""
    profiles = demand_groups.weekly_profiles(_lines(spark, base_dir))
    return demand_groups.demand_groups(write_parquet(profiles, join_path(new_run_dir(spark, "demand_groups"), "profiles")))


def zone_demand_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of steady demand of every zone, and how much demand changed between them."""
    return demand_breaks.demand_breaks(zone_day(spark, base_dir).select("zone", "day", "rides"))


def zone_flow_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zones grouped by the trips between them."""
    trips = hourly_trips(_lines(spark, base_dir)).filter("dropoff_zone IS NOT NULL")
    flows = trips.groupBy("zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("trips"))
    return travel_areas.travel_areas(write_parquet(flows, join_path(new_run_dir(spark, "travel_areas"), "flows")))


def zone_day_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, study days with and without valid trips."""
    return zone_day(spark, base_dir).groupBy("zone").agg(F.count(F.lit(1)).alias("days_with_trips")).select(
        "zone", "days_with_trips", (F.lit(STUDY_DAYS) - F.col("days_with_trips")).cast("bigint").alias("days_without"),
    )


def weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone and weekday: days with trips, rides, rides per day and minutes per ride."""
    zd = zone_day(spark, base_dir)
    return zd.groupBy("zone", weekday_index(F.col("day")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("rides").cast("bigint").alias("rides"),
        F.sum("minutes").alias("_minutes"),
    ).select(
        "zone", "weekday", "days", "rides",
        (F.col("rides") / F.col("days")).alias("rides_per_day"),
        F.try_divide(F.col("_minutes").cast("double"), F.col("rides").cast("double")).alias("minutes_per_ride"),
    )


def city_month_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly citywide totals of valid trips, minutes, fares and tips."""
    cd = city_day(spark, base_dir)
    return cd.groupBy(month_start(F.col("day")).alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("rides").cast("bigint").alias("rides"),
        F.sum("minutes").cast("bigint").alias("minutes"),
        F.sum("fare").cast("decimal(18,2)").alias("fare"), F.sum("tips").cast("decimal(18,2)").alias("tips"),
    ).withColumn("minutes_per_ride", F.try_divide(F.col("minutes").cast("double"), F.col("rides").cast("double")))


def approx_trip_minutes_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip minutes per weekday."""
    return sketches.minutes_quantiles_by_weekday(T.narrow_clean_trips(_lines(spark, base_dir)))


def approx_zone_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup zones holding at least one percent of valid trips, with estimated counts."""
    return sketches.zone_heavy_hitters(T.narrow_clean_trips(_lines(spark, base_dir)))


def borough_day_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rides and minutes per borough per day."""
    from raincab.operators.geo import zone_boroughs

    zd = zone_day(spark, base_dir)
    boroughs = zone_boroughs(tables.zone_shapes(spark, base_dir))
    from raincab.operators.analysis import borough_day_totals as totals

    return totals(zd, boroughs)


# Valid trips in SQL: the same parsing and filter rules, as an independent statement.
VALID_TRIPS_SQL = r"""
WITH lines AS (SELECT DISTINCT source_file, line_no, line FROM trip_lines),
split AS (
  SELECT source_file, line_no, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM lines),
fields AS (
  SELECT source_file, line_no, line, f, len(f) AS n,
         f[2] AS t1, f[3] AS t2, f[4] AS p, f[5] AS d, f[8] AS z, f[11] AS fa, f[14] AS ti
  FROM split),
examined AS (
  SELECT * FROM fields WHERE coalesce(f[1], '') <> 'VendorID' AND n >= 17),
checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(t1, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(t1, '%Y-%m-%d %H:%M:%S') END AS pickup,
    CASE WHEN regexp_full_match(t2, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(t2, '%Y-%m-%d %H:%M:%S') END AS dropoff
  FROM examined),
judged AS (
  SELECT *,
    CASE WHEN pickup IS NULL OR dropoff IS NULL THEN 'bad_time'
         WHEN (p <> '' AND NOT (regexp_full_match(p, '[+-]?[0-9]+') AND try_cast(p AS INTEGER) IS NOT NULL))
           OR (z <> '' AND NOT (regexp_full_match(z, '[+-]?[0-9]+') AND try_cast(z AS INTEGER) IS NOT NULL))
           OR (d <> '' AND NOT regexp_full_match(d, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
           OR (fa <> '' AND NOT regexp_full_match(fa, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
           OR (ti <> '' AND NOT regexp_full_match(ti, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
         THEN 'bad_number' END AS reason
  FROM checked),
parsed AS (
  SELECT source_file, line_no, line, pickup, dropoff,
    CASE WHEN p = '' THEN 1 ELSE CAST(p AS INTEGER) END AS passengers,
    CASE WHEN d = '' THEN 0 ELSE CAST(d AS DECIMAL(18,2)) END AS distance,
    CASE WHEN z = '' THEN NULL ELSE CAST(z AS INTEGER) END AS zone,
    CASE WHEN fa = '' THEN 0 ELSE CAST(fa AS DECIMAL(18,2)) END AS fare,
    CASE WHEN ti = '' THEN 0 ELSE CAST(ti AS DECIMAL(18,2)) END AS tip,
    CAST(trunc(date_diff('second', pickup, dropoff) / 60) AS BIGINT) AS minutes,
    CAST(pickup AS DATE) AS day
  FROM judged WHERE reason IS NULL),
valid AS (
  SELECT * FROM parsed
  WHERE year(pickup) >= 2017 AND year(dropoff) <= 2019
    AND minutes BETWEEN 2 AND 1439 AND zone IS NOT NULL)
"""

ZONE_DAY_TOTALS_SQL = VALID_TRIPS_SQL + """
SELECT day, zone, count(*)::BIGINT AS rides, sum(minutes)::BIGINT AS minutes,
       sum(passengers)::BIGINT AS passengers, sum(distance)::DECIMAL(18,2) AS distance,
       sum(fare)::DECIMAL(18,2) AS fare, sum(tip)::DECIMAL(18,2) AS tips
FROM valid GROUP BY day, zone
"""

CITY_DAY_TOTALS_SQL = VALID_TRIPS_SQL + """
SELECT day, count(*)::BIGINT AS rides, sum(minutes)::BIGINT AS minutes,
       sum(passengers)::BIGINT AS passengers, sum(distance)::DECIMAL(18,2) AS distance,
       sum(fare)::DECIMAL(18,2) AS fare, sum(tip)::DECIMAL(18,2) AS tips
FROM valid GROUP BY day
"""

TRIP_REJECTS_SQL = VALID_TRIPS_SQL.replace(
    "valid AS (", "unused AS (", 1
) + """
SELECT source_file, line_no, line, reason FROM judged WHERE reason IS NOT NULL
"""

# Profiles of the valid trips in SQL, over the same valid-trip rules.
_ZONE_DAY_CTE = VALID_TRIPS_SQL + """,
zone_day AS (
  SELECT day, zone, count(*)::BIGINT AS rides, sum(minutes)::BIGINT AS minutes FROM valid GROUP BY day, zone),
zone_rides AS (SELECT zone, sum(rides)::BIGINT AS rides FROM zone_day GROUP BY zone)
"""

MOST_USED_ZONES_SQL = _ZONE_DAY_CTE + "SELECT zone, rides FROM zone_rides"

TOP_ZONES_SQL = _ZONE_DAY_CTE + """
SELECT row_number() OVER (ORDER BY rides DESC, zone)::INTEGER AS place, zone, rides
FROM zone_rides ORDER BY rides DESC, zone LIMIT 10
"""

ZONE_DAY_GAPS_SQL = _ZONE_DAY_CTE + """
SELECT zone, count(*)::BIGINT AS days_with_trips, (1095 - count(*))::BIGINT AS days_without
FROM zone_day GROUP BY zone
"""

WEEKDAY_PROFILE_SQL = _ZONE_DAY_CTE + """
SELECT zone, dayofweek(day)::INTEGER AS weekday, count(*)::BIGINT AS days, sum(rides)::BIGINT AS rides,
       sum(rides)::DOUBLE / count(*) AS rides_per_day,
       CASE WHEN sum(rides) > 0 THEN sum(minutes)::DOUBLE / sum(rides)::DOUBLE END AS minutes_per_ride
FROM zone_day GROUP BY zone, dayofweek(day)
"""

CITY_MONTH_TOTALS_SQL = VALID_TRIPS_SQL + """
SELECT date_trunc('month', day)::DATE AS month, count(DISTINCT day)::BIGINT AS days, count(*)::BIGINT AS rides,
       sum(minutes)::BIGINT AS minutes, sum(fare)::DECIMAL(18,2) AS fare, sum(tip)::DECIMAL(18,2) AS tips,
       CASE WHEN count(*) > 0 THEN sum(minutes)::DOUBLE / count(*)::DOUBLE END AS minutes_per_ride
FROM valid GROUP BY 1
"""

BOROUGH_DAY_TOTALS_SQL = _ZONE_DAY_CTE + """,
boroughs AS (
  SELECT location_id::INTEGER AS zone, coalesce(arg_min(borough, object_id), 'Unknown') AS borough
  FROM zone_shapes GROUP BY location_id)
SELECT z.day, coalesce(b.borough, 'Unknown') AS borough, count(DISTINCT z.zone)::BIGINT AS zones,
       sum(z.rides)::BIGINT AS rides, sum(z.minutes)::BIGINT AS minutes
FROM zone_day z LEFT JOIN boroughs b ON z.zone = b.zone
GROUP BY z.day, coalesce(b.borough, 'Unknown')
"""

CLEAN_TRIPS_SQL = VALID_TRIPS_SQL + """
SELECT source_file, line_no, pickup, dropoff, day, zone, minutes, passengers, distance, fare, tip FROM valid
"""
PARSE_TRIP_LINES_SQL = VALID_TRIPS_SQL + """
SELECT source_file, line_no, pickup, dropoff, passengers, distance, zone, fare, tip FROM parsed
"""

# Citywide days split by delivery: a trip is on time when its file arrived
# before midnight at the start of pickup day + 91 days; no arrival record is late.
CITY_DAY_LATE_SQL = VALID_TRIPS_SQL + """,
delivered AS (
  SELECT v.day, v.minutes,
         coalesce(a.arrived_at < (v.day + INTERVAL 91 DAY), false) AS on_time
  FROM valid v LEFT JOIN file_arrivals a ON v.source_file = a.source_file)
SELECT day, count(*) FILTER (WHERE on_time)::BIGINT AS rides,
       coalesce(sum(minutes) FILTER (WHERE on_time), 0)::BIGINT AS minutes,
       count(*) FILTER (WHERE NOT on_time)::BIGINT AS late_rides
FROM delivered GROUP BY day
"""

# Days with an on-time trip, and the first delivery at or after their closing time.
CLOSED_CITY_DAYS_SQL = VALID_TRIPS_SQL + """,
days AS (
  SELECT v.day, count(*)::BIGINT AS rides, sum(minutes)::BIGINT AS minutes
  FROM valid v JOIN file_arrivals a ON v.source_file = a.source_file AND a.arrived_at < v.day + INTERVAL 91 DAY
  GROUP BY v.day),
deliveries AS (
  SELECT source_file, arrived_at, row_number() OVER (ORDER BY arrived_at, source_file)::BIGINT AS batch
  FROM file_arrivals WHERE source_file IN (SELECT source_file FROM trip_lines))
SELECT d.day, d.rides, d.minutes, min(f.batch) AS batch, arg_min(f.source_file, f.batch) AS source_file,
       min(f.arrived_at) AS closed_at
FROM days d JOIN deliveries f ON f.arrived_at >= d.day + INTERVAL 91 DAY
GROUP BY ALL
"""

# Every distinct line with its class, in the order the classes are tested.
_LINE_CLASSES_CTE = VALID_TRIPS_SQL + """,
classed AS (
  SELECT f.source_file, f.line_no,
    CASE WHEN coalesce(f.f[1], '') = 'VendorID' THEN 'header'
         WHEN f.n < 17 THEN 'short'
         WHEN j.reason IS NOT NULL THEN 'rejected'
         WHEN year(p.pickup) < 2017 OR year(p.dropoff) > 2019 THEN 'out_of_years'
         WHEN p.minutes NOT BETWEEN 2 AND 1439 THEN 'bad_duration'
         WHEN p.zone IS NULL THEN 'no_zone'
         ELSE 'kept' END AS line_class
  FROM fields f
  LEFT JOIN judged j ON f.source_file = j.source_file AND f.line_no = j.line_no
  LEFT JOIN parsed p ON f.source_file = p.source_file AND f.line_no = p.line_no)
"""

TRIP_LINE_AUDIT_SQL = _LINE_CLASSES_CTE + """
SELECT source_file, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE line_class = 'header')::BIGINT AS headers,
  count(*) FILTER (WHERE line_class = 'short')::BIGINT AS short,
  count(*) FILTER (WHERE line_class = 'rejected')::BIGINT AS rejected,
  count(*) FILTER (WHERE line_class = 'out_of_years')::BIGINT AS out_of_years,
  count(*) FILTER (WHERE line_class = 'bad_duration')::BIGINT AS bad_duration,
  count(*) FILTER (WHERE line_class = 'no_zone')::BIGINT AS no_zone,
  count(*) FILTER (WHERE line_class = 'kept')::BIGINT AS kept
FROM classed GROUP BY source_file
"""

TRIP_MINUTES_HISTOGRAM_SQL = VALID_TRIPS_SQL + """
SELECT CASE WHEN minutes < 0 THEN 'negative' WHEN minutes < 2 THEN 'under_2' WHEN minutes < 60 THEN '2_to_59'
            WHEN minutes < 1440 THEN '60_to_1439' ELSE 'day_or_more' END AS bucket,
       count(*)::BIGINT AS trips
FROM parsed WHERE year(pickup) >= 2017 AND year(dropoff) <= 2019 GROUP BY 1
"""

LATE_TRIP_LINES_SQL = VALID_TRIPS_SQL + """,
filed AS (
  SELECT source_file, pickup,
         try_cast(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) || '-01' AS DATE) AS file_month
  FROM valid)
SELECT source_file, file_month, count(*)::BIGINT AS trips,
       count(*) FILTER (WHERE pickup < file_month::TIMESTAMP)::BIGINT AS earlier,
       count(*) FILTER (WHERE pickup >= (file_month + INTERVAL 1 MONTH)::TIMESTAMP)::BIGINT AS later
FROM filed GROUP BY source_file, file_month
"""

REPEATED_TRIP_LINES_SQL = VALID_TRIPS_SQL + """
SELECT line, count(*)::BIGINT AS places, count(DISTINCT source_file)::BIGINT AS files
FROM examined GROUP BY line HAVING count(*) >= 2
"""


def _field_positions_sql() -> str:
    from raincab.operators.trips import TRIP_FIELD_NAMES

    return ", ".join(f"({i}, '{name}')" for i, name in enumerate(TRIP_FIELD_NAMES))


# Every comma separates a field here, trailing empty ones included; a line
# too short to have a position counts as empty there.
TRIP_FIELD_COMPLETENESS_SQL = VALID_TRIPS_SQL + f""",
positions (position, field_name) AS (VALUES {_field_positions_sql()})
SELECT p.position::INTEGER AS position, p.field_name, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE coalesce(string_split(e.line, ',')[p.position + 1], '') = '')::BIGINT AS empty,
       (count(*) FILTER (WHERE coalesce(string_split(e.line, ',')[p.position + 1], '') = ''))::DOUBLE
         / count(*)::DOUBLE AS share
FROM positions p CROSS JOIN examined e GROUP BY p.position, p.field_name
"""
