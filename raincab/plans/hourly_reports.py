"""Reports on wet and dry hours and on matched days, each taking (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.operators import analysis as A, hourly, rain_spells, scaling
from raincab.plans import building_blocks as B
from raincab.plans.rain_reports import STUDY_CTES
from raincab.plans.station_reports import GEO_CTES
from raincab.plans.trip_reports import VALID_TRIPS_SQL
from raincab.sources import tables
from raincab.sources.stages import join_path, new_run_dir, write_parquet


def _wet_hours(spark: SparkSession, base_dir: str, lookup: DataFrame) -> DataFrame:
    """The zones' wet hours, stored, since reports read them more than once."""
    wet = hourly.zone_wet_hours(lookup, hourly.study_rain(tables.hourly_rain(spark, base_dir)))
    return write_parquet(wet, join_path(new_run_dir(spark, "wet_hours"), "zone_days"))


def zone_hourly_rain_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone and pickup hour, rides on days when it rained in that hour against days when it was dry."""
    lookup = B.lookup(spark, base_dir)
    trips = hourly.hourly_trips(tables.trip_lines(spark, base_dir))
    return hourly.hourly_rain_demand(trips, lookup, _wet_hours(spark, base_dir, lookup))


def trip_earnings_in_rain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, fare, tip, distance and passengers of a ride in wet and in dry hours."""
    trips = hourly.hourly_trips(tables.trip_lines(spark, base_dir))
    return hourly.earnings_in_rain(trips, _wet_hours(spark, base_dir, B.lookup(spark, base_dir)))


def route_minutes_in_rain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route, mean trip minutes in wet against dry hours: whether rain slows the same trip."""
    trips = hourly.hourly_trips(tables.trip_lines(spark, base_dir))
    return hourly.route_minutes(trips, _wet_hours(spark, base_dir, B.lookup(spark, base_dir)))


def rain_onset_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides by hours since rain began or ended, against what is usual at that time of the week."""
    folder = new_run_dir(spark, "rain_onset_demand")
    trips = hourly.hourly_trips(tables.trip_lines(spark, base_dir))
    rides = trips.groupBy("zone", "day", "hour").agg(F.count(F.lit(1)).alias("rides"))
    rides = write_parquet(rides, join_path(folder, "rides"))
    wet = hourly.zone_wet_hours(B.lookup(spark, base_dir), tables.hourly_rain(spark, base_dir))
    return rain_spells.onset_demand(rides, rain_spells.spell_hours(wet))


def matched_rain_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, rides on wet days against dry days of the same weekday up to four weeks away."""
    folder = new_run_dir(spark, "matched_rain_effect")
    days = write_parquet(B.zone_day(spark, base_dir), join_path(folder, "zone_day"))
    m = B.matching(spark, base_dir)
    joined = A.zone_rain_join(scaling.normalise_zone_day(days), m.lookup, B.weather(spark, base_dir, m.usage))
    wet = A.first_reported_rain(joined).groupBy("zone", "day").agg(A.rained("rain").alias("wet"))
    classed = write_parquet(days.select("zone", "day", "rides").join(wet, ["zone", "day"]), join_path(folder, "classed"))
    return A.matched_rain_effect(classed)


# The same results in plain SQL: a station-hour is a row, copies of a station-day once.
WET_HOURS_CTES = VALID_TRIPS_SQL + "," + GEO_CTES + """,
readings AS (
  SELECT station_id AS station, day, h::INTEGER AS hour, hundredths[h + 1] AS rain
  FROM (SELECT DISTINCT station_id, day, hundredths FROM hourly_rain), range(24) AS hours(h)
  WHERE hundredths[h + 1] IS NOT NULL AND day BETWEEN DATE '2017-01-01' AND DATE '2019-12-31'),
picks AS (
  SELECT zone, unnest([1, 2, 3]) AS rank, unnest([w1, w2, w3]) AS station FROM lookup),
zone_hours AS (
  SELECT zone, day, hour, arg_min(rain, rank) > 0 AS wet FROM picks JOIN readings USING (station) GROUP BY ALL),
trips AS (
  SELECT v.*, hour(v.pickup)::INTEGER AS hour, string_split(regexp_replace(line, ',+$', ''), ',')[9] AS to_field FROM valid v),
classed AS (SELECT t.*, h.wet FROM trips t LEFT JOIN zone_hours h USING (zone, day, hour))
"""
ZONE_HOURLY_RAIN_DEMAND_SQL = WET_HOURS_CTES + """,
days AS (
  SELECT zone, hour, count(*) FILTER (wet) AS wet_days, count(*) FILTER (NOT wet) AS dry_days FROM zone_hours GROUP BY ALL),
rides AS (
  SELECT zone, hour, count(*) FILTER (wet) AS wet_rides, count(*) FILTER (NOT wet) AS dry_rides,
         count(*) FILTER (wet IS NULL) AS unknown_rides
  FROM classed GROUP BY ALL)
SELECT l.zone, h::INTEGER AS hour, coalesce(wet_days, 0) AS wet_days, coalesce(dry_days, 0) AS dry_days,
       coalesce(wet_rides, 0) AS wet_rides, coalesce(dry_rides, 0) AS dry_rides, coalesce(unknown_rides, 0) AS unknown_rides,
       coalesce(wet_rides, 0) / nullif(wet_days, 0) AS wet_per_day, coalesce(dry_rides, 0) / nullif(dry_days, 0) AS dry_per_day
FROM lookup l CROSS JOIN range(24) AS hours(h)
LEFT JOIN days d ON d.zone = l.zone AND d.hour = h
LEFT JOIN rides r ON r.zone = l.zone AND r.hour = h
"""
TRIP_EARNINGS_IN_RAIN_SQL = WET_HOURS_CTES + """
SELECT zone, CASE WHEN wet THEN 'wet' ELSE 'dry' END AS class, count(*) AS rides,
       avg(fare) AS fare_per_ride, avg(tip) AS tip_per_ride, avg(distance) AS miles_per_ride,
       avg(passengers) AS passengers_per_ride, sum(fare)::DOUBLE / sum(minutes)::DOUBLE AS fare_per_minute,
       sum(tip)::DOUBLE / nullif(sum(fare)::DOUBLE, 0) AS tip_share
FROM classed WHERE wet IS NOT NULL GROUP BY ALL
"""
ROUTE_MINUTES_IN_RAIN_SQL = WET_HOURS_CTES + """
SELECT zone AS pickup_zone, to_field::INTEGER AS dropoff_zone,
       count(*) FILTER (wet) AS wet_trips, count(*) FILTER (NOT wet) AS dry_trips,
       avg(minutes) FILTER (wet) AS wet_minutes, avg(minutes) FILTER (NOT wet) AS dry_minutes,
       avg(minutes) FILTER (wet) / avg(minutes) FILTER (NOT wet) - 1 AS slowdown
FROM classed WHERE regexp_full_match(to_field, '[+-]?[0-9]+') AND try_cast(to_field AS INTEGER) IS NOT NULL
GROUP BY 1, 2 HAVING wet_trips > 0 AND dry_trips > 0
"""
MATCHED_RAIN_EFFECT_SQL = STUDY_CTES + """,
wet_days AS (SELECT zone, day, max(rain) > 0 AS wet FROM first_rain GROUP BY ALL),
days AS (SELECT zone, day, wet, rides FROM wet_days JOIN zone_day USING (zone, day)),
matched AS (
  SELECT w.zone, w.day, w.rides, avg(d.rides) AS expected
  FROM days w LEFT JOIN days d
    ON d.zone = w.zone AND NOT d.wet AND abs(d.day - w.day) IN (7, 14, 21, 28)
  WHERE w.wet GROUP BY ALL)
SELECT zone, count(*) AS wet_days, count(expected) AS matched_days,
       (sum(rides) FILTER (expected IS NOT NULL))::BIGINT AS rides, sum(expected) AS expected,
       sum(rides) FILTER (expected IS NOT NULL) / sum(expected) - 1 AS effect
FROM matched GROUP BY zone
"""
# Spells by numbering: consecutive hours of one kind share the difference of hour and row number.
RAIN_ONSET_DEMAND_SQL = VALID_TRIPS_SQL + "," + GEO_CTES + """,
picks AS (SELECT zone, unnest([1, 2, 3]) AS rank, unnest([w1, w2, w3]) AS station FROM lookup),
readings AS (
  SELECT DISTINCT station_id AS station, day, h::INTEGER AS hour, hundredths[h + 1] AS rain
  FROM hourly_rain, range(24) AS hours(h) WHERE hundredths[h + 1] IS NOT NULL),
zone_hours AS (
  SELECT zone, date_diff('hour', TIMESTAMP '2000-01-01', day) + hour AS clock, day, hour, arg_min(rain, rank) > 0 AS wet
  FROM picks JOIN readings USING (station) GROUP BY ALL),
runs AS (
  SELECT *, clock - row_number() OVER (PARTITION BY zone, wet ORDER BY clock) AS run FROM zone_hours),
spells AS (SELECT zone, wet, run, min(clock) AS start FROM runs GROUP BY ALL),
known AS (
  SELECT s.* FROM spells s JOIN zone_hours b ON b.zone = s.zone AND b.clock = s.start - 1),
rides AS (SELECT zone, day, hour(pickup)::INTEGER AS hour, count(*) AS n FROM valid GROUP BY ALL),
weeks AS (
  SELECT dayofweek(d) AS weekday, count(*) AS weeks
  FROM generate_series(DATE '2017-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS days(d) GROUP BY 1),
usual AS (
  SELECT zone, weekday, hour, sum(n) / any_value(weeks) AS usual
  FROM rides JOIN weeks ON weekday = dayofweek(day) GROUP BY ALL)
SELECT CASE WHEN r.wet THEN 'wet' ELSE 'dry' END AS spell, (r.clock - k.start)::INTEGER AS age, count(*) AS hours,
       coalesce(sum(t.n), 0)::BIGINT AS rides, coalesce(sum(u.usual), 0) AS expected,
       coalesce(sum(t.n), 0) / nullif(sum(u.usual), 0) AS ratio
FROM runs r JOIN known k USING (zone, wet, run)
LEFT JOIN rides t ON t.zone = r.zone AND t.day = r.day AND t.hour = r.hour
LEFT JOIN usual u ON u.zone = r.zone AND u.weekday = dayofweek(r.day) AND u.hour = r.hour
WHERE r.day BETWEEN DATE '2017-01-01' AND DATE '2019-12-31' AND r.zone IN (SELECT zone FROM rides)
GROUP BY 1, 2
"""
