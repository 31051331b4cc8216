"""Rain against demand: the joins and statistics of the study, each taking (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raincab.operators import analysis as A, geo, neighbours, outlines, profiling, scaling, significance
from raincab.plans import building_blocks as B
from raincab.plans.sql_views import join_in_sql
from raincab.sources import tables
from raincab.sources.stages import join_path, new_run_dir, write_parquet


def normalise_zone_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The zoned scaling job: zone-day scores against fitted weekday bounds, stored."""
    out = join_path(new_run_dir(spark, "normalise_zone_day"), "zone_day_norm")
    return write_parquet(B.zone_day_norm(spark, base_dir), out)


def normalise_city_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The citywide scaling job: day scores against fitted weekday bounds, stored."""
    out = join_path(new_run_dir(spark, "normalise_city_day"), "city_day_norm")
    return write_parquet(B.city_day_norm(spark, base_dir), out)


def normalise_zone_day_fixed_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone-day scores against the pasted per-weekday constants."""
    return scaling.normalise_zone_day(B.zone_day(spark, base_dir), scaling.zone_fixed_bounds(spark))


def normalise_city_day_fixed_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Citywide day scores against the pasted per-weekday constants."""
    return scaling.normalise_city_day(B.city_day(spark, base_dir), scaling.city_fixed_bounds(spark))


def zone_ride_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ride bounds per weekday over all zone-days."""
    return scaling.zone_ride_bounds(B.zone_day(spark, base_dir))


def zone_minute_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total-minute bounds per weekday over all zone-days."""
    return scaling.zone_minute_bounds(B.zone_day(spark, base_dir))


def city_ride_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ride bounds per weekday over citywide days."""
    return scaling.city_ride_bounds(B.city_day(spark, base_dir))


def city_minute_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total-minute bounds per weekday over citywide days."""
    return scaling.city_minute_bounds(B.city_day(spark, base_dir))


def _joined(spark: SparkSession, base_dir: str, scaled: DataFrame | None = None) -> DataFrame:
    m = B.matching(spark, base_dir)
    scaled = B.zone_day_norm(spark, base_dir) if scaled is None else scaled
    return A.zone_rain_join(scaled, m.lookup, B.weather(spark, base_dir, m.usage))


def _first_rain(spark: SparkSession, base_dir: str, scaled: DataFrame | None = None) -> DataFrame:
    return A.first_reported_rain(_joined(spark, base_dir, scaled))


def _city_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.join_daily_rain(B.city_day_norm(spark, base_dir), B.daily_rain(spark, base_dir))


def zone_rain_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The study's SQL join, run through named SQL views and stored.

    Scaled zone-days, the stations of each zone and the weather reports are
    exposed as temporary views first.
    """
    m = B.matching(spark, base_dir)
    joined = join_in_sql(spark, B.zone_day_norm(spark, base_dir), m.lookup, B.weather(spark, base_dir, m.usage))
    return write_parquet(joined, join_path(new_run_dir(spark, "zone_rain_join"), "joined"))


def zone_day_first_rain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per joined zone-day, the rain of the nearest station that reported."""
    return _first_rain(spark, base_dir)


def zone_rain_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, Pearson r between first-reported rain and scaled rides."""
    return A.rain_correlation(_first_rain(spark, base_dir), "rides_norm")


def rain_effect_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which zones' correlations of rides with rain are real, and which chance alone would give."""
    return significance.rain_effect_significance(_first_rain(spark, base_dir))


def zone_neighbour_effect(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each zone's correlation with rain beside that of the zones around it.

    The table of adjoining zones and the citywide likeness with its chance level
    are stored as ``adjoining`` and ``likeness`` in ``run_dir``.
    """
    run_dir = run_dir or new_run_dir(spark, "zone_neighbour_effect")
    edges = write_parquet(outlines.outline_edges(tables.zone_shapes(spark, base_dir)), join_path(run_dir, "edges"))
    adjoining = write_parquet(neighbours.adjoining_zones(edges), join_path(run_dir, "adjoining"))
    effects = neighbours.neighbour_effect(zone_rain_correlation(spark, base_dir), adjoining, edges)
    effects = write_parquet(effects, join_path(run_dir, "effects"))
    write_parquet(neighbours.citywide_likeness(effects, adjoining), join_path(run_dir, "likeness"))
    return effects


def zone_rain_duration_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, Pearson r between first-reported rain and scaled minutes."""
    return A.rain_correlation(_first_rain(spark, base_dir), "minutes_norm")


def zone_rain_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, the least-squares line of scaled rides on first-reported rain."""
    return A.rain_regression(_first_rain(spark, base_dir), "rides_norm")


def city_rain_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's scaled citywide rides and minutes beside its total and average rain."""
    return _city_joined(spark, base_dir)


def zone_daily_rain_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled zone-days joined to the citywide daily rain."""
    return A.join_daily_rain(B.zone_day_norm(spark, base_dir), B.daily_rain(spark, base_dir))


def zone_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, the day-ordered series of rain, scaled rides and scaled minutes."""
    return A.zone_series(_first_rain(spark, base_dir))


def zone_scatter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rain against scaled rides for the four charted zones."""
    return A.zone_scatter(_first_rain(spark, base_dir))


def city_scatter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rain against scaled citywide rides and minutes, in long form."""
    return A.city_scatter(_city_joined(spark, base_dir))


def joined_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, min, max and mean of each measure of the joined table."""
    return A.summary_stats(_joined(spark, base_dir))


def rainy_vs_dry_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled citywide demand on wet against dry days."""
    return A.rainy_vs_dry_city(_city_joined(spark, base_dir))


def rainy_vs_dry_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, scaled rides on wet against dry days."""
    return A.rainy_vs_dry_zone(_first_rain(spark, base_dir))


def city_rain_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of daily rain against scaled citywide rides and minutes."""
    return A.city_rain_correlation(_city_joined(spark, base_dir))


def rain_bucket_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled citywide demand per band of average daily rain."""
    return A.rain_bucket_demand(_city_joined(spark, base_dir))


def borough_day_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rides and minutes per borough per day."""
    return A.borough_day_totals(B.zone_day(spark, base_dir), geo.zone_boroughs(tables.zone_shapes(spark, base_dir)))


def borough_rain_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per borough, Pearson r over days of total rain against raw ride counts."""
    return A.borough_rain_correlation(borough_day_totals(spark, base_dir), B.daily_rain(spark, base_dir))


def rain_demand_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled zone-day rides regressed on weekday, season and first-reported rain."""
    from raincab.operators.modeling import rain_demand_model as fit

    stored = write_parquet(_first_rain(spark, base_dir), join_path(new_run_dir(spark, "rain_demand_model"), "first_rain"))
    return fit(stored, "rides_norm")


def zone_correlation_bootstrap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, a 95% Poisson-bootstrap interval for the rain to scaled rides correlation."""
    from raincab.operators.modeling import bootstrap_correlation

    stored = write_parquet(
        _first_rain(spark, base_dir), join_path(new_run_dir(spark, "zone_correlation_bootstrap"), "first_rain")
    )
    return bootstrap_correlation(stored, "zone", "rain", "rides_norm")


# The scaling and the rain join in plain SQL over the raw tables.  Scores are
# min-max scaled per weekday (Sunday = 0) and printed to five places, which
# rounds the exact binary value as the library does; an empty range is NULL.
def _zone_day_ctes() -> str:
    from raincab.plans.trip_reports import VALID_TRIPS_SQL

    return VALID_TRIPS_SQL + """,
zone_day AS (
  SELECT day, zone, count(*)::BIGINT AS rides, sum(minutes)::BIGINT AS minutes FROM valid GROUP BY day, zone),
city_day AS (
  SELECT day, count(*)::BIGINT AS rides, sum(minutes)::BIGINT AS minutes FROM valid GROUP BY day),
zone_bounds AS (
  SELECT dayofweek(day)::INTEGER AS weekday, min(rides) AS rides_lo, max(rides) AS rides_hi,
         min(minutes) AS minutes_lo, max(minutes) AS minutes_hi
  FROM zone_day GROUP BY 1),
city_bounds AS (
  SELECT dayofweek(day)::INTEGER AS weekday, min(rides) AS rides_lo, max(rides) AS rides_hi,
         min(minutes) AS minutes_lo, max(minutes) AS minutes_hi
  FROM city_day GROUP BY 1),
zone_day_norm AS (
  SELECT z.day, dayofweek(z.day)::INTEGER AS weekday, z.zone,
    CASE WHEN b.rides_hi <> b.rides_lo THEN
      printf('%.5f', (z.rides - b.rides_lo)::DOUBLE / (b.rides_hi - b.rides_lo)::DOUBLE)::DOUBLE END AS rides_norm,
    CASE WHEN b.minutes_hi <> b.minutes_lo THEN
      printf('%.5f', (z.minutes - b.minutes_lo)::DOUBLE / (b.minutes_hi - b.minutes_lo)::DOUBLE)::DOUBLE END AS minutes_norm
  FROM zone_day z LEFT JOIN zone_bounds b ON dayofweek(z.day) = b.weekday),
city_day_norm AS (
  SELECT c.day, dayofweek(c.day)::INTEGER AS weekday,
    CASE WHEN b.rides_hi <> b.rides_lo THEN
      printf('%.5f', (c.rides - b.rides_lo)::DOUBLE / (b.rides_hi - b.rides_lo)::DOUBLE)::DOUBLE END AS rides_norm,
    CASE WHEN b.minutes_hi <> b.minutes_lo THEN
      printf('%.5f', (c.minutes - b.minutes_lo)::DOUBLE / (b.minutes_hi - b.minutes_lo)::DOUBLE)::DOUBLE END AS minutes_norm
  FROM city_day c LEFT JOIN city_bounds b ON dayofweek(c.day) = b.weekday)"""


def _study_ctes() -> str:
    from raincab.plans.station_reports import GEO_CTES
    from raincab.plans.weather_reports import WEATHER_CTES

    return _zone_day_ctes() + "," + GEO_CTES + "," + WEATHER_CTES + """,
reported AS (
  SELECT n.zone, w.day, list(w.rain) FILTER (rank = 1) AS first, list(w.rain) FILTER (rank = 2) AS second,
         list(w.rain) FILTER (rank = 3) AS third
  FROM nearest n JOIN weather w USING (station) GROUP BY ALL),
joined AS (
  SELECT day, weekday, zone, rides_norm, minutes_norm, r1, r2, unnest(coalesce(third, [NULL])) AS r3 FROM (
    SELECT * EXCLUDE (second), unnest(coalesce(second, [NULL])) AS r2 FROM (
      SELECT *, unnest(coalesce(first, [NULL])) AS r1 FROM zone_day_norm LEFT JOIN reported USING (zone, day)))),
first_rain AS (
  SELECT day, zone, rides_norm, minutes_norm, coalesce(r1, r2, r3) AS rain,
         (CASE WHEN r1 IS NOT NULL THEN 1 WHEN r2 IS NOT NULL THEN 2 ELSE 3 END)::INTEGER AS source_rank
  FROM joined WHERE coalesce(r1, r2, r3) IS NOT NULL)
"""


STUDY_CTES = _study_ctes()
ZONE_RIDE_BOUNDS_SQL = _zone_day_ctes() + "\nSELECT weekday, rides_lo AS lo, rides_hi AS hi FROM zone_bounds"
ZONE_MINUTE_BOUNDS_SQL = _zone_day_ctes() + "\nSELECT weekday, minutes_lo AS lo, minutes_hi AS hi FROM zone_bounds"
CITY_RIDE_BOUNDS_SQL = _zone_day_ctes() + "\nSELECT weekday, rides_lo AS lo, rides_hi AS hi FROM city_bounds"
CITY_MINUTE_BOUNDS_SQL = _zone_day_ctes() + "\nSELECT weekday, minutes_lo AS lo, minutes_hi AS hi FROM city_bounds"
NORMALISE_ZONE_DAY_SQL = _zone_day_ctes() + "\nSELECT day, weekday, zone, rides_norm, minutes_norm FROM zone_day_norm"
NORMALISE_CITY_DAY_SQL = _zone_day_ctes() + "\nSELECT day, weekday, rides_norm, minutes_norm FROM city_day_norm"
ZONE_RAIN_JOIN_SQL = _study_ctes() + "SELECT day, weekday, zone, rides_norm, minutes_norm, r1, r2, r3 FROM joined"
ZONE_DAY_FIRST_RAIN_SQL = _study_ctes() + "SELECT day, zone, rides_norm, minutes_norm, rain, source_rank FROM first_rain"
ZONE_RAIN_CORRELATION_SQL = _study_ctes() + """
SELECT zone, count(*)::BIGINT AS n,
  CASE WHEN count(*) >= 2 AND stddev_pop(rain::DOUBLE) * stddev_pop(rides_norm) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(rain::DOUBLE, rides_norm)
                                      / (stddev_pop(rain::DOUBLE) * stddev_pop(rides_norm)))) END AS r
FROM first_rain WHERE rides_norm IS NOT NULL GROUP BY zone
"""
CITY_RAIN_JOIN_SQL = _study_ctes() + """
SELECT c.day, c.weekday, c.rides_norm, c.minutes_norm, d.rain_total, d.rain_avg
FROM city_day_norm c JOIN daily d ON c.day = d.day
"""


def zone_rain_lag_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, Pearson r between scaled rides and the previous day's first-reported rain."""
    scaled = B.zone_day_norm(spark, base_dir)
    return A.lagged_rain_correlation(scaled, _first_rain(spark, base_dir, scaled), 1)


ZONE_RAIN_LAG_CORRELATION_SQL = _study_ctes() + """,
earlier AS (
  SELECT zone, day + INTERVAL 1 DAY AS day, avg(rain::DOUBLE) AS earlier_rain FROM first_rain GROUP BY zone, day),
pairs AS (
  SELECT z.zone, z.rides_norm, e.earlier_rain
  FROM zone_day_norm z JOIN earlier e ON z.zone = e.zone AND z.day = e.day::DATE
  WHERE z.rides_norm IS NOT NULL AND e.earlier_rain IS NOT NULL)
SELECT zone, count(*)::BIGINT AS n,
  CASE WHEN count(*) >= 2 AND stddev_pop(earlier_rain) * stddev_pop(rides_norm) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(earlier_rain, rides_norm)
                                      / (stddev_pop(earlier_rain) * stddev_pop(rides_norm)))) END AS r
FROM pairs GROUP BY zone
"""

RAINY_VS_DRY_CITY_SQL = _study_ctes() + """,
city_joined AS (SELECT c.rides_norm, c.minutes_norm, d.rain_total FROM city_day_norm c JOIN daily d ON c.day = d.day)
SELECT CASE WHEN rain_total > 0 THEN 'wet' ELSE 'dry' END AS class, count(*)::BIGINT AS days,
       avg(rides_norm) AS rides_mean, avg(minutes_norm) AS minutes_mean
FROM city_joined GROUP BY 1
"""
RAINY_VS_DRY_ZONE_SQL = _study_ctes() + """
SELECT zone, count(*) FILTER (WHERE rain > 0)::BIGINT AS wet_days, count(*) FILTER (WHERE rain = 0)::BIGINT AS dry_days,
       avg(CASE WHEN rain > 0 THEN rides_norm END) AS wet_mean, avg(CASE WHEN rain = 0 THEN rides_norm END) AS dry_mean,
       avg(CASE WHEN rain > 0 THEN rides_norm END) - avg(CASE WHEN rain = 0 THEN rides_norm END) AS difference
FROM first_rain GROUP BY zone
"""


def _pearson_sql(x: str, y: str) -> str:
    """Population Pearson r in SQL, NULL for fewer than two pairs or a constant series."""
    return (
        f"CASE WHEN count(*) >= 2 AND stddev_pop({x}) * stddev_pop({y}) > 0 THEN greatest(-1.0, least(1.0, "
        f"covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})))) END"
    )


_CITY_JOINED_CTE = """,
city_joined AS (
  SELECT c.day, c.weekday, c.rides_norm, c.minutes_norm, d.rain_total, d.rain_avg
  FROM city_day_norm c JOIN daily d ON c.day = d.day)
"""

ZONE_RAIN_DURATION_CORRELATION_SQL = _study_ctes() + f"""
SELECT zone, count(*)::BIGINT AS n, {_pearson_sql("rain::DOUBLE", "minutes_norm")} AS r
FROM first_rain WHERE minutes_norm IS NOT NULL GROUP BY zone
"""
ZONE_SCATTER_SQL = _study_ctes() + """
SELECT zone, day, rain, rides_norm FROM first_rain WHERE zone IN (132, 170, 88, 114)
"""
CITY_RAIN_CORRELATION_SQL = _study_ctes() + _CITY_JOINED_CTE + f""",
long AS (
  SELECT 'rides_norm' AS metric, rain_total::DOUBLE AS x, rides_norm AS y FROM city_joined
  UNION ALL SELECT 'minutes_norm', rain_total::DOUBLE, minutes_norm FROM city_joined)
SELECT metric, count(*)::BIGINT AS n, {_pearson_sql("x", "y")} AS r
FROM long WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY metric
"""
RAIN_BUCKET_DEMAND_SQL = _study_ctes() + _CITY_JOINED_CTE + """
SELECT CASE WHEN rain_avg <= 0 THEN 'dry' WHEN rain_avg <= 0.10 THEN 'light'
            WHEN rain_avg <= 0.50 THEN 'moderate' ELSE 'heavy' END AS band,
       count(*)::BIGINT AS days, avg(rides_norm) AS rides_mean, avg(minutes_norm) AS minutes_mean
FROM city_joined GROUP BY 1
"""
ZONE_DAILY_RAIN_JOIN_SQL = _study_ctes() + """
SELECT z.day, z.weekday, z.zone, z.rides_norm, z.minutes_norm, d.rain_total, d.rain_avg
FROM zone_day_norm z JOIN daily d ON z.day = d.day
"""

CITY_SCATTER_SQL = _study_ctes() + _CITY_JOINED_CTE + """
SELECT day, rain_total, rain_avg, 'rides_norm' AS metric, rides_norm AS value FROM city_joined
UNION ALL
SELECT day, rain_total, rain_avg, 'minutes_norm' AS metric, minutes_norm AS value FROM city_joined
"""
BOROUGH_RAIN_CORRELATION_SQL = _study_ctes() + f""",
boroughs AS (
  SELECT location_id::INTEGER AS zone, coalesce(arg_min(borough, object_id), 'Unknown') AS borough
  FROM zone_shapes GROUP BY location_id),
borough_days AS (
  SELECT z.day, coalesce(b.borough, 'Unknown') AS borough, sum(z.rides)::BIGINT AS rides
  FROM zone_day z LEFT JOIN boroughs b ON z.zone = b.zone GROUP BY z.day, coalesce(b.borough, 'Unknown')),
pairs AS (
  SELECT bd.borough, d.rain_total::DOUBLE AS x, bd.rides::DOUBLE AS y
  FROM borough_days bd JOIN daily d ON bd.day = d.day)
SELECT borough, count(*)::BIGINT AS n, {_pearson_sql("x", "y")} AS r FROM pairs GROUP BY borough
"""


def _fixed_scores_sql(daily: str, keys: str, ride_lo, ride_hi, minute_lo, minute_hi) -> str:
    """Scores of ``daily`` against pasted per-weekday bounds, as SQL."""

    def values(lo, hi):
        los = lo if isinstance(lo, list) else [lo] * 7
        return ", ".join(f"({w}, {int(los[w])}, {int(hi[w])})" for w in range(7))

    return f""",
fixed AS (
  SELECT r.weekday, r.lo AS rides_lo, r.hi AS rides_hi, m.lo AS minutes_lo, m.hi AS minutes_hi
  FROM (VALUES {values(ride_lo, ride_hi)}) r(weekday, lo, hi)
  JOIN (VALUES {values(minute_lo, minute_hi)}) m(weekday, lo, hi) ON r.weekday = m.weekday)
SELECT d.day, dayofweek(d.day)::INTEGER AS weekday{keys},
  CASE WHEN b.rides_hi <> b.rides_lo THEN
    printf('%.5f', (d.rides - b.rides_lo)::DOUBLE / (b.rides_hi - b.rides_lo)::DOUBLE)::DOUBLE END AS rides_norm,
  CASE WHEN b.minutes_hi <> b.minutes_lo THEN
    printf('%.5f', (d.minutes - b.minutes_lo)::DOUBLE / (b.minutes_hi - b.minutes_lo)::DOUBLE)::DOUBLE END AS minutes_norm
FROM {daily} d LEFT JOIN fixed b ON dayofweek(d.day) = b.weekday
"""


NORMALISE_ZONE_DAY_FIXED_BOUNDS_SQL = _zone_day_ctes() + _fixed_scores_sql(
    "zone_day", ", d.zone", scaling.ZONE_FIXED_RIDE_MIN, scaling.ZONE_FIXED_RIDE_MAX,
    scaling.ZONE_FIXED_MINUTE_MIN, scaling.ZONE_FIXED_MINUTE_MAX,
)
NORMALISE_CITY_DAY_FIXED_BOUNDS_SQL = _zone_day_ctes() + _fixed_scores_sql(
    "city_day", "", scaling.CITY_FIXED_RIDE_MIN, scaling.CITY_FIXED_RIDE_MAX,
    scaling.CITY_FIXED_MINUTE_MIN, scaling.CITY_FIXED_MINUTE_MAX,
)

JOINED_SUMMARY_STATS_SQL = _study_ctes() + """,
measures AS (
  SELECT 'rides_norm' AS column_name, rides_norm::DOUBLE AS v FROM joined
  UNION ALL SELECT 'minutes_norm', minutes_norm::DOUBLE FROM joined
  UNION ALL SELECT 'r1', r1::DOUBLE FROM joined
  UNION ALL SELECT 'r2', r2::DOUBLE FROM joined
  UNION ALL SELECT 'r3', r3::DOUBLE FROM joined)
SELECT column_name, count(v)::BIGINT AS n, min(v) AS min, max(v) AS max, avg(v) AS avg
FROM measures GROUP BY column_name
"""
ZONE_RAIN_REGRESSION_SQL = _study_ctes() + """,
pairs AS (SELECT zone, rain::DOUBLE AS x, rides_norm AS y FROM first_rain WHERE rides_norm IS NOT NULL),
fitted AS (
  SELECT zone, count(*)::BIGINT AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
         avg(x) AS mx, avg(y) AS my
  FROM pairs GROUP BY zone)
SELECT zone, n, slope, my - slope * mx AS intercept FROM fitted
"""


def unusual_zone_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone-days far from the zone's usual rides for the weekday, and whether they set the scaling bounds."""
    days = write_parquet(B.zone_day(spark, base_dir), join_path(new_run_dir(spark, "unusual_zone_days"), "zone_day"))
    return profiling.unusual_zone_days(days, scaling.zone_ride_bounds(days))


UNUSUAL_ZONE_DAYS_SQL = _zone_day_ctes() + """,
usual AS (
  SELECT day, zone, dayofweek(day)::INTEGER AS weekday, rides,
         median(rides) OVER (PARTITION BY zone, dayofweek(day)) AS usual FROM zone_day),
spread AS (
  SELECT *, median(abs(rides - usual)) OVER (PARTITION BY zone, weekday) AS spread FROM usual)
SELECT s.day, s.zone, s.weekday, s.rides, s.usual, s.spread, (s.rides - s.usual) / s.spread AS score,
       s.rides IN (b.rides_lo, b.rides_hi) AS sets_bound
FROM spread s JOIN zone_bounds b ON b.weekday = s.weekday
WHERE s.spread > 0 AND abs(s.rides - s.usual) > 5 * s.spread
"""
