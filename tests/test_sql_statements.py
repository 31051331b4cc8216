"""Station matching, weather, scaling and the rain join against their SQL statements in DuckDB."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from raincab.plans import hourly_reports, rain_reports, station_reports, study_checks, study_files, study_run, trip_reports, weather_reports

CASES = [
    (station_reports.zone_centres, station_reports.ZONE_CENTRES_SQL),
    (station_reports.nearest_stations, station_reports.NEAREST_STATIONS_SQL),
    (station_reports.station_lookup, station_reports.STATION_LOOKUP_SQL),
    (station_reports.station_usage, station_reports.STATION_USAGE_SQL),
    (weather_reports.clean_weather, weather_reports.CLEAN_WEATHER_SQL),
    (weather_reports.daily_rain, weather_reports.DAILY_RAIN_SQL),
    (rain_reports.zone_ride_bounds, rain_reports.ZONE_RIDE_BOUNDS_SQL),
    (rain_reports.zone_minute_bounds, rain_reports.ZONE_MINUTE_BOUNDS_SQL),
    (rain_reports.city_ride_bounds, rain_reports.CITY_RIDE_BOUNDS_SQL),
    (rain_reports.city_minute_bounds, rain_reports.CITY_MINUTE_BOUNDS_SQL),
    (rain_reports.normalise_zone_day, rain_reports.NORMALISE_ZONE_DAY_SQL),
    (rain_reports.normalise_city_day, rain_reports.NORMALISE_CITY_DAY_SQL),
    (rain_reports.zone_rain_join, rain_reports.ZONE_RAIN_JOIN_SQL),
    (rain_reports.zone_day_first_rain, rain_reports.ZONE_DAY_FIRST_RAIN_SQL),
    (rain_reports.zone_rain_correlation, rain_reports.ZONE_RAIN_CORRELATION_SQL),
    (study_run.rain_study_run, rain_reports.ZONE_RAIN_CORRELATION_SQL),
    (rain_reports.city_rain_join, rain_reports.CITY_RAIN_JOIN_SQL),
    (rain_reports.zone_rain_lag_correlation, rain_reports.ZONE_RAIN_LAG_CORRELATION_SQL),
    (trip_reports.most_used_zones, trip_reports.MOST_USED_ZONES_SQL),
    (trip_reports.top_zones, trip_reports.TOP_ZONES_SQL),
    (trip_reports.zone_day_gaps, trip_reports.ZONE_DAY_GAPS_SQL),
    (trip_reports.weekday_profile, trip_reports.WEEKDAY_PROFILE_SQL),
    (trip_reports.city_month_totals, trip_reports.CITY_MONTH_TOTALS_SQL),
    (trip_reports.borough_day_totals, trip_reports.BOROUGH_DAY_TOTALS_SQL),
    (station_reports.station_coverage, station_reports.STATION_COVERAGE_SQL),
    (station_reports.unused_stations, station_reports.UNUSED_STATIONS_SQL),
    (weather_reports.daily_rain_gaps, weather_reports.DAILY_RAIN_GAPS_SQL),
    (weather_reports.rain_station_spread, weather_reports.RAIN_STATION_SPREAD_SQL),
    (rain_reports.rainy_vs_dry_city, rain_reports.RAINY_VS_DRY_CITY_SQL),
    (rain_reports.rainy_vs_dry_zone, rain_reports.RAINY_VS_DRY_ZONE_SQL),
    (weather_reports.weather_rejects, weather_reports.WEATHER_REJECTS_SQL),
    (weather_reports.keep_used_station_lines, weather_reports.KEEP_USED_STATION_LINES_SQL),
    (weather_reports.station_retention_counts, weather_reports.STATION_RETENTION_COUNTS_SQL),
    (weather_reports.parse_weather_lines, weather_reports.PARSE_WEATHER_LINES_SQL),
    (weather_reports.weather_duplicate_reports, weather_reports.WEATHER_DUPLICATE_REPORTS_SQL),
    (rain_reports.zone_rain_duration_correlation, rain_reports.ZONE_RAIN_DURATION_CORRELATION_SQL),
    (rain_reports.zone_scatter, rain_reports.ZONE_SCATTER_SQL),
    (rain_reports.city_rain_correlation, rain_reports.CITY_RAIN_CORRELATION_SQL),
    (rain_reports.rain_bucket_demand, rain_reports.RAIN_BUCKET_DEMAND_SQL),
    (rain_reports.zone_daily_rain_join, rain_reports.ZONE_DAILY_RAIN_JOIN_SQL),
    (trip_reports.clean_trips, trip_reports.CLEAN_TRIPS_SQL),
    (trip_reports.parse_trip_lines, trip_reports.PARSE_TRIP_LINES_SQL),
    (weather_reports.file_delivery_lag, weather_reports.FILE_DELIVERY_LAG_SQL),
    (station_reports.zone_station_distances, station_reports.ZONE_STATION_DISTANCES_SQL),
    (rain_reports.city_scatter, rain_reports.CITY_SCATTER_SQL),
    (rain_reports.borough_rain_correlation, rain_reports.BOROUGH_RAIN_CORRELATION_SQL),
    (rain_reports.normalise_zone_day_fixed_bounds, rain_reports.NORMALISE_ZONE_DAY_FIXED_BOUNDS_SQL),
    (rain_reports.normalise_city_day_fixed_bounds, rain_reports.NORMALISE_CITY_DAY_FIXED_BOUNDS_SQL),
    (trip_reports.trip_line_audit, trip_reports.TRIP_LINE_AUDIT_SQL),
    (trip_reports.trip_minutes_histogram, trip_reports.TRIP_MINUTES_HISTOGRAM_SQL),
    (trip_reports.late_trip_lines, trip_reports.LATE_TRIP_LINES_SQL),
    (trip_reports.repeated_trip_lines, trip_reports.REPEATED_TRIP_LINES_SQL),
    (trip_reports.trip_field_completeness, trip_reports.TRIP_FIELD_COMPLETENESS_SQL),
    (weather_reports.weather_field_completeness, weather_reports.WEATHER_FIELD_COMPLETENESS_SQL),
    (weather_reports.weather_station_coverage, weather_reports.WEATHER_STATION_COVERAGE_SQL),
    (weather_reports.weather_latest_reports, weather_reports.WEATHER_LATEST_REPORTS_SQL),
    (weather_reports.station_position_drift, weather_reports.STATION_POSITION_DRIFT_SQL),
    (weather_reports.rain_gap_estimates, weather_reports.RAIN_GAP_ESTIMATES_SQL),
    (weather_reports.rain_gap_errors, weather_reports.RAIN_GAP_ERRORS_SQL),
    (rain_reports.joined_summary_stats, rain_reports.JOINED_SUMMARY_STATS_SQL),
    (rain_reports.zone_rain_regression, rain_reports.ZONE_RAIN_REGRESSION_SQL),
    (station_reports.export_lookup_csv, station_reports.EXPORT_LOOKUP_CSV_SQL),
    (rain_reports.unusual_zone_days, rain_reports.UNUSUAL_ZONE_DAYS_SQL),
    (station_reports.zone_shape_audit, station_reports.ZONE_SHAPE_AUDIT_SQL),
    (weather_reports.station_rain_agreement, weather_reports.STATION_RAIN_AGREEMENT_SQL),
    (hourly_reports.zone_hourly_rain_demand, hourly_reports.ZONE_HOURLY_RAIN_DEMAND_SQL),
    (hourly_reports.trip_earnings_in_rain, hourly_reports.TRIP_EARNINGS_IN_RAIN_SQL),
    (hourly_reports.route_minutes_in_rain, hourly_reports.ROUTE_MINUTES_IN_RAIN_SQL),
    (hourly_reports.matched_rain_effect, hourly_reports.MATCHED_RAIN_EFFECT_SQL),
    (hourly_reports.rain_onset_demand, hourly_reports.RAIN_ONSET_DEMAND_SQL),
    (study_checks.study_robustness, study_checks.STUDY_ROBUSTNESS_SQL),
    (study_files.export_study_files, study_files.EXPORT_STUDY_FILES_SQL),
]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, which, query, sql, request):
    base = request.getfixturevalue(which)
    con = duck(base)
    rows = con.execute(sql).fetchall()
    columns = [d[0] for d in con.description]
    assert_same_rows(query(spark, base), rows, columns)
