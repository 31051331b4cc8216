"""The rain join in SQL, over tables that any SQL user of the session can query too."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# One left join per nearest station: a station that filed several reports for a
# day repeats the zone-day, one that filed none leaves NULL.
STATION_RAIN_SQL = """
SELECT scaled.day, scaled.weekday, scaled.zone, scaled.rides_norm, scaled.minutes_norm,
       nearest.rain AS r1, second.rain AS r2, third.rain AS r3
FROM raincab_scaled_zone_days AS scaled
LEFT JOIN raincab_zone_stations AS picked ON picked.zone = scaled.zone
LEFT JOIN raincab_station_reports AS nearest ON nearest.day = scaled.day AND nearest.station = picked.w1
LEFT JOIN raincab_station_reports AS second ON second.day = scaled.day AND second.station = picked.w2
LEFT JOIN raincab_station_reports AS third ON third.day = scaled.day AND third.station = picked.w3
"""


def join_in_sql(spark: SparkSession, scaled: DataFrame, stations: DataFrame, reports: DataFrame) -> DataFrame:
    """Expose the three tables under names of the library's own and join them there."""
    scaled.createOrReplaceTempView("raincab_scaled_zone_days")
    stations.createOrReplaceTempView("raincab_zone_stations")
    reports.createOrReplaceTempView("raincab_station_reports")
    return spark.sql(STATION_RAIN_SQL)
