"""Versions of each zone-day's rain, as reports and corrections were delivered.

A zone-day takes its rain from the nearest of its three stations that has a
report.  A delivery can bring a correction, or the first report of a nearer
station; either ends the current version and begins the next one.  Deliveries
are applied in order of arrival, so ended versions never change again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPORT = "struct<rain: decimal(18,2), station: string>"
KNOWN = ("r1", "r2", "r3")
HISTORY_COLUMNS = ["zone", "day", "version", "rain", "station", "valid_from", "valid_to"]
HISTORY_SCHEMA = (
    "zone int, day date, version int, rain decimal(18,2), station string, valid_from timestamp_ntz, "
    f"valid_to timestamp_ntz, r1 {REPORT}, r2 {REPORT}, r3 {REPORT}"
)


def delivered_reports(parsed: DataFrame, arrivals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per zone, day and moment of delivery, the reports (r1, r2, r3) that its three stations delivered then.

    Of several lines for a station-day the one with the larger line_no counts,
    then the one of the larger source_file.  Files without a known arrival
    have a NULL moment, which comes before all others.
    """
    ranked = F.explode(F.array(*[F.struct(F.lit(i).alias("rank"), F.col(f"w{i}").alias("station")) for i in (1, 2, 3)]))
    picks = lookup.select("zone", ranked.alias("pick")).select("zone", "pick.*").filter("station IS NOT NULL")
    moments = arrivals.select("source_file", F.col("arrived_at").cast("timestamp_ntz").alias("moment"))
    reports = parsed.filter("rain IS NOT NULL").join(F.broadcast(picks.select("station").distinct()), "station", "left_semi")
    best = reports.join(moments, "source_file", "left").groupBy("station", "day", "moment")
    best = best.agg(F.max(F.struct("line_no", "source_file", "rain")).alias("best"))
    report = F.struct(F.col("best.rain").alias("rain"), F.col("station").alias("station"))
    by_rank = [F.max(F.when(F.col("rank") == i + 1, report)).alias(r) for i, r in enumerate(KNOWN)]
    return best.join(F.broadcast(picks), "station").groupBy("zone", "day", "moment").agg(*by_rank)


def next_versions(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Apply deliveries to the current versions: these, ended where something changed, and all new ones.

    Besides the history's columns each row holds the latest report of each
    station, also of those that a nearer one hides.
    """
    in_time = Window.partitionBy("zone", "day").orderBy("valid_from")
    zone_day = Window.partitionBy("zone", "day")
    rows = current.select("zone", "day", "version", "valid_from", *KNOWN).unionByName(
        delivered.withColumnRenamed("moment", "valid_from"), allowMissingColumns=True
    )
    known = rows.withColumns({r: F.last(r, ignorenulls=True).over(in_time) for r in KNOWN})
    seen = known.withColumn("seen", F.coalesce(*KNOWN))
    latest = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = seen.withColumns(
        {"same": F.col("seen").eqNullSafe(F.lag("seen").over(in_time)), **{r: F.last(r).over(latest) for r in KNOWN}}
    )
    begun = marked.filter("NOT same").withColumns(
        {
            "version": F.coalesce(F.max("version").over(zone_day), F.lit(1)) + F.row_number().over(in_time) - 1,
            "valid_to": F.lead("valid_from").over(in_time),
        }
    )
    return begun.select("zone", "day", "version", "seen.*", "valid_from", "valid_to", *KNOWN)
