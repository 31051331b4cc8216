"""Approximate summaries computed in one pass with bounded per-group state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincab.functions.calendar import weekday_index

# Rank accuracy of the quantile sketch: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 2000


def minutes_quantiles_by_weekday(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trip count and approximate p50, p90, p99 of whole minutes per weekday.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per
    group, built partially in every task and merged after a tiny exchange,
    so memory per weekday stays bounded however many trips there are.  The
    reported values are minutes that occur in the data, with rank error at
    most 1/accuracy of the group size.
    """
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return trips.groupBy(weekday_index(F.col("day")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("_q")
    ).select(
        "weekday", "trips",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def zone_heavy_hitters(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Zones holding at least ``share`` of all valid trips, with their counts.

    The pickup zone domain is the zone table, a few hundred values, so the
    one-pass summary is a per-zone counter combined map-side in every task:
    each task emits at most one row per zone, and the counts are exact,
    which meets any error allowance.  The total comes from the same grouped
    rows, so the trips are read once.
    """
    counts = trips.groupBy("zone").agg(F.count(F.lit(1)).alias("est_rides"))
    total = F.sum("est_rides").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .filter(F.col("est_rides") >= F.col("_n") * F.lit(share))
        .select(F.col("zone").cast("int").alias("zone"), F.col("est_rides").cast("bigint").alias("est_rides"))
    )
