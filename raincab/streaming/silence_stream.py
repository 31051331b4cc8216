"""Streaming alerts on weather stations that stop reporting rain.

Report files are delivered one after the other, each with its time of arrival; a
micro-batch may hold any number of them.  The state has one row per station: the latest
day it reported, and the open alert if it is silent.  It is stored as a version per
batch, next to the alerts that the batch ended, so a batch that is repeated after a stop
replaces its own work: no alert is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from raincab.operators import weather as W
from raincab.sources import versions
from raincab.sources.stages import join_path

SILENT_DAYS = 150
STATE_SCHEMA = "station string, latest date, last_day date, raised_at timestamp_ntz"
ALERT_COLUMNS = ["station", "last_day", "raised_at", "ended_at"]


def silence_changes(state: DataFrame, reports: DataFrame, delivered: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """The stations' alerts after a batch of deliveries, and those that ended in it.

    ``reports`` has source_file, station and day, ``delivered`` the batch's files with
    ``arrived_at``.  A station is silent from midnight ``silent_days`` after its latest
    day.  That can change only with a delivery that has reports of it, or with the first
    delivery at or after such a midnight, so a station is looked at only then.  Rows
    with ``ended_at`` are ended alerts; each station has one row without, its new state,
    in which ``last_day`` and ``raised_at`` are NULL if it isn't silent.
    """
    files = delivered.select("source_file", F.struct("arrived_at", "source_file").alias("delivery"))
    days = reports.join(F.broadcast(files), "source_file", "left").groupBy("station", "delivery").agg(F.max("day").alias("day"))
    # What was known before the batch has no delivery and comes first; so do reports in files without a time of arrival.
    days = days.select("station", "delivery", "day", F.lit(None).cast("date").alias("open_day"), F.lit(None).cast("timestamp_ntz").alias("open_at"))
    days = days.unionByName(
        state.select("station", F.lit(None).cast(days.schema["delivery"].dataType).alias("delivery"), F.col("latest").alias("day"),
                     F.col("last_day").alias("open_day"), F.col("raised_at").alias("open_at"))
    )
    midnight = F.date_add("day", silent_days).cast("timestamp_ntz")
    passing = days.select("day").distinct().join(F.broadcast(files), F.col("delivery.arrived_at") >= midnight)
    passing = passing.groupBy("day").agg(F.min("delivery").alias("delivery"))
    checks = days.select("station", "day").distinct().join(F.broadcast(passing), "day").select("station", "delivery")
    looks = days.unionByName(checks, allowMissingColumns=True).groupBy("station", "delivery").agg(
        *[F.max(c).alias(c) for c in ("day", "open_day", "open_at")]
    )
    in_order = Window.partitionBy("station").orderBy(F.col("delivery").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = F.col("delivery.arrived_at")
    looks = looks.withColumn("latest", F.max("day").over(so_far)).withColumn(
        "silent", F.when(F.col("delivery").isNull(), F.col("open_at").isNotNull())
        .otherwise(F.coalesce(at >= F.date_add("latest", silent_days).cast("timestamp_ntz"), F.lit(False)))
    )
    looks = looks.withColumn("was_silent", F.lag("silent", 1, False).over(in_order))
    raised = F.when(F.col("silent") & ~F.col("was_silent"), F.struct(
        F.coalesce("open_day", "latest").alias("last_day"), F.coalesce("open_at", at).alias("raised_at")))
    looks = looks.withColumn("alert", F.last(raised, ignorenulls=True).over(so_far)).withColumn(
        "is_last", F.lead(F.lit(False), 1, True).over(in_order)
    )
    ended = looks.filter(F.col("was_silent") & ~F.col("silent")).select("station", "latest", "alert.*", at.alias("ended_at"))
    now = looks.filter("is_last").withColumn("alert", F.when(F.col("silent"), F.col("alert")))
    return ended.unionByName(now.select("station", "latest", "alert.*", F.lit(None).cast("timestamp_ntz").alias("ended_at")))


def silence_batch(arrivals: DataFrame, out_dir: str):
    """The ``foreachBatch`` commit of the alert stream."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        names = batch.select("source_file").distinct()
        delivered = arrivals.join(names, "source_file", "left_semi").select("source_file", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"))
        reports = W.parse_weather_lines(batch).filter("rain IS NOT NULL")
        root = join_path(out_dir, "state")
        state = versions.read_latest(batch.sparkSession, root, STATE_SCHEMA, before=batch_id)
        after = versions.write_version(silence_changes(state, reports, delivered), join_path(out_dir, "changes"), batch_id)
        versions.write_version(after.filter("ended_at IS NULL").drop("ended_at"), root, batch_id)

    return commit


def start_silence_stream(lines: DataFrame, arrivals: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Watch all report lines delivered so far; batches hold whole files and come in order of arrival."""
    writer = lines.writeStream.foreachBatch(silence_batch(arrivals, out_dir)).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start()


def alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts up to the last finished batch: station, last_day, raised_at, ended_at (NULL while it lasts)."""
    done = versions.committed_versions(spark, join_path(out_dir, "state"))
    if not done:
        return spark.createDataFrame([], f"{STATE_SCHEMA}, ended_at timestamp_ntz").select(*ALERT_COLUMNS)
    folders = [versions.version_path(join_path(out_dir, "changes"), v) for v in done]
    ended = spark.read.parquet(*folders).filter("ended_at IS NOT NULL")
    lasting = spark.read.parquet(folders[-1]).filter("raised_at IS NOT NULL AND ended_at IS NULL")
    return ended.unionByName(lasting).select(*ALERT_COLUMNS)
