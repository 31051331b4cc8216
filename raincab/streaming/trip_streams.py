"""Streaming trip roll-ups: zone-day totals and watermarked citywide days.

Raw trip files arrive in a landing folder.  Each micro-batch is
cleaned with exactly the batch job's rules (``raincab.operators.trips``),
checked against a ledger of lines already counted, and merged into a
versioned totals table.  The zone-day table is small (one row per zone and
day however many trips there are), so each commit rewrites it whole; the
per-trip work is only ever done on the batch's new lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from raincab.operators import trips as T
from raincab.plans.trip_jobs import kept_trips, rejected_lines, tagged_trip_lines
from raincab.sources import versions
from raincab.sources.stages import join_path, path_exists, write_parquet
from raincab.streaming.batches import (
    add_totals,
    batch_files,
    batch_folder,
    fresh_lines,
    record_lines,
)

ZONE_DAY_SCHEMA = (
    "day date, zone int, rides bigint, minutes bigint, passengers bigint, "
    "distance decimal(18,2), fare decimal(18,2), tips decimal(18,2)"
)
ZONE_DAY_MEASURES = {
    "rides": "bigint", "minutes": "bigint", "passengers": "bigint",
    "distance": "decimal(18,2)", "fare": "decimal(18,2)", "tips": "decimal(18,2)",
}
CITY_LATE_SCHEMA = "day date, rides bigint, minutes bigint, late_rides bigint"
CLOSED_SCHEMA = "day date, rides bigint, minutes bigint, batch bigint, source_file string, closed_at timestamp_ntz"
CITY_LATE_MEASURES = {"rides": "bigint", "minutes": "bigint", "late_rides": "bigint"}
CLOCK_SCHEMA = "clock timestamp_ntz, deliveries bigint"

# A pickup day closes this many days after it starts: 90 days after it ends.
CLOSE_AFTER_DAYS = 91


def _classify_batch(batch: DataFrame, batch_id: int, out_dir: str, typed: list[str], **limits) -> DataFrame:
    """Tag the batch's new lines, store them as the ledger and quarantine rejects; returns the stored tags.

    Of the typed trip columns, the ledger keeps only ``typed``: those that the stream sums.
    """
    ledger = join_path(out_dir, "ledger")
    files = batch_files(batch, ledger, batch_id)
    lines = fresh_lines(batch.select("source_file", "line_no", "line"), files, ledger, batch_id)
    tagged = record_lines(tagged_trip_lines(lines, typed, **limits), ledger, batch_id)
    _quarantine(tagged, batch_id, out_dir)
    return tagged


def _quarantine(tagged: DataFrame, batch_id: int, out_dir: str) -> None:
    rejected_lines(tagged).write.mode("overwrite").parquet(batch_folder(join_path(out_dir, "trip_rejects"), batch_id))


def _count_by_file(batch: DataFrame, batch_id: int, out_dir: str, **limits) -> tuple[DataFrame, DataFrame]:
    """Tag, store and quarantine the batch's lines; returns the new ones' counts by file, class and day, and the files.

    One pass over the stored lines gives both.  The ledger also takes lines that an earlier
    batch brought; only if there are such files are the new lines told apart and counted again.
    """
    ledger = join_path(out_dir, "ledger")
    tagged = record_lines(tagged_trip_lines(batch, ["day", "minutes"], **limits), ledger, batch_id)

    def counted(lines: DataFrame, name: str) -> DataFrame:
        sums = [F.count(F.lit(1)).alias("rides"), F.sum("minutes").alias("minutes")]
        counts = lines.groupBy("source_file", "line_class", "day").agg(*sums)
        return write_parquet(counts, batch_folder(join_path(out_dir, name), batch_id))

    counts = counted(tagged, "file_days")
    files = batch_files(counts, ledger, batch_id)
    new = fresh_lines(tagged, files, ledger, batch_id)
    _quarantine(new, batch_id, out_dir)
    return counts if new is tagged else counted(new, "new_file_days"), files


def zone_day_batch(out_dir: str, **limits):
    """The ``foreachBatch`` commit of the zone-day stream."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        summed = ["day", "zone", "minutes", "passengers", "distance", "fare", "tip"]
        tagged = _classify_batch(batch, batch_id, out_dir, summed, **limits)
        delta = T.zone_day_totals(kept_trips(tagged))
        root = join_path(out_dir, "zone_day")
        current = versions.read_latest(batch.sparkSession, root, ZONE_DAY_SCHEMA, before=batch_id)
        versions.write_version(add_totals(current, delta, ["day", "zone"], ZONE_DAY_MEASURES), root, batch_id)

    return commit


def start_zone_day_stream(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, **limits
) -> StreamingQuery:
    """Keep ``out_dir/zone_day`` equal to the zone-day totals of every line streamed so far.

    ``lines`` is a streaming DataFrame of (source_file, line_no, line), for
    example ``raincab.streaming.batches.read_landing``.  Progress is kept in
    ``checkpoint_dir``; restarting with the same folders resumes without
    losing or double counting lines.
    """
    writer = lines.writeStream.foreachBatch(zone_day_batch(out_dir, **limits)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_zone_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """The zone-day table as of the last committed batch."""
    return versions.read_latest(spark, join_path(out_dir, "zone_day"), ZONE_DAY_SCHEMA).select(
        "day", "zone", *ZONE_DAY_MEASURES
    )


def city_day_late_batch(out_dir: str, arrivals: DataFrame, close_after_days: int = CLOSE_AFTER_DAYS, **limits):
    """The ``foreachBatch`` commit of the watermarked citywide stream.

    A trip is on time when its file was delivered before midnight at the
    start of pickup day + ``close_after_days``; a file with no arrival
    record is late.  The stream's clock is the latest delivery seen.  Days
    whose closing time the clock has passed are appended once to
    ``closed_days``; trips for them that come later only raise
    ``late_rides``.  A batch may hold any number of deliveries: each day is
    closed by the very delivery that passes its closing time.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts, files = _count_by_file(batch, batch_id, out_dir, **limits)
        delivered = files.join(arrivals, "source_file").select(
            "source_file", "is_new", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at")
        )
        trips = kept_trips(counts, ["rides"]).join(F.broadcast(delivered), "source_file", "left")
        closes = F.date_add(F.col("day"), close_after_days).cast("timestamp_ntz")
        on_time = F.coalesce(F.col("arrived_at") < closes, F.lit(False))
        delta = trips.groupBy("day").agg(
            F.sum(F.when(on_time, F.col("rides")).otherwise(F.lit(0))).alias("rides"),
            F.sum(F.when(on_time, F.col("minutes")).otherwise(F.lit(0))).alias("minutes"),
            F.sum(F.when(on_time, F.lit(0)).otherwise(F.col("rides"))).alias("late_rides"),
        )
        state_root = join_path(out_dir, "city_day")
        clock_root = join_path(out_dir, "clock")
        current = versions.read_latest(spark, state_root, CITY_LATE_SCHEMA, before=batch_id)
        state = versions.write_version(add_totals(current, delta, ["day"], CITY_LATE_MEASURES), state_root, batch_id)
        before = versions.read_latest(spark, clock_root, CLOCK_SCHEMA, before=batch_id)
        new = delivered.filter("is_new").select("source_file", "arrived_at")
        ticks = before.unionByName(new.select(F.col("arrived_at").alias("clock"), F.lit(1).cast("bigint").alias("deliveries")))
        clock = ticks.agg(F.max("clock").alias("clock"), F.coalesce(F.sum("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"))
        versions.write_version(clock, clock_root, batch_id)
        # Days that the clock passes in this batch, each closed by the first delivery at or after its closing time.
        passed = state.filter("rides > 0").select("day", "rides", "minutes", closes.alias("closes"))
        passed = passed.join(F.broadcast(before), F.col("clock") >= F.col("closes"), "left_anti")
        in_order = Window.partitionBy(F.lit(1)).orderBy("arrived_at", "source_file")
        earlier = before.agg(F.coalesce(F.max("deliveries"), F.lit(0)).alias("earlier"))
        numbered = new.withColumn("number", F.row_number().over(in_order)).crossJoin(F.broadcast(earlier))
        closed = passed.join(F.broadcast(numbered), F.col("arrived_at") >= F.col("closes"))
        first = F.min(F.struct("arrived_at", "source_file", (F.col("earlier") + F.col("number")).alias("delivery")))
        closed = closed.groupBy("day", "rides", "minutes").agg(first.alias("by")).select(
            "day", "rides", "minutes", F.col("by.delivery").cast("bigint").alias("batch"),
            "by.source_file", F.col("by.arrived_at").alias("closed_at"),
        )
        closed.write.mode("overwrite").parquet(batch_folder(join_path(out_dir, "closed_days"), batch_id))

    return commit


def start_city_day_late_stream(
    lines: DataFrame,
    arrivals: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    close_after_days: int = CLOSE_AFTER_DAYS,
    **limits,
) -> StreamingQuery:
    """Count citywide daily rides as trip files arrive, closing each day after the lateness window."""
    writer = lines.writeStream.foreachBatch(
        city_day_late_batch(out_dir, arrivals, close_after_days, **limits)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_city_day_late(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per pickup day: on-time rides and minutes, and trips that came after the day closed."""
    return versions.read_latest(spark, join_path(out_dir, "city_day"), CITY_LATE_SCHEMA).select(
        "day", "rides", "minutes", "late_rides"
    )


def closed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every day with an on-time trip, as emitted on closing.

    ``batch``, ``source_file`` and ``closed_at`` name the delivery that closed
    it: its number in order of arrival (from 1), its file and its time.
    """
    root = join_path(out_dir, "closed_days")
    if not path_exists(spark, root):
        return spark.createDataFrame([], CLOSED_SCHEMA)
    return spark.read.schema(CLOSED_SCHEMA).parquet(join_path(root, "batch=*"))
