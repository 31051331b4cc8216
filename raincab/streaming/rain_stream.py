"""Streaming citywide daily rain as weather exports and revisions arrive.

Each micro-batch keeps the lines of used stations (the allow-list has at
most k stations per zone centre, so it is broadcast), cleans them with the
batch job's rules and adds each day's rain total and report count to a
versioned table.  The mean is always derived from the stored exact total
and count, never averaged from partial means, so the result after all
input equals the batch ``daily_rain``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from raincab.functions.numbers import mean_to_cents
from raincab.operators import weather as W
from raincab.sources import versions
from raincab.sources.stages import join_path
from raincab.streaming.batches import add_totals, batch_files, fresh_lines, record_lines

RAIN_STATE_SCHEMA = "day date, rain_total decimal(18,2), n bigint"
RAIN_MEASURES = {"rain_total": "decimal(18,2)", "n": "bigint"}


def daily_rain_batch(out_dir: str, used_stations: DataFrame):
    """The ``foreachBatch`` commit of the daily rain stream."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        ledger = join_path(out_dir, "ledger")
        new_lines = fresh_lines(batch, batch_files(batch, ledger, batch_id), ledger, batch_id)
        record_lines(new_lines.select("source_file", "line_no").distinct(), ledger, batch_id)
        weather = W.clean_weather(W.keep_used_station_lines(new_lines, used_stations))
        delta = weather.groupBy("day").agg(
            F.sum("rain").cast("decimal(18,2)").alias("rain_total"), F.count(F.lit(1)).cast("bigint").alias("n")
        )
        root = join_path(out_dir, "daily_rain")
        current = versions.read_latest(batch.sparkSession, root, RAIN_STATE_SCHEMA, before=batch_id)
        versions.write_version(add_totals(current, delta, ["day"], RAIN_MEASURES), root, batch_id)

    return commit


def start_daily_rain_stream(
    lines: DataFrame, used_stations: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``out_dir/daily_rain`` equal to the daily rain of every report line streamed so far."""
    writer = lines.writeStream.foreachBatch(daily_rain_batch(out_dir, used_stations)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_daily_rain(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily rain as of the last committed batch: total, rounded mean and number of reports."""
    state = versions.read_latest(spark, join_path(out_dir, "daily_rain"), RAIN_STATE_SCHEMA)
    return state.select(
        "day", "rain_total", mean_to_cents(F.col("rain_total"), F.col("n")).alias("rain_avg"), "n"
    )
