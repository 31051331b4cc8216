"""Weather cleaning: raw station report lines to typed reports and daily rain.

Lines are parsed as quoted CSV with Spark's own ``from_csv`` inside the scan
stage.  Copies of a (source_file, line_no) are removed on narrow typed rows.
The used-station allow-list has at most k entries per zone centre, so it is
broadcast to filter the reports without shuffling them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincab.functions.calendar import STUDY_FIRST_DAY, STUDY_LAST_DAY
from raincab.functions.numbers import mean_to_cents
from raincab.functions.text import (
    blank_to_null,
    clean_station_name,
    evaluate_once,
    is_decimal_text,
    is_real_text,
    parse_date,
    parse_weather_csv,
)

LINE_KEY = ["source_file", "line_no"]
HEADER_STATION = "STATION"


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (source_file, line_no).

    Copies of a line are identical, so a ``distinct`` over columns derived
    from the line removes exactly the copies, as a map-side combined hash
    aggregate.
    """
    return df.distinct()


def tag_weather_lines(lines: DataFrame) -> DataFrame:
    """Parse every report line; add its fields, a header flag and a reject reason.

    Adds ``is_header``, ``reason`` (bad_date, bad_coordinate or bad_rain, in
    that order of testing; NULL for a good line) and typed station, name
    (quotes gone, commas kept), lat, lon, elevation, day, wind and rain.
    Empty or absent fields give NULL; an unparseable elevation or wind gives
    NULL without rejecting the line.
    """
    r = F.col("_r")
    txt = {i: blank_to_null(r[f"f{i}"]) for i in range(12)}
    bad_date = parse_date(txt[5]).isNull()
    bad_coord = (txt[2].isNotNull() & ~is_real_text(txt[2])) | (txt[3].isNotNull() & ~is_real_text(txt[3]))
    bad_rain = txt[7].isNotNull() & ~is_decimal_text(txt[7])
    reason = F.when(bad_date, "bad_date").when(bad_coord, "bad_coordinate").when(bad_rain, "bad_rain")

    def real(v):
        return F.when(is_real_text(v), v.try_cast("double"))

    parsed = evaluate_once(lines, _r=parse_weather_csv(F.col("line")))
    is_header = F.coalesce(parsed["_r"]["f0"] == HEADER_STATION, F.lit(False))
    return parsed.select(
        *lines.columns,
        is_header.alias("is_header"),
        F.when(~is_header, reason).alias("reason"),
        txt[0].alias("station"),
        txt[1].alias("name"),
        real(txt[2]).alias("lat"),
        real(txt[3]).alias("lon"),
        real(txt[4]).alias("elevation"),
        parse_date(txt[5]).alias("day"),
        real(txt[6]).alias("wind"),
        F.when(is_decimal_text(txt[7]), txt[7].try_cast("decimal(18,2)")).alias("rain"),
        *[F.when(txt[i].isNotNull(), 1).otherwise(0).alias(f"has{i}") for i in range(6, 12)],
    )


PARSED_COLUMNS = ["source_file", "line_no", "station", "name", "lat", "lon", "elevation", "day", "wind", "rain"]


def parse_weather_lines(lines: DataFrame) -> DataFrame:
    """Typed station-day reports of every non-header, non-rejected line, before any filter."""
    tagged = tag_weather_lines(lines)
    good = tagged.filter(~F.col("is_header") & F.col("reason").isNull())
    return distinct_lines(good.select(*PARSED_COLUMNS))


def weather_rejects(lines: DataFrame) -> DataFrame:
    """Report lines whose date, coordinates or rain cannot be parsed, with the reason."""
    tagged = tag_weather_lines(lines)
    bad = tagged.filter(~F.col("is_header") & F.col("reason").isNotNull())
    return distinct_lines(bad.select("source_file", "line_no", "line", "reason"))


def line_station(lines: DataFrame) -> DataFrame:
    """Add ``station``: field 0 of each line, unquoted."""
    return evaluate_once(lines, station=parse_weather_csv(F.col("line"))["f0"])


def keep_used_station_lines(lines: DataFrame, used_stations: DataFrame) -> DataFrame:
    """Report lines whose station is exactly a used station, text unchanged.

    ``used_stations`` (column ``station``) has at most k rows per zone
    centre, a bound set by the zone table, so it is broadcast and the
    semi-join runs inside the scan stage.
    """
    allow = used_stations.select("station").filter(F.col("station") != HEADER_STATION).distinct()
    with_station = line_station(lines)
    kept = with_station.join(F.broadcast(allow), "station", "left_semi")
    return distinct_lines(kept.select("source_file", "line_no", "line"))


def retention_counts(lines: DataFrame, used_stations: DataFrame) -> DataFrame:
    """Data lines kept by the station filter, against all data lines read: one row (kept, total)."""
    allow = used_stations.select("station").distinct().withColumn("_used", F.lit(True))
    with_station = line_station(lines).filter(F.coalesce(F.col("station") != HEADER_STATION, F.lit(True)))
    flagged = with_station.join(F.broadcast(allow), "station", "left").select(
        *LINE_KEY, F.coalesce(F.col("_used"), F.lit(False)).alias("_used")
    )
    per_line = distinct_lines(flagged)
    return per_line.agg(
        F.count_if(F.col("_used")).cast("bigint").alias("kept"), F.count(F.lit(1)).cast("bigint").alias("total")
    )


WEATHER_COLUMNS = ["day", "rain", "station", "name", "lat", "lon"]


def clean_weather(kept_lines: DataFrame) -> DataFrame:
    """One typed row per kept report line that carries a rain value.

    Headers, rejected lines and lines with an empty or absent PRCP are left
    out; zero rain is a report.  Repeated station-day reports all stay.
    """
    tagged = tag_weather_lines(kept_lines)
    good = tagged.filter(~F.col("is_header") & F.col("reason").isNull() & F.col("rain").isNotNull())
    typed = good.select(
        *LINE_KEY, "day", "rain", "station", clean_station_name(F.col("name")).alias("name"), "lat", "lon"
    )
    return distinct_lines(typed).select(*WEATHER_COLUMNS)


def daily_rain(weather: DataFrame) -> DataFrame:
    """Total and mean rain per day over all reports; every report counts.

    The mean is taken from the exact total and rounded to two places with
    halves up, in whole hundredths so no binary error can tip a tie.
    """
    sums = weather.groupBy("day").agg(
        F.sum("rain").alias("_total"), F.count(F.lit(1)).alias("n")
    )
    return sums.select(
        "day",
        F.col("_total").cast("decimal(18,2)").alias("rain_total"),
        mean_to_cents(F.col("_total"), F.col("n")).alias("rain_avg"),
        F.col("n").cast("bigint").alias("n"),
    )


def daily_rain_gaps(days: DataFrame, rain: DataFrame) -> DataFrame:
    """Days of ``days`` with no daily rain row, with their weekday (0 = Sunday)."""
    missing = days.join(rain.select("day"), "day", "left_anti")
    return missing.select("day", (F.dayofweek("day") - 1).cast("int").alias("weekday"))


def rain_station_spread(weather: DataFrame) -> DataFrame:
    """Per day: reports, distinct stations, rain range and stations with some rain."""
    return weather.groupBy("day").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("station").alias("stations"),
        F.min("rain").alias("min_rain"),
        F.max("rain").alias("max_rain"),
        F.count_distinct(F.when(F.col("rain") > 0, F.col("station"))).alias("wet_stations"),
    )


def duplicate_reports(parsed: DataFrame) -> DataFrame:
    """Station-days reported on two or more lines, with how their rain values disagree."""
    return (
        parsed.groupBy("station", "day")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_distinct("rain").alias("rain_values"),
            F.min("rain").alias("min_rain"),
            F.max("rain").alias("max_rain"),
            F.count_distinct("source_file").alias("files"),
        )
        .filter(F.col("reports") >= 2)
    )


FIELD_COLUMNS = {6: "wind", 7: "rain", 8: "snow", 9: "snow_depth", 10: "tmax", 11: "tmin"}


def field_completeness(lines: DataFrame) -> DataFrame:
    """Per station (field 0), data lines and lines carrying each measurement."""
    tagged = tag_weather_lines(lines).filter(~F.col("is_header"))
    per_line = distinct_lines(tagged.select(*LINE_KEY, "station", *[f"has{i}" for i in FIELD_COLUMNS]))
    return per_line.groupBy("station").agg(
        F.count(F.lit(1)).alias("reports"),
        *[F.sum(f"has{i}").cast("bigint").alias(name) for i, name in FIELD_COLUMNS.items()],
    )


def station_coverage_days(parsed: DataFrame, first=STUDY_FIRST_DAY, last=STUDY_LAST_DAY) -> DataFrame:
    """Per station with rain reports in the study period: first and last day, days and share."""
    in_period = parsed.filter(F.col("rain").isNotNull() & F.col("day").between(F.lit(first), F.lit(last)))
    n_days = (last - first).days + 1
    return in_period.groupBy("station").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days"),
    ).withColumn("coverage", F.col("days") / F.lit(float(n_days)))


EARLIEST = "0001-01-01 00:00:00"


def ranked_reports(parsed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per (station, day) the latest delivered line and the number of lines with a rain value.

    Delivery is the arrival time of the line's file (a file with no arrival
    record counts as earliest); ties go to the larger line_no, then the
    larger source_file.  The winner is picked with ``max`` over a struct that
    leads with the ordering keys, an aggregate combined map-side, so a busy
    station-day never gathers its rows in one place.
    """
    delivered = parsed.filter(F.col("rain").isNotNull()).join(
        arrivals.select("source_file", F.col("arrived_at").cast("timestamp_ntz").alias("_delivered")),
        "source_file", "left",
    )
    order_key = F.struct(
        F.coalesce(F.col("_delivered"), F.lit(EARLIEST).cast("timestamp_ntz")).alias("t"),
        F.col("line_no").alias("l"), F.col("source_file").alias("s"),
        F.col("rain").alias("rain"), clean_station_name(F.col("name")).alias("name"),
        F.col("lat").alias("lat"), F.col("lon").alias("lon"),
    )
    return delivered.groupBy("station", "day").agg(F.max(order_key).alias("latest"), F.count(F.lit(1)).alias("reports"))


def merge_ranked(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert newly delivered station-days into the stored ones; the later line wins and counts add up."""
    both = stored.unionByName(delivered)
    return both.groupBy("station", "day").agg(F.max("latest").alias("latest"), F.sum("reports").alias("reports"))


def current_reports(ranked: DataFrame) -> DataFrame:
    """One current report per station-day, with the number of reports it had."""
    fields = [F.col(f"latest.{c}").alias(c) for c in ("rain", "name", "lat", "lon")]
    return ranked.select("station", "day", *fields, "reports")


def latest_reports(parsed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One current report per (station, day) over all deliveries at once."""
    return current_reports(ranked_reports(parsed, arrivals))
