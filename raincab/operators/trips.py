"""Trip cleaning: raw trip file lines to typed valid trips and daily roll-ups.

The raw lines are parsed with native expressions in the scan stage, filtered
there, and narrowed to the few typed columns the roll-ups need before any
shuffle.  Copies of a (source_file, line_no) are removed on those narrow rows:
the only exchange that carries per-trip rows is keyed by the line identity,
which spreads evenly whatever the zone skew.  The day and zone roll-up then
aggregates partially in every task, so a hot zone never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincab.functions.calendar import trip_minutes
from raincab.functions.text import (
    blank_to_null,
    evaluate_once,
    field,
    is_decimal_text,
    is_integer_text,
    parse_timestamp,
    split_all_fields,
    split_fields,
)
from raincab.operators.membership import likely_in

# Field names of the trip files' 2019 header, positions 0 to 17.
TRIP_FIELD_NAMES = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]

# A data line must keep at least this many fields once trailing empty ones go.
MIN_TRIP_FIELDS = 17

# Positions of the fields the study uses.
PICKUP, DROPOFF, PASSENGERS, DISTANCE, ZONE, DROPOFF_ZONE, FARE, TIP = 1, 2, 3, 4, 7, 8, 10, 13

# Line classes, in the order they are tested.
HEADER, SHORT, REJECTED, OUT_OF_YEARS, BAD_DURATION, NO_ZONE, KEPT = (
    "header", "short", "rejected", "out_of_years", "bad_duration", "no_zone", "kept",
)
LINE_CLASSES = [HEADER, SHORT, REJECTED, OUT_OF_YEARS, BAD_DURATION, NO_ZONE, KEPT]

LINE_KEY = ["source_file", "line_no"]


def distinct_lines(df: DataFrame) -> DataFrame:
    """Keep one row per (source_file, line_no).

    Copies of a (source_file, line_no) are identical lines, so every column
    derived from a line is identical too and a plain ``distinct`` over the
    projected columns removes exactly the copies.  It plans as a hash
    aggregate combined map-side, without the sort a ``first()`` per column
    would need.
    """
    return df.distinct()


def tag_trip_lines(
    lines: DataFrame,
    first_year: int = 2017,
    last_year: int = 2019,
    min_minutes: int = 2,
    max_minutes: int = 1439,
) -> DataFrame:
    """Parse every raw trip line and give it exactly one class.

    Adds ``line_class`` (header, short, rejected, out_of_years, bad_duration,
    no_zone, kept, tested in that order), ``reason`` for rejected lines
    (bad_time or bad_number) and the typed trip columns.  Empty passengers
    read as 1 and empty distance, fare and tip as 0; an unparseable value
    rejects the line instead of taking a default.  Nothing is shuffled, and
    the split and each field check run once per line.
    """
    split = evaluate_once(lines, _f=split_fields(F.col("line")))
    f = F.col("_f")
    raw = {name: field(f, pos) for name, pos in [
        ("pickup", PICKUP), ("dropoff", DROPOFF), ("passengers", PASSENGERS),
        ("distance", DISTANCE), ("zone", ZONE), ("fare", FARE), ("tip", TIP),
    ]}

    def bad_int(v):
        return (v != "") & ~is_integer_text(v)

    def bad_dec(v):
        return (v != "") & ~is_decimal_text(v)

    def dec_or_zero(v):
        return F.coalesce(blank_to_null(v).try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))

    head = field(f, 0)
    size = F.size(f)
    examined = (F.coalesce(head, F.lit("")) != "VendorID") & (size >= MIN_TRIP_FIELDS)
    checked = evaluate_once(
        split,
        _header=F.coalesce(head == "VendorID", F.lit(False)),
        _short=size < MIN_TRIP_FIELDS,
        _examined=examined,
        _pickup=F.when(examined, parse_timestamp(raw["pickup"])),
        _dropoff=F.when(examined, parse_timestamp(raw["dropoff"])),
        _bad_number=examined & (
            bad_int(raw["passengers"]) | bad_int(raw["zone"])
            | bad_dec(raw["distance"]) | bad_dec(raw["fare"]) | bad_dec(raw["tip"])
        ),
    )
    bad_time = F.col("_examined") & (F.col("_pickup").isNull() | F.col("_dropoff").isNull())
    reason = F.when(bad_time, F.lit("bad_time")).when(F.col("_bad_number"), F.lit("bad_number"))
    typed = evaluate_once(checked, reason=reason)
    ok = F.col("_examined") & F.col("reason").isNull()
    typed = evaluate_once(
        typed,
        pickup=F.when(ok, F.col("_pickup")),
        dropoff=F.when(ok, F.col("_dropoff")),
        passengers=F.when(ok, F.coalesce(blank_to_null(raw["passengers"]).try_cast("int"), F.lit(1))),
        distance=F.when(ok, dec_or_zero(raw["distance"])),
        zone=F.when(ok, blank_to_null(raw["zone"]).try_cast("int")),
        fare=F.when(ok, dec_or_zero(raw["fare"])),
        tip=F.when(ok, dec_or_zero(raw["tip"])),
        minutes=F.when(ok, trip_minutes(F.col("_pickup"), F.col("_dropoff"))),
        day=F.when(ok, F.col("_pickup").cast("date")),
    )
    line_class = (
        F.when(F.col("_header"), F.lit(HEADER))
        .when(F.col("_short"), F.lit(SHORT))
        .when(F.col("reason").isNotNull(), F.lit(REJECTED))
        .when((F.year("day") < first_year) | (F.year("dropoff") > last_year), F.lit(OUT_OF_YEARS))
        .when(~F.col("minutes").between(min_minutes, max_minutes), F.lit(BAD_DURATION))
        .when(F.col("zone").isNull(), F.lit(NO_ZONE))
        .otherwise(F.lit(KEPT))
    )
    out = evaluate_once(typed, line_class=line_class)
    return out.drop("_f", "_header", "_short", "_examined", "_pickup", "_dropoff", "_bad_number")


PARSED_COLUMNS = [
    "source_file", "line_no", "pickup", "dropoff", "passengers", "distance", "zone", "fare", "tip",
]
CLEAN_COLUMNS = [
    "source_file", "line_no", "pickup", "dropoff", "day", "zone", "minutes",
    "passengers", "distance", "fare", "tip",
]


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Typed trip records of every data line that parses, before any filter.

    One row per distinct (source_file, line_no) that is not a header, keeps
    at least 17 fields and holds no unparseable value.
    """
    tagged = tag_trip_lines(lines)
    parsed = tagged.filter(F.col("line_class").isin(OUT_OF_YEARS, BAD_DURATION, NO_ZONE, KEPT))
    return distinct_lines(parsed.select(*PARSED_COLUMNS))


def trip_rejects(lines: DataFrame) -> DataFrame:
    """Data lines holding a value that cannot be parsed, with the original text and reason."""
    tagged = tag_trip_lines(lines)
    rejected = tagged.filter(F.col("line_class") == REJECTED)
    return distinct_lines(rejected.select("source_file", "line_no", "line", "reason"))


def valid_trips(lines: DataFrame, extra: Sequence[str] = (), **limits) -> DataFrame:
    """Kept trips before copies of a line are removed; every column typed, besides ``extra`` columns of the lines."""
    return tag_trip_lines(lines, **limits).filter(F.col("line_class") == KEPT).select(*CLEAN_COLUMNS, *extra)


def clean_trips(lines: DataFrame, **limits) -> DataFrame:
    """Typed valid trips, one row per kept (source_file, line_no).

    Kept means: parsed, pickup year at or after the first year, drop-off year
    at or before the last, whole minutes within the limits, and a pickup zone.
    """
    return distinct_lines(valid_trips(lines, **limits))


ZONE_DAY_MEASURES = ["rides", "minutes", "passengers", "distance", "fare", "tips"]


def _day_totals(trips: DataFrame, keys: list[str]) -> DataFrame:
    return trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("minutes").cast("bigint").alias("minutes"),
        F.sum("passengers").cast("bigint").alias("passengers"),
        F.sum("distance").cast("decimal(18,2)").alias("distance"),
        F.sum("fare").cast("decimal(18,2)").alias("fare"),
        F.sum("tip").cast("decimal(18,2)").alias("tips"),
    )


def narrow_clean_trips(lines: DataFrame, **limits) -> DataFrame:
    """Distinct valid trips carrying only what the roll-ups sum.

    The copy removal runs on these narrow rows, so the one exchange that
    moves per-trip data moves a few dozen bytes per trip, not the raw text.
    """
    narrow = valid_trips(lines, **limits).select(
        "source_file", "line_no", "day", "zone", "minutes", "passengers", "distance", "fare", "tip",
    )
    return distinct_lines(narrow)


def zone_day_totals(trips: DataFrame) -> DataFrame:
    """Count and sums of valid trips per pickup day and pickup zone.

    ``trips`` must already hold one row per trip (see ``clean_trips``).
    """
    return _day_totals(trips, ["day", "zone"])


def city_day_totals(trips: DataFrame) -> DataFrame:
    """Count and sums of valid trips per pickup day over all zones."""
    return _day_totals(trips, ["day"])


def city_day_from_zone_day(zone_day: DataFrame) -> DataFrame:
    """Re-sum a stored zone-day table to citywide days; equal to ``city_day_totals``."""
    return zone_day.groupBy("day").agg(
        F.sum("rides").cast("bigint").alias("rides"),
        F.sum("minutes").cast("bigint").alias("minutes"),
        F.sum("passengers").cast("bigint").alias("passengers"),
        F.sum("distance").cast("decimal(18,2)").alias("distance"),
        F.sum("fare").cast("decimal(18,2)").alias("fare"),
        F.sum("tips").cast("decimal(18,2)").alias("tips"),
    )


def trip_line_audit(lines: DataFrame, **limits) -> DataFrame:
    """Per trip file, the number of distinct lines in each class; ``lines`` is their sum."""
    tagged = tag_trip_lines(lines, **limits).select("source_file", "line_no", "line_class")
    per_line = distinct_lines(tagged)
    counts = [F.count_if(F.col("line_class") == c).alias(
        {HEADER: "headers"}.get(c, c)) for c in LINE_CLASSES]
    return per_line.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), *counts)


def _data_line_filter(lines: DataFrame) -> DataFrame:
    f = split_fields(F.col("line"))
    head = field(f, 0)
    keep = (F.coalesce(head, F.lit("")) != "VendorID") & (F.size(f) >= MIN_TRIP_FIELDS)
    return lines.filter(keep)


def data_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines that are neither headers nor short."""
    return distinct_lines(_data_line_filter(lines))


def trip_field_completeness(lines: DataFrame) -> DataFrame:
    """How often each of fields 0 to 17 is empty over all data lines.

    A field counts as empty when it is blank or the line has no such position.
    One pass: the per-field emptiness flags are summed in a single aggregate.
    """
    all_fields = split_all_fields(F.col("line"))
    # Emptiness of the eighteen fields packed into one int per line, so the
    # copy removal shuffles a key and a number instead of the text.
    mask = sum(
        F.when(F.coalesce(field(all_fields, i), F.lit("")) == "", F.lit(1 << i)).otherwise(F.lit(0))
        for i in range(len(TRIP_FIELD_NAMES))
    )
    per_line = distinct_lines(_data_line_filter(lines).select(*LINE_KEY, mask.alias("mask")))
    flags = [
        F.sum(F.col("mask").bitwiseAND(1 << i).cast("boolean").cast("int")).alias(f"e{i}")
        for i in range(len(TRIP_FIELD_NAMES))
    ]
    totals = per_line.agg(F.count(F.lit(1)).alias("lines"), *flags)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("field_name"), F.col(f"e{i}").alias("empty"))
        for i, name in enumerate(TRIP_FIELD_NAMES)
    ])).alias("s")
    return totals.select("lines", stacked).select(
        F.col("s.position").cast("int").alias("position"),
        F.col("s.field_name").alias("field_name"),
        F.col("lines").cast("bigint").alias("lines"),
        F.coalesce(F.col("s.empty"), F.lit(0)).cast("bigint").alias("empty"),
        F.try_divide(F.col("s.empty").cast("double"), F.col("lines").cast("double")).alias("share"),
    )


def repeated_trip_lines(lines: DataFrame) -> DataFrame:
    """Data line texts held by two or more distinct (source_file, line_no).

    Two passes keep the raw text out of the big exchange: first every data
    line is reduced to its place and a 64-bit hash of its text, and hashes
    held by two or more places are found; then only lines with such a hash
    are grouped by their exact text, so a hash collision can never merge two
    different texts.  Most other lines are dropped within the scan.
    """
    hashed = _data_line_filter(lines).select(*LINE_KEY, F.xxhash64("line").alias("h"))
    candidates = (
        distinct_lines(hashed).groupBy("h").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2).select("h")
    )
    hashed_lines = _data_line_filter(lines).withColumn("h", F.xxhash64("line"))
    suspects = likely_in(hashed_lines, candidates, "h").join(candidates, "h", "left_semi")
    return (
        distinct_lines(suspects.select(*LINE_KEY, "line"))
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("places"), F.count_distinct("source_file").alias("files"))
        .filter(F.col("places") >= 2)
    )


def file_month(source_file) -> F.Column:
    """First day of the ``YYYY-MM`` month named in a trip file name."""
    ym = F.regexp_extract(source_file, r"(\d{4}-\d{2})", 1)
    return F.when(ym != "", F.concat(ym, F.lit("-01")).try_cast("date"))


def late_trip_lines(trips: DataFrame) -> DataFrame:
    """Per trip file, valid trips picked up before or after the month the file covers."""
    with_month = trips.withColumn("file_month", file_month(F.col("source_file")))
    return with_month.groupBy("source_file", "file_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("pickup") < F.col("file_month").cast("timestamp_ntz")).alias("earlier"),
        F.count_if(F.col("pickup") >= F.add_months(F.col("file_month"), 1).cast("timestamp_ntz")).alias("later"),
    )


MINUTE_BUCKETS = ["negative", "under_2", "2_to_59", "60_to_1439", "day_or_more"]


def trip_minutes_histogram(parsed: DataFrame, first_year: int = 2017, last_year: int = 2019) -> DataFrame:
    """Counts of parsed in-period trips by band of whole minutes."""
    minutes = trip_minutes(F.col("pickup"), F.col("dropoff"))
    bucket = (
        F.when(minutes < 0, "negative").when(minutes < 2, "under_2").when(minutes < 60, "2_to_59")
        .when(minutes < 1440, "60_to_1439").otherwise("day_or_more")
    )
    in_years = (F.year("pickup") >= first_year) & (F.year("dropoff") <= last_year)
    return parsed.filter(in_years).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("trips"))
