"""Date and duration expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The study period and its length in days.
STUDY_FIRST_DAY = dt.date(2017, 1, 1)
STUDY_LAST_DAY = dt.date(2019, 12, 31)
STUDY_DAYS = (STUDY_LAST_DAY - STUDY_FIRST_DAY).days + 1


def elapsed_seconds(pickup: Column, dropoff: Column) -> Column:
    """Seconds between two TIMESTAMP_NTZ values.

    Subtracting zone-less timestamps ignores daylight saving, so a trip across
    the spring change keeps its printed length in any session time zone.
    """
    return (dropoff - pickup).cast("bigint")


def trip_minutes(pickup: Column, dropoff: Column) -> Column:
    """Whole minutes between pickup and drop-off, truncated toward zero."""
    # Double division is exact enough here: seconds stay far below 2**46.
    return (elapsed_seconds(pickup, dropoff) / 60).cast("bigint")


def weekday_index(day: Column) -> Column:
    """Weekday number with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(day) - 1).cast("int")


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def study_days(spark, first: dt.date = STUDY_FIRST_DAY, last: dt.date = STUDY_LAST_DAY):
    """One row per calendar day from ``first`` to ``last``, as column ``day``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("day")
    )


def wall_clock(moment: dt.datetime) -> Column:
    """A time without a zone as a literal that the session's time zone can't shift."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
