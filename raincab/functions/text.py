"""Column expressions that take raw delimited text apart.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation and never crosses into Python.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns a field must match before it is cast.  Casting alone is too lenient
# (Spark trims blanks and accepts a bare date as midnight), so each value is
# first checked against the exact form the files promise.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
REAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Characters that ``$`` in a pattern may be followed by at the end of a text.
LINE_BREAKS = ["\n", "\r", "\u0085", "\u2028", "\u2029"]

# Column layout of the daily station reports, in file order.
WEATHER_FIELDS = [
    "STATION", "NAME", "LATITUDE", "LONGITUDE", "ELEVATION", "DATE",
    "AWND", "PRCP", "SNOW", "SNWD", "TMAX", "TMIN",
]
WEATHER_CSV_SCHEMA = ", ".join(f"f{i} STRING" for i in range(len(WEATHER_FIELDS)))


def split_fields(line: Column | str) -> Column:
    """Split unquoted comma-separated text, discarding trailing empty fields.

    A blank line yields an array holding one empty string, so it counts as a
    single field.  Few lines end with a comma (or a line break, which may follow
    one), so only those are searched for trailing empty fields.
    """
    line = F.col(line) if isinstance(line, str) else line
    may_end_empty = reduce(or_, [line.endswith(end) for end in [",", *LINE_BREAKS]])
    return F.split(F.when(may_end_empty, F.regexp_replace(line, ",+$", "")).otherwise(line), ",")


def split_all_fields(line: Column | str) -> Column:
    """Split on every comma, keeping empty fields, trailing ones included."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` of a split line, NULL past its end."""
    return F.get(fields, F.lit(index))


def blank_to_null(value: Column) -> Column:
    """Treat an empty field as missing."""
    return F.when(value != "", value)


def is_integer_text(value: Column) -> Column:
    """True when the text is a whole number that fits a 32-bit int."""
    return value.rlike(INTEGER_PATTERN) & value.try_cast("int").isNotNull()


def is_decimal_text(value: Column) -> Column:
    """True when the text is a plain decimal number such as ``-2.50`` or ``.73``."""
    return value.rlike(DECIMAL_PATTERN) & value.try_cast("decimal(18,2)").isNotNull()


def is_real_text(value: Column) -> Column:
    """True when the text is a number, exponent form allowed."""
    return value.rlike(REAL_PATTERN) & value.try_cast("double").isNotNull()


def parse_timestamp(value: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` local date-time to TIMESTAMP_NTZ, else NULL.

    The time part is required and impossible dates such as 30 February give
    NULL, so a bad value is never silently read as midnight.
    """
    return F.when(value.rlike(DATE_TIME_PATTERN), value.try_cast("timestamp_ntz"))


def parse_date(value: Column) -> Column:
    """``YYYY-MM-DD`` to DATE, else NULL."""
    return F.when(value.rlike(DATE_PATTERN), value.try_cast("date"))


def parse_weather_csv(line: Column | str) -> Column:
    """Parse one quoted station report line into a struct of twelve strings.

    Commas inside double quotes stay in the field, and two double quotes there
    stand for one; a line that stops early
    leaves the missing fields NULL; an empty quoted field reads as NULL.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.from_csv(line, WEATHER_CSV_SCHEMA, {"mode": "PERMISSIVE", "escape": '"'})


def clean_station_name(name: Column) -> Column:
    """Drop every double quote and comma from a station name: ``A, NY US`` -> ``A NY US``."""
    return F.translate(name, '",', "")


def evaluate_once(df, **exprs):
    """Add columns whose expressions are evaluated exactly once per row.

    Catalyst substitutes a column's expression into every filter and
    projection that references it, so a costly parse used by several later
    conditions would run several times per row.  Producing the columns
    through a one-element ``inline`` makes them generator outputs, which
    later filters can reference but not copy.
    """
    from pyspark.sql import functions as F

    struct = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select(*df.columns, F.inline(F.array(struct)))
