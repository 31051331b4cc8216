"""Scaling, rounding and statistics expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_max_scale(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)`` as a double, not clamped; NULL when ``hi = lo``."""
    return F.try_divide((x - lo).cast("double"), (hi - lo).cast("double"))


def round_score(x: Column) -> Column:
    """Round a double to at most five places, half to even on its exact binary value.

    ``format_number`` with a pattern formats through Java's DecimalFormat,
    which rounds the exact binary expansion; ``bround`` does not (1/320 would
    give 0.00312 instead of 0.00313).
    """
    return F.when(x.isNotNull(), F.call_function("format_number", x, F.lit("#.#####")).cast("double"))


def floor_div(a: Column, b: Column) -> Column:
    """Integer division rounding toward negative infinity (``b`` > 0)."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def cents(amount: Column) -> Column:
    """A two-place decimal as a whole number of hundredths."""
    return (amount * 100).cast("bigint")


def mean_to_cents(total: Column, n: Column) -> Column:
    """Mean of a two-place total over ``n`` items, rounded to two places, halves up.

    Works in whole hundredths so no binary error can tip a tie:
    ``floor((2 * total_cents + n) / (2 * n))``.
    """
    whole = floor_div(cents(total) * 2 + n, n * 2)
    return (whole.cast("decimal(20,0)") / 100).cast("decimal(18,2)")


def pearson(x: Column, y: Column, n: Column) -> Column:
    """Population Pearson correlation from aggregate columns, NULL when undefined.

    ``x`` and ``y`` must be the value columns inside an aggregation; the
    result is NULL for fewer than two pairs or a constant series, and never
    raises on a zero variance.
    """
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    # greatest/least skip NULLs, so the clamp must not see an undefined r.
    return F.when((n >= 2) & r.isNotNull() & ~F.isnan(r), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
