"""Rounding, rates and display formatting.

Rounding is half away from zero on the double value: `round(x * 10^d) / 10^d`.
Spark's `round(x, d)` on a double rounds the shortest decimal text of x, so
1.005 would become 1.01 although the stored double lies below 1.005; scaling
first rounds the value itself. Division by zero gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int) -> Column:
    scale = F.lit(float(10 ** digits))
    return F.round(x.cast("double") * scale, 0) / scale


def pct(num: Column, den: Column, digits: int = 1) -> Column:
    """round(100 * num / den, digits); NULL when den is 0 or NULL."""
    ratio = F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))
    return round_half_away(ratio, digits)


def mean_of_rounded(x: Column, digits: int = 1) -> Column:
    """Mean of already rounded stored values, taken as exact decimals.

    Averaging doubles such as 12.3 and 12.4 in floating point can land just
    beside a rounding tie; summing them as decimals keeps the mean exact, and
    decimal rounding is half away from zero.
    """
    return F.round(F.avg(x.cast("decimal(30,6)")), digits).cast("double")


def format_count(x: Column) -> Column:
    """Whole number with a comma every three digits, e.g. `1,234`."""
    return F.format_number(x.cast("long"), 0)


def format_suffixed(x: Column, digits: int, suffix: str) -> Column:
    """Rounded number with fixed decimals and a suffix, e.g. `12.3h`; NULL stays NULL."""
    rounded = round_half_away(x, digits)
    return F.when(rounded.isNotNull(),
                  F.concat(F.format_string(f"%.{digits}f", rounded), F.lit(suffix)))


def mean_hours(hours: Column) -> Column:
    """Mean of response hours summed as whole seconds and divided once.

    Response hours are whole elapsed seconds / 3600, so summing the seconds as
    integers is exact and the result no longer depends on the order in which
    partial sums are combined; NULL when no value is present.
    """
    seconds = F.round(hours * F.lit(3600.0)).cast("long")
    return F.try_divide(F.sum(seconds).cast("double"), F.count(hours).cast("double") * F.lit(3600.0))
