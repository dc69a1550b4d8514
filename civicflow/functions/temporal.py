"""Parsing of feed timestamps and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# `yyyy-MM-dd`, `T` or one blank, `HH:mm:ss`, optional fraction, optional UTC offset.
_WALL_CLOCK = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# English day names, 0 = Monday.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
# English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June", "July", "August",
    "September", "October", "November", "December",
)


def parse_wall_clock(text: Column) -> Column:
    """Feed timestamp text -> timestamp keeping the wall-clock time.

    Any UTC offset is dropped (the feed's hours are local hours); text of any
    other shape, or an impossible date, gives NULL. Needs a UTC session.
    """
    ok = text.rlike(_WALL_CLOCK)
    # Fraction digits after the dot, cut or padded to microseconds.
    micros = F.rpad(F.substring(F.regexp_extract(text, _WALL_CLOCK, 3), 2, 6), 6, "0")
    norm = F.concat(
        F.regexp_extract(text, _WALL_CLOCK, 1), F.lit(" "),
        F.regexp_extract(text, _WALL_CLOCK, 2), F.lit("."), micros,
    )
    return F.when(ok, F.try_to_timestamp(norm, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")))


def month_label(year: Column, month: Column) -> Column:
    """`YYYY-MM`."""
    return F.concat_ws("-", year.cast("string"), F.lpad(month.cast("string"), 2, "0"))


def day_name(dow: Column) -> Column:
    """Full English day name of a 0 = Monday weekday number."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), dow + 1)


def month_name(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month)


def season(month: Column) -> Column:
    """Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, Sep-Nov Fall."""
    return (F.when(month.isin(12, 1, 2), "Winter")
            .when(month.isin(3, 4, 5), "Spring")
            .when(month.isin(6, 7, 8), "Summer")
            .when(month.isin(9, 10, 11), "Fall"))


def ts_lit(value) -> Column:
    """Timestamp literal of a naive wall-clock datetime (or its text), read in the UTC session.

    Goes through text so the driver machine's own time zone never applies.
    """
    if value is None:
        return F.lit(None).cast("timestamp")
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp")
