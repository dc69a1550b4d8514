"""Cleaning Bronze rows into Silver rows.

The whole chain is row-local and keeps every input row: text normalisation, alias
maps, borough check, closing-date repair, response hours, calendar parts, geo check
and quality flags. It needs no shuffle while the code maps are small enough for
Spark to broadcast them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow import schema as S
from civicflow.config import BusinessRules
from civicflow.functions.temporal import ts_lit
from civicflow.functions.text import collapse_upper, strip_text
from civicflow.operators.mapping import with_mapped
from civicflow.sources.tables import quoted


def normalise_text(rules: BusinessRules, columns: list[str]) -> dict[str, Column]:
    """Cleaned text columns: upper-case vocabulary columns and stripped free text."""
    out = {}
    for c in rules.upper_text_columns:
        if c in columns:
            out[c] = collapse_upper(F.col(c))
    for c in rules.strip_text_columns:
        if c in columns:
            out[c] = strip_text(F.col(c))
    return out


#: `yyyy-MM-dd`, `T`, `HH:mm:ss` and an optional fraction of a second.
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"


def parse_date_texts(bronze: DataFrame) -> DataFrame:
    """Bronze with its date columns as timestamps.

    Dates that arrive as text, as after a schema change of the feed, are converted;
    text of any other shape and impossible dates become NULL. Timestamps stay.
    """
    texts = [c for c in S.TIMESTAMP_FIELDS if c in bronze.columns and isinstance(bronze.schema[c].dataType, T.StringType)]
    return bronze.withColumns({c: F.when(F.col(c).rlike(_DATE_TEXT), F.col(c).try_cast("timestamp")) for c in texts})


def clean_requests(bronze: DataFrame, rules: BusinessRules, cleaned_at: dt.datetime, added: Iterable[str] = ()) -> DataFrame:
    """Silver rows of Bronze rows, in Silver's column order (see `with_cleaned_columns`), then the `added` columns."""
    out = with_cleaned_columns(bronze, rules, cleaned_at)
    return out.select(*[F.col(c).cast(S.SILVER_SCHEMA[c].dataType) if c in S.SILVER_SCHEMA.fieldNames() else F.col(c)
                        for c in S.SILVER_COLUMNS], *[F.col(quoted(c)) for c in added])


def with_cleaned_columns(bronze: DataFrame, rules: BusinessRules, cleaned_at: dt.datetime, check_borough: bool = True) -> DataFrame:
    """Bronze columns cleaned plus the 14 derived columns; any other columns stay.

    * text: strip, collapse blanks and upper-case the vocabulary columns;
      strip the free text; empty text becomes NULL;
    * complaint type and status go through their alias maps; a borough
      outside the valid list becomes NULL (unless `check_borough` is false);
    * a closing date before creation is flagged and removed (equal is kept),
      so such a ticket counts as open;
    * response hours are whole elapsed seconds / 3600;
    * date parts with 0 = Monday; weekend and after-hours flags;
    * coordinates outside the bounding box are both removed.
    """
    bronze = parse_date_texts(bronze)
    cols = bronze.columns
    text = normalise_text(rules, cols)
    staged = bronze.withColumns(text)
    for name, codes in (("complaint_type", rules.complaint_aliases), ("status", rules.status_aliases)):
        if name in text:
            staged = with_mapped(staged, name, codes, "_code").withColumn(name, F.coalesce("_code", name)).drop("_code")
    if "borough" in text and check_borough:
        staged = with_mapped(staged, "borough", rules.valid_boroughs, "_code").withColumn("borough", F.when(F.col("_code").isNotNull(), F.col("borough"))).drop("_code")

    created, closed = F.col("created_date"), F.col("closed_date")
    negative = F.coalesce(closed < created, F.lit(False))
    repaired = F.when(~negative, closed)
    lat, lon = F.col("latitude"), F.col("longitude")
    valid_geo = F.coalesce(
        lat.between(*rules.lat_range) & lon.between(*rules.lon_range), F.lit(False))
    hour = F.hour(created)
    dow = F.weekday(created)
    start, end = rules.office_hours

    derived = {
        "closed_date": repaired,
        "latitude": F.when(valid_geo, lat),
        "longitude": F.when(valid_geo, lon),
        "response_hours": F.timestamp_diff("SECOND", created, repaired) / F.lit(3600.0),
        "created_year": F.year(created),
        "created_month": F.month(created),
        "created_day": F.dayofmonth(created),
        "created_hour": hour,
        "created_dow": dow,
        "is_weekend": dow >= rules.weekend_from_dow,
        "is_after_hours": (hour < start) | (hour >= end),
        "has_valid_geo": valid_geo,
        "is_open_ticket": repaired.isNull(),
        "has_unknown_borough": F.col("borough").isNull(),
        "has_null_complaint_type": F.col("complaint_type").isNull(),
        "has_negative_response_time": negative,
        "_silver_cleaned_at": ts_lit(cleaned_at),
    }
    return staged.withColumns(derived)
