"""What was known about requests over time: versions per request and backlog per agency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow.config import BusinessRules
from civicflow.functions.temporal import ts_lit
from civicflow.operators.cleaning import with_cleaned_columns

VERSIONED = ("status", "agency", "complaint_type", "closed_date")


def request_versions(bronze: DataFrame, page_rows: DataFrame, rules: BusinessRules, as_of: dt.datetime) -> DataFrame:
    """Version history per request from append-only Bronze and rows decoded from pages.

    Rows follow each other by load stamp (unstamped first), then by row id, page
    rows last by page and place. A version begins where a cleaned status, agency,
    complaint type or closing date differs from the row before, so copies, repeated
    fetches and changes of case or blanks begin none.
    """
    columns = ["unique_key", "created_date", "latitude", "longitude", "borough", *VERSIONED, S.LOAD_STAMP]
    place = ["_from_page", S.ROW_ID, "page_id", "record_index"]
    old = bronze.select(*columns, F.lit(0).alias("_from_page"), S.ROW_ID, F.lit(None).cast("long").alias("page_id"),
                        F.lit(None).cast("long").alias("record_index"))
    new = page_rows.select(*columns, F.lit(1).alias("_from_page"), F.lit(None).cast("string").alias(S.ROW_ID), "page_id", "record_index")
    rows = with_cleaned_columns(old.unionByName(new), rules, as_of)
    in_order = Window.partitionBy("unique_key").orderBy(F.col(S.LOAD_STAMP).asc_nulls_first(), *place)
    values = F.struct(*VERSIONED)
    begins = rows.withColumn("_values", values).withColumns({
        "_row": F.row_number().over(in_order), "_before": F.lag("_values").over(in_order)}).where(
        (F.col("_row") == 1) | ~F.col("_values").eqNullSafe(F.col("_before")))
    versions = Window.partitionBy("unique_key").orderBy("_row")
    later = F.lead("_row").over(versions)
    return begins.select("unique_key", F.row_number().over(versions).alias("version_no"), *VERSIONED,
                         F.col(S.LOAD_STAMP).alias("valid_from"), F.lead(S.LOAD_STAMP).over(versions).alias("valid_to"),
                         later.isNull().alias("is_current"))


def agency_backlog_by_month(silver: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per agency and calendar month: requests opened and closed, and the backlog at its end.

    Months run from the agency's first request to the month of `as_of`, which ends
    there. A closing date at or after `as_of` leaves the request open.
    """
    now = ts_lit(as_of)
    month = lambda c: F.trunc(c, "month")
    rows = silver.where(F.col("agency").isNotNull() & (F.col("created_date") < now))
    opened = rows.groupBy("agency", month("created_date").alias("month")).agg(F.count("*").alias("opened"))
    closed = (rows.where(F.col("closed_date") < now)
              .groupBy("agency", month("closed_date").alias("month")).agg(F.count("*").alias("closed")))
    months = (opened.groupBy("agency").agg(F.min("month").alias("first"))
              .select("agency", F.explode(F.sequence("first", month(now), F.expr("INTERVAL 1 MONTH"))).alias("month")))
    counts = (months.join(opened, ["agency", "month"], "left").join(closed, ["agency", "month"], "left")
              .na.fill(0, ["opened", "closed"]))
    so_far = Window.partitionBy("agency").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("agency", F.year("month").alias("year"), F.month("month").alias("month"), "opened", "closed",
                         F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("backlog"))


def lookback_gap(prior_fact: DataFrame, refreshed_fact: DataFrame, silver: DataFrame, new_rows: DataFrame,
                 as_of: dt.datetime, days: int = 3) -> DataFrame:
    """Requests that came with the newest rows but were created before the lookback window.

    The refreshed fact lacks them (`missing`) or holds an older version (`stale`)
    until the next full rebuild.
    """
    stamps = new_rows.select("unique_key", S.LOAD_STAMP).distinct()
    late = (silver.where(F.col("created_date") < ts_lit(as_of - dt.timedelta(days=days)))
            .join(stamps, ["unique_key", S.LOAD_STAMP], "left_semi"))
    known = prior_fact.select("unique_key", F.lit(True).alias("_known"))
    held = refreshed_fact.select("unique_key", F.col("status").alias("fact_status"), F.col("response_hours").alias("fact_response_hours"))
    return (late.join(known, "unique_key", "left").join(held, "unique_key", "left")
            .select("unique_key", F.when(F.col("_known"), "stale").otherwise("missing").alias("gap"), "created_date", "created_year",
                    "created_month", F.col(S.LOAD_STAMP).alias("loaded_at"), "fact_status", F.col("status").alias("current_status"),
                    "fact_response_hours", F.col("response_hours").alias("current_response_hours")))
