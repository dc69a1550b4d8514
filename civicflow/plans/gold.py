"""Gold star schema: the request fact, three dimensions and four marts.

Each model is a DataFrame -> DataFrame function over Silver (or the fact),
with its reference time `as_of` as an argument.

Percentiles are exact and come from the bucketed operator in
`civicflow.operators.percentiles`, so a month holding a large share of all
requests never gathers its distinct values in one task.

Joins of the fact to a dimension are plain inner equi-joins: the fact is large
and the dimensions hold one row per complaint type or agency, so adaptive
execution turns them into broadcast hash joins once the dimension's real size
is known, and keeps a shuffle join should a dimension outgrow the broadcast
limit. Marts aggregate first and only then run their windows, so the windows
see one row per month and series, never raw requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow import config
from civicflow import schema as S
from civicflow.config import BusinessRules
from civicflow.functions.keys import surrogate_key
from civicflow.functions.numeric import mean_hours, pct, round_half_away
from civicflow.functions.rules import (
    classify_keywords, leading_int, performance_tier, response_bucket,
)
from civicflow.functions.temporal import day_name, month_name, season, ts_lit
from civicflow.operators.mapping import with_mapped
from civicflow.operators.percentiles import hours_percentiles, value_percentiles

MONTH = ["created_year", "created_month"]


def fact_requests(silver: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One fact row per Silver row: hashed keys to the dimensions, response bucket, flags.

    The fact carries no complaint type or agency text; those live in the
    dimensions behind their keys.
    """
    derived = {
        "fact_key": surrogate_key("unique_key"),
        "complaint_type_key": surrogate_key("complaint_type"),
        "agency_key": surrogate_key("agency"),
        "location_key": surrogate_key("borough", "community_board"),
        "response_time_bucket": response_bucket(F.col("response_hours")),
        "_gold_refreshed_at": ts_lit(as_of),
    }
    return silver.withColumns(derived).select(*S.FACT_COLUMNS)


def dim_complaint_type(silver: DataFrame, rules: BusinessRules) -> DataFrame:
    """Per non-null complaint type: key, lower-case display name, keyword category,
    request count, and whether the count is above the 0.9 quantile of all counts."""
    counts = (silver.where(F.col("complaint_type").isNotNull())
              .groupBy("complaint_type").agg(F.count(F.lit(1)).alias("total_requests")))
    cutoff = counts.agg(F.percentile("total_requests", F.lit(rules.high_volume_quantile)))
    return counts.select(
        surrogate_key("complaint_type").alias("complaint_type_key"),
        "complaint_type",
        F.lower("complaint_type").alias("complaint_type_display"),
        classify_keywords(F.col("complaint_type"), rules.complaint_keywords).alias("complaint_category"),
        "total_requests",
        (F.col("total_requests") > cutoff.scalar()).alias("is_high_volume_type"),
    )


def dim_agency(silver: DataFrame, rules: BusinessRules) -> DataFrame:
    """Per non-null agency code: most frequent name, category, volume, closure rate by
    status, response-hour mean, median and 95th percentile, and performance tier.

    An agency's requests span all years, so its percentiles come from the
    bucketed exact operator, whose memory does not grow with the agency's size.
    """
    hours = F.col("response_hours")
    known = silver.where(F.col("agency").isNotNull())
    g = (known.groupBy("agency")
         .agg(F.mode("agency_name", True).alias("_name"),
              F.count(F.lit(1)).alias("total_requests"),
              F.count_if(F.col("status") == "CLOSED").alias("_closed"),
              mean_hours(hours).alias("_avg")))
    pcts = hours_percentiles(known, ["agency"], hours, [0.5, 0.95]).select("agency", "p0", "p1")
    g = with_mapped(g.join(pcts, "agency", "left"), "agency", rules.agency_categories, "_category")
    rate = pct(F.col("_closed"), F.col("total_requests"), 1)
    return g.select(
        surrogate_key("agency").alias("agency_key"),
        "agency",
        F.coalesce("_name", "agency").alias("agency_name"),
        F.coalesce("_category", F.lit("Other")).alias("agency_category"),
        "total_requests",
        rate.alias("closure_rate_pct"),
        round_half_away(F.col("_avg"), 1).alias("avg_response_hours"),
        round_half_away(F.col("p0"), 1).alias("median_response_hours"),
        round_half_away(F.col("p1"), 1).alias("p95_response_hours"),
        performance_tier(rate).alias("performance_tier"),
    )


def _block(degrees):
    """Coordinates to thousandths of a degree, about a city block."""
    return F.floor(degrees * 1000)


def dim_location(silver: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per known borough and community board (a NULL board is its own group): volume,
    distinct types, mean hours, open rate, most frequent type and median centroid."""
    located = silver.where(F.col("borough").isNotNull()).withColumn("location_key", surrogate_key("borough", "community_board"))
    g = (located.groupBy("location_key", "borough", "community_board")
         .agg(F.count(F.lit(1)).alias("total_requests"),
              F.count_distinct("complaint_type").alias("unique_complaint_types"),
              mean_hours(F.col("response_hours")).alias("_avg"),
              F.count_if("is_open_ticket").alias("_open"),
              F.mode("complaint_type", True).alias("top_complaint_type")))
    for name, column in (("_lat", "latitude"), ("_lon", "longitude")):
        middle = value_percentiles(located.where("has_valid_geo"), ["location_key"], F.col(column), _block, [0.5])
        g = g.join(middle.select("location_key", F.col("p0").alias(name)), "location_key", "left")
    return g.select(
        "location_key",
        "borough", "community_board",
        leading_int(F.col("community_board")).alias("cb_number"),
        "total_requests", "unique_complaint_types",
        round_half_away(F.col("_avg"), 1).alias("avg_response_hours"),
        pct(F.col("_open"), F.col("total_requests"), 1).alias("open_ticket_rate_pct"),
        "top_complaint_type",
        round_half_away(F.col("_lat"), 6).alias("centroid_lat"),
        round_half_away(F.col("_lon"), 6).alias("centroid_lon"),
        ts_lit(as_of).alias("_refreshed_at"),
    )


def with_category(fact: DataFrame, dim_ct: DataFrame) -> DataFrame:
    """Fact rows with their complaint category; facts without a dimension row drop out."""
    return fact.join(dim_ct.select("complaint_type_key", "complaint_category"), "complaint_type_key", "inner")


def _bucket_count(label: str) -> Column:
    return F.count_if(F.col("response_time_bucket") == label)


def mart_response_time_by_borough(fact: DataFrame, dim_ct: DataFrame, as_of: dt.datetime,
                                  rules: BusinessRules | None = None, months: DataFrame | None = None) -> DataFrame:
    """Monthly response-time statistics per borough and category over closed,
    measurable requests. `months` restricts the build to those (year, month) rows."""
    rules = rules or BusinessRules()
    hours = F.col("response_hours")
    measurable = fact.where(hours.isNotNull() & (hours >= 0) & F.col("borough").isNotNull())
    if months is not None:
        measurable = measurable.join(months, MONTH, "left_semi")
    keys = MONTH + ["borough", "complaint_category"]
    rows = with_category(measurable, dim_ct)
    g = (rows.groupBy(*keys)
         .agg(F.count(F.lit(1)).alias("total_closed_requests"),
              mean_hours(hours).alias("_avg"),
              F.min(hours).alias("min_response_hours"),
              F.max(hours).alias("max_response_hours"),
              F.count_if(hours > F.lit(rules.sla_hours)).alias("_breach"),
              *[_bucket_count(label).alias(name) for label, name in zip(
                  config.BUCKET_ORDER,
                  ["bucket_same_day", "bucket_3_days", "bucket_1_week", "bucket_1_month", "bucket_over_1_month"])]))
    pcts = hours_percentiles(rows, keys, hours, [0.5, 0.25, 0.75, 0.95]).drop("n")
    g = g.join(pcts, keys, "left").withColumn("_p", F.array("p0", "p1", "p2", "p3"))
    return g.select(
        surrogate_key(*keys).alias("surrogate_key"), *keys, "total_closed_requests",
        round_half_away(F.col("_avg"), 2).alias("avg_response_hours"),
        round_half_away(F.col("_p")[0], 2).alias("median_response_hours"),
        round_half_away(F.col("_p")[1], 2).alias("p25_response_hours"),
        round_half_away(F.col("_p")[2], 2).alias("p75_response_hours"),
        round_half_away(F.col("_p")[3], 2).alias("p95_response_hours"),
        "min_response_hours", "max_response_hours",
        pct(F.col("_breach"), F.col("total_closed_requests"), 1).alias("sla_breach_rate_pct"),
        "bucket_same_day", "bucket_3_days", "bucket_1_week", "bucket_1_month", "bucket_over_1_month",
        ts_lit(as_of).alias("_refreshed_at"),
    )


TRENDS_COUNTS = ["total_requests", "open_requests", "closed_requests", "weekend_requests",
                 "after_hours_requests", "phone_requests", "online_requests", "mobile_requests"]


def complaint_trend_counts(fact: DataFrame, dim_ct: DataFrame, as_of: dt.datetime,
                           months: DataFrame | None = None) -> DataFrame:
    """The monthly counts of the trends mart, before its window columns."""
    f = fact.where(F.col("borough").isNotNull())
    if months is not None:
        f = f.join(months, MONTH, "left_semi")
    keys = MONTH + ["borough", "complaint_category"]
    channel = F.col("open_data_channel_type")
    g = (with_category(f, dim_ct).groupBy(*keys)
         .agg(F.count(F.lit(1)).alias("total_requests"),
              F.count_if("is_open_ticket").alias("open_requests"),
              F.count_if(~F.col("is_open_ticket")).alias("closed_requests"),
              F.count_if("is_weekend").alias("weekend_requests"),
              F.count_if("is_after_hours").alias("after_hours_requests"),
              F.count_if(channel == "PHONE").alias("phone_requests"),
              F.count_if(channel == "ONLINE").alias("online_requests"),
              F.count_if(channel == "MOBILE").alias("mobile_requests")))
    return g.select(surrogate_key(*keys).alias("surrogate_key"), *keys, *TRENDS_COUNTS,
                    ts_lit(as_of).alias("_refreshed_at"))


def complaint_trend_windows(counts: DataFrame) -> DataFrame:
    """Month-over-month, year-over-year and rolling columns of each (borough, category)
    series. Offsets count rows, not calendar months: a missing month is skipped."""
    w = Window.partitionBy("borough", "complaint_category").orderBy(*MONTH)
    total = F.col("total_requests")
    prev, prev12 = F.lag(total, 1).over(w), F.lag(total, 12).over(w)
    out = counts.select(
        "surrogate_key", *MONTH, "borough", "complaint_category", *TRENDS_COUNTS,
        pct(total - prev, prev, 1).alias("mom_change_pct"),
        pct(total - prev12, prev12, 1).alias("yoy_change_pct"),
        pct(F.col("open_requests"), total, 1).alias("open_rate_pct"),
        round_half_away(F.avg(total).over(w.rowsBetween(-2, 0)), 1).alias("rolling_3m_avg"),
        "_refreshed_at")
    return out


def mart_complaint_trends(fact: DataFrame, dim_ct: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Monthly volumes per known borough and category, with trend columns."""
    return complaint_trend_windows(complaint_trend_counts(fact, dim_ct, as_of))


AGENCY_MART_BASE = [
    "surrogate_key", "created_year", "created_month", "agency_key", "agency", "agency_name",
    "agency_category", "total_requests", "open_requests", "closed_requests", "overdue_requests",
    "avg_response_hours", "median_response_hours", "p95_response_hours", "closure_rate_pct",
    "overdue_rate_pct",
]


def agency_month_stats(fact: DataFrame, dim_ag: DataFrame, as_of: dt.datetime,
                       months: DataFrame | None = None) -> DataFrame:
    """Monthly agency rows of the performance mart, before the volume change and tier."""
    f = fact if months is None else fact.join(months, MONTH, "left_semi")
    f = f.join(dim_ag.select("agency_key", "agency", "agency_name", "agency_category"), "agency_key", "inner")
    open_ = F.col("is_open_ticket")
    closed_hours = F.when(~open_, F.col("response_hours"))
    keys = MONTH + ["agency_key", "agency", "agency_name", "agency_category"]
    g = (f.groupBy(*keys)
         .agg(F.count(F.lit(1)).alias("total_requests"),
              F.count_if(open_).alias("open_requests"),
              F.count_if(~open_).alias("closed_requests"),
              F.count_if(open_ & (F.col("due_date") < ts_lit(as_of))).alias("overdue_requests"),
              mean_hours(closed_hours).alias("_avg")))
    pcts = hours_percentiles(f.where(~open_), MONTH + ["agency_key"], F.col("response_hours"), [0.5, 0.95])
    g = g.join(pcts.drop("n"), MONTH + ["agency_key"], "left").withColumn("_p", F.array("p0", "p1"))
    return g.select(
        surrogate_key("created_year", "created_month", "agency").alias("surrogate_key"),
        *keys, "total_requests", "open_requests", "closed_requests", "overdue_requests",
        round_half_away(F.col("_avg"), 1).alias("avg_response_hours"),
        round_half_away(F.col("_p")[0], 1).alias("median_response_hours"),
        round_half_away(F.col("_p")[1], 1).alias("p95_response_hours"),
        pct(F.col("closed_requests"), F.col("total_requests"), 1).alias("closure_rate_pct"),
        pct(F.col("overdue_requests"), F.col("open_requests"), 1).alias("overdue_rate_pct"),
        ts_lit(as_of).alias("_refreshed_at"),
    )


def agency_windows(stats: DataFrame) -> DataFrame:
    """Volume change against the agency's previous monthly row, and the tier."""
    w = Window.partitionBy("agency").orderBy(*MONTH)
    total = F.col("total_requests")
    prev = F.lag(total, 1).over(w)
    return stats.select(
        *AGENCY_MART_BASE,
        pct(total - prev, prev, 1).alias("mom_volume_change_pct"),
        performance_tier(F.col("closure_rate_pct")).alias("performance_tier"),
        "_refreshed_at")


def mart_agency_performance(fact: DataFrame, dim_ag: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Monthly agency volumes, overdue tickets, closed-ticket response statistics,
    closure and overdue rates, volume change and tier."""
    return agency_windows(agency_month_stats(fact, dim_ag, as_of))


def mart_seasonal_patterns(fact: DataFrame, dim_ct: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Counts per category by hour, weekday and month of year (all boroughs), with
    labels, share of the category and an index against the (category, weekday) mean."""
    keys = ["complaint_category", "created_hour", "created_dow", "created_month"]
    g = with_category(fact, dim_ct).groupBy(*keys).agg(F.count(F.lit(1)).alias("total_requests"))
    total = F.col("total_requests")
    by_cat = Window.partitionBy("complaint_category")
    by_cat_dow = Window.partitionBy("complaint_category", "created_dow")
    return g.select(
        surrogate_key(*keys).alias("surrogate_key"), *keys,
        day_name(F.col("created_dow")).alias("day_name"),
        month_name(F.col("created_month")).alias("month_name"),
        season(F.col("created_month")).alias("season"),
        "total_requests",
        pct(total, F.sum(total).over(by_cat), 3).alias("pct_of_category"),
        pct(total, F.avg(total).over(by_cat_dow), 1).alias("hourly_index"),
        ts_lit(as_of).alias("_refreshed_at"),
    )
