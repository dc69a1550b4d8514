"""The dashboard reports, each a function of the Gold tables it reads.

Reports over marts and dimensions read small, pre-aggregated tables; reports
over the fact are single aggregations with partial (map-side) aggregation.
"Mean of" a mart column averages the stored, already rounded values as exact
decimals, each mart row weighing the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow import config
from civicflow.functions.numeric import (
    format_count, format_suffixed, mean_hours, mean_of_rounded, pct, round_half_away,
)
from civicflow.functions.temporal import month_label
from civicflow.operators.percentiles import hours_percentiles


def _month(df: DataFrame):
    return month_label(F.col("created_year"), F.col("created_month")).alias("month")


def _ordinal(col: str, order) -> F.Column:
    return F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col))


# --- overview ---------------------------------------------------------------

def total_kpis(fact: DataFrame) -> DataFrame:
    """Headline figures as display strings: `1,234`, `12.3h`, `45.6%`."""
    g = fact.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_open_ticket").alias("open"),
                 mean_hours(F.col("response_hours")).alias("avg"),
                 F.count_if(F.col("status") == "CLOSED").alias("closed"))
    rate = F.try_divide(F.lit(100.0) * F.col("closed"), F.col("n").cast("double"))
    return g.select(format_count(F.col("n")).alias("total_requests"),
                    format_count(F.col("open")).alias("open_tickets"),
                    format_suffixed(F.col("avg"), 1, "h").alias("avg_response_hours"),
                    format_suffixed(rate, 1, "%").alias("closure_rate"))


def monthly_volume(trends: DataFrame) -> DataFrame:
    g = trends.groupBy("created_year", "created_month").agg(F.sum("total_requests").alias("total_requests"))
    return g.select(_month(g), F.col("total_requests").cast("long")).orderBy("month")


def borough_totals(fact: DataFrame) -> DataFrame:
    g = (fact.where(F.col("borough").isNotNull()).groupBy("borough")
         .agg(F.count(F.lit(1)).alias("total_requests"), mean_hours(F.col("response_hours")).alias("_avg"),
              F.count_if("is_open_ticket").alias("_open")))
    return g.select("borough", "total_requests",
                    round_half_away(F.col("_avg"), 1).alias("avg_response_hours"),
                    pct(F.col("_open"), F.col("total_requests"), 1).alias("open_rate_pct")
                    ).orderBy(F.desc("total_requests"), "borough")


def top_categories(trends: DataFrame, dim_ct: DataFrame, k: int = 10) -> DataFrame:
    """Top categories by volume. Mart rows count once each, however many types a category has."""
    cats = dim_ct.select("complaint_category").distinct()
    g = (trends.join(cats, "complaint_category", "left_semi").groupBy("complaint_category")
         .agg(F.sum("total_requests").alias("total_requests"), F.avg("total_requests").alias("_avg")))
    return (g.select("complaint_category", F.col("total_requests").cast("long"),
                     round_half_away(F.col("_avg"), 0).alias("avg_monthly_volume"))
            .orderBy(F.desc("total_requests"), "complaint_category").limit(k))


def response_buckets(fact: DataFrame) -> DataFrame:
    g = (fact.where(F.col("response_time_bucket").isNotNull())
         .groupBy("response_time_bucket").agg(F.count(F.lit(1)).alias("requests")))
    total = g.agg(F.sum("requests")).scalar()
    return (g.select("response_time_bucket", "requests", pct(F.col("requests"), total, 1).alias("pct"))
            .orderBy(_ordinal("response_time_bucket", config.BUCKET_ORDER)))


def refresh_metadata(fact: DataFrame) -> DataFrame:
    return fact.agg(F.to_date(F.min("created_date")).alias("data_from"),
                    F.to_date(F.max("created_date")).alias("data_through"),
                    F.max("_gold_refreshed_at").alias("last_refresh"),
                    F.count(F.lit(1)).alias("total_fact_rows"))


# --- boroughs ---------------------------------------------------------------

def borough_scorecard(fact: DataFrame) -> DataFrame:
    known = fact.where(F.col("borough").isNotNull())
    g = (known.groupBy("borough")
         .agg(F.count(F.lit(1)).alias("total_requests"),
              mean_hours(F.col("response_hours")).alias("_avg"),
              F.count_if("is_open_ticket").alias("_open"),
              F.count_if(F.col("status") == "CLOSED").alias("_closed"),
              F.count_distinct(F.when(~F.col("has_null_complaint_type"), F.col("complaint_type_key")))
              .alias("unique_complaint_types")))
    median = hours_percentiles(known, ["borough"], F.col("response_hours"), [0.5]).select("borough", "p0")
    g = g.join(median, "borough", "left")
    n = F.col("total_requests")
    return g.select("borough", "total_requests",
                    round_half_away(F.col("_avg"), 1).alias("avg_response_hours"),
                    round_half_away(F.col("p0"), 1).alias("median_response_hours"),
                    pct(F.col("_open"), n, 1).alias("open_rate_pct"),
                    pct(F.col("_closed"), n, 1).alias("closure_rate_pct"),
                    "unique_complaint_types").orderBy(F.desc("total_requests"), "borough")


def monthly_by_borough(trends: DataFrame) -> DataFrame:
    g = (trends.where(F.col("borough").isNotNull())
         .groupBy("borough", "created_year", "created_month").agg(F.sum("total_requests").alias("t")))
    return g.select("borough", _month(g), F.col("t").cast("long").alias("total_requests")).orderBy("borough", "month")


def category_by_borough(trends: DataFrame) -> DataFrame:
    return (trends.where(F.col("borough").isNotNull()).groupBy("borough", "complaint_category")
            .agg(F.sum("total_requests").cast("long").alias("total_requests"))
            .orderBy("borough", F.desc("total_requests"), "complaint_category"))


def response_heatmap(response: DataFrame) -> DataFrame:
    return (response.where(F.col("borough").isNotNull()).groupBy("borough", "complaint_category")
            .agg(mean_of_rounded(F.col("avg_response_hours"), 1).alias("avg_response_hours"))
            .orderBy("borough", "complaint_category"))


def top_cbs(dim_location: DataFrame, k: int = 20) -> DataFrame:
    return (dim_location.where(F.col("borough").isNotNull())
            .select("borough", "community_board", "total_requests", "avg_response_hours",
                    "open_ticket_rate_pct", "top_complaint_type")
            .orderBy(F.desc("total_requests"), F.asc("borough"), F.asc_nulls_last("community_board"))
            .limit(k))


# --- agencies ---------------------------------------------------------------

def agency_summary(dim_agency: DataFrame) -> DataFrame:
    return dim_agency.select(
        "agency", "agency_name", "agency_category", "total_requests", "closure_rate_pct",
        "avg_response_hours", "median_response_hours", "p95_response_hours", "performance_tier",
    ).orderBy(F.desc("total_requests"), "agency")


def closure_rates(dim_agency: DataFrame, k: int = 20) -> DataFrame:
    return (dim_agency.select("agency", "agency_category", "closure_rate_pct")
            .orderBy(F.desc_nulls_last("closure_rate_pct"), F.asc("agency")).limit(k))


def response_by_agency(dim_agency: DataFrame, k: int = 20) -> DataFrame:
    return (dim_agency.where(F.col("median_response_hours").isNotNull())
            .select("agency", "agency_category", "median_response_hours", "p95_response_hours")
            .orderBy(F.asc("median_response_hours"), F.asc("agency")).limit(k))


def monthly_performance(agency_mart: DataFrame) -> DataFrame:
    return agency_mart.select(
        _month(agency_mart), "agency", "total_requests", "closure_rate_pct", "avg_response_hours",
        "overdue_requests", "performance_tier").orderBy("agency", "month")


def category_perf(dim_agency: DataFrame) -> DataFrame:
    return (dim_agency.groupBy("agency_category")
            .agg(mean_of_rounded(F.col("closure_rate_pct"), 1).alias("avg_closure_rate"),
                 mean_of_rounded(F.col("avg_response_hours"), 1).alias("avg_response_hours"),
                 mean_of_rounded(F.col("median_response_hours"), 1).alias("median_response_hours"),
                 F.sum("total_requests").cast("long").alias("total_requests"),
                 F.count(F.lit(1)).alias("agency_count"))
            .orderBy(F.desc("total_requests"), "agency_category"))


# --- complaint trends -------------------------------------------------------

def yoy_by_category(trends: DataFrame) -> DataFrame:
    """Latest year in the mart (even if partial) against the year before."""
    latest = trends.agg(F.max("created_year")).scalar()
    year = F.col("created_year")
    g = (trends.groupBy("complaint_category")
         .agg(F.coalesce(F.sum(F.when(year == latest, F.col("total_requests"))), F.lit(0)).cast("long")
              .alias("current_year_total"),
              F.coalesce(F.sum(F.when(year == latest - 1, F.col("total_requests"))), F.lit(0)).cast("long")
              .alias("prior_year_total")))
    cur, prior = F.col("current_year_total"), F.col("prior_year_total")
    return g.select("complaint_category", cur, prior,
                    pct(cur - prior, prior, 1).alias("yoy_change_pct")).orderBy(F.desc(cur), "complaint_category")


def monthly_trends(trends: DataFrame) -> DataFrame:
    g = trends.groupBy("created_year", "created_month", "complaint_category").agg(
        F.sum("total_requests").cast("long").alias("total_requests"))
    return g.select(_month(g), "complaint_category", "total_requests").orderBy("month", "complaint_category")


def hourly_patterns(seasonal: DataFrame) -> DataFrame:
    return (seasonal.groupBy("complaint_category", F.col("created_hour").alias("hour"))
            .agg(F.sum("total_requests").cast("long").alias("total_requests"))
            .orderBy("complaint_category", "hour"))


def seasonal(seasonal_mart: DataFrame) -> DataFrame:
    return (seasonal_mart.groupBy("season", "complaint_category")
            .agg(F.sum("total_requests").cast("long").alias("total_requests"))
            .orderBy(_ordinal("season", config.SEASON_ORDER), F.desc("total_requests"), "complaint_category"))


def channel_trends(trends: DataFrame) -> DataFrame:
    g = trends.groupBy("created_year", "created_month").agg(
        F.sum("phone_requests").cast("long").alias("phone"),
        F.sum("online_requests").cast("long").alias("online"),
        F.sum("mobile_requests").cast("long").alias("mobile"))
    return g.select(_month(g), "phone", "online", "mobile").orderBy("month")


def weekend_vs_weekday(trends: DataFrame) -> DataFrame:
    g = trends.groupBy("complaint_category").agg(
        F.sum("weekend_requests").cast("long").alias("weekend_total"),
        F.sum("total_requests").cast("long").alias("_total"))
    return g.select("complaint_category", "weekend_total",
                    (F.col("_total") - F.col("weekend_total")).alias("weekday_total"),
                    pct(F.col("weekend_total"), F.col("_total"), 1).alias("weekend_pct")
                    ).orderBy(F.desc("weekend_pct"), "complaint_category")


# --- response times ---------------------------------------------------------

def overall_rt(fact: DataFrame, rules: config.BusinessRules | None = None) -> DataFrame:
    """City-wide exact statistics over all measurable requests, any borough.

    The percentiles come from the bucketed exact operator: the whole city is
    one group, which Spark's `percentile` would merge in a single task.
    """
    rules = rules or config.BusinessRules()
    h = F.col("response_hours")
    measurable = fact.where(h.isNotNull() & (h >= 0))
    g = measurable.agg(F.count(F.lit(1)).alias("n"), mean_hours(h).alias("avg"),
                       F.count_if(h <= F.lit(rules.same_day_hours)).alias("same"),
                       F.count_if(h > F.lit(rules.sla_hours)).alias("breach"))
    p = hours_percentiles(measurable, [], h, [0.5, 0.25, 0.75, 0.95]).drop("n")
    g = g.withColumn("_k", F.lit(0)).join(p.withColumn("_k", F.lit(0)), "_k", "left")
    return g.select(round_half_away(F.col("avg"), 1).alias("mean_hours"),
                    round_half_away(F.col("p0"), 1).alias("median_hours"),
                    round_half_away(F.col("p1"), 1).alias("p25_hours"),
                    round_half_away(F.col("p2"), 1).alias("p75_hours"),
                    round_half_away(F.col("p3"), 1).alias("p95_hours"),
                    pct(F.col("same"), F.col("n"), 1).alias("same_day_pct"),
                    pct(F.col("breach"), F.col("n"), 1).alias("sla_breach_pct"))


def rt_by_borough(response: DataFrame) -> DataFrame:
    return (response.where(F.col("borough").isNotNull()).groupBy("borough")
            .agg(mean_of_rounded(F.col("median_response_hours")).alias("median_response_hours"),
                 mean_of_rounded(F.col("avg_response_hours")).alias("avg_response_hours"),
                 mean_of_rounded(F.col("p95_response_hours")).alias("p95_response_hours"),
                 mean_of_rounded(F.col("sla_breach_rate_pct")).alias("sla_breach_rate_pct"))
            .orderBy(F.asc_nulls_last("median_response_hours"), "borough"))


def sla_by_borough_cat(response: DataFrame) -> DataFrame:
    return (response.where(F.col("borough").isNotNull()).groupBy("borough", "complaint_category")
            .agg(mean_of_rounded(F.col("sla_breach_rate_pct")).alias("sla_breach_rate_pct"),
                 F.sum("total_closed_requests").cast("long").alias("total_requests"))
            .orderBy(F.desc_nulls_last("sla_breach_rate_pct"), "borough", "complaint_category"))


def rt_monthly_trend(response: DataFrame) -> DataFrame:
    g = (response.groupBy("created_year", "created_month")
         .agg(mean_of_rounded(F.col("median_response_hours")).alias("median_response_hours"),
              mean_of_rounded(F.col("avg_response_hours")).alias("avg_response_hours"),
              mean_of_rounded(F.col("sla_breach_rate_pct")).alias("sla_breach_rate_pct")))
    return g.select(_month(g), "median_response_hours", "avg_response_hours",
                    "sla_breach_rate_pct").orderBy("month")


def slowest_types(response: DataFrame, k: int = 15) -> DataFrame:
    return (response.groupBy("complaint_category")
            .agg(mean_of_rounded(F.col("avg_response_hours")).alias("avg_response_hours"),
                 mean_of_rounded(F.col("p95_response_hours")).alias("p95_response_hours"),
                 mean_of_rounded(F.col("sla_breach_rate_pct")).alias("sla_breach_rate_pct"),
                 F.sum("total_closed_requests").cast("long").alias("total_requests"))
            .orderBy(F.desc_nulls_last("avg_response_hours"), F.asc("complaint_category")).limit(k))


# --- backlog ----------------------------------------------------------------

# Age bands of open tickets in whole days since creation: (upper bound inclusive, column).
AGE_BANDS = ((7, "open_0_7_days"), (30, "open_8_30_days"), (90, "open_31_90_days"))


def open_ticket_aging(fact: DataFrame, dim_agency: DataFrame, as_of) -> DataFrame:
    """Per agency: open tickets at the reference time by age band, and the age in
    whole days of the oldest one. Ages count whole days from creation to as_of."""
    from civicflow.functions.temporal import ts_lit
    open_ = (fact.where(F.col("is_open_ticket") & (F.col("created_date") <= ts_lit(as_of)))
             .join(dim_agency.select("agency_key", "agency"), "agency_key", "inner"))
    age = F.floor(F.timestamp_diff("SECOND", F.col("created_date"), ts_lit(as_of)) / F.lit(86400)).cast("long")
    lower = 0
    bands = []
    for upper, name in AGE_BANDS:
        bands.append(F.count_if((age >= lower) & (age <= upper)).alias(name))
        lower = upper + 1
    bands.append(F.count_if(age >= lower).alias("open_over_90_days"))
    return (open_.groupBy("agency").agg(F.count(F.lit(1)).alias("open_tickets"), *bands,
                                        F.max(age).alias("oldest_open_days"))
            .orderBy(F.desc("open_tickets"), "agency"))
