import datetime as dt

from pyspark.sql import functions as F

from civicflow.config import BusinessRules, DEFAULT_AS_OF
from civicflow.operators.cleaning import clean_requests
from civicflow.plans import gold, reports

from rows import bronze_df, bronze_row, ts

RULES = BusinessRules()


def _silver(spark, rows):
    return clean_requests(bronze_df(spark, rows), RULES, DEFAULT_AS_OF)


def _closed_after(created, hours):
    return created + dt.timedelta(hours=hours)


def test_agency_dimension_one_row_per_code_with_exact_percentiles(spark):
    c = ts("2024-03-01 10:00:00")
    rows = [bronze_row(unique_key=str(i), created_date=c, closed_date=_closed_after(c, h) if h is not None else None,
                       agency="NYPD", agency_name=name, status="Closed" if h is not None else "Open")
            for i, (h, name) in enumerate([(1, "B name"), (2, "A name"), (10, "B name"), (None, "A name")])]
    dim = gold.dim_agency(_silver(spark, rows), RULES).collect()
    assert len(dim) == 1
    d = dim[0]
    assert d["agency_name"] == "A name"  # two names tie: the smallest wins
    assert (d["median_response_hours"], d["p95_response_hours"], d["avg_response_hours"]) == (2.0, 9.2, 4.3)
    assert d["closure_rate_pct"] == 75.0 and d["performance_tier"] == "FAIR"
    assert d["agency_category"] == "Public Safety"


def test_trend_windows_count_rows_not_calendar_months(spark):
    counts = spark.createDataFrame(
        [("k1", 2024, 1, "BRONX", "Noise", 10), ("k3", 2024, 3, "BRONX", "Noise", 15)],
        "surrogate_key string, created_year int, created_month int, borough string, complaint_category string, "
        "total_requests long")
    for c in gold.TRENDS_COUNTS[1:]:
        counts = counts.withColumn(c, F.lit(0).cast("long"))
    counts = counts.withColumn("_refreshed_at", F.current_timestamp())
    out = {r["created_month"]: r for r in gold.complaint_trend_windows(counts).collect()}
    assert out[3]["mom_change_pct"] == 50.0 and out[1]["mom_change_pct"] is None
    assert out[3]["rolling_3m_avg"] == 12.5 and out[3]["yoy_change_pct"] is None


def test_agency_mart_overdue_rate_is_null_without_open_tickets(spark):
    c = ts("2024-03-01 10:00:00")
    rows = [bronze_row(unique_key=str(i), created_date=c, closed_date=_closed_after(c, 5), agency="DOT",
                       status="Closed", due_date=ts("2024-03-02 00:00:00")) for i in range(3)]
    silver = _silver(spark, rows)
    mart = gold.mart_agency_performance(gold.fact_requests(silver, DEFAULT_AS_OF), gold.dim_agency(silver, RULES),
                                        DEFAULT_AS_OF).collect()
    assert len(mart) == 1 and mart[0]["overdue_rate_pct"] is None and mart[0]["closure_rate_pct"] == 100.0


def test_top_categories_do_not_multiply_by_types(spark):
    c = ts("2024-03-01 10:00:00")
    types = ["NOISE - RESIDENTIAL", "NOISE - STREET", "NOISE - PARK"]
    rows = [bronze_row(unique_key=str(i), created_date=c, borough="BRONX", complaint_type=t)
            for i, t in enumerate(types)]
    silver = _silver(spark, rows)
    dim = gold.dim_complaint_type(silver, RULES)
    trends = gold.mart_complaint_trends(gold.fact_requests(silver, DEFAULT_AS_OF), dim, DEFAULT_AS_OF)
    top = reports.top_categories(trends, dim).collect()
    assert [(r["complaint_category"], r["total_requests"]) for r in top] == [("Noise", 3)]


def test_bucket_counts_sum_to_closed_requests(spark, sf01):
    from civicflow.plans.layers import layers_for
    mart = layers_for(spark, sf01).mart_response_time_by_borough()
    bad = mart.where(F.col("bucket_same_day") + F.col("bucket_3_days") + F.col("bucket_1_week")
                     + F.col("bucket_1_month") + F.col("bucket_over_1_month") != F.col("total_closed_requests"))
    assert bad.count() == 0


def test_open_plus_closed_is_total(spark, sf01):
    from civicflow.plans.layers import layers_for
    trends = layers_for(spark, sf01).mart_complaint_trends()
    assert trends.where(F.col("open_requests") + F.col("closed_requests") != F.col("total_requests")).count() == 0
