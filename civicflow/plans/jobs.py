"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds the Parquet tables `request_history` (Bronze), `api_pages`,
`ingest_runs`, `quality_rules` and `code_lookups`. Jobs that report on Gold
share one materialised set of layers per folder and reference time (see
`civicflow.plans.layers`). The reference time defaults to
`civicflow.config.DEFAULT_AS_OF` and can be set with the session setting
`civicflow.asOf` (`yyyy-MM-dd HH:mm:ss`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import config
from civicflow import session as sess
from civicflow.plans import checks, closing, dashboard, history, incremental, ingest, pipeline, reports
from civicflow.plans import quality as Q
from civicflow.plans.layers import layers_for
from civicflow.plans.silver import build_silver_full
from civicflow.plans.silver import latest_request_rows as _latest
from civicflow import schema as S
from civicflow.operators.cleaning import clean_requests
from civicflow.sources import api_pages
from civicflow.sources.tables import read_bronze, read_input, write_append


def as_of_of(spark: SparkSession) -> dt.datetime:
    text = spark.conf.get("civicflow.asOf", None)
    return dt.datetime.fromisoformat(text) if text else config.DEFAULT_AS_OF


def _layers(spark: SparkSession, sf_dir: str):
    return layers_for(sess.prepare(spark), sf_dir, as_of_of(spark))


# --- Silver -----------------------------------------------------------------

def latest_request_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest fetch of each request in Bronze."""
    sess.prepare(spark)
    return _latest(read_input(spark, sf_dir, "request_history"))


def clean_request_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every Bronze row cleaned, normalised and flagged (no dedup)."""
    lay = _layers(spark, sf_dir)
    return clean_requests(lay.bronze().select(*S.BRONZE_COLUMNS), lay.rules(), lay.as_of)


def silver_clean_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full rebuild of Silver, partitioned by creation month."""
    return _layers(spark, sf_dir).silver()


# --- Gold -------------------------------------------------------------------

def build_fact_requests(spark, sf_dir):
    return _layers(spark, sf_dir).fact()


def build_dim_complaint_type(spark, sf_dir):
    return _layers(spark, sf_dir).dim_complaint_type()


def build_dim_agency(spark, sf_dir):
    return _layers(spark, sf_dir).dim_agency()


def build_dim_location(spark, sf_dir):
    return _layers(spark, sf_dir).dim_location()


def mart_response_time_by_borough(spark, sf_dir):
    return _layers(spark, sf_dir).mart_response_time_by_borough()


def mart_complaint_trends(spark, sf_dir):
    return _layers(spark, sf_dir).mart_complaint_trends()


def mart_agency_performance(spark, sf_dir):
    return _layers(spark, sf_dir).mart_agency_performance()


def mart_seasonal_patterns(spark, sf_dir):
    return _layers(spark, sf_dir).mart_seasonal_patterns()


# --- reports ----------------------------------------------------------------

def total_kpis(spark, sf_dir):
    return reports.total_kpis(_layers(spark, sf_dir).fact())


def monthly_volume(spark, sf_dir):
    return reports.monthly_volume(_layers(spark, sf_dir).mart_complaint_trends())


def borough_totals(spark, sf_dir):
    return reports.borough_totals(_layers(spark, sf_dir).fact())


def top_categories(spark, sf_dir):
    lay = _layers(spark, sf_dir)
    return reports.top_categories(lay.mart_complaint_trends(), lay.dim_complaint_type())


def response_buckets(spark, sf_dir):
    return reports.response_buckets(_layers(spark, sf_dir).fact())


def refresh_metadata(spark, sf_dir):
    return reports.refresh_metadata(_layers(spark, sf_dir).fact())


def borough_scorecard(spark, sf_dir):
    return reports.borough_scorecard(_layers(spark, sf_dir).fact())


def monthly_by_borough(spark, sf_dir):
    return reports.monthly_by_borough(_layers(spark, sf_dir).mart_complaint_trends())


def category_by_borough(spark, sf_dir):
    return reports.category_by_borough(_layers(spark, sf_dir).mart_complaint_trends())


def response_heatmap(spark, sf_dir):
    return reports.response_heatmap(_layers(spark, sf_dir).mart_response_time_by_borough())


def top_cbs(spark, sf_dir):
    return reports.top_cbs(_layers(spark, sf_dir).dim_location())


def agency_summary(spark, sf_dir):
    return reports.agency_summary(_layers(spark, sf_dir).dim_agency())


def closure_rates(spark, sf_dir):
    return reports.closure_rates(_layers(spark, sf_dir).dim_agency())


def response_by_agency(spark, sf_dir):
    return reports.response_by_agency(_layers(spark, sf_dir).dim_agency())


def monthly_performance(spark, sf_dir):
    return reports.monthly_performance(_layers(spark, sf_dir).mart_agency_performance())


def category_perf(spark, sf_dir):
    return reports.category_perf(_layers(spark, sf_dir).dim_agency())


def yoy_by_category(spark, sf_dir):
    return reports.yoy_by_category(_layers(spark, sf_dir).mart_complaint_trends())


def monthly_trends(spark, sf_dir):
    return reports.monthly_trends(_layers(spark, sf_dir).mart_complaint_trends())


def hourly_patterns(spark, sf_dir):
    return reports.hourly_patterns(_layers(spark, sf_dir).mart_seasonal_patterns())


def seasonal(spark, sf_dir):
    return reports.seasonal(_layers(spark, sf_dir).mart_seasonal_patterns())


def channel_trends(spark, sf_dir):
    return reports.channel_trends(_layers(spark, sf_dir).mart_complaint_trends())


def weekend_vs_weekday(spark, sf_dir):
    return reports.weekend_vs_weekday(_layers(spark, sf_dir).mart_complaint_trends())


def overall_rt(spark, sf_dir):
    lay = _layers(spark, sf_dir)
    return reports.overall_rt(lay.fact(), lay.rules())


def rt_by_borough(spark, sf_dir):
    return reports.rt_by_borough(_layers(spark, sf_dir).mart_response_time_by_borough())


def sla_by_borough_cat(spark, sf_dir):
    return reports.sla_by_borough_cat(_layers(spark, sf_dir).mart_response_time_by_borough())


def rt_monthly_trend(spark, sf_dir):
    return reports.rt_monthly_trend(_layers(spark, sf_dir).mart_response_time_by_borough())


def slowest_types(spark, sf_dir):
    return reports.slowest_types(_layers(spark, sf_dir).mart_response_time_by_borough())


def dashboard_build(spark, sf_dir):
    """All reports from one Gold build, each written as its own table; returns their row counts."""
    return dashboard.build_dashboard(spark, _layers(spark, sf_dir), sess.new_work_dir(spark, "dashboard"))


# --- checks -----------------------------------------------------------------

def orphan_fact_check(spark, sf_dir):
    lay = _layers(spark, sf_dir)
    return checks.orphan_fact_check(lay.fact(), lay.dim_complaint_type(), lay.dim_agency(), lay.dim_location())


def temporal_order_check(spark, sf_dir):
    lay = _layers(spark, sf_dir)
    return checks.temporal_order_check(lay.bronze(), lay.silver())


def mart_nonempty_check(spark, sf_dir):
    lay = _layers(spark, sf_dir)
    names = ["mart_response_time_by_borough", "mart_complaint_trends", "mart_agency_performance",
             "mart_seasonal_patterns"]
    return checks.mart_nonempty_check({n: lay.table(n) for n in names})


def neighborhood_heat_map(spark, sf_dir):
    return checks.neighborhood_heat_map(_layers(spark, sf_dir).silver())


def approx_response_percentiles(spark, sf_dir):
    lay = _layers(spark, sf_dir)
    return checks.approx_response_percentiles(lay.fact(), lay.dim_complaint_type())


def approx_overall_rt(spark, sf_dir):
    lay = _layers(spark, sf_dir)
    return checks.approx_overall_rt(lay.fact(), lay.rules())


def approx_unique_types_by_location(spark, sf_dir):
    return checks.approx_unique_types_by_location(_layers(spark, sf_dir).silver())


# --- data contracts ---------------------------------------------------------

def _rule_results(spark, sf_dir, suites=None):
    """Rule results of some suites, also appended to the run record."""
    lay = _layers(spark, sf_dir)
    rules = Q.load_rules(lay.input("quality_rules"))
    return Q.record_results(Q.run_rules(spark, rules, lay.table, lay.as_of, suites), lay.path("quality_results"))


def run_quality_rules(spark, sf_dir):
    """Every contract rule against its target table."""
    return _rule_results(spark, sf_dir)


def bronze_quality_gate(spark, sf_dir):
    """The Bronze contract; `daily_run` stops before Silver when an error rule fails."""
    return _rule_results(spark, sf_dir, Q.BRONZE_SUITES)


def silver_quality_gate(spark, sf_dir):
    """The Silver contract; `daily_run` stops before Gold when an error rule fails."""
    return _rule_results(spark, sf_dir, Q.SILVER_SUITES)


def gold_fact_contract(spark, sf_dir):
    return _rule_results(spark, sf_dir, Q.GOLD_FACT_SUITES)


def model_tests(spark, sf_dir):
    return _rule_results(spark, sf_dir, Q.MODEL_TEST_SUITES)


def quality_gate_summary(spark, sf_dir):
    """Pass or fail per suite. `civicflow.plans.quality.check_layers` can stop at the first failure."""
    lay = _layers(spark, sf_dir)
    rules = Q.load_rules(lay.input("quality_rules"))
    return Q.quality_gate_summary(Q.check_layers(spark, rules, lay.table, lay.as_of, lay.path("quality_results")))


def rule_violation_rows(spark, sf_dir):
    """The requests behind every failed check of Bronze, Silver and the fact."""
    lay = _layers(spark, sf_dir)
    return Q.violation_rows(spark, Q.load_rules(lay.input("quality_rules")), lay.table, lay.as_of, sess.new_work_dir(spark, "violations") + "/rows")


def conditional_rule_suite(spark, sf_dir):
    """The data team's own rules on the cleaned request rows."""
    return Q.check_rows(spark, clean_request_rows(spark, sf_dir), Q.REQUEST_RULES, as_of_of(spark))


def layer_reconciliation(spark, sf_dir):
    """Row counts of all layers per month, and whether they balance."""
    lay = _layers(spark, sf_dir)
    return checks.layer_reconciliation(lay.bronze(), lay.silver(), lay.fact(), lay.mart_complaint_trends(), lay.mart_agency_performance())


def unmapped_code_report(spark, sf_dir):
    """Values in the requests that the code maps don't cover."""
    lay = _layers(spark, sf_dir)
    return checks.unmapped_code_report(_latest(lay.bronze()), lay.rules(), lay.as_of)


# --- ingestion --------------------------------------------------------------

def _pages(spark, sf_dir):
    sess.prepare(spark)
    return read_input(spark, sf_dir, "api_pages"), read_input(spark, sf_dir, "ingest_runs")


def ingest_pages_to_bronze(spark, sf_dir):
    """Append the fetched pages to a new Bronze table; returns the appended rows."""
    pages, runs = _pages(spark, sf_dir)
    root = sess.new_work_dir(spark, "ingest")
    ingest.ingest_pages_to_bronze(spark, pages, runs, f"{root}/bronze", f"{root}/rejects", f"{root}/run_log")
    return read_bronze(spark, f"{root}/bronze")


def bronze_rejects(spark, sf_dir):
    """Refused page records, also written to a quarantine table."""
    pages, _ = _pages(spark, sf_dir)
    path = sess.new_work_dir(spark, "rejects")
    write_append(ingest.bronze_rejects(pages), path)
    return spark.read.parquet(path).select("page_id", "record_index", "unique_key", "created_date_text",
                                           "reason", "record_json")


def next_fetch_cursor(spark, sf_dir):
    _, runs = _pages(spark, sf_dir)
    return ingest.next_fetch_cursor(runs)


def resume_ingest_after_stop(spark, sf_dir):
    """Resume the stopped run into a new Bronze table with its own run state."""
    pages, runs = _pages(spark, sf_dir)
    root = sess.new_work_dir(spark, "resume")
    return ingest.resume_ingest_after_stop(spark, pages, runs, f"{root}/bronze", f"{root}/run_state")


def schema_drift_report(spark, sf_dir):
    """Record keys beyond the declared fields; the pages are ingested into a new
    Bronze table that gains those keys as text columns."""
    pages, runs = _pages(spark, sf_dir)
    path = sess.new_work_dir(spark, "drift")
    write_append(ingest.schema_drift_report(pages), f"{path}/report")
    report = spark.read.parquet(f"{path}/report")
    ingest.ingest_pages_to_bronze(spark, pages, runs, f"{path}/bronze",
                                  extra_fields=ingest.new_field_names(report))
    return report.select("field_name", "value_kind", "records", "first_page_id")


def page_fetch_audit(spark, sf_dir):
    pages, runs = _pages(spark, sf_dir)
    return ingest.page_fetch_audit(pages, runs)


def refetch_audit(spark, sf_dir):
    sess.prepare(spark)
    return ingest.refetch_audit(read_input(spark, sf_dir, "request_history"))


# --- rebuilds ---------------------------------------------------------------

def rebuild_all_layers(spark, sf_dir):
    """Full refresh of every layer into a new folder; one row per table with its size."""
    lay = _layers(spark, sf_dir)
    return pipeline.rebuild_all_layers(spark, lay.bronze().select(*S.BRONZE_COLUMNS), lay.rules(), lay.as_of,
                                       sess.new_work_dir(spark, "rebuild"))


def daily_replay_backfill(spark, sf_dir):
    """Silver rebuilt by replaying Bronze loads in order, one year of loads per step."""
    lay = _layers(spark, sf_dir)
    root = sess.new_work_dir(spark, "replay")
    return incremental.daily_replay_backfill(spark, lay.bronze().select(*S.BRONZE_COLUMNS, S.ROW_ID), lay.rules(),
                                             lay.as_of, f"{root}/silver", f"{root}/progress")


def open_ticket_aging(spark, sf_dir):
    """Open-ticket backlog per agency by age band at the reference time."""
    lay = _layers(spark, sf_dir)
    return reports.open_ticket_aging(lay.fact(), lay.dim_agency(), lay.as_of)


def load_latency_by_month(spark, sf_dir):
    """How long requests took to reach Bronze, per creation month."""
    sess.prepare(spark)
    return checks.load_latency_by_month(read_input(spark, sf_dir, "request_history"))


# --- history ----------------------------------------------------------------

def request_version_history(spark, sf_dir):
    """What was known about each request, from when until when, over Bronze and the fetched pages."""
    lay = _layers(spark, sf_dir)
    pages, runs = _pages(spark, sf_dir)
    rows = api_pages.bronze_rows_from_pages(pages, runs, keep=["page_id", "record_index"])
    return history.request_versions(lay.bronze(), rows, lay.rules(), lay.as_of)


def agency_backlog_by_month(spark, sf_dir):
    """Requests opened, closed and still open per agency and month."""
    lay = _layers(spark, sf_dir)
    return history.agency_backlog_by_month(lay.silver(), lay.as_of)


def time_to_close_curve(spark, sf_dir):
    """How long requests take to close, open ones counted for as long as they have waited."""
    lay = _layers(spark, sf_dir)
    return closing.time_to_close_curve(lay.silver(), lay.dim_complaint_type(), lay.as_of)


def returning_problems(spark, sf_dir):
    """Closed requests whose problem was reported again within a month."""
    lay = _layers(spark, sf_dir)
    return closing.returning_problems(lay.silver(), lay.as_of)


def silver_from_text_dates(spark, sf_dir):
    """Silver from page records whose dates are still text."""
    lay = _layers(spark, sf_dir)
    pages, runs = _pages(spark, sf_dir)
    rows = api_pages.decode_records(api_pages.page_objects(pages), runs, keep=["texts"])
    texts = rows.withColumns({c: F.col(f"texts.{c}") for c in S.TIMESTAMP_FIELDS})
    texts = texts.where(F.col("unique_key").isNotNull() & F.col("created_date").isNotNull()).select(*S.BRONZE_COLUMNS)
    silver, _ = build_silver_full(spark, texts, lay.rules(), lay.as_of, sess.new_work_dir(spark, "text-dates"))
    return silver
