"""The dashboard's pages: every report computed from one Gold build and stored as its own table."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from civicflow.plans import reports
from civicflow.plans.layers import Layers
from civicflow.plans.publish import publish

_FACT, _TYPES, _AGENCIES, _PLACES = "fact_requests", "dim_complaint_type", "dim_agency", "dim_location"
_TRENDS, _TIMES, _SEASONS = "mart_complaint_trends", "mart_response_time_by_borough", "mart_seasonal_patterns"

#: Reports of each page, with the Gold tables that they read.
PAGES = {
    "index": {
        "total_kpis": [_FACT], "monthly_volume": [_TRENDS], "borough_totals": [_FACT], "top_categories": [_TRENDS, _TYPES],
        "response_buckets": [_FACT], "refresh_metadata": [_FACT]},
    "borough-analysis": {
        "borough_scorecard": [_FACT], "monthly_by_borough": [_TRENDS], "category_by_borough": [_TRENDS], "response_heatmap": [_TIMES],
        "top_cbs": [_PLACES]},
    "agency-performance": {
        "agency_summary": [_AGENCIES], "closure_rates": [_AGENCIES], "response_by_agency": [_AGENCIES],
        "monthly_performance": ["mart_agency_performance"], "category_perf": [_AGENCIES]},
    "complaint-trends": {
        "yoy_by_category": [_TRENDS], "monthly_trends": [_TRENDS], "hourly_patterns": [_SEASONS], "seasonal": [_SEASONS],
        "channel_trends": [_TRENDS], "weekend_vs_weekday": [_TRENDS]},
    "response-time": {
        "overall_rt": [_FACT], "rt_by_borough": [_TIMES], "sla_by_borough_cat": [_TIMES], "rt_monthly_trend": [_TIMES],
        "slowest_types": [_TIMES]},
}


def report(gold: Layers, name: str, tables: list[str]) -> DataFrame:
    """One report over the tables of a Gold build."""
    inputs = [gold.table(t) for t in tables]
    return reports.overall_rt(*inputs, gold.rules()) if name == "overall_rt" else getattr(reports, name)(*inputs)


def build_dashboard(spark: SparkSession, gold: Layers, root: str) -> DataFrame:
    """Write every report below `root` and make them live together (read them with `publish.live_table`).

    Until then readers see the earlier build, so a page never mixes two builds. A report
    goes into one file, which keeps its order: reports are aggregates of a bounded
    number of rows. Returns page, report_name and rows.
    """
    build, written = posixpath.join(root, f"build-{uuid.uuid4().hex}"), {}
    for page in PAGES.values():
        for name, tables in page.items():
            written[name] = posixpath.join(build, name)
            report(gold, name, tables).coalesce(1).write.parquet(written[name])
    publish(spark, root, written)
    rows = [(page, name, spark.read.parquet(written[name]).count()) for page, names in PAGES.items() for name in names]
    return spark.createDataFrame(rows, "page string, report_name string, rows long")
