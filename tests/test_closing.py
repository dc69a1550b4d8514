"""Time to close and returning problems on small made-up requests."""

import datetime as dt
import math

import pytest

from civicflow.plans.closing import returning_problems, time_to_close_curve

from rows import ts

AS_OF = dt.datetime(2026, 7, 3)
SILVER = ("unique_key string, agency string, complaint_type string, borough string, street_name string, created_date timestamp, "
          "closed_date timestamp, response_hours double")


def silver(spark, *requests):
    rows = []
    for key, created, closed, street, *kind in requests:
        created, closed = created and ts(created), closed and ts(closed)
        hours = (closed - created).total_seconds() / 3600 if created and closed else None
        rows.append((key, "DOT", *(kind or ("NOISE",)), "BRONX", street, created, closed, hours))
    return spark.createDataFrame(rows, SILVER)


def returned(spark, *requests):
    rows = returning_problems(silver(spark, *requests), AS_OF).collect()
    return {r["unique_key"]: (r["returns"], r["next_unique_key"], str(r["next_created_date"])) for r in rows}


def test_returns_count_both_ends_of_the_month(spark):
    assert returned(
        spark, ("a", "2026-01-01 00:00:00", "2026-01-02 10:00:00", "Main  St"),
        ("b", "2026-01-02 09:59:59", None, "MAIN ST"), ("c", "2026-01-02 10:00:00", None, "main\tst"),
        ("d", "2026-02-01 10:00:00", None, "Main St"), ("e", "2026-02-01 10:00:01", None, "Main St"),
        ("f", "2026-01-03 00:00:00", None, "Other St"), ("g", "2026-01-03 00:00:00", None, "Main St", "RODENT"),
        ("h", "2026-01-03 00:00:00", None, None), ("i", None, None, "Main St"),
    ) == {"a": (2, "c", "2026-01-02 10:00:00")}


def test_requests_closed_at_once_dont_return_through_themselves(spark):
    at = "2026-01-05 08:00:00"
    assert returned(spark, ("a", at, at, "Main St")) == {}
    assert returned(spark, ("a", at, at, "Main St"), ("b", at, at, "Main St"), ("c", "2026-01-09 08:00:00", None, "Main St")) == {
        "a": (2, "b", at), "b": (2, "a", at)}
    assert returned(spark, ("a", at, at, "Main St"), ("c", "2026-01-09 08:00:00", None, "Main St")) == {"a": (1, "c", "2026-01-09 08:00:00")}


def test_closing_in_the_future_is_still_open(spark):
    assert returned(spark, ("a", "2026-07-01 00:00:00", "2026-07-03 00:00:00", "Main St"), ("b", "2026-07-03 00:00:00", None, "Main St")) == {}
    assert returned(spark) == {}


def curve(spark, *requests):
    types = spark.createDataFrame([("NOISE", "Noise"), ("RODENT", "Health")], "complaint_type string, complaint_category string")
    return {r["complaint_category"]: r for r in time_to_close_curve(silver(spark, *requests), types, AS_OF).collect()}


def test_plain_shares_without_open_requests(spark):
    got = curve(spark, *[(str(i), "2026-01-01 00:00:00", closed, None) for i, closed in enumerate(
        ["2026-01-01 12:00:00", "2026-01-02 00:00:00", "2026-01-03 00:00:00", "2026-03-01 00:00:00"])])["Noise"]
    assert (got["requests"], got["closed_requests"], got["median_hours"]) == (4, 4, 24.0)
    assert [got[c] for c in ("closed_1_day_pct", "closed_3_days_pct", "closed_1_month_pct")] == pytest.approx([50, 75, 75])


def test_open_requests_count_while_they_wait(spark):
    # 10 h closed; 20 h still waiting; 30 h closed: open(30) = 2/3 * 0
    got = curve(spark, ("a", "2026-01-01 00:00:00", "2026-01-01 10:00:00", None), ("b", "2026-07-02 04:00:00", None, None),
                ("c", "2026-01-01 00:00:00", "2026-01-02 06:00:00", None), ("d", "2026-07-01 00:00:00", None, None, "RODENT"))
    assert got["Noise"]["closed_1_day_pct"] == pytest.approx(100 / 3) and math.isclose(got["Noise"]["closed_3_days_pct"], 100)
    assert got["Noise"]["median_hours"] == 30.0
    assert (got["Health"]["closed_1_month_pct"], got["Health"]["median_hours"], got["Health"]["closed_requests"]) == (0.0, None, 0)
