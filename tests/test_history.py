"""Version history, monthly backlog, lookback gap and text dates on small made-up rows."""

import datetime as dt

from civicflow import schema as S
from civicflow.config import BusinessRules
from civicflow.operators.cleaning import clean_requests
from civicflow.plans import history

from pyspark.sql import functions as F
from rows import bronze_df, bronze_row, ts

AS_OF = dt.datetime(2026, 7, 3)


def test_versions_begin_where_cleaned_values_change(spark):
    created = ts("2026-06-01 10:00:00")
    row = lambda status, stamp, **more: bronze_row(unique_key="1", created_date=created, status=status, agency="NYPD",
                                                   _pipeline_loaded_at=stamp and ts(stamp), **more)
    rows = [row("Open", None), row("open ", "2026-06-02 00:00:00"), row("Closed", "2026-06-03 00:00:00", closed_date=ts("2026-06-02 09:00:00")),
            row("CLOSED", "2026-06-04 00:00:00", closed_date=ts("2026-06-02 09:00:00"))]
    bronze = bronze_df(spark, rows).withColumn(S.ROW_ID, F.col(S.LOAD_STAMP).cast("string"))
    page_rows = bronze_df(spark, [row("Open", "2026-06-04 00:00:00")]).withColumns({"page_id": F.lit(5).cast("long"), "record_index": F.lit(0).cast("long")})
    got = history.request_versions(bronze, page_rows, BusinessRules(), AS_OF).orderBy("version_no").collect()
    assert [(r.version_no, r.status, r.is_current) for r in got] == [(1, "OPEN", False), (2, "CLOSED", False), (3, "OPEN", True)]
    assert got[0].valid_from is None and got[0].valid_to == got[1].valid_from and got[2].valid_to is None


def test_backlog_follows_opened_and_closed(spark):
    request = lambda key, created, closed: bronze_row(unique_key=key, agency="DOT", created_date=ts(created), closed_date=closed and ts(closed))
    rows = [request("1", "2026-04-30 23:00:00", "2026-06-01 00:00:00"), request("2", "2026-06-30 10:00:00", None),
            request("3", "2026-06-02 10:00:00", "2026-07-03 00:00:00"), request("4", "2026-07-03 00:00:00", None)]
    silver = clean_requests(bronze_df(spark, rows), BusinessRules(), AS_OF)
    got = [(r.month, r.opened, r.closed, r.backlog) for r in history.agency_backlog_by_month(silver, AS_OF).orderBy("year", "month").collect()]
    assert got == [(4, 1, 0, 1), (5, 0, 0, 1), (6, 2, 1, 2), (7, 0, 0, 2)]


def test_text_dates_are_converted_and_timestamps_stay(spark):
    texts = ["2026-06-01T10:00:00", "2026-06-01T10:00:00.250", "2026-06-01 10:00:00", "2026-06-01T10:00:00-04:00", "2026-02-30T10:00:00", None]
    typed = bronze_df(spark, [bronze_row(unique_key=str(i)) for i in range(len(texts))])
    dates = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "unique_key string, t string")
    text = typed.join(dates, "unique_key").withColumn("created_date", F.col("t")).select(*S.BRONZE_COLUMNS)
    got = {r.unique_key: r for r in clean_requests(text, BusinessRules(), AS_OF).withColumn("shown", F.col("created_date").cast("string")).collect()}
    assert [got[str(i)].shown for i in range(6)] == ["2026-06-01 10:00:00", "2026-06-01 10:00:00.25", None, None, None, None]
    assert got["2"].created_year is None and got["2"].is_weekend is None and got["2"].has_negative_response_time is False
