from pyspark.sql import functions as F

from civicflow.config import BusinessRules, DEFAULT_AS_OF
from civicflow.operators import dedup
from civicflow.operators.cleaning import clean_requests
from civicflow.operators.dedup import latest_per_key

from rows import bronze_df, bronze_row, ts


def _clean(spark, rows):
    return {r["unique_key"]: r for r in clean_requests(bronze_df(spark, rows), BusinessRules(), DEFAULT_AS_OF).collect()}


def test_closing_before_creation_is_removed_and_flagged(spark):
    got = _clean(spark, [
        bronze_row(unique_key="1", created_date=ts("2024-01-05 10:00:00"), closed_date=ts("2024-01-05 09:00:00")),
        bronze_row(unique_key="2", created_date=ts("2024-01-05 10:00:00"), closed_date=ts("2024-01-05 10:00:00")),
        bronze_row(unique_key="3", created_date=ts("2024-01-05 10:00:00"), closed_date=ts("2024-01-05 11:30:59.9")),
    ])
    assert got["1"]["closed_date"] is None and got["1"]["response_hours"] is None
    assert got["1"]["is_open_ticket"] and got["1"]["has_negative_response_time"]
    assert got["2"]["response_hours"] == 0.0 and not got["2"]["has_negative_response_time"]
    assert got["3"]["response_hours"] == 5459 / 3600


def test_calendar_parts_and_flags(spark):
    got = _clean(spark, [
        bronze_row(unique_key="fri", created_date=ts("2024-01-05 07:59:00")),
        bronze_row(unique_key="sat", created_date=ts("2024-01-06 08:00:00")),
        bronze_row(unique_key="sun", created_date=ts("2024-01-07 17:59:00")),
        bronze_row(unique_key="mon", created_date=ts("2024-01-08 18:00:00")),
    ])
    assert [got[k]["created_dow"] for k in ("fri", "sat", "sun", "mon")] == [4, 5, 6, 0]
    assert [got[k]["is_weekend"] for k in ("fri", "sat", "sun", "mon")] == [False, True, True, False]
    assert [got[k]["is_after_hours"] for k in ("fri", "sat", "sun", "mon")] == [True, False, False, True]


def test_geo_borough_status_and_aliases(spark):
    created = ts("2024-01-05 10:00:00")
    got = _clean(spark, [
        bronze_row(unique_key="a", created_date=created, latitude=40.4, longitude=-74.3, borough=" Brooklyn ",
                   status="Started", complaint_type="\tnoise   residential "),
        bronze_row(unique_key="b", created_date=created, latitude=40.7, longitude=None, borough="Unspecified",
                   status="Cancelled", complaint_type="   "),
        bronze_row(unique_key="c", created_date=created, latitude=0.0, longitude=0.0, borough=None, status="closed\t"),
    ])
    assert (got["a"]["latitude"], got["a"]["longitude"], got["a"]["has_valid_geo"]) == (40.4, -74.3, True)
    assert (got["b"]["latitude"], got["b"]["longitude"], got["b"]["has_valid_geo"]) == (None, None, False)
    assert got["c"]["has_valid_geo"] is False and got["c"]["latitude"] is None
    assert got["a"]["borough"] == "BROOKLYN" and got["b"]["borough"] is None and got["b"]["has_unknown_borough"]
    assert [got[k]["status"] for k in "abc"] == ["IN_PROGRESS", "CANCELLED", "CLOSED"]
    assert got["a"]["complaint_type"] == "NOISE - RESIDENTIAL"
    assert got["b"]["complaint_type"] is None and got["b"]["has_null_complaint_type"]


def test_latest_fetch_wins_and_null_stamps_rank_last(spark):
    created = ts("2024-01-05 10:00:00")
    rows = [bronze_row(unique_key="k", created_date=created, status=s, _pipeline_loaded_at=t)
            for s, t in (("t1", ts("2024-01-06 00:00:00")), ("t2", ts("2024-01-07 00:00:00")), ("null", None))]
    rows += [bronze_row(unique_key="n", created_date=created, status="only", _pipeline_loaded_at=None)] * 2
    got = {r["unique_key"]: r["status"] for r in latest_per_key(bronze_df(spark, rows)).collect()}
    assert got == {"k": "t2", "n": "only"}


def test_requests_fetched_once_are_not_shuffled(spark):
    rows = spark.range(0, 100, 1, 4).selectExpr("cast(id as string) as unique_key", "id div 25 as part", "timestamp'2024-01-05' as _pipeline_loaded_at")
    placed = latest_per_key(rows).groupBy(F.spark_partition_id()).agg(F.count_distinct("part").alias("parts"), F.count("*").alias("n")).collect()
    assert sorted((r["parts"], r["n"]) for r in placed) == [(1, 25)] * 4


def test_newest_fetch_is_the_same_for_few_and_many_repeated_keys(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 3), ("c", None), ("c", 1)], "unique_key string, _pipeline_loaded_at int")
    expected = {("a", 2), ("b", 1), (None, 3), ("c", 1)}
    assert {tuple(r) for r in latest_per_key(rows).collect()} == expected
    monkeypatch.setattr(dedup, "BROADCAST_KEYS", 0)
    assert {tuple(r) for r in latest_per_key(rows).collect()} == expected
