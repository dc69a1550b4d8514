"""New feed fields as new columns of Bronze and Silver."""

import json

from civicflow.config import DEFAULT_AS_OF, BusinessRules
from civicflow.plans.growth import added_field_values, ingest_with_new_fields
from civicflow.plans.silver import build_silver_full, read_silver
from civicflow.sources.tables import added_columns

from pages import PAGE_COLUMNS, RUN_COLUMNS, page, record, run
from rows import bronze_df, bronze_row, ts


def test_new_fields_reach_silver(spark, tmp_path):
    bronze, silver = str(tmp_path / "bronze"), str(tmp_path / "silver")
    old = bronze_df(spark, [bronze_row(unique_key=k, created_date=ts("2024-01-05 09:00:00"), _pipeline_loaded_at=ts("2024-01-05 10:00:00")) for k in "19"])
    build_silver_full(spark, old, BusinessRules(), DEFAULT_AS_OF, silver)
    runs = spark.createDataFrame([run(10, "completed", "2024-01-06 06:00:00"), run(11, "completed", "2024-01-07 06:00:00")], RUN_COLUMNS)
    grow = lambda pages: ingest_with_new_fields(spark, spark.createDataFrame(pages, PAGE_COLUMNS), runs, bronze, silver, BusinessRules(), DEFAULT_AS_OF)
    first = [record("1", "2024-01-05T09:00:00", **{"Zone": " a ", "zone": "b", "created_year": "x", "n": 1.50, "empty": None,
                                                    "place": {"lat": "4", "deep": {"list": [1, {"a": 2}]}, "text": '{"no": "object"}'}}),
             record("2", "2024-02-05T09:00:00")]
    grow([page(1, 10, "2024-01-06 06:00:00", first)])
    expected = {("1", "Zone", " a "), ("1", "zone", "b"), ("1", "created_year", "x"), ("1", "n", "1.5"), ("1", "place__lat", "4"),
                ("1", "place__deep__list", '[1,{"a":2}]'), ("1", "place__text", json.dumps({"no": "object"}))}
    assert {tuple(r) for r in added_field_values(spark, silver).collect()} == expected
    # a later load brings one field more, and a request of a month that has such fields
    grow([page(2, 11, "2024-01-07 06:00:00", [record("3", "2024-01-09T09:00:00", zone="c", more="d")])])
    assert {tuple(r) for r in added_field_values(spark, silver).collect()} == expected | {("3", "zone", "c"), ("3", "more", "d")}
    rows = {r["unique_key"]: r["created_year"] for r in read_silver(spark, silver).collect()}
    assert rows == {"1": 2024, "2": 2024, "3": 2024, "9": 2024}
    assert len({c.lower() for c in added_columns(spark, silver).values()}) == 8


def test_a_feed_without_new_fields(spark, tmp_path):
    silver = str(tmp_path / "silver")
    pages = spark.createDataFrame([page(1, 10, "2024-01-06 06:00:00", [record("1", "2024-01-05T09:00:00")])], PAGE_COLUMNS)
    runs = spark.createDataFrame([run(10, "completed", "2024-01-06 06:00:00")], RUN_COLUMNS)
    assert ingest_with_new_fields(spark, pages, runs, str(tmp_path / "bronze"), silver, BusinessRules(), DEFAULT_AS_OF).count() == 1
    assert added_field_values(spark, silver).collect() == []
