from civicflow.config import BusinessRules, DEFAULT_AS_OF
from civicflow.plans.incremental import daily_replay_backfill
from civicflow.plans.silver import silver_rows

from rows import bronze_df, bronze_row, ts


def test_replay_equals_full_clean_and_resumes_without_redoing_steps(spark, tmp_path):
    c = ts("2023-05-01 10:00:00")
    rows = [bronze_row(unique_key="1", created_date=c, status="Open", _pipeline_loaded_at=None),
            bronze_row(unique_key="1", created_date=c, status="Closed", _pipeline_loaded_at=ts("2024-02-01 00:00:00")),
            bronze_row(unique_key="2", created_date=c, status="Open", _pipeline_loaded_at=ts("2023-06-01 00:00:00")),
            bronze_row(unique_key="2", created_date=ts("2023-07-01 10:00:00"), status="Assigned",
                       _pipeline_loaded_at=ts("2025-01-01 00:00:00")),
            bronze_row(unique_key="3", created_date=c, status="Open", _pipeline_loaded_at=None)]
    bronze = bronze_df(spark, rows)
    rules = BusinessRules()
    silver, progress = str(tmp_path / "silver"), str(tmp_path / "progress")
    first = sorted((r["unique_key"], r["status"], r["created_month"])
                   for r in daily_replay_backfill(spark, bronze, rules, DEFAULT_AS_OF, silver, progress).collect())
    expected = sorted((r["unique_key"], r["status"], r["created_month"])
                      for r in silver_rows(bronze, rules, DEFAULT_AS_OF).collect())
    assert first == expected == [("1", "CLOSED", 5), ("2", "ASSIGNED", 7), ("3", "OPEN", 5)]
    steps = spark.read.parquet(progress).count()
    again = sorted((r["unique_key"], r["status"], r["created_month"])
                   for r in daily_replay_backfill(spark, bronze, rules, DEFAULT_AS_OF, silver, progress).collect())
    assert again == first and spark.read.parquet(progress).count() == steps == 4


def test_incremental_upsert_loads_all_first_and_nothing_on_replay(spark, tmp_path):
    from civicflow.plans.incremental import silver_incremental_upsert
    c = ts("2023-05-01 10:00:00")
    bronze = bronze_df(spark, [
        bronze_row(unique_key="1", created_date=c, status="Open", _pipeline_loaded_at=ts("2023-05-02 00:00:00")),
        bronze_row(unique_key="1", created_date=c, status="Closed", _pipeline_loaded_at=ts("2023-05-09 00:00:00")),
        bronze_row(unique_key="2", created_date=c, status="Open", _pipeline_loaded_at=None)])
    path = str(tmp_path / "silver")
    silver, first = silver_incremental_upsert(spark, bronze, path, BusinessRules(), DEFAULT_AS_OF)
    assert (first["cursor"], first["rows_read"], first["rows_kept"], first["silver_rows"]) == (None, 3, 2, 2)
    before = sorted(tuple(r) for r in silver.collect())
    silver, second = silver_incremental_upsert(spark, bronze, path, BusinessRules(), DEFAULT_AS_OF)
    assert (second["rows_read"], second["silver_rows"]) == (0, 2)
    assert sorted(tuple(r) for r in silver.collect()) == before
