from pyspark.sql import functions as F
from civicflow.sources import api_pages
from civicflow.sources.tables import write_overwrite

from pages import PAGE_COLUMNS, RUN_COLUMNS, page, record, run


def _pages(spark):
    good = [record("1", "2024-01-05T10:00:00.000-05:00", council_district="7.5", latitude="40.7",
                   location={"latitude": "40.7"}),
            record("2", "2024-01-05 11:00:00", police_precinct="12", **{":@computed_region_x": "3"}),
            record(None, "2024-01-05T12:00:00"),
            record("4", "not-a-date")]
    rows = [page(1, 10, "2024-01-06 06:00:00", good),
            page(2, 10, "2024-01-06 06:01:00", payload='[{"unique_key": "9"'),
            page(3, 10, "2024-01-06 06:02:00", status=500, payload="error"),
            page(4, 11, "2024-01-07 06:00:00", payload='{"unique_key": "5"}')]
    runs = [run(10, "completed", "2024-01-06 06:00:00", "2024-01-05 11:00:00"),
            run(11, "running", "2024-01-07 06:00:00")]
    return spark.createDataFrame(rows, PAGE_COLUMNS), spark.createDataFrame(runs, RUN_COLUMNS)


def _bodies(spark, payloads):
    import datetime as dt
    rows = [(i, 1, dt.datetime(2026, 7, 1), 200, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "page_id long, run_id long, fetched_at timestamp, http_status int, payload string")


def test_only_whole_json_arrays_are_pages(spark):
    """Bodies made up for this test: text behind the array, single quotes, strings that look like objects."""
    from civicflow.sources import api_pages
    good = '{"unique_key":"1","created_date":"2026-07-01T00:00:00"}'
    payloads = [f"[{good}]", f"[{good}] junk", f"[{good}],[{good}]", "[{'unique_key':'1'}]", good, f"[{good}", "[]", "", None,
                '["{x", "{\\"unique_key\\":\\"9\\"}", 3, null, [1], ' + good + "]", '[{"a":"1","a":"2"}]']
    got = sorted((r.page_id, r.record_index) for r in api_pages.page_objects(_bodies(spark, payloads)).collect())
    assert got == [(0, 0), (9, 5), (10, 0)]


def test_an_empty_bronze_leaves_silver_as_it_is(spark, tmp_path):
    import datetime as dt

    from civicflow.config import BusinessRules
    from civicflow.plans.silver import build_silver_full
    from rows import bronze_df, bronze_row, ts
    path, as_of = str(tmp_path / "silver"), dt.datetime(2026, 7, 3)
    row = bronze_row(unique_key="1", created_date=ts("2026-01-02 03:04:05"), _pipeline_loaded_at=ts("2026-01-03 00:00:00"))
    build_silver_full(spark, bronze_df(spark, [row]), BusinessRules(), as_of, path)
    silver, counts = build_silver_full(spark, bronze_df(spark, []), BusinessRules(), as_of, path)
    assert silver.count() == 1 and counts["rows_written"] == 0
    assert build_silver_full(spark, bronze_df(spark, []), BusinessRules(), as_of, str(tmp_path / "none"))[0].count() == 0


def _feed_rows(spark, *keys_and_days):
    from rows import bronze_df, bronze_row, ts
    from civicflow import schema as S
    return bronze_df(spark, [bronze_row(unique_key=k, created_date=ts(f"2026-06-{day:02d} 10:00:00"), status=status)
                             for k, day, status in keys_and_days]).select(*S.REQUEST_FIELDS)


def _keys(df):
    return sorted(((r.unique_key, r.status) for r in df.collect()), key=str)


def test_pages_of_one_file_are_decoded_by_many_tasks(spark, tmp_path):
    pages = [page(i, 1, "2024-01-06 06:00:00", [record(str(i), "2024-01-05T10:00:00.000")]) for i in range(40)]  # made-up requests
    spark.createDataFrame(pages, PAGE_COLUMNS).coalesce(1).write.parquet(str(tmp_path / "pages"))
    records = api_pages.page_objects(spark.read.parquet(str(tmp_path / "pages")))
    tasks = records.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 40 and len(tasks) > 4


def test_a_table_is_copied_by_month_without_a_shuffle(spark, tmp_path):
    rows = spark.range(0, 40, 1, 4).selectExpr("id", "2024 as created_year", "cast(id div 10 as int) as created_month")
    months = ["created_year", "created_month"]
    write_overwrite(rows, str(tmp_path / "first"), months)
    write_overwrite(spark.read.parquet(str(tmp_path / "first")), str(tmp_path / "copy"), months, laid_out=True)
    copy = spark.read.parquet(str(tmp_path / "copy"))
    assert sorted(map(tuple, copy.select("id", *months).collect())) == sorted(map(tuple, rows.collect()))
