import datetime as dt
import io
import json
import urllib.parse

import pytest
from pyspark.sql import functions as F

from civicflow.sources import paged_api
from civicflow.sources.paged_api import PagedApiReader, TimeSlice, archive_pages, read_feed

from pages import PAGE_COLUMNS, page, record


def test_time_slices_and_paging_return_each_request_once(spark, tmp_path):
    # Made-up archive: 9 requests over two days, one fetched twice with a newer status.
    recs = [record(str(i), f"2024-01-0{5 + i // 5}T{(i * 5) % 24:02d}:00:00.000") for i in range(9)]
    newer = dict(recs[3], status="Closed")
    pages = spark.createDataFrame([page(1, 1, "2024-01-08 06:00:00", recs),
                                   page(2, 1, "2024-01-08 07:00:00", [newer]),
                                   page(3, 1, "2024-01-08 08:00:00", status=500, payload="error")], PAGE_COLUMNS)
    archive = str(tmp_path / "pages")
    archive_pages(pages, archive)
    feed = read_feed(spark, dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 7),
                     fetcher="civicflow.sources.paged_api:replay_fetch", archive=archive,
                     slice_hours=12, page_size=2)
    assert feed.rdd.getNumPartitions() == 4
    got = sorted((r["unique_key"], r["status"]) for r in feed.collect())
    assert got == sorted((str(i), "Closed" if i == 3 else "Open") for i in range(9))


def test_filters_on_the_creation_time_leave_out_slices(spark, tmp_path):
    archive = str(tmp_path / "pages")
    records = [record(str(i), f"2024-01-{i:02d}T10:00:00.000") for i in range(1, 11)]
    archive_pages(spark.createDataFrame([page(1, 1, "2024-02-01 00:00:00", records)], PAGE_COLUMNS), archive)
    feed = read_feed(spark, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 11), fetcher="civicflow.sources.paged_api:replay_fetch", archive=archive)
    some = feed.where((F.col("created_date") >= "2024-01-04T09") & (F.col("created_date") < "2024-01-06T10:00:00.000"))
    assert (feed.rdd.getNumPartitions(), some.rdd.getNumPartitions()) == (10, 3)
    assert sorted(r["unique_key"] for r in some.collect()) == ["4", "5"]


def reader(**options):
    return PagedApiReader({"since": "2024-01-01", "until": "2024-01-02", "page_size": "2", **options})


def test_a_failing_page_is_tried_five_times_with_growing_pauses(monkeypatch):
    pauses, calls = [], []
    monkeypatch.setattr(paged_api.time, "sleep", pauses.append)

    def fetch(options, start, end, limit, offset):
        calls.append(offset)
        if calls.count(offset) < (5 if offset == 2 else 1) or offset == 4:
            raise OSError("made-up failure")
        return [{"unique_key": str(offset + i)} for i in range(2)]

    monkeypatch.setattr(paged_api, "_resolve", lambda spec: fetch)
    got = reader(backoff_max="10").read(TimeSlice("2024-01-01T00:00:00", "2024-01-02T00:00:00"))
    assert [next(got)[0] for _ in range(4)] == ["0", "1", "2", "3"]
    assert calls == [0, 2, 2, 2, 2, 2] and pauses == [2, 4, 8, 10]
    with pytest.raises(OSError):
        next(got)
    assert calls.count(4) == 5


def test_web_requests_name_slice_order_and_page(monkeypatch):
    asked = []

    def urlopen(request, timeout):
        asked.append((request, timeout))
        return io.BytesIO(json.dumps([{"unique_key": "1"}]).encode())

    monkeypatch.setattr(paged_api.urllib.request, "urlopen", urlopen)
    rows = list(reader(endpoint="https://feed.example/requests.json", app_token="made-up").read(TimeSlice("2024-01-01T00:00:00", "2024-01-02T00:00:00")))
    assert [r[0] for r in rows] == ["1"]
    (request, timeout), = asked
    query = urllib.parse.parse_qs(urllib.parse.urlparse(request.full_url).query)
    assert query["$where"] == ["created_date >= '2024-01-01T00:00:00' AND created_date < '2024-01-02T00:00:00'"]
    assert (query["$limit"], query["$offset"], query["$order"]) == (["2"], ["0"], ["created_date ASC, unique_key ASC"])
    assert request.get_header("X-app-token") == "made-up" and timeout == 60
