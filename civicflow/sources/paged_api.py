"""Parallel reader of the paged request feed, as a Spark Python data source.

The open-data endpoint serves requests page by page (`$where`, `$order`,
`$limit`, `$offset`). Instead of paging serially from one client, the reader
splits `[since, until)` into time slices; each slice is one input partition,
read by one task, which pages through its slice in `(created_date,
unique_key)` order (a unique order, so paging never skips or repeats rows).
Each page gets several attempts with exponential backoff.

The fetcher is pluggable (`fetcher` option, `module:function`):

* `civicflow.sources.paged_api:http_fetch` calls the web endpoint
  (`endpoint`, optional `app_token`);
* `civicflow.sources.paged_api:replay_fetch` serves an archive of earlier fetches
  (`archive`: a folder written by `archive_pages`), for re-reading history without
  the network. The archive is stored by creation day, so a task reads its slice only.

A filter on `created_date` leaves out slices of other days.

Rows are the 39 request fields as text; `civicflow.sources.api_pages.typed_fields`
turns them into Bronze columns.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import re
import time
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, GreaterThan, GreaterThanOrEqual, InputPartition, LessThan, LessThanOrEqual,
)

from civicflow import schema as S
from civicflow.functions.temporal import parse_wall_clock
from civicflow.sources import api_pages as P

TEXT_SCHEMA = ", ".join(f"{f} string" for f in S.REQUEST_FIELDS)
_FMT = "%Y-%m-%dT%H:%M:%S"


def http_fetch(options: dict, start: str, end: str, limit: int, offset: int) -> list[dict]:
    """One page of the live endpoint for creation times in [start, end)."""
    params = {
        "$select": ",".join(S.REQUEST_FIELDS),
        "$where": f"created_date >= '{start}' AND created_date < '{end}'",
        "$order": "created_date ASC, unique_key ASC",
        "$limit": str(limit), "$offset": str(offset),
    }
    req = urllib.request.Request(options["endpoint"] + "?" + urllib.parse.urlencode(params))
    if options.get("app_token"):
        req.add_header("X-App-Token", options["app_token"])
    with urllib.request.urlopen(req, timeout=float(options.get("timeout", "60"))) as resp:
        return json.loads(resp.read().decode("utf-8"))


def archive_pages(pages: DataFrame, path: str, every_version: bool = False) -> None:
    """Write the records of fetched pages by creation day: the newest fetch of each request, or every different version.

    Records without key or readable creation time are left out.
    """
    records = (P.page_objects(pages).select("fetched_at", "page_id", "record_index", "texts", F.col("texts.unique_key").alias("unique_key"),
                                            parse_wall_clock(F.col("texts.created_date")).alias("created"))
               .where("unique_key is not null and created is not null"))
    keys = ["unique_key", "texts"] if every_version else ["unique_key"]
    newest = records.groupBy(*keys).agg(F.max_by(F.struct("created", F.to_json("texts").alias("record")),
                                                 F.struct("fetched_at", "page_id", "record_index")).alias("r"))
    stored = newest.select("unique_key", F.date_format("r.created", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("created"), "r.record",
                           F.date_format("r.created", "yyyy-MM-dd").alias("day"))
    stored.hint("rebalance", "day").write.partitionBy("day").parquet(path)


#: The slice read last, since its pages are asked for one after another.
_SLICE: dict[tuple, list[dict]] = {}


def replay_fetch(options: dict, start: str, end: str, limit: int, offset: int) -> list[dict]:
    """One page served from an archive: requests created in [start, end), in feed order."""
    import pyarrow.dataset as ds
    from pyarrow import fs

    key = (options["archive"], start, end)
    if key not in _SLICE:
        _SLICE.clear()
        store, root = fs.FileSystem.from_uri(options["archive"]) if "://" in options["archive"] or options["archive"].startswith("file:") else (
            fs.LocalFileSystem(), options["archive"])
        first, last = (dt.datetime.fromisoformat(t).date() for t in (start, end))
        rows = []
        for i in range((last - first).days + 1):
            folder = f"{root}/day={first + dt.timedelta(days=i)}"
            if store.get_file_info(folder).type == fs.FileType.Directory:
                here = ds.dataset(folder, filesystem=store, format="parquet")
                within = (ds.field("created") >= start) & (ds.field("created") < end)
                rows += here.to_table(columns=["created", "unique_key", "record"], filter=within).to_pylist()
        _SLICE[key] = [json.loads(r["record"]) for r in sorted(rows, key=lambda r: (r["created"], r["unique_key"], r["record"]))]
    return _SLICE[key][offset:offset + limit]


def _resolve(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class TimeSlice(InputPartition):
    def __init__(self, start: str, end: str):
        super().__init__((start, end))
        self.start, self.end = start, end


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.since = dt.datetime.fromisoformat(self.options["since"])
        self.until = dt.datetime.fromisoformat(self.options["until"])
        self.wanted_from, self.wanted_to = self.since, self.until
        self.slice = dt.timedelta(hours=float(self.options.get("slice_hours", "24")))
        self.page_size = int(self.options.get("page_size", "50000"))
        self.attempts = int(self.options.get("max_attempts", "5"))
        self.backoff = (float(self.options.get("backoff_min", "2")), float(self.options.get("backoff_max", "30")))

    def pushFilters(self, filters):
        """Leave out the days that no wanted creation time falls on. Spark still applies every filter itself."""
        for f in filters:
            day = re.match(r"\d{4}-\d{2}-\d{2}", str(getattr(f, "value", "")))
            if getattr(f, "attribute", None) == ("created_date",) and day:
                try:
                    at = dt.datetime.fromisoformat(day[0])
                except ValueError:
                    at = None
                if at and isinstance(f, (GreaterThan, GreaterThanOrEqual, EqualTo)):
                    self.wanted_from = max(self.wanted_from, at)
                if at and isinstance(f, (LessThan, LessThanOrEqual, EqualTo)):
                    self.wanted_to = min(self.wanted_to, at + dt.timedelta(days=1))
            yield f

    def partitions(self):
        out, t = [], self.since
        while t < self.until:
            nxt = min(t + self.slice, self.until)
            if nxt > self.wanted_from and t < self.wanted_to:
                out.append(TimeSlice(t.strftime(_FMT), nxt.strftime(_FMT)))
            t = nxt
        return out

    def _fetch(self, fetch, start, end, offset):
        delay = self.backoff[0]
        for attempt in range(self.attempts):
            try:
                return fetch(self.options, start, end, self.page_size, offset)
            except Exception:
                if attempt + 1 == self.attempts:
                    raise
                time.sleep(delay)
                delay = min(delay * 2, self.backoff[1])
        return []

    def read(self, partition: TimeSlice):
        fetch = _resolve(self.options.get("fetcher", "civicflow.sources.paged_api:http_fetch"))
        offset = 0
        while True:
            page = self._fetch(fetch, partition.start, partition.end, offset)
            for rec in page:
                yield tuple(None if rec.get(f) is None else str(rec.get(f)) for f in S.REQUEST_FIELDS)
            if len(page) < self.page_size:
                return
            offset += self.page_size


class PagedApiDataSource(DataSource):
    """`spark.read.format("paged_api")`: the feed's 39 fields as text."""

    @classmethod
    def name(cls):
        return "paged_api"

    def schema(self):
        return TEXT_SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)


def read_feed(spark: SparkSession, since: dt.datetime, until: dt.datetime, **options) -> DataFrame:
    """Request texts created in [since, until), read in parallel time slices.

    Turns on the session's filter pushdown for Python data sources, which this one needs.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedApiDataSource)
    reader = spark.read.format("paged_api").option("since", since.isoformat()).option("until", until.isoformat())
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def read_records(spark: SparkSession, since: dt.datetime, until: dt.datetime, **options) -> DataFrame:
    """The same as typed records: the 39 request fields as Bronze has them."""
    return read_feed(spark, since, until, **options).select(*P.typed_fields(F.struct(*S.REQUEST_FIELDS)))


def paged_api_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the feed from the next fetch cursor (from the run log) up to the
    reference time, replaying the archived pages of the folder, as typed rows."""
    from civicflow.plans.ingest import next_fetch_cursor
    from civicflow.plans.jobs import as_of_of
    from civicflow.session import new_work_dir, prepare
    from civicflow.sources.tables import read_input

    spark = prepare(spark)
    since = next_fetch_cursor(read_input(spark, sf_dir, "ingest_runs")).first()["fetch_from"]
    archive = new_work_dir(spark, "page-archive")
    archive_pages(read_input(spark, sf_dir, "api_pages"), archive)
    return read_records(spark, since, as_of_of(spark), fetcher="civicflow.sources.paged_api:replay_fetch", archive=archive,
                        slice_hours=6, page_size=1000)
