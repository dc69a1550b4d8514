"""Materialised Silver and Gold layers of one source folder and reference time.

Most jobs and reports read the same Silver, fact, dimensions and marts. A
`Layers` object builds each table once, writes it below the shared folder
(`spark.checkpoint.dir`) and hands out DataFrames that read the written
table, so lineage is cut at every layer and a lost executor never forces a
rebuild from Bronze. Objects are kept per session, source folder and
reference time until the input files change.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow import session as sess
from civicflow.config import DEFAULT_AS_OF, BusinessRules
from civicflow.plans import gold
from civicflow.plans.silver import build_silver_full, stg_requests
from civicflow.sources.lookups import rules_from_lookups
from civicflow.sources.tables import read_input, read_table, table_path, write_overwrite

_CACHE: dict[tuple, tuple[int, "Layers"]] = {}


class Layers:
    """Lazily built, written-once layer tables."""

    def __init__(self, spark: SparkSession, source_dir: str | None, as_of: dt.datetime = DEFAULT_AS_OF,
                 bronze: DataFrame | None = None, rules: BusinessRules | None = None,
                 work_dir: str | None = None, silver: DataFrame | None = None):
        self.spark = sess.prepare(spark)
        self.source_dir = source_dir
        self.as_of = as_of
        self._bronze = bronze
        self._rules = rules
        self.work_dir = work_dir or sess.new_work_dir(spark, "layers")
        self._tables: dict[str, DataFrame] = {} if silver is None else {"silver": silver}
        self.silver_metrics: dict = {}

    # inputs
    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.source_dir, name)

    def bronze(self) -> DataFrame:
        if self._bronze is None:
            self._bronze = self.input("request_history")
        return self._bronze

    def rules(self) -> BusinessRules:
        if self._rules is None:
            self._rules = rules_from_lookups(self.input("code_lookups"))
        return self._rules

    def path(self, name: str) -> str:
        return posixpath.join(self.work_dir, name)

    def _materialise(self, name: str, build, partition_by=None) -> DataFrame:
        if name not in self._tables:
            df = build()
            write_overwrite(df, self.path(name), partition_by)
            self._tables[name] = read_table(self.spark, self.path(name), df.schema if not partition_by else None,
                                            columns=df.columns)
        return self._tables[name]

    GOLD_TABLES = ("fact_requests", "dim_complaint_type", "dim_agency", "dim_location",
                   "mart_response_time_by_borough", "mart_complaint_trends", "mart_agency_performance",
                   "mart_seasonal_patterns")

    # layers
    def silver(self) -> DataFrame:
        if "silver" not in self._tables:
            df, self.silver_metrics = build_silver_full(
                self.spark, self.bronze(), self.rules(), self.as_of, self.path("silver"))
            self._tables["silver"] = df
        return self._tables["silver"]

    def fact(self) -> DataFrame:
        if "fact_requests" not in self._tables:
            df = gold.fact_requests(stg_requests(self.silver()), self.as_of)
            write_overwrite(df, self.path("fact_requests"), S.MONTH_PARTITION, laid_out=True)
            self._tables["fact_requests"] = read_table(self.spark, self.path("fact_requests"), S.FACT_SCHEMA)
        return self._tables["fact_requests"]

    def dim_complaint_type(self) -> DataFrame:
        return self._materialise("dim_complaint_type",
                                 lambda: gold.dim_complaint_type(self.silver(), self.rules()))

    def dim_agency(self) -> DataFrame:
        return self._materialise("dim_agency", lambda: gold.dim_agency(self.silver(), self.rules()))

    def dim_location(self) -> DataFrame:
        return self._materialise("dim_location", lambda: gold.dim_location(self.silver(), self.as_of))

    def mart_response_time_by_borough(self) -> DataFrame:
        return self._materialise("mart_response_time_by_borough", lambda: gold.mart_response_time_by_borough(
            self.fact(), self.dim_complaint_type(), self.as_of, self.rules()))

    def mart_complaint_trends(self) -> DataFrame:
        return self._materialise("mart_complaint_trends", lambda: gold.mart_complaint_trends(
            self.fact(), self.dim_complaint_type(), self.as_of))

    def mart_agency_performance(self) -> DataFrame:
        return self._materialise("mart_agency_performance", lambda: gold.mart_agency_performance(
            self.fact(), self.dim_agency(), self.as_of))

    def mart_seasonal_patterns(self) -> DataFrame:
        return self._materialise("mart_seasonal_patterns", lambda: gold.mart_seasonal_patterns(
            self.fact(), self.dim_complaint_type(), self.as_of))

    def use(self, tables: dict[str, DataFrame]) -> None:
        """Take these tables as they are instead of building them."""
        self._tables |= tables

    def table(self, name: str) -> DataFrame:
        """A layer table by its model name (`silver`, `fact_requests`, `dim_*`, `mart_*`)."""
        if name == "bronze":
            return self.bronze()
        if name == "fact_requests":
            return self.fact()
        if name != "silver" and name not in self.GOLD_TABLES:
            raise KeyError(name)
        return getattr(self, name)()


def input_state(spark: SparkSession, source_dir: str) -> int:
    """Digest of the names, sizes and times of the files that the layers are built from."""
    paths = [table_path(source_dir, name) for name in ("request_history", "code_lookups")]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


def layers_for(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> Layers:
    """The session's shared `Layers` of a source folder and reference time.

    They are built anew once files of Bronze or the lookups were added or changed.
    """
    key = (sess.session_id(spark), posixpath.normpath(source_dir), as_of)
    state = input_state(spark, source_dir)
    if key not in _CACHE or _CACHE[key][0] != state:
        _CACHE[key] = (state, Layers(spark, source_dir, as_of))
    return _CACHE[key][1]


def forget_layers() -> None:
    """Drop the session cache, so the next call rebuilds from the inputs."""
    _CACHE.clear()
