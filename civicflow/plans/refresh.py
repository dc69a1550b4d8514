"""Refresh all of Gold in one run after Silver has changed."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import session as sess
from civicflow.config import BusinessRules
from civicflow.plans import gold, incremental
from civicflow.plans.layers import Layers
from civicflow.sources.tables import write_overwrite

KEYS = {"fact_requests": "unique_key", "dim_complaint_type": "complaint_type_key", "dim_agency": "agency_key", "dim_location": "location_key"}


def refresh_gold(spark: SparkSession, root: str, silver: DataFrame, rules: BusinessRules, as_of: dt.datetime, days: int = 3) -> dict[str, str]:
    """Bring the eight Gold tables below `root` up to date with Silver; returns their paths.

    The fact takes the requests created in the last `days` days. Monthly marts
    recompute the months of these requests, and the agency mart those with open
    tickets. The dimensions and the seasonal mart are rebuilt. A second run on the
    same Silver changes nothing.
    """
    paths = {name: posixpath.join(root, name) for name in Layers.GOLD_TABLES}
    fact, months = incremental.fact_lookback_refresh(spark, silver, paths["fact_requests"], as_of, days)

    def rebuilt(name: str, table: DataFrame) -> DataFrame:
        write_overwrite(table, paths[name])
        return spark.read.parquet(paths[name])

    types = rebuilt("dim_complaint_type", gold.dim_complaint_type(silver, rules))
    agencies = rebuilt("dim_agency", gold.dim_agency(silver, rules))
    rebuilt("dim_location", gold.dim_location(silver, as_of))
    incremental.refresh_response_time_mart(spark, paths["mart_response_time_by_borough"], fact, types, months, as_of, rules)
    incremental.refresh_trends_mart(spark, paths["mart_complaint_trends"], fact, types, months, as_of)
    incremental.refresh_agency_mart(spark, paths["mart_agency_performance"], fact, agencies, months, as_of)
    rebuilt("mart_seasonal_patterns", gold.mart_seasonal_patterns(fact, types, as_of))
    return paths


def gold_incremental_run(spark: SparkSession, root: str, silver: DataFrame, rules: BusinessRules, as_of: dt.datetime, days: int = 3) -> DataFrame:
    """Refresh Gold and report each table's rows before and after, and keys that came and went."""
    before_root = sess.new_work_dir(spark, "gold-keys")
    keys = {name: KEYS.get(name, "surrogate_key") for name in Layers.GOLD_TABLES}
    for name, key in keys.items():
        spark.read.parquet(posixpath.join(root, name)).select(key).write.parquet(posixpath.join(before_root, name))
    paths = refresh_gold(spark, root, silver, rules, as_of, days)
    report = None
    for name, key in keys.items():
        before = spark.read.parquet(posixpath.join(before_root, name)).groupBy(key).agg(F.count("*").alias("b"))
        after = spark.read.parquet(paths[name]).groupBy(key).agg(F.count("*").alias("a"))
        row = before.join(after, key, "full").agg(
            F.lit(name).alias("table_name"), *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(alias) for c, alias in (("b", "rows_before"), ("a", "rows_after"))],
            F.count_if(F.col("b").isNull()).alias("rows_added"), F.count_if(F.col("a").isNull()).alias("rows_removed"))
        report = row if report is None else report.unionByName(row)
    return report
