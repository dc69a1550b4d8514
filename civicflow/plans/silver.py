"""Silver: one cleaned row per request, partitioned by creation month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow.config import BusinessRules
from civicflow.operators.cleaning import clean_requests
from civicflow.operators.dedup import latest_per_key
from civicflow.sources.tables import path_exists, quoted, read_table, write_overwrite


def latest_request_rows(bronze: DataFrame, added: Iterable[str] = ()) -> DataFrame:
    """The most recently loaded fetch of each request, Bronze columns unchanged.

    Stamp ties are broken by the Bronze row id when present (exact copies
    share it), otherwise by a hash of the row. `added` names further columns to keep.
    """
    tiebreak = [S.ROW_ID] if S.ROW_ID in bronze.columns else None
    return latest_per_key(bronze, ["unique_key"], S.LOAD_STAMP, tiebreak).select(*S.BRONZE_COLUMNS, *map(quoted, added))


def silver_rows(bronze: DataFrame, rules: BusinessRules, as_of: dt.datetime, added: Iterable[str] = ()) -> DataFrame:
    """Silver rows of a Bronze batch: newest fetch per key, cleaned and flagged; `added` columns stay as they are."""
    added = list(added)
    return clean_requests(latest_request_rows(bronze, added), rules, as_of, added)


def build_silver_full(spark: SparkSession, bronze: DataFrame, rules: BusinessRules,
                      as_of: dt.datetime, silver_path: str) -> tuple[DataFrame, dict]:
    """Replace the Silver table at `silver_path` from all of Bronze.

    Returns the table as written and the run's counts: rows read, kept after
    dedup and written, gathered with observations during the single write.
    Empty input writes nothing and leaves an existing table as it is.
    """
    if bronze.isEmpty():
        silver = (read_silver(spark, silver_path) if path_exists(spark, silver_path)
                  else spark.createDataFrame([], S.SILVER_SCHEMA))
        return silver, {"rows_read": 0, "rows_kept": 0, "rows_written": 0}
    read_obs, kept_obs = Observation("silver_read"), Observation("silver_kept")
    observed = bronze.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    kept = latest_request_rows(observed).observe(kept_obs, F.count(F.lit(1)).alias("rows"))
    silver = clean_requests(kept, rules, as_of)
    write_overwrite(silver, silver_path, S.MONTH_PARTITION)
    metrics = {"rows_read": read_obs.get.get("rows", 0), "rows_kept": kept_obs.get.get("rows", 0)}
    metrics["rows_written"] = metrics["rows_kept"]
    return read_silver(spark, silver_path), metrics


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.SILVER_SCHEMA)


def stg_requests(silver: DataFrame) -> DataFrame:
    """The staging projection Gold models read: the Silver columns they use,
    unchanged, so later scans prune the unused free-text and transport columns."""
    return silver.select(*S.STAGING_COLUMNS)
