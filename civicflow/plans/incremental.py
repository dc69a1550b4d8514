"""Incremental maintenance of Silver, the fact and the marts.

* Silver: clean only Bronze rows loaded after Silver's newest load stamp and
  upsert them by key, rewriting only the affected months.
* Fact: rebuild the requests created in the last few days (the lookback) from
  the new Silver and upsert them by key.
* Marts: recompute the touched months in full (medians do not merge), replace
  their rows, then recompute the window columns of every row, since one
  changed month moves later month-over-month and year-over-year values.
* Replay: rebuild Silver by upserting Bronze load after load, committing
  progress after each step so a stopped replay resumes at the next step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow import schema as S
from civicflow import session as sess
from civicflow.config import BusinessRules
from civicflow.functions.temporal import ts_lit
from civicflow.operators.upsert import finish_pending_upsert, upsert_partitioned
from civicflow.plans import gold
from civicflow.plans.silver import read_silver, silver_rows
from civicflow.sources.tables import added_columns, path_exists, read_table, write_append, write_overwrite

MONTH = S.MONTH_PARTITION


def silver_cursor(spark: SparkSession, silver_path: str) -> str | None:
    """Greatest load stamp in Silver as text; None when Silver is missing or has no stamp.

    Text keeps the stamp as stored: a collected timestamp would shift by the time
    zone of the machine that runs the job.
    """
    finish_pending_upsert(spark, silver_path, MONTH)
    if not path_exists(spark, silver_path):
        return None
    return spark.read.parquet(silver_path).agg(F.max(S.LOAD_STAMP).cast("string")).first()[0]


def silver_incremental_upsert(spark: SparkSession, bronze: DataFrame, silver_path: str,
                              rules: BusinessRules, as_of: dt.datetime) -> tuple[DataFrame, dict]:
    """Clean Bronze rows loaded strictly after Silver's cursor and upsert them by key.

    With no Silver (or no stamp in it) the batch is all of Bronze. The cursor
    filter is a literal, so it reaches the Bronze scan. An upsert that was stopped
    half-way is completed first, so the cursor never runs ahead of the rows.
    Replaying the same batch leaves Silver unchanged. Returns Silver and the run's
    counts.
    """
    cursor = silver_cursor(spark, silver_path)
    stamp = F.col(S.LOAD_STAMP)
    batch_rows = bronze if cursor is None else bronze.where(stamp > ts_lit(cursor))
    counts = batch_rows.agg(F.count(F.lit(1)).alias("read"),
                            F.count_distinct("unique_key").alias("kept")).first()
    metrics = {"cursor": cursor, "rows_read": counts["read"], "rows_kept": counts["kept"]}
    if counts["read"]:
        added = [c for c in added_columns(spark, silver_path).values() if c in bronze.columns]
        upsert_partitioned(spark, silver_path, silver_rows(batch_rows, rules, as_of, added), ["unique_key"], MONTH)
    metrics["rows_written"] = metrics["rows_kept"]
    silver = read_silver(spark, silver_path)
    metrics["silver_rows"] = silver.count()
    return silver, metrics


def lookback_rows(silver: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Silver rows created at or after as_of minus the lookback.

    Also filters on the month partition columns, so only the last months'
    files are read.
    """
    start = as_of - dt.timedelta(days=days)
    month_key = F.col("created_year") * 100 + F.col("created_month")
    return silver.where((month_key >= F.lit(start.year * 100 + start.month))
                        & (F.col("created_date") >= ts_lit(start)))


def fact_lookback_refresh(spark: SparkSession, silver: DataFrame, fact_path: str, as_of: dt.datetime,
                          days: int = 3) -> tuple[DataFrame, DataFrame]:
    """Upsert the fact rows of requests created in the lookback window.

    Requests loaded late but created before the window keep their prior fact
    row (or stay absent) until a full rebuild. With no prior fact, the whole
    Silver is loaded. Returns the refreshed fact and the window rows' months.
    """
    if not path_exists(spark, fact_path):
        write_overwrite(gold.fact_requests(silver, as_of), fact_path, MONTH)
        fact = read_table(spark, fact_path, S.FACT_SCHEMA)
        return fact, fact.select(*MONTH).distinct()
    window = lookback_rows(silver, as_of, days)
    upsert_partitioned(spark, fact_path, gold.fact_requests(window, as_of), ["unique_key"], MONTH)
    return read_table(spark, fact_path, S.FACT_SCHEMA), window.select(*MONTH).distinct()


def _replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a new version of a small table that is built from its own old version."""
    staged = sess.new_work_dir(spark, "stage")
    df.write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def _replace_months(prior: DataFrame, fresh: DataFrame, months: DataFrame) -> DataFrame:
    """Prior rows outside the touched months plus the recomputed rows of those months.

    Rows are thereby replaced by surrogate key, and a touched month that has
    no rows left disappears.
    """
    kept = prior.join(months, MONTH, "left_anti").select(*prior.columns)
    return kept.unionByName(fresh.select(*prior.columns))


def refresh_response_time_mart(spark: SparkSession, mart_path: str, fact: DataFrame, dim_ct: DataFrame,
                               months: DataFrame, as_of: dt.datetime, rules: BusinessRules) -> DataFrame:
    """Recompute the touched months of the response-time mart."""
    prior = spark.read.parquet(mart_path)
    fresh = gold.mart_response_time_by_borough(fact, dim_ct, as_of, rules, months=months)
    return _replace_table(spark, _replace_months(prior.select(*fresh.columns), fresh, months), mart_path)


def refresh_trends_mart(spark: SparkSession, mart_path: str, fact: DataFrame, dim_ct: DataFrame,
                        months: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recompute the touched months' counts, then every row's trend windows."""
    prior = spark.read.parquet(mart_path)
    counts_cols = ["surrogate_key", *MONTH, "borough", "complaint_category", *gold.TRENDS_COUNTS, "_refreshed_at"]
    fresh = gold.complaint_trend_counts(fact, dim_ct, as_of, months=months)
    combined = _replace_months(prior.select(*counts_cols), fresh, months)
    return _replace_table(spark, gold.complaint_trend_windows(combined), mart_path)


def open_ticket_months(fact: DataFrame) -> DataFrame:
    """Months holding an open ticket: their overdue counts move with as_of alone."""
    return fact.where(F.col("is_open_ticket")).select(*MONTH).distinct()


def refresh_agency_mart(spark: SparkSession, mart_path: str, fact: DataFrame, dim_ag: DataFrame,
                        months: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recompute touched months and months with open tickets, then volume changes.

    Names and categories are those of the dimension in all months, as in a rebuild.
    """
    touched = months.unionByName(open_ticket_months(fact)).distinct()
    prior = spark.read.parquet(mart_path)
    fresh = gold.agency_month_stats(fact, dim_ag, as_of, months=touched)
    named = ["agency_name", "agency_category"]
    prior = prior.drop(*named).join(dim_ag.select("agency_key", *named), "agency_key")
    combined = _replace_months(prior.select(*gold.AGENCY_MART_BASE, "_refreshed_at"), fresh, touched)
    return _replace_table(spark, gold.agency_windows(combined), mart_path)


# --- replay -----------------------------------------------------------------

PROGRESS_SCHEMA = T.StructType([T.StructField("step", T.LongType()),
                                T.StructField("done_at", T.TimestampType())])


def replay_steps(bronze: DataFrame, step: str = "year") -> list[tuple[int, str | None, str | None]]:
    """The replay's steps in load order: (number, first stamp, stamp after the last).

    Rows without a stamp come first, as step 0 without bounds; the others are the
    years, months or days (`step`) that hold loads.
    """
    start = F.date_trunc(step, S.LOAD_STAMP)
    number = F.date_format(start, {"year": "yyyy", "month": "yyyyMM", "day": "yyyyMMdd"}[step]).cast("long")
    rows = bronze.select(F.coalesce(number, F.lit(0)).alias("n"), start.cast("string").alias("a"),
                         (start + F.expr(f"INTERVAL 1 {step}")).cast("string").alias("b")).distinct().orderBy("n").collect()
    return [tuple(r) for r in rows]


def daily_replay_backfill(spark: SparkSession, bronze: DataFrame, rules: BusinessRules, as_of: dt.datetime,
                          silver_path: str, progress_path: str, step: str = "year") -> DataFrame:
    """Rebuild Silver by upserting Bronze loads in load order.

    Loads are processed in steps of consecutive loads; inside a step the newest
    fetch per key wins, across steps the later step replaces the key's row, which is
    the same as replaying one load at a time. A step's bounds are literals, so they
    reach the Bronze scan. After each step Silver is written and the step recorded,
    so a stopped replay resumes with the next step.
    """
    done = set()
    if path_exists(spark, progress_path, PROGRESS_SCHEMA):
        done = {r[0] for r in spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path).select("step").collect()}
    stamp = F.col(S.LOAD_STAMP)
    for k, first, after in replay_steps(bronze, step):
        if k in done:
            continue
        batch = bronze.where(stamp.isNull() if first is None else (stamp >= ts_lit(first)) & (stamp < ts_lit(after)))
        upsert_partitioned(spark, silver_path, silver_rows(batch, rules, as_of), ["unique_key"], MONTH)
        write_append(spark.createDataFrame([(int(k), dt.datetime.now())], PROGRESS_SCHEMA), progress_path)
    return read_silver(spark, silver_path)
