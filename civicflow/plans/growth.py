"""Carry fields that are new in the feed through Bronze into Silver.

Every new field becomes a text column of its own; older rows are NULL there. Column
names in Parquet don't differ by case alone, field names do, so a small table beside
Silver records which column holds which field.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow.config import BusinessRules
from civicflow.plans import ingest
from civicflow.plans.incremental import silver_incremental_upsert
from civicflow.sources import api_pages as P
from civicflow.sources.tables import added_columns, quoted, record_added_columns

RECORD = ["page_id", "record_index"]


def new_fields(records: DataFrame) -> DataFrame:
    """(page_id, record_index, field_name, field_value) for every value beyond the declared fields.

    An object's members are fields of their own, named by their path joined with `__`.
    Text stays as delivered; numbers, truth values and lists are their JSON text.
    """
    def members(rows: DataFrame, prefix: str) -> DataFrame:
        """The members of each row's object `json`; one level of nesting a call."""
        values = F.from_json("json", "map<string, variant>")
        return (rows.withColumns({"_values": values, "_texts": F.from_json("json", "map<string, string>")})
                .select(*RECORD, prefix, "_values", F.explode("_texts").alias("_member", "field_value"))
                .where("field_value is not null")
                .withColumns({"_is_object": P.json_kind(F.try_element_at("_values", F.col("_member"))) == "object",
                              "field_name": F.concat(prefix, "_member")})
                .drop("_values", "_member", prefix))

    top = members(records.select(*RECORD, F.lit("").alias("_path"), F.col("record_json").alias("json")), "_path")
    level = top.where(~F.col("field_name").isin(*S.REQUEST_FIELDS)).checkpoint()
    found = level.where("not _is_object")
    while not (nested := level.where("_is_object")).isEmpty():
        level = members(nested.select(*RECORD, F.concat("field_name", F.lit("__")).alias("_path"), F.col("field_value").alias("json")), "_path").checkpoint()
        found = found.unionByName(level.where("not _is_object"))
    return found.select(*RECORD, "field_name", "field_value")


def ingest_with_new_fields(spark: SparkSession, pages: DataFrame, runs: DataFrame, bronze_path: str, silver_path: str,
                           rules: BusinessRules, as_of: dt.datetime) -> DataFrame:
    """Append the pages' records to Bronze with all their fields, and upsert them into Silver. Returns Silver."""
    records = P.bronze_rows_from_pages(pages, runs, keep=[*RECORD, "record_json"])
    fields = new_fields(records)
    names = [r[0] for r in fields.select("field_name").distinct().orderBy("field_name").toLocalIterator()]
    known = added_columns(spark, silver_path)
    fresh = ingest.distinct_column_names([n for n in names if n not in known], known.values())
    record_added_columns(spark, silver_path, fresh)
    columns = known | fresh
    values = fields.groupBy(*RECORD).agg(F.map_from_entries(F.collect_list(F.struct("field_name", "field_value"))).alias("_fields"))
    rows = ingest.with_row_id(records.join(values, RECORD, "left")).select(
        *S.BRONZE_COLUMNS, S.ROW_ID, *[F.try_element_at("_fields", F.lit(field)).alias(column) for field, column in columns.items()])
    ingest.append_to_bronze(ingest.without_stored_rows(spark, rows, bronze_path), bronze_path)
    bronze = spark.read.schema(rows.schema).parquet(bronze_path)
    silver, _ = silver_incremental_upsert(spark, bronze, silver_path, rules, as_of)
    return silver


def added_field_values(spark: SparkSession, silver_path: str) -> DataFrame:
    """(unique_key, field_name, field_value) for every value in Silver's added columns."""
    columns = added_columns(spark, silver_path)
    if not columns:
        return spark.createDataFrame([], "unique_key string, field_name string, field_value string")
    schema = ", ".join(["unique_key string", *[f"{quoted(c)} string" for c in columns.values()]])
    silver = spark.read.schema(schema).parquet(silver_path)
    pairs = F.array(*[F.struct(F.lit(field).alias("field_name"), F.col(quoted(column)).alias("field_value"))
                      for field, column in columns.items()])
    return silver.select("unique_key", F.inline(pairs)).where("field_value is not null")
