"""Decoding fetched API pages into Bronze rows.

A page row carries one HTTP response body: a JSON array of request objects
whose values are all text. A page is usable when its status is 200 and its
body parses as a JSON array; failed attempts (429, 500) and truncated bodies
give nothing. Each object becomes one record, and each record keeps:

* its raw field texts (`texts`, a struct of the 39 request fields), used to
  compare records exactly and to detect replays;
* its typed Bronze columns: four wall-clock timestamps, two integers and two
  doubles converted from text, everything else kept as text.

Parsing is per page and per record, so it is spread over all tasks; no page
is ever gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow import schema as S
from civicflow.functions.temporal import parse_wall_clock

_TEXTS_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in S.REQUEST_FIELDS])
_INTEGER_TEXT = r"^[+-]?\d+$"
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _array_of(payload: Column, element: str) -> Column:
    """The body as an array; NULL unless all of it is one JSON array.

    Spark's parser stops after the first value. Inside one more pair of brackets
    anything behind the array is an error or a second element.
    """
    outer = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), f"array<array<{element}>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(outer) == 1, F.get(outer, F.lit(0)))


def parsed_body(pages: DataFrame) -> Column:
    """The body as an array of raw element texts; NULL when it is not a JSON array."""
    return _array_of(F.col("payload"), "string")


def json_kind(value: Column) -> Column:
    """`object`, `array` or `string` (any other value) of a variant."""
    kind = F.schema_of_variant(value)
    return F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("string")


def usable_flag(pages: DataFrame) -> Column:
    return (F.col("http_status") == 200) & parsed_body(pages).isNotNull()


def spread(pages: DataFrame) -> DataFrame:
    """The pages dealt over many tasks.

    Bodies compress so well that one small file holds hundreds of pages, which a
    single task would decode. A stream's pages come in many files already.
    """
    if pages.isStreaming:
        return pages
    return pages.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "page_id")


def page_objects(pages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per JSON object of a usable page.

    Columns: page_id, run_id, fetched_at, record_index (zero-based position in
    the array), record_json (the object's JSON text), texts (struct of the 39
    field texts), plus any `extra` page columns.
    """
    keep = ["page_id", "run_id", "fetched_at"] + [c for c in (extra or []) if c not in ("page_id", "run_id", "fetched_at")]
    # a JSON string may look like an object; the parsed value tells (NULL where an object repeats a key)
    kinds = F.transform(_array_of(F.col("payload"), "variant"), lambda value: json_kind(value) == "object")
    bodies = (spread(pages.where(F.col("http_status") == 200))
              .select(*keep, F.arrays_zip(parsed_body(pages).alias("text"), F.coalesce(kinds, F.array().cast("array<boolean>")).alias("is_object")).alias("_records")))
    # the outer form keeps Spark from parsing every body before the pages are dealt out, to look for empty ones
    exploded = (bodies.select(*keep, F.posexplode_outer("_records").alias("record_index", "_record")).where(F.col("_record").isNotNull())
                .select(*keep, "record_index", F.col("_record.text").alias("record_json"), F.col("_record.is_object").alias("_is_object")))
    looks = F.from_json("record_json", "map<string, string>").isNotNull()
    objects = exploded.where(F.coalesce("_is_object", looks)).drop("_is_object")
    return objects.withColumn("record_index", F.col("record_index").cast("long")).withColumn(
        "texts", F.from_json(F.col("record_json"), _TEXTS_SCHEMA))


def typed_fields(texts: Column) -> list[Column]:
    """The 39 Bronze columns converted from their texts, in feed order."""
    out = []
    for f in S.REQUEST_FIELDS:
        t = texts[f]
        if f in S.TIMESTAMP_FIELDS:
            c = parse_wall_clock(t)
        elif f in S.INTEGER_FIELDS:
            c = F.when(t.rlike(_INTEGER_TEXT), t.try_cast("long"))
        elif f in S.DOUBLE_FIELDS:
            c = F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))
        else:
            c = t
        out.append(c.alias(f))
    return out


def records_fingerprint(texts: Column) -> Column:
    """Digest of all 39 field texts: equal exactly when every text is equal (NULL equal NULL)."""
    return F.sha2(F.to_json(texts), 256)


def decode_records(objects: DataFrame, runs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed Bronze rows of page objects, refused ones included.

    `_pipeline_loaded_at` is the page's fetch time and `_dlt_load_id` the load
    id of the page's run. `keep` names extra columns to carry (texts,
    page_id, record_index, ...).
    """
    loads = runs.select("run_id", F.col("load_id").alias(S.LOAD_ID))
    joined = objects.join(loads, "run_id", "left")
    cols = typed_fields(F.col("texts")) + [
        F.col("fetched_at").alias(S.LOAD_STAMP), F.col(S.LOAD_ID)]
    return joined.select(*cols, *[F.col(c) for c in (keep or [])])


def accepted(decoded: DataFrame) -> DataFrame:
    """Records Bronze accepts: a key and a readable creation time."""
    return decoded.where(F.col("unique_key").isNotNull() & F.col("created_date").isNotNull())


def bronze_rows_from_pages(pages: DataFrame, runs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every accepted record of the usable pages as a typed Bronze row."""
    return accepted(decode_records(page_objects(pages), runs, keep))


def rejected_records(pages: DataFrame) -> DataFrame:
    """Records Bronze refuses, with the reason, for the quarantine table."""
    objects = page_objects(pages)
    created = parse_wall_clock(F.col("texts.created_date"))
    key = F.col("texts.unique_key")
    return (objects
            .where(key.isNull() | created.isNull())
            .select(
                "page_id", "record_index",
                key.alias("unique_key"),
                F.col("texts.created_date").alias("created_date_text"),
                F.when(key.isNull(), "missing_unique_key").otherwise("bad_created_date").alias("reason"),
                "record_json"))
