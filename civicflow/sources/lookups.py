"""Business rules read from the `code_lookups` table.

Maps from one value to another stay tables, which the jobs join, so they may grow to
any size. Only the keyword rules, which apply in their order, are read as a list.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.config import BusinessRules
from civicflow.session import new_work_dir

#: Map name -> the field of the rules that it fills.
MAPS = {"complaint_alias": "complaint_aliases", "status_alias": "status_aliases", "agency_category": "agency_categories",
        "status_valid": "valid_statuses", "borough_valid": "valid_boroughs"}


def rules_from_lookups(lookups: DataFrame, base: BusinessRules | None = None) -> BusinessRules:
    """Vocabularies from a `code_lookups` table (lookup_id, map_name, source_value, target_value).

    Maps missing from the table keep the defaults of `base`. Of several rows for one
    value the last counts. The maps are written once, so every use of them reads a
    table whose size Spark knows.
    """
    present = {r[0] for r in lookups.select("map_name").distinct().collect()}
    path = new_work_dir(lookups.sparkSession, "code-maps")
    (lookups.groupBy("map_name", "source_value")
     .agg(F.max_by("target_value", F.coalesce("lookup_id", F.lit(2**63 - 1))).alias("target_value")).write.parquet(path))
    maps, changes = lookups.sparkSession.read.parquet(path), {}
    for name, field in MAPS.items():
        if name in present:
            changes[field] = maps.where(F.col("map_name") == name).select("source_value", "target_value")
    if "complaint_keyword" in present:
        keywords = lookups.where("map_name = 'complaint_keyword'").orderBy(F.col("lookup_id").asc_nulls_last())
        changes["complaint_keywords"] = tuple((r[0], r[1]) for r in keywords.select("source_value", "target_value").toLocalIterator())
    return replace(base or BusinessRules(), **changes)
