"""Code maps applied to a column: small ones as literals, tables of any size as joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions.rules import map_lookup


def with_mapped(df: DataFrame, column: str, codes: Mapping[str, str] | DataFrame, name: str) -> DataFrame:
    """Add the code of each value of `column` as `name`; NULL where the map lacks the value.

    `codes` is a dictionary or a table (source_value, target_value) with one row for
    each value. Spark broadcasts such a table only if it measures it as small.
    """
    if isinstance(codes, Mapping):
        return df.withColumn(name, map_lookup(F.col(column), codes))
    table = codes.select(F.col("source_value").alias("_source_value"), F.col("target_value").alias(name))
    return df.join(table, F.col(column) == F.col("_source_value"), "left").drop("_source_value")
