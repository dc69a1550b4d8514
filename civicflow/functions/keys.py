"""Surrogate keys of the Gold star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a hashed key, so a key is never NULL.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values as text, joined by `-`, NULL written as a token."""
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(col.cast("string"), F.lit(NULL_TOKEN)))
    return F.md5(F.concat_ws("-", *parts))
