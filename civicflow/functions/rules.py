"""Business-rule expressions: buckets, tiers, keyword categories, code maps."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow import config


def response_bucket(hours: Column, edges=config.RESPONSE_BUCKETS,
                    over: str = config.OVER_LAST_BUCKET) -> Column:
    """First bucket whose inclusive upper bound holds the hours; NULL stays NULL."""
    expr = None
    for bound, label in edges:
        cond = hours <= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(hours.isNotNull(), expr.otherwise(over))


def performance_tier(rate: Column, tiers=config.PERFORMANCE_TIERS,
                     lowest: str = config.LOWEST_TIER) -> Column:
    """Tier of an already rounded rate; a NULL rate falls to the lowest tier."""
    expr = None
    for bound, label in tiers:
        cond = rate >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(lowest)


def classify_keywords(text: Column, rules: Iterable[tuple[str, str]], default: str | None = "Other") -> Column:
    """Category of the first rule whose keyword occurs in the text, ignoring case.

    Substrings count: a rule for TREE also matches STREET.
    """
    # one constant, however many rules there are
    known = F.from_json(F.lit(json.dumps([{"k": k.lower(), "c": c} for k, c in rules])), "array<struct<k: string, c: string>>")
    lowered = F.lower(text)
    return F.coalesce(F.get(F.filter(known, lambda rule: F.contains(lowered, rule["k"])), F.lit(0))["c"], F.lit(default))


def map_lookup(c: Column, mapping: Mapping[str, str]) -> Column:
    """Value of c in the map, NULL when absent."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def leading_int(c: Column) -> Column:
    """Leading digits as int (`07 BROOKLYN` -> 7, `0 Unspecified` -> 0); NULL without digits."""
    digits = F.regexp_extract(c, r"^(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))
