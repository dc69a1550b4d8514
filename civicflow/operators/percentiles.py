"""Exact continuous percentiles with bounded memory.

Spark's `percentile` keeps, per group, a map of every distinct value to its
count and merges those maps in one task per group. For a group holding a
large share of all requests (the whole city, a big agency, all years) that
map grows with the number of distinct durations.

The k-th smallest value of a group is found by refinement instead:

1. count values per (group, bucket of neighbouring values), pre-aggregated on
   every map task; a group's size is the sum of its bucket counts;
2. running counts over a group's buckets give each bucket's rank range; the
   group's few target ranks (two per percentile) travel as one array joined
   to each bucket row, and each bucket keeps the ranks that fall inside it;
3. single values are counted only inside those buckets, and running
   counts there give the exact value at each target rank.

Windows run over bucket counts and over the values of the chosen buckets,
never over raw rows, and no pairs of rows are formed. The result equals
`percentile` (linear interpolation between the two closest ranks).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_rank_range(counts: DataFrame, partition: list[str], order: str, offset: Column | None = None) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum("_c").over(w) if offset is None else offset + F.sum("_c").over(w)
    return counts.withColumn("_end", end).withColumn("_start", F.col("_end") - F.col("_c"))


def _ranks_inside(df: DataFrame) -> DataFrame:
    """Rows of `df` (with `_ranks`, `_start`, `_end`) exploded to the target ranks they hold."""
    inside = F.filter("_ranks", lambda r: (r >= F.col("_start")) & (r < F.col("_end")))
    return df.withColumn("_rank", F.explode(inside)).drop("_ranks")


def exact_percentiles(df: DataFrame, keys: list[str], seconds: Column, ps: list[float],
                      bucket_bits: int = 12, scale: float = 3600.0) -> DataFrame:
    """Percentiles of `seconds / scale`, where `seconds` holds non-negative whole numbers.

    A bucket spans `2 ** bucket_bits` seconds (about 68 minutes by default), so the
    second pass holds at most that many distinct values per chosen bucket.
    """
    return value_percentiles(df, keys, seconds.cast("long"), lambda s: F.shiftright(s, bucket_bits), ps, scale)


def value_percentiles(df: DataFrame, keys: list[str], value: Column, bucket: Callable[[Column], Column], ps: list[float],
                      scale: float = 1.0) -> DataFrame:
    """Per group: `n` (non-NULL values) and `p0`, `p1`, ... the exact continuous
    percentiles of `value / scale` for the fractions in `ps`.

    `bucket` maps values to buckets and never falls as values grow. Keys must not be
    NULL; groups without a value are left out. With no keys, the whole input is one
    group.
    """
    if not keys:
        return value_percentiles(df.withColumn("_all", F.lit(0)), ["_all"], value, bucket, ps, scale).drop("_all")
    vals = df.select(*keys, value.alias("_s")).where(F.col("_s").isNotNull()).withColumn("_b", bucket(F.col("_s")))
    buckets = vals.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    whole = Window.partitionBy(*keys)
    buckets = _with_rank_range(buckets.withColumn("n", F.sum("_c").over(whole)), keys, "_b")
    positions = [F.lit(float(p)) * (F.col("n") - 1).cast("double") for p in ps]
    ranks = F.array_distinct(F.array(*[F.floor(x).cast("long") for x in positions],
                                     *[F.ceil(x).cast("long") for x in positions]))
    chosen = _ranks_inside(buckets.withColumn("_ranks", ranks)).select(*keys, "n", "_b", "_start", "_rank")

    wanted_ranks = chosen.groupBy(*keys, "_b").agg(F.collect_set("_rank").alias("_ranks"),
                                                   F.first("_start").alias("_bstart"), F.first("n").alias("n"))
    seconds_counts = (vals.join(wanted_ranks.select(*keys, "_b"), keys + ["_b"], "left_semi")
                      .groupBy(*keys, "_b", "_s").agg(F.count(F.lit(1)).alias("_c")))
    per_second = _with_rank_range(seconds_counts.join(wanted_ranks, keys + ["_b"], "inner"),
                                  keys + ["_b"], "_s", F.col("_bstart"))
    found = _ranks_inside(per_second).select(*keys, "n", "_rank",
                                             (F.col("_s").cast("double") / F.lit(scale)).alias("_v"))

    out = found.groupBy(*keys).agg(F.first("n").alias("n"),
                                   F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))
    cols = []
    for i, p in enumerate(ps):
        pos = F.lit(float(p)) * (F.col("n") - 1).cast("double")
        lo, hi = F.floor(pos).cast("long"), F.ceil(pos).cast("long")
        vlo, vhi = F.element_at("_at", lo), F.element_at("_at", hi)
        # Same interpolation as Spark's percentile: (hi - pos) * v_lo + (pos - lo) * v_hi.
        cols.append(F.when(lo == hi, vlo).otherwise((hi.cast("double") - pos) * vlo + (pos - lo.cast("double")) * vhi)
                    .alias(f"p{i}"))
    return out.select(*keys, "n", *cols)


def hours_percentiles(df: DataFrame, keys: list[str], hours: Column, ps: list[float]) -> DataFrame:
    """Exact percentiles of response hours (whole seconds / 3600) per group."""
    return exact_percentiles(df, keys, F.round(hours * F.lit(3600.0)).cast("long"), ps)
