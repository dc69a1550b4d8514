"""Shuffle a corpus uniformly into shards whose row counts differ by one at most.

How many rows each input partition sends to each shard is drawn first: this
matrix follows the multivariate hypergeometric law that a uniform permutation of
all rows would give it. Nobody holds the matrix: the rows of all partitions are
halved again and again, with a draw at every step, and a task follows these steps to
its own partition. It then deals out its rows in random order by its row of the
matrix, and each shard permutes what it received. Only the partitions' row counts
pass through the driver, eight bytes for each, and whole rows are shuffled once.
"""

from __future__ import annotations

from math import exp, lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import new_work_dir

#: Rows of a shard that are ordered together; larger shards are ordered in several runs.
RUN_ROWS = 1_000_000
#: Bits of `monotonically_increasing_id` that number the rows of one partition.
ROW_BITS = 33


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Good items among `drawn` of `good + bad`, by rejection that works for any log-concave law and any size."""
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low

    def log_weight(k: int) -> float:
        return -(lgamma(k + 1) + lgamma(good - k + 1) + lgamma(drawn - k + 1) + lgamma(bad - drawn + k + 1))

    mode = min(high, max(low, (good + 1) * (drawn + 1) // (good + bad + 2)))
    top = log_weight(mode)
    total = (lgamma(good + bad + 1) - lgamma(good + 1) - lgamma(bad + 1) - lgamma(drawn + 1) - lgamma(good + bad - drawn + 1))
    peak = min(1.0, exp(top - total))
    width = 1 + peak / 2
    while True:
        if rng.random() <= width / (1 + width):
            y = rng.random() * width / peak
        else:
            y = (width + rng.exponential()) / peak
        k = mode + int(rng.choice((-1, 1))) * round(y)
        if low <= k <= high and rng.random() * min(1.0, exp(width - peak * y)) <= exp(log_weight(k) - top):
            return k


def matrix_row(index: int, ends: np.ndarray, shard_rows: list[int], seed: int) -> list[int]:
    """Rows that one partition sends to each shard. `ends` has the running total of the partitions' rows.

    Over all partitions the rows add up to the shards' sizes.
    """
    low, high, room = 0, len(ends), list(shard_rows)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = int(ends[middle - 1]) - (int(ends[low - 1]) if low else 0)
        sent, others = [], sum(room)
        for free in room:
            others -= free
            sent.append(draw_hypergeometric(rng, free, others, left))
            left -= sent[-1]
        if index < middle:
            high, room = middle, sent
        else:
            low, room = middle, [a - b for a, b in zip(room, sent)]
    return room


def communication_matrix(partition_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; its margins are exactly the given counts."""
    ends = np.cumsum(partition_rows, dtype=np.int64)
    return [matrix_row(i, ends, shard_rows, seed) for i in range(len(ends))]


def _deal(parts: np.ndarray, ends: np.ndarray, shard_rows: list[int], seed: int):
    """The shard of each row number: every partition deals out its rows in a random order of its own."""
    dealt: dict[int, np.ndarray] = {}

    def shards_of(rows: pa.Array) -> pa.Array:
        numbers = rows.to_numpy(zero_copy_only=False)
        own, out = numbers >> ROW_BITS, np.empty(len(numbers), dtype=np.int32)
        here = np.unique(own).tolist()
        for part in set(dealt) - set(here):
            del dealt[part]
        for part in here:
            if part not in dealt:
                counts = matrix_row(int(np.searchsorted(parts, part)), ends, shard_rows, seed)
                dealt[part] = np.random.default_rng([seed, part]).permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))
            mine = own == part
            out[mine] = dealt[part][numbers[mine] & ((1 << ROW_BITS) - 1)]
        return pa.array(out)
    return shards_of


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row of `docs` with its shard (from 0) and its slot in the shard (from 0, without gaps).

    These columns replace input columns of the same name. Contents never matter:
    nulls, empty texts and equal rows are placed like all others. With fewer rows
    than shards, the last shards stay empty. The rows are written once with their
    numbers, so that a repeated task deals them out as before.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "numbered-rows")
    docs.drop("shard", "slot").withColumn("__row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    counts = np.array(sorted(map(tuple, rows.groupBy(F.shiftright("__row", ROW_BITS)).count().collect())), dtype=np.int64).reshape(-1, 2)
    total = int(counts[:, 1].sum())
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    deal = F.arrow_udf(_deal(counts[:, 0], np.cumsum(counts[:, 1]), sizes, seed), "int")

    order = lambda step: F.xxhash64(F.lit(seed), F.lit(step), "__row")
    runs = 1 + max(sizes) // RUN_ROWS
    dealt = rows.withColumns({"shard": deal("__row"), "__run": F.pmod(order(2), F.lit(runs)).cast("int")})
    before = Window.partitionBy("shard").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "__run").count()
              .select("shard", "__run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")))
    within = F.row_number().over(Window.partitionBy("shard", "__run").orderBy(order(3), "__row")) - 1
    return (dealt.withColumn("__within", within).join(F.broadcast(starts), ["shard", "__run"])
            .withColumn("slot", (F.col("__start") + F.col("__within")).cast("long"))
            .drop("__run", "__row", "__within", "__start"))
