"""Keeping the newest fetch of each request."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow import session as sess


#: Keys that are sent to every executor at most.
BROADCAST_KEYS = 1_000_000


def latest_per_key(df: DataFrame, keys: list[str] | None = None, order_col: str = S.LOAD_STAMP,
                   tiebreak: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest `order_col`, NULL ranking lowest.

    Rows that tie on the stamp are ordered by `tiebreak` columns (default: a
    hash of the whole row), so the pick does not depend on partitioning.

    The keys that occur more than once are found first, from the key columns alone.
    While they are few enough to broadcast, only their rows are shuffled and sorted;
    all other rows, wide as they are, stay where they were read.
    """
    keys = keys or ["unique_key"]
    sess.shared_root(df.sparkSession)
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
                .select(*[F.col(k).alias(f"_repeated_{k}") for k in keys]).checkpoint())
    if repeated.count() > BROADCAST_KEYS:
        return _newest(df, df.columns, keys, order_col, tiebreak)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_repeated_{k}")) for k in keys])
    several = df.join(F.broadcast(repeated), same, "left_semi")
    return df.join(F.broadcast(repeated), same, "left_anti").unionByName(_newest(several, df.columns, keys, order_col, tiebreak))


def _newest(df: DataFrame, columns: list[str], keys: list[str], order_col: str, tiebreak: list[str] | None) -> DataFrame:
    """The first row of each key in the order of `latest_per_key`.

    `row_number() == 1` lets Spark add a partial group limit before the
    shuffle, so each map task sends at most one row per key: a key repeated
    across a large share of the rows costs no more than any other key.
    """
    if tiebreak:
        ties = [F.col(c).desc_nulls_last() for c in tiebreak]
    else:
        ties = [F.xxhash64(*[F.col(c) for c in columns]).desc()]
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last(), *ties)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
