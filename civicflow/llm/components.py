"""Connected components of a large graph by alternating star contractions.

Each round first links every larger neighbour of a node to the node's least
neighbour, then every smaller one. Both steps keep the components and shorten
paths; the edges end as stars around the least node of each component. Least
neighbours are aggregated before the shuffle, so a node with very many edges is
no burden to one task. Each round is written as a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its least node."""
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        downward = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
        least = downward.groupBy("a").agg(F.min("b").alias("m"))
        small = downward.join(least, "a")
        edges = (small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                 .union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
