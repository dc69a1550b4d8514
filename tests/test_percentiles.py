from pyspark.sql import functions as F

from civicflow.operators.percentiles import exact_percentiles

PS = [0.5, 0.25, 0.75, 0.95]


def test_exact_percentiles_equal_spark_percentile(spark):
    # Made-up durations: one hot group, small groups, a single value, huge values and NULLs.
    rows = [("hot", (i * 7919) % 200_003) for i in range(20_000)]
    rows += [("pair", 10), ("pair", 3610), ("one", 42), ("empty", None), ("big", 2 ** 40), ("big", 5)]
    rows += [("ties", 3600)] * 7 + [("ties", 7200)] * 3
    df = spark.createDataFrame(rows, "g string, s long")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], F.col("s"), PS, bucket_bits=6).collect()}
    want = {r["g"]: r for r in df.where(F.col("s").isNotNull()).groupBy("g").agg(
        F.count("s").alias("n"), F.percentile(F.col("s") / F.lit(3600.0), PS).alias("p")).collect()}
    assert set(got) == set(want) == {"hot", "pair", "one", "big", "ties"}
    for g, w in want.items():
        assert got[g]["n"] == w["n"]
        assert [got[g][f"p{i}"] for i in range(len(PS))] == list(w["p"]), g


def test_medians_of_coordinates_equal_spark_median(spark):
    from civicflow.operators.percentiles import value_percentiles
    rows = [("big", -74 + (i * 7919 % 10_007) / 31_013) for i in range(9_000)] + [("two", -73.9), ("two", -73.7), ("one", 40.5), ("none", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.p0 for r in value_percentiles(df, ["g"], F.col("x"), lambda x: F.floor(x * 1000), [0.5]).collect()}
    assert got == {r.g: r.m for r in df.groupBy("g").agg(F.median("x").alias("m")).where("m is not null").collect()}
