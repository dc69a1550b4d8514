"""Exact shard sizes, kept rows, and the law of the shuffle."""

from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from civicflow.llm import queries, sharding
from civicflow.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards


def check(got, rows, shards):
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) <= set(range(shards)) and max(sizes.values()) - min(sizes.get(i, 0) for i in range(shards)) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))


def test_sizes_slots_and_rows(documents, monkeypatch):
    rows = [(i, f"t{i}") for i in range(300)] + [(None, None), (7, ""), (7, ""), (7, None)]
    docs = documents(rows)
    got = shuffle_into_shards(docs, 7, seed=5).collect()
    check(got, rows, 7)
    assert [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))] != [d for d, _ in rows]
    monkeypatch.setattr(sharding, "RUN_ROWS", 10)
    check(shuffle_into_shards(docs, 7).collect(), rows, 7)


def test_fewer_rows_than_shards_and_none(documents):
    check(shuffle_into_shards(documents([(1, "a"), (2, "b")]), 24).collect(), [(1, "a"), (2, "b")], 24)
    assert shuffle_into_shards(documents([]), 24).collect() == []


def test_clashing_columns_are_replaced(spark):
    got = shuffle_into_shards(spark.createDataFrame([(1, "x", 9)], "doc_id long, slot string, size int"), 2).collect()
    assert [r.asDict() for r in got] == [{"doc_id": 1, "size": 9, "shard": 0, "slot": 0}]


def test_matrix_has_the_given_margins():
    matrix = np.array(communication_matrix([10, 0, 33, 7], [13, 13, 12, 12], seed=1))
    assert matrix.sum(axis=1).tolist() == [10, 0, 33, 7] and matrix.sum(axis=0).tolist() == [13, 13, 12, 12]


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(2)
    draws = np.array([draw_hypergeometric(rng, 30, 50, 20) for _ in range(20_000)])
    other = np.random.default_rng(3).hypergeometric(30, 50, 20, 20_000)
    assert abs(draws.mean() - 7.5) < 0.06 and abs(draws.var() - other.var()) < 0.15
    assert np.abs(np.bincount(draws, minlength=21) - np.bincount(other, minlength=21)).max() < 350
    big = [draw_hypergeometric(rng, 10**10, 23 * 10**10, 10**7) for _ in range(200)]
    assert abs(np.mean(big) / (10**7 / 24) - 1) < 1e-3


def test_checksums_are_of_the_texts_in_the_shards(spark, documents, tmp_path, monkeypatch):
    documents([(1, "one"), (2, None), (3, "\u00e9")]).write.parquet(str(tmp_path / "documents.parquet"))
    marked = lambda docs, shards: shuffle_into_shards(docs, shards).withColumn("text", F.concat("text", F.lit("!")))
    monkeypatch.setattr(queries, "shuffle_into_shards", marked)
    got = {r.doc_id: (r.size, r.text_crc32) for r in queries.document_shards(spark, str(tmp_path)).collect()}
    assert got == {i: (len(t) + 8, crc32(t)) for i, t in {1: b"one!", 2: b"", 3: "\u00e9!".encode()}.items()}
