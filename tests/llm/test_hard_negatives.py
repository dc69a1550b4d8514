"""Mined negatives against scoring every pair, and the bounds of the one-bit codes."""

from math import floor, inf, isfinite, nan

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from civicflow.llm import hard_negatives
from civicflow.llm.hard_negatives import Cell, _encode, mine_hard_negatives


def plain(rows, every):
    usable = {i: (label, [floor(256 * x) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and isfinite(x) for x in v)}
    out = []
    for a, (label, v) in usable.items():
        if a % every:
            continue
        score = lambda i: sum(x * y for x, y in zip(v, usable[i][1]))
        ranked = sorted((-score(i), i) for i in usable if i != a)
        for s, p in [(-s, p) for s, p in ranked if usable[p][0] == label][:5]:
            hard = [(-t, n) for t, n in ranked if usable[n][0] != label and 50 * s <= -100 * t <= 95 * s][:3]
            out += [(a, p, k, n, s, t) for k, (t, n) in enumerate(hard, 1)]
    return out


def check(spark, rows, every=5):
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(3)
    got = [tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % every == 0).collect()]
    assert sorted(got) == sorted(plain(rows, every))
    return got


def vectors(seed, n, dims):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((4, dims))
    v = (centres[rng.integers(0, 4, n)] + rng.standard_normal((n, dims))).astype(np.float32)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def test_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    monkeypatch.setattr(hard_negatives, "FIRST_SCORED", 4)
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors(2, 300, 20))]
    assert len(check(spark, rows)) > 300
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "CELL_QUERIES", 25)
    check(spark, rows)


def test_odd_rows(spark):
    same = [1.0, 0.5]
    rows = [*((i, i % 2, same) for i in range(12)), (None, 1, same), (20, None, same), (25, 1, None), (30, 1, [nan, 1.0]), (35, 1, [inf, 1.0]),
            (40, 1, [None, 1.0]), (45, 0, [0.0, 0.0]), (50, 1, [-1.0, -1.0]), (51, 0, [0.7, 0.4]), (52, 1, [0.7, 0.4]), (55, 7, [0.6, 0.1]), (60, 1, [3000.0, 1.0])]
    assert check(spark, rows)
    check(spark, [])


def test_bounds_hold_and_tell_rows_apart():
    scaled = np.floor(256 * vectors(7, 400, 70)).astype(np.int64)
    coded, = _encode(70)([pa.record_batch({"id": np.arange(400), "label": ["x"] * 400, "anchor": [True] * 400, "scaled": scaled.tolist()})])
    cell = Cell(pa.Table.from_batches([coded]))
    narrow = []
    for query in scaled[:40]:
        low, high = cell.bounds(query)
        exact = scaled @ query
        assert (low <= exact).all() and (exact <= high).all()
        narrow.append((high < np.sort(exact)[-5]).mean())
    assert np.mean(narrow) > 0.2
