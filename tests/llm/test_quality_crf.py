"""Held-out accuracy on made-up prose and junk, and the chain's probabilities against plain enumeration."""

import random
from itertools import product

import numpy as np
import pyarrow as pa

from civicflow.llm.quality_crf import GOOD, LineModel, line_features, quality, train, train_on


def made_up(rng, good):
    word = lambda: "".join(rng.choice(("ra", "to", "mi", "sel", "an", "du")) for _ in range(rng.randrange(1, 4)))
    sentence = lambda: " ".join(word() for _ in range(rng.randrange(5, 14))).capitalize() + "."
    lines = [" ".join(sentence() for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(1, 6))]
    if not good:
        junk = rng.choice([lambda: " | ".join(word() for _ in range(12)), lambda: f"{word()} " * 15, lambda: "!! ".join(word().upper() for _ in range(12)),
                           lambda: " ".join(word() + rng.choice(("###", "$$$")) for _ in range(12))])
        lines = lines[:1] + [junk() for _ in range(rng.randrange(4, 12))]
    return "\n".join(lines)


def labelled(seed, n):
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.8) for _ in range(n)]
    return [made_up(rng, y) for y in labels], np.array(labels, dtype=float)


def test_held_out_accuracy(spark):
    texts, labels = labelled(1, 600)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(i, int(y)) for i, y in enumerate(labels)] + [(None, 1), (3, None), (99_999, 0)], "doc_id long, quality int")
    model = train_on(docs, table, sample=500)
    other, truth = labelled(2, 400)
    scores = np.array([r.s for r in spark.createDataFrame([(i, t) for i, t in enumerate(other)], "i long, text string")
                       .select("i", quality("text", model).alias("s")).orderBy("i").collect()])
    assert ((scores >= GOOD) == truth).mean() > 0.95
    assert ((scores >= 0) & (scores <= 1)).all()


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    texts = pa.array(["One line.\nTWO!! LINES!!\na | b | c\nfour", None, "x", "", "a b\n\nc d"])
    features, _, first = line_features(texts)
    assert np.diff(first).tolist() == [4, 0, 1, 0, 2]
    model = LineModel(features.mean(0), features.std(0) + 1, rng.normal(size=3 * features.shape[1] + 1), rng.normal(size=(2, 2)))
    inputs = model.inputs(features, first)
    good, _ = model.marginals(inputs, first)
    score = inputs @ model.weights
    for a, b in zip(first, first[1:]):
        total, sums = 0.0, np.zeros(b - a)
        for labels in product((0, 1), repeat=b - a):
            weight = np.exp(sum(score[a + i] for i, y in enumerate(labels) if y) + sum(model.moves[x, y] for x, y in zip(labels, labels[1:])))
            total += weight
            sums += weight * np.array(labels)
        assert np.allclose(good[a:b], sums / total)


def test_texts_without_words_and_too_few_labels():
    model = train(pa.array(["A good line.", None, "", " \n ", "x | y | z | x"]), np.array([1.0, 1.0, 0.0, 1.0, 0.0]))
    scores = model.score(pa.array([None, "", "\n\n", "Word " * 50_000]))
    assert np.isfinite(scores).all() and scores[0] == scores[1] == scores[2] == model.prior
    for texts, labels in ((pa.array([], pa.string()), np.zeros(0)), (pa.array(["all good."]), np.ones(1))):
        assert np.isfinite(train(texts, labels).score(pa.array(["some text", None]))).all()


def test_thousands_of_labels_are_learned_from(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'Plain words.' as text", "1 as quality")
    assert train_on(docs.select("doc_id", "text"), docs.select("doc_id", "quality")).prior == 6001 / 6002
