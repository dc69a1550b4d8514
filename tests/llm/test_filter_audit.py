"""The audit of filters against applying every order to every document."""

import random
from collections import Counter
from itertools import permutations

import pytest

from civicflow.llm import filter_audit
from civicflow.llm.filter_audit import Slots, TextTrie, audit_filters, separating_prefixes


def plain(rows, labels):
    order = lambda i: (i is not None, i)
    fails = []
    for i, text, lang in rows:
        t = text or ""
        words = t.encode().split()
        own = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
               "C": 100 * sum("A" <= c <= "Z" for c in t) > 3 * len(t), "D": any(c in t for c in "#$%&*|"),
               "E": any((u or "") == t and order(j) < order(i) for j, u, _ in rows)}
        fails.append((lang or "", {k for k, v in own.items() if v}, *labels.get(i, (0, 0))))
    out, shapley = {}, Counter()
    for part in {p for p, *_ in fails}:
        for names in permutations("ABCDE"):
            left = [f for f in fails if f[0] == part]
            everything = list(left)
            for step, name in enumerate(names, 1):
                lost = [f for f in left if name in f[1]]
                failing = [f for f in everything if name in f[1]]
                left = [f for f in left if name not in f[1]]
                shapley[part, name] += len(lost)
                out[part, "".join(names), step] = [len(left), len(lost), len(failing) - len(lost), sum(f[1] == {name} for f in everything),
                                                   sum(f[2] == 1 for f in lost), sum(f[3] == 1 for f in lost)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def check(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = audit_filters(docs, marks).collect()
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
            for r in got} == plain(rows, labels)
    assert len(got) == 600 * len({lang or "" for _, _, lang in rows})


@pytest.fixture
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    make = lambda n, pool: " ".join(rng.choices(words[:pool], k=n))
    return [make(210, 400), make(250, 20), make(250, 400) + " #", "AB" * 9 + make(230, 400), make(3, 9), "", None, "  \n", "LOUD " * 300, make(240, 400)]


def test_every_order_and_part(spark, texts, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", 500)
    rng = random.Random(8)
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in rng.sample(range(1000), 120)]
    check(spark, rows, {i: (rng.randrange(2), rng.randrange(2)) for i, _, _ in rows[:60]})


def test_odd_rows(spark, texts):
    rows = [(None, "a", "en"), (None, "a", None), (1, "a", "en"), (1, "a", "en"), (2, None, "en"), (3, "", "en"), (4, "word " * 90_000, "en")]
    check(spark, rows, {1: (None, 1), 2: (1, None)})
    check(spark, [], {})


def test_trie_knows_equal_texts():
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab", k=rng.randrange(12))).encode() for _ in range(500)] + [b"ab" * 5000, b"ab" * 5000 + b"c"]
    trie = TextTrie()
    for i, text in enumerate(texts):
        trie.enter(text).append(i)
    ends = list(trie.ends())
    assert sorted(i for kept in ends for i in kept) == list(range(len(texts)))
    assert len(ends) == len(set(texts)) and all(len({texts[i] for i in kept}) == 1 for kept in ends)


def test_common_prefixes_are_spread():
    common = [b"same start " * 20] * 60
    bounds = separating_prefixes(common + [bytes([c]) * 30 for c in range(97, 117)], 16)
    slots = Slots(bounds, 2)
    used = Counter(slots.of(common[0] + str(i).encode(), str(i).encode()) for i in range(1000))
    assert len(used) > 10 and max(used.values()) < 200
    assert {len(b) for b in bounds} == {1, len(common[0])}
    assert separating_prefixes([], 16) == [] and Slots([], 1).of(b"x", b"y") == 0
