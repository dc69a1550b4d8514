"""Repeated passages against a plain count of every window."""

import random
from collections import Counter

from civicflow.llm.queries import documents_without_repeats
from civicflow.llm.substring_dedup import remove_repeated_passages


def expected(rows, window):
    words = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = {i + j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(window)}
        out.append((doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return sorted(out, key=str)


def corpus(seed=7):
    rng = random.Random(seed)
    say = lambda n: " ".join(rng.choice("alpha beta gamma délta ε zeta eta theta".split()) + str(rng.randrange(40)) for _ in range(n))
    passage, other = say(9), say(6)
    rows = [(i, f"{say(rng.randrange(12))}\n{passage if i % 3 else other}  {say(rng.randrange(9))}") for i in range(40)]
    rows += [(40, None), (41, ""), (42, " \t\n"), (43, passage), (43, passage), (44, "a b " * 30), (None, say(20)), (None, rows[3][1]),
             (45, " ".join(["x"] * 9)), (46, say(3000))]
    return rows


def test_removes_exactly_the_words_under_repeated_windows(documents):
    rows = corpus()
    got = remove_repeated_passages(documents(rows), window=5).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_removed, " ".join((r.text or "").encode().decode().split(" "))) for r in got), key=str)
    want = expected(rows, 5)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    normal = lambda t: b" ".join(t.encode().split()).decode()
    assert sorted(normal(g[3]) for g in got) == sorted(w[3] for w in want)


def test_nulls_stay_and_clashing_columns_are_replaced(spark):
    docs = spark.createDataFrame([(1, None, "a", 5), (2, "one two three", "b", 6)], "doc_id long, text string, spans string, key1 int")
    got = {r.doc_id: r for r in remove_repeated_passages(docs, window=2).collect()}
    assert got[1].text is None and got[1].n_words == 0 and got[2].text == "one two three" and got[2].key1 == 6


def test_empty_table(documents):
    assert remove_repeated_passages(documents([]), window=5).collect() == []


def test_digest_of_kept_words(spark, tmp_path):
    import hashlib
    rows = [(1, "a\tb  c"), (2, None), (3, " ".join(map(str, range(50)))), (4, "x " + " ".join(map(str, range(50))))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in documents_without_repeats(spark, str(tmp_path)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert {k: (r.n_words, r.n_removed, r.kept_sha256) for k, r in got.items()} == {
        1: (3, 0, digest("a b c")), 2: (0, 0, digest("")), 3: (50, 50, digest("")), 4: (51, 50, digest("x"))}
