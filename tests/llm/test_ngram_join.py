"""Linked documents against a comparison of all pairs."""

import random

import numpy as np
import pytest

from civicflow.llm import ngram_join
from civicflow.llm.components import components
from civicflow.llm.ngram_join import join_sets, link_similar


def shingles(text, size):
    text = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    return {tuple(text[i:i + size]) for i in range(max(1, len(text) - size + 1))} if text else set()


def expected(rows, size, threshold):
    sets = [shingles(t, size) for _, t in rows]
    label, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= threshold * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    least = {}
    for (doc_id, _), x in zip(rows, label):
        if doc_id is not None:
            least[x] = min(least.get(x, doc_id), doc_id)
    return sorted(((d, len(s), n, least.get(x)) for (d, _), s, n, x in zip(rows, sets, links, label)), key=str)


def near_copies(seed, families=8, members=14):
    """Made-up texts in families whose members differ in a few words, some just above and some just below the threshold."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    common = [rng.choice(words) for _ in range(12)]
    rows = []
    for _ in range(families):
        base = [rng.choice(words) for _ in range(rng.choice([3, 15, 60, 120]))] + common * rng.randrange(2)
        for _ in range(members):
            text = list(base)
            for _ in range(rng.randrange(1 + len(base) // 12)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), " ".join(text)))
    rng.shuffle(rows)
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "one two"), (905, "ONE two"),
                   (905, rows[0][1]), (None, rows[1][1]), (None, "nothing like it"), (906, "É a b c"), (907, "é a b c")]


def collected(df):
    return sorted(((r.doc_id, r.n_shingles, r.n_links, r.component_id) for r in df.collect()), key=str)


@pytest.mark.parametrize(("size", "threshold", "seed"), [(4, 85, 1), (3, 60, 2)])
def test_groups_equal_all_pairs(documents, size, threshold, seed):
    rows = near_copies(seed)
    assert collected(link_similar(documents(rows), size, threshold)) == expected(rows, size, threshold)


def test_a_hub_split_into_parts_loses_no_link(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART_TOKENS", 300)
    rows = near_copies(3, families=2, members=40)
    assert collected(link_similar(documents(rows), 4, 85)) == expected(rows, 4, 85)


def test_blocks_of_few_documents_give_the_same_groups():
    from civicflow.llm.words import mix
    rows = near_copies(4)
    sets = [s for s in {frozenset(shingles(t, 4)) for _, t in rows} if s]
    number = {s: i for i, s in enumerate(set().union(*sets))}
    tokens = [mix(np.array([number[s] for s in one], dtype=np.uint64)).view(np.int64) for one in sets]
    label, links = join_sets(np.array([len(t) for t in tokens]), tokens, 85)
    linked = [[100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets]
    assert links.tolist() == [sum(row) - 1 for row in linked] and links.any()
    assert all(label[i] == label[j] for i, row in enumerate(linked) for j, yes in enumerate(row) if yes)


def test_no_documents_and_no_words(documents):
    assert link_similar(documents([])).collect() == []
    assert collected(link_similar(documents([(2, None), (1, "")]))) == [(1, 0, 0, 1), (2, 0, 0, 2)]


def test_components_of_paths_and_stars(spark):
    from civicflow.session import shared_root
    shared_root(spark)
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(-5, 300), (300, -9)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 160)}, -5: -9, 300: -9, -9: -9}


def test_very_long_texts_and_other_columns(spark):
    long = " ".join(f"w{i}" for i in range(60_000))
    rows = [("a", long, 5), ("b", long + " end", 6), ("c", "w1 w2 w3 w4", 7)]
    got = link_similar(spark.createDataFrame(rows, "name string, text string, n_links int"), id_col="name").collect()
    assert {r.name: (r.n_links, r.component_id) for r in got} == {"a": (1, "a"), "b": (1, "a"), "c": (0, "c")}
