"""Shared lines against a plain count over all documents."""

import random
from collections import defaultdict

import numpy as np

from civicflow.llm import repeats
from civicflow.llm.line_dedup import SeenFilters, drop_shared_lines

LONG = "This sentence is long enough to be compared with others."


def plain(rows, least, min_docs):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    held = defaultdict(list)
    order = lambda i: (i is not None, i)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            held[k].append(order(i))
    gone = lambda i, k: len(k) >= least and len(held[k]) >= min_docs and order(i) != max(held[k])
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not gone(i, key(x))]
        out.append((i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def check(docs, rows, least=40, min_docs=5):
    got = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(docs, least, min_docs).collect()]
    assert sorted(got, key=repr) == sorted(plain(rows, least, min_docs), key=repr)


def test_random_documents(documents, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 300)
    rng = random.Random(4)
    lines = ["", " ", "ab", "AB ", "\tÄb c\r", "äb c", "x" * 12, "Zeile " * 4, *(f"line {i}" * 2 for i in range(30))]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for i in range(150)]
    check(documents(rows), rows, least=4, min_docs=3)


def test_odd_rows(documents):
    rows = [(i, f"{LONG}\nonly {i}") for i in range(5)] + [(5, None), (6, ""), (None, f"  {LONG.upper()}\t\n{LONG}"), (4, LONG), (4, LONG),
            (9, "\n\n"), (10, "word " * 60_000 + "\n" + LONG)]
    check(documents(rows), rows)
    check(documents([]), [])


def test_lines_of_four_documents_stay(documents):
    rows = [(i, LONG) for i in range(4)]
    check(documents(rows), rows)


def test_other_columns_stay_and_clashing_ones_are_replaced(spark):
    docs = spark.createDataFrame([(str(i), LONG, i, "x") for i in range(6)], "name string, body string, n_dropped int, id string")
    got = drop_shared_lines(docs, text_col="body", id_col="name").collect()
    assert sorted((r.name, r.body, r.n_dropped, r.id) for r in got) == [*((str(i), "", 1, "x") for i in range(5)), ("5", LONG, 0, "x")]


def test_filters_miss_no_repeat():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 40, 3000).astype(np.uint64)
    seen = SeenFilters(4000)
    for part in (values[:2000], values[2000:], values[:1000]):
        seen.add(part)
    assert seen.repeated(values[:1000]).all()
    assert seen.repeated(values[1000:]).mean() < 0.05
