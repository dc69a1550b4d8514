"""Benchmark passages against a plain search for every window."""

import re

from civicflow.llm import decontamination
from civicflow.llm.decontamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def expected(docs, items, window, percent=5):
    owners = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            owners.setdefault(tuple(w[i:i + window]), set()).add(str(item_id))
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in owners}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in owners:
                    hit.update(range(i, i + size))
                    found |= owners[tuple(w[i:i + size])]
        out.append((doc_id, len(w), len(hit), sorted(found), bool(hit) and 100 * len(hit) >= percent * len(w)))
    return sorted(out, key=str)


ITEMS = [(1, "What is the capital of the kingdom of Élan, and who rules it now?"), (2, "one two three four five six seven eight nine ten"),
         (3, "Yes!"), (4, None), (5, " ... "), (6, "four five six seven eight nine ten eleven"), (7, "the the the the the the"), (2, "und nun")]
DOCS = [(10, "x " * 30 + "is the CAPITAL of the kingdom -- of Élan and who rules"), (11, "is the capital of the kingdom of élan and who"),
        (12, None), (13, ""), (14, "yes"), (15, "no no yes no"), (16, "three four five six seven eight nine ten eleven twelve"),
        (17, "the " * 40), (18, "four five six seven eight"), (18, "four five six seven eight nine"), (None, "und nun und nun"),
        (19, "one two three four five six"), (19, "one two three four five six"), (20, "y" * 5000), (21, "a b c " * 3000 + "und, nun")]


def collected(df):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in df.collect()), key=str)


def test_hits_equal_a_plain_search(spark, documents, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for window in (6, 13):
        assert collected(find_benchmark_passages(documents(DOCS), items, window)) == expected(DOCS, ITEMS, window)
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    for window, bit_rows in ((6, 1 << 20), (13, 1 << 20), (6, 1)):
        monkeypatch.setattr(decontamination, "BIT_ROWS", bit_rows)
        assert collected(find_benchmark_passages(documents(DOCS), items, window)) == expected(DOCS, ITEMS, window)


def test_texts_are_cut_into_words_once(documents, capsys):
    texts = documents(DOCS).select(decontamination.words_of("text").alias("text_words"))
    places = decontamination.word_places(texts)
    assert places.count() == sum(len(words(text)) for _, text in DOCS)
    places.explain()
    assert capsys.readouterr().out.count("split(") == 1


def test_documents_are_not_shuffled_for_few_hits(spark, documents, tmp_path, capsys):
    documents(DOCS).write.parquet(f"{tmp_path}/documents")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    find_benchmark_passages(spark.read.parquet(f"{tmp_path}/documents"), items).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_empty_tables_and_clashing_columns(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_benchmark_passages(documents([]), items).collect() == []
    assert collected(find_benchmark_passages(documents(DOCS), items.limit(0))) == expected(DOCS, [], 13)
    docs = spark.createDataFrame([(1, "yes", "mine", 2.5)], "doc_id long, text string, words string, n_hit double")
    row = find_benchmark_passages(docs, items).first()
    assert (row.words, row.n_hit, row.contaminated) == ("mine", 1, True)
