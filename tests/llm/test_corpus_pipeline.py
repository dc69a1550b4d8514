"""The stages in order over a small made-up corpus with known junk, copies, repeats and benchmark text."""

import os
import random

import corpus_pipeline
from civicflow.llm.byte_bpe import decode, read_ranks


def test_each_stage_takes_what_it_should(spark, tmp_path):
    rng = random.Random(5)
    sentence = lambda n=12: " ".join("".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(3)) for _ in range(n)).capitalize() + "."
    prose = lambda: "\n".join(" ".join(sentence() for _ in range(3)) for _ in range(3))
    passage, item = sentence(60), sentence(20)
    clean = {i: prose() for i in range(60)}
    junk = {100 + i: " | ".join(sentence(1) for _ in range(80)) for i in range(20)}
    copies = {200: clean[0], 201: clean[1].replace(".", " ", 1)}
    repeats = {300: f"{prose()}\n{passage}", 301: f"{prose()}\n{passage}"}
    dirty = {400: f"{sentence()} {item}", 401: None, 402: ""}
    rows = [(i, t, "en", "s", 0) for i, t in (clean | junk | copies | repeats | dirty).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 100), 0) for i in [*clean, *junk]], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    out = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", decode("token_ids", ranks).cast("string").alias("text"))
    got = {r.doc_id: r.text for r in out.collect()}
    assert {i: got.get(i) for i in clean} == clean
    assert not set(got) & {*junk, *copies, 400}
    assert all(passage not in got[i] and got[i].strip() == repeats[i].split(passage)[0].strip() for i in repeats)


def test_stages_accept_an_empty_table(spark, tmp_path):
    kinds = {"labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}
    for name, schema in kinds.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).collect() == []


def test_one_of_each_group_stays_however_the_files_are_split(spark, tmp_path):
    text = lambda n: " ".join(f"w{n}x{i}" for i in range(30))
    # made-up ids: 7 stands for two unlike texts, and two copies have none
    rows = [(i, text(i)) for i in range(40)] + [(100 + i, text(i)) for i in range(0, 40, 3)] + [(7, text(50)), (None, text(60)), (None, text(60))]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(6, "text").write.parquet(str(tmp_path / "docs"))
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "1g")
        kept = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(str(tmp_path / "docs")), "")
        spark.conf.set(key, "0")
        got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    finally:
        spark.conf.set(key, before)
    assert got == sorted([(i, text(i)) for i in range(40)] + [(7, text(50)), (None, text(60))], key=str)
