"""Prepare a corpus of documents for training: the stages in order, and a run of all of them.

Each stage takes the documents that the stage before it kept, and the folder of
the tables. A stage's result is written as Parquet and read again, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import byte_bpe, quality_crf
from civicflow.llm.decontamination import find_benchmark_passages
from civicflow.llm.ngram_join import link_similar
from civicflow.llm.queries import read_table
from civicflow.llm.substring_dedup import remove_repeated_passages
from civicflow.session import new_work_dir


#: Row ids (8 bytes each) that are sent to every executor at most.
BROADCAST_ROWS = 2_000_000


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model calls good."""
    model = quality_crf.train_on(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_crf.quality("text", model) >= quality_crf.GOOD)


def with_row_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents with `__id`, made of a row's file and its place there, so that every read gives the same.

    Documents that don't come from Parquet files are written as such first.
    """
    try:
        file = docs.metadataColumn("_metadata")
        return docs.withColumn("__id", F.xxhash64(file["file_path"], file["row_index"]))
    except AnalysisException:
        path = new_work_dir(spark, "corpus-rows")
        docs.write.parquet(path)
        return with_row_ids(spark, spark.read.parquet(path))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: that of the least id. Documents without words stay.

    Only row ids of the copies are looked up in the documents, so their texts
    aren't shuffled while the list of copies is small enough to broadcast.
    """
    rows = with_row_ids(spark, docs)
    grouped = link_similar(rows, size=5, threshold=80).where("n_shingles > 0").select("__id", "doc_id", "group_key")
    first = grouped.groupBy("group_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__id"))["__id"].alias("__id"))
    copies = grouped.join(first, "__id", "left_anti").select("__id").checkpoint()
    if copies.count() <= BROADCAST_ROWS:
        copies = F.broadcast(copies)
    return rows.join(copies, "__id", "left_anti").drop("__id")


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur elsewhere; those with nothing left go."""
    return remove_repeated_passages(docs, window=35).where(r"n_removed = 0 or n_words > n_removed").select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    return find_benchmark_passages(docs, read_table(spark, folder, "benchmark")).where("not contaminated").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' ids with their token ids."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", byte_bpe.encode("text", ranks).alias("token_ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate join", keep_one_of_each_group),
    ("substring dedup", remove_repeats),
    ("benchmark decontamination", keep_uncontaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = new_work_dir(spark, f"corpus-stage{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
