"""Jobs over the folder that holds the document tables: each applies one operator to its whole table.

The operators return texts, spans and ids; where a job reports digests of them,
it derives them here.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import byte_bpe, quality_crf
from civicflow.llm.chat_format import format_turns, read_segment, unescape
from civicflow.llm.decontamination import find_benchmark_passages
from civicflow.llm.filter_audit import audit_filters
from civicflow.llm.hard_negatives import mine_hard_negatives
from civicflow.llm.html_text import extract_main_text
from civicflow.llm.license_scan import scan_licenses
from civicflow.llm.line_cleaning import clean_lines
from civicflow.llm.line_dedup import drop_shared_lines
from civicflow.llm.ngram_join import link_similar
from civicflow.llm.sharding import shuffle_into_shards
from civicflow.llm.substring_dedup import remove_repeated_passages


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _words_sha256(text: pa.Array) -> pa.Array:
    """Digest of each text's words joined by one space."""
    return pa.array([hashlib.sha256(b" ".join((t or "").encode().split())).hexdigest() for t in text.to_pylist()], type=pa.string())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as parts of repeated 35-word windows, and a digest of the words kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = remove_repeated_passages(docs, window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.arrow_udf(_words_sha256, "string")("text").alias("kept_sha256"), "spans")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return link_similar(docs, size=4, threshold=85).select("doc_id", "n_shingles", "component_id", "n_links")


def _ids_sha256(ids: pa.Array) -> pa.Array:
    """Digest of each list of ids as little-endian unsigned 32-bit integers."""
    ends = ids.offsets.to_numpy()
    raw = memoryview(ids.values.to_numpy().astype("<u4").view(np.uint8))
    return pa.array([hashlib.sha256(raw[4 * a:4 * b]).hexdigest() for a, b in zip(ends, ends[1:])], type=pa.string())


def document_tokens(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token counts of the documents, with digests of their ids and of the bytes these decode to."""
    ranks = byte_bpe.read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, folder, "documents").select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.arrow_udf(_ids_sha256, "string")("ids").alias("ids_sha256"),
                       F.sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    pages = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is kept once bad lines are gone."""
    docs = clean_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                       "n_lines_removed")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside 13-word windows of benchmark items, and which items those are."""
    docs = find_benchmark_passages(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return docs.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or contains."""
    docs = read_table(spark, folder, "documents").select("doc_id", scan_licenses("text").alias("found")).select("doc_id", "found.*")
    return docs.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


CONVERSATION = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of each conversation, read from its sorted segments one at a time."""
    def row() -> dict:
        return {"conv_id": current, "n_turns": turns, "turns_sha256": all_text.hexdigest(), "loss_chars": learned_chars,
                "loss_sha256": learned.hexdigest(), "formatted_chars": chars}

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names])
    started = False
    for batch in batches:
        done = []
        for conversation, segment, start, end in zip(*(batch[c].to_pylist() for c in ("conversation", "segment", "loss_start", "loss_end"))):
            if not started or conversation != current:
                if started:
                    done.append(row())
                started, current, turns, chars, learned_chars, all_text, learned = True, conversation, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            if segment is None:
                continue
            role, text = read_segment(segment)
            turns += 1
            chars += len(segment)
            all_text.update(f"{role}\n{text}\n".encode())
            if start is not None:
                loss = unescape(segment[start:end])
                learned_chars += len(loss)
                learned.update(loss.encode())
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if started:
        yield pa.RecordBatch.from_pylist([row()], schema=schema)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and report, read back from the result, their turns, learned text and length.

    Conversations whose rows have no known layout are reported with no turns.
    """
    order = ["conversation", "order", "position", "segment"]
    segments = format_turns(conversations).repartition("conversation").sortWithinPartitions(*order)
    return segments.mapInArrow(_read_back, CONVERSATION)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = quality_crf.train_on(docs, read_table(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_crf.quality("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality_crf.GOOD).cast("int")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards of equal row counts, with the size and checksum of each text there."""
    docs = shuffle_into_shards(read_table(spark, folder, "documents").select("doc_id", "text"), 24)
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", (F.octet_length(raw) + 8).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
                       F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, those dropped because five documents or more share them, and a digest of the text left."""
    docs = drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language's documents, at every step of every order."""
    report = audit_filters(read_table(spark, folder, "documents").select("doc_id", "text", "lang"), read_table(spark, folder, "labels"))
    return report.select("part", "filter_order", F.col("step").cast("int"), "kept", "removed", "redundant", "unique_fails",
                         "good_lost", "toxic_lost", "shapley")


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth vector: three for each of its five best positives."""
    found = mine_hard_negatives(embeddings, F.col("vec_id") % 50 == 0)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
