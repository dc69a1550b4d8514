"""Remove passages that occur more than once in a corpus.

Every window of `window` consecutive words gets a rolling (Rabin-Karp) hash.
Windows whose hash starts anywhere else in the corpus, the same text included,
are repeated; overlapping repeated windows merge into maximal spans, and the
words under a span are removed. All occurrences go, the first one too, and
windows are judged on the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.repeats import ASKED, answers, ask, blocks, bucket_count, give_back_memory, positions_of, tidy
from civicflow.llm.words import split_words, window_hashes, window_starts

SPANS = "key1 long, key2 long, n_words long, n_removed long, spans array<struct<start: int, end: int>>"


def _ask_windows(window: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, length in blocks(batch["text"]):
                part = batch.slice(start, length)
                words = split_words(part["text"])
                at = window_starts(words.first, window)
                hashes = window_hashes(words.hashes(), window)[at] if len(at) else np.zeros(0, np.uint64)
                order = np.argsort(hashes, kind="stable")
                ranked = hashes[order]
                new = np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]
                again = ~new
                again[:-1] |= ~new[1:]
                marks = np.zeros(len(words.starts), dtype=bool)
                marks[at[order[again]]] = True
                sent = np.zeros(len(at), dtype=bool)
                sent[order[new]] = True
                texts = np.stack([part["key1"].to_numpy(), part["key2"].to_numpy(), words.counts])
                yield ask(block, buckets, at[sent], hashes[sent], texts.astype(np.int64).tobytes(), np.packbits(marks).tobytes())
                block += 1
        give_back_memory()
    return run


def _merge_windows(window: int):
    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = next(r for r in rows if r["texts"] is not None)
        keys1, keys2, counts = np.frombuffer(own["texts"], dtype=np.int64).reshape(3, -1)
        first = np.append(0, np.cumsum(counts))
        starts = np.unpackbits(np.frombuffer(own["marks"], dtype=np.uint8), count=int(first[-1])).astype(bool)
        for r in rows:
            if r["positions"] is not None:
                starts[positions_of(r["positions"])] = True
        change = np.zeros(len(starts) + 1, dtype=np.int32)
        at = np.flatnonzero(starts)
        change[at] += 1
        change[at + window] -= 1
        covered = np.cumsum(change)[:-1] > 0
        opens = np.zeros(len(covered) + 1, dtype=bool)
        opens[first] = True
        begins = np.flatnonzero(covered & (opens[:-1] | ~np.append(False, covered[:-1])))
        ends = np.flatnonzero(covered & (opens[1:] | ~np.append(covered[1:], False))) + 1
        text = np.searchsorted(first, begins, side="right") - 1
        per_text = np.bincount(text, minlength=len(counts))
        spans = pa.StructArray.from_arrays([pa.array(x - first[text], type=pa.int32()) for x in (begins, ends)], ["start", "end"])
        return pa.table({"key1": keys1, "key2": keys2, "n_words": counts,
                         "n_removed": np.diff(np.append(0, np.cumsum(covered, dtype=np.int64))[first]),
                         "spans": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_text)), type=pa.int32()), spans)})
    return merge


def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the words under its spans; what stands between kept words stays."""
    out = text.to_pylist()
    hit = [i for i, s in enumerate(spans.to_pylist()) if s]
    for i in hit:
        words = split_words(text.slice(i, 1))
        raw, end, kept = words.data.tobytes(), 0, []
        for span in spans[i].as_py():
            kept.append(raw[end:words.starts[span["start"]]])
            end = words.ends[span["end"] - 1]
        out[i] = b"".join([*kept, raw[end:]]).decode()
    return pa.array(out, type=pa.string())


def repeated_spans(docs: DataFrame, window: int = 35, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Word spans of each text that repeated windows cover: key1 and key2 (see `text_keys`), n_words, n_removed, spans."""
    texts = docs.select(F.col(text_col).alias("text"), *text_keys(id_col, text_col))
    asked = texts.mapInArrow(_ask_windows(window, bucket_count(texts, "text")),
                             ASKED)
    return answers(asked).groupBy("block").applyInArrow(tidy(_merge_windows(window)), SPANS)


def text_keys(id_col: str, text_col: str) -> list:
    """Two 64-bit hashes of id and text, which identify a row even where ids are null or repeated."""
    return [F.xxhash64(id_col, text_col).alias("key1"), F.xxhash64(text_col, id_col, F.lit(1)).alias("key2")]


def remove_repeated_passages(docs: DataFrame, window: int = 35, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Documents without their repeated passages.

    Returns every row and column of `docs` with the shortened text, and n_words
    and n_removed (words before, and removed) and spans (removed word ranges,
    end excluded). Added columns replace input columns of the same name. A null
    text stays null with 0 words; a text shorter than the window stays as it is.
    Equal rows repeat each other, so they lose every full window.
    """
    found = (repeated_spans(docs, window, text_col, id_col).groupBy("key1", "key2")
             .agg(*[F.first(c).alias(c) for c in ("n_words", "n_removed", "spans")])
             .withColumnsRenamed({"key1": "__key1", "key2": "__key2"}))
    rows = docs.drop("n_words", "n_removed", "spans").withColumns(dict(zip(("__key1", "__key2"), text_keys(id_col, text_col))))
    cut = F.arrow_udf(_cut, "string")
    return (rows.join(found, ["__key1", "__key2"], "left").drop("__key1", "__key2")
            .withColumn(text_col, cut(text_col, "spans")))
