"""Remove lines that many documents share, keeping each in one document.

A line's key is the line without blanks at its ends, with A-Z in lower case.

1. Every distinct key of a block of texts sets its bits in two Bloom filters: the
   first holds keys that some block had, the second keys that came again. The
   filters of a large corpus fit no single machine, so they are cut into slices by
   hash, one task for each. A key costs its slice a few bytes, once a block.
2. Only keys found in the second filter, and those that repeat within a block, are
   shuffled with their documents. Counting them exactly sorts out false alarms and
   picks the document that keeps the line.
3. Documents drop the confirmed lines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.repeats import ANSWERED, ASKED, ask, blocks, bucket_count, hashes_of, pack_positions, positions_of
from civicflow.llm.words import mix

BLANKS = " \t\n\x0b\x0c\r"
#: Bytes of a key's hash that a slice of the filters receives.
FINGERPRINT_BYTES = 5
BITS_PER_KEY = 16
PROBES = 3
#: Lines are far fewer than words, so a slice takes the lines of many buckets' text.
BUCKETS_PER_SLICE = 32


def line_key(line: str, least: int) -> bytes | None:
    """128-bit digest of a line's key, or None if the key has fewer than `least` characters."""
    key = line.strip(BLANKS)
    return hashlib.blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= least else None


class SeenFilters:
    """Bloom filters of what was added once at least and twice at least. Values added together are distinct."""

    def __init__(self, expected: int):
        self.once = np.zeros(max(64, BITS_PER_KEY * expected), dtype=bool)
        self.twice = np.zeros_like(self.once)

    def _bits(self, values: np.ndarray) -> np.ndarray:
        return np.stack([mix(values + np.uint64(0x9E3779B97F4A7C15 * i & 0xFFFFFFFFFFFFFFFF)) % np.uint64(len(self.once))
                         for i in range(1, PROBES + 1)])

    def add(self, values: np.ndarray) -> None:
        bits = self._bits(values)
        self.twice[bits[:, self.once[bits].all(axis=0)]] = True
        self.once[bits] = True

    def repeated(self, values: np.ndarray) -> np.ndarray:
        """True for every value added twice, and for a few others."""
        return self.twice[self._bits(values)].all(axis=0)


def _ask_lines(least: int, slices: int):
    """Ask the filters for every distinct key of a block, and remember which texts hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, length in blocks(batch["text"]):
                part = batch.slice(start, length)
                holders: dict[bytes, dict[int, None]] = {}
                for i, text in enumerate(part["text"].to_pylist()):
                    for line in (text or "").split("\n"):
                        if key := line_key(line, least):
                            holders.setdefault(key, {})[i] = None
                keys = list(holders)
                texts = [i for h in holders.values() for i in h]
                held = np.array([len(h) for h in holders.values()], dtype=np.int64)
                memory = pa.record_batch({"id": part["id"].take(pa.array(texts, type=pa.int64())),
                                          "key": pa.array(np.repeat(np.array(keys, dtype=object), held), type=pa.binary()),
                                          "place": np.repeat(np.arange(len(keys)), held)})
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, memory.schema) as writer:
                    writer.write_batch(memory)
                hashes = np.frombuffer(b"".join(keys), dtype=np.uint64)[::2]
                yield ask(block, slices, np.arange(len(keys)), hashes, sink.getvalue().to_pybytes(),
                          np.packbits(held > 1).tobytes(), FINGERPRINT_BYTES)
                block += 1
    return run


def _filter_slice(table: pa.Table) -> pa.Table:
    """Tell each block which of its keys the second filter holds."""
    rows = table.to_pylist()
    asked = [(r["block"], positions_of(r["positions"]), hashes_of(r["hashes"], FINGERPRINT_BYTES)) for r in rows if r["hashes"] is not None]
    seen = SeenFilters(sum(len(p) for _, p, _ in asked))
    for _, _, values in asked:
        seen.add(values)
    out = [(r["block"], None, None, None, r["texts"], r["marks"]) for r in rows if r["hashes"] is None]
    out += [(block, pack_positions(p), None, None, None, None) for block, positions, values in asked if len(p := positions[seen.repeated(values)])]
    names, kinds = [f.split()[0] for f in ANSWERED.split(", ")], [pa.int64(), *[pa.binary()] * 5]
    return pa.table([pa.array(c, type=t) for c, t in zip(zip(*out) if out else [[]] * 6, kinds)], names=names)


def _suspects(table: pa.Table) -> pa.Table:
    """The suspected keys of one block, each with the ids of the texts that hold it."""
    rows = table.to_pylist()
    own = next(r for r in rows if r["texts"] is not None)
    memory = pa.ipc.open_stream(own["texts"]).read_all()
    place = memory["place"].to_numpy()
    again = np.unpackbits(np.frombuffer(own["marks"], dtype=np.uint8)).astype(bool)
    for r in rows:
        if r["positions"] is not None:
            again[positions_of(r["positions"])] = True
    memory, place = memory.filter(pa.array(again[place])), place[again[place]]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    ids = pa.ListArray.from_arrays(pa.array(np.append(first, len(place)), type=pa.int32()), memory["id"].combine_chunks())
    return pa.table({"key": memory["key"].take(pa.array(first)), "ids": ids})


def shared_lines(docs: DataFrame, least: int, min_docs: int, text_col: str, id_col: str) -> DataFrame:
    """(id, keys): the lines that each document must drop, as digests of their keys.

    Up to the last step a key has one row a block, however many documents hold it.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    slices = max(16, bucket_count(texts, "text") // BUCKETS_PER_SLICE)
    answered = texts.mapInArrow(_ask_lines(least, slices), ASKED).groupBy("bucket").applyInArrow(_filter_slice, ANSWERED)
    held = answered.groupBy("block").applyInArrow(_suspects, f"key binary, ids array<{kind}>").checkpoint()
    shared = (held.groupBy("key").agg(F.sum(F.size("ids")).alias("n"), F.max(F.array_max("ids")).alias("keeper"))
              .where(F.col("n") >= min_docs))
    return (held.join(shared, "key").select("key", "keeper", F.explode("ids").alias("id"))
            .where(~F.col("id").eqNullSafe(F.col("keeper"))).groupBy("id").agg(F.collect_set("key").alias("keys")))


def _drop_lines(least: int):
    def drop(text: pa.Array, keys: pa.Array) -> pa.Array:
        kept, lines, dropped = [], [], []
        for t, gone in zip(text.to_pylist(), keys.to_pylist()):
            own = (t or "").split("\n")
            lines.append(len(own))
            if gone:
                gone = set(gone)
                own = [line for line in own if line_key(line, least) not in gone]
                t = "\n".join(own)
            kept.append(t)
            dropped.append(lines[-1] - len(own))
        return pa.StructArray.from_arrays([pa.array(kept, type=pa.string()), pa.array(lines), pa.array(dropped)],
                                          ["text", "n_lines", "n_dropped"])
    return drop


def drop_shared_lines(docs: DataFrame, least: int = 40, min_docs: int = 5, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Documents without the lines that at least `min_docs` documents share.

    Of each such line all occurrences go except those in the document of the largest
    id that holds it. Lines whose key has fewer than `least` characters always stay.
    Returns every row and column of `docs` with the shortened text, n_lines (before)
    and n_dropped; these two replace input columns of the same name. A null text stays
    null and counts as one empty line. Every row counts as a document; rows that share the
    largest id all keep the line, and rows without id come before all others.
    """
    gone = shared_lines(docs, least, min_docs, text_col, id_col).withColumnsRenamed({"id": "__id", "keys": "__keys"})
    rows = docs.drop("n_lines", "n_dropped")
    cut = F.arrow_udf(_drop_lines(least), "text string, n_lines long, n_dropped long")
    rows = rows.join(gone, rows[id_col].eqNullSafe(gone["__id"]), "left").withColumn("__cut", cut(text_col, "__keys"))
    return (rows.withColumns({text_col: F.col("__cut.text"), "n_lines": F.col("__cut.n_lines"), "n_dropped": F.col("__cut.n_dropped")})
            .drop("__id", "__keys", "__cut"))
