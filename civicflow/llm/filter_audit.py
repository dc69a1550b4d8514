"""Audit how text filters interact: what each removes, alone and after others.

Five filters mark documents: A for few words, B for repeated words, C for capitals,
D for symbols and E for a text that a document of a smaller id also has.

Copies are found by whole texts. Texts are cut into ranges by short prefixes, which
are made as long as a sample needs to tell neighbours apart; a prefix that holds
the texts of several ranges is spread over them by hash. Each range enters its
texts in a compressed trie whose ends know the ids that stop there. A task sends a
text only the first time it reads it, or when it meets a smaller id, so a text that
a third of all documents share costs a few rows a task.

From then on a document is the set of filters it fails. These sets are counted, and
the counts alone give the outcome of every order of the filters.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import permutations
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Text that one trie takes, in bytes.
RANGE_BYTES = 8 << 20
#: Ranges that prefixes tell apart at most; each is cut further by hash in larger corpora.
PREFIX_RANGES = 2048
SAMPLED_PER_RANGE = 8
PREFIX_CHARS = 256
FILTERS = "ABCDE"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = re.compile(rb"[#$%&*|]")

ROUTED = "slot long, text binary, id {kind}, part string, fails string"
MARKED = "id {kind}, part string, fails string"


def failed_filters(text: str) -> str:
    """The filters A to D that a text fails: under 200 words, under half of the words distinct, over 3 % capitals, any symbol."""
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return "".join(name for name, fails in (
        ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
        ("C", 100 * capitals > 3 * len(text)), ("D", SYMBOLS.search(raw) is not None)) if fails)


def separating_prefixes(texts: list[bytes], ranges: int) -> list[bytes]:
    """Bounds of about equally many sampled texts, each as short as still tells it from the text before."""
    texts = sorted(texts)
    bounds = []
    for i in range(1, ranges):
        k = i * len(texts) // ranges
        if k:
            before, text = texts[k - 1], texts[k]
            differ = 0 if before != text else len(text)
            while before[:differ] == text[:differ] and differ < len(text):
                differ += 1
            bounds.append(text[:differ])
    return sorted(bounds)


class Slots:
    """The slot of each text: its range of prefixes, and a share of that range by hash."""

    def __init__(self, bounds: list[bytes], shares: int):
        self.bounds, self.shares = bounds, shares

    def of(self, text: bytes, digest: bytes) -> int:
        value, last = crc32(digest), bisect_right(self.bounds, text)
        first = bisect_left(self.bounds, self.bounds[last - 1]) + 1 if last else 0
        return (first + value % (last - first + 1)) * self.shares + (value >> 16) % self.shares


class TextTrie:
    """Compressed trie of whole texts. Each end keeps what was entered there."""

    def __init__(self):
        self.root = [b"", {}, []]

    def enter(self, text: bytes) -> list:
        """The list kept at the end of `text`."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, []]
                return child[2]
            label = child[0]
            if not text.startswith(label, at):
                low, high = 1, min(len(label), len(text) - at)
                while low < high:  # the longest common prefix of label and text
                    middle = (low + high + 1) // 2
                    low, high = (middle, high) if text.startswith(label[:middle], at) else (low, middle - 1)
                upper = [label[:low], {label[low]: child}, []]
                child[0] = label[low:]
                node[1][text[at]] = child = upper
            node, at = child, at + len(child[0])
        return node[2]

    def ends(self) -> Iterator[list]:
        """What every end keeps, in no given order."""
        waiting = [self.root]
        while waiting:
            _, children, kept = waiting.pop()
            waiting += children.values()
            if kept:
                yield kept


def _ordered(value) -> tuple:
    return value is not None, value


def _route(slots: Slots):
    """Measure every text, and send it on unless this task has sent it with an id as small."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[bytes, tuple] = {}
        for batch in batches:
            ids = batch["id"].to_pylist()
            texts = [t or "" for t in batch["text"].to_pylist()]
            digests = [hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts]
            here: dict[bytes, tuple] = {}
            for digest, i in zip(digests, map(_ordered, ids)):
                here[digest] = min(i, here.get(digest, i))
            slot, sent, fails = [], [], []
            for text, digest, i in zip(texts, digests, map(_ordered, ids)):
                copy = i > min(here[digest], least.get(digest, i))
                raw = None if copy else text.encode()
                slot.append(crc32(repr(i).encode()) if copy else slots.of(raw, digest))
                sent.append(raw)
                fails.append(failed_filters(text) + "E" * copy)
            for digest, i in here.items():
                least[digest] = min(i, least.get(digest, i))
            yield pa.record_batch({"slot": pa.array(slot, type=pa.int64()), "text": pa.array(sent, type=pa.binary()),
                                   "id": batch["id"], "part": batch["part"], "fails": pa.array(fails, type=pa.string())})
    return run


def _mark_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Enter one range's texts in a trie, then mark all documents at an end but that of the smallest id."""
    trie = TextTrie()
    for batch in batches:
        known = pc.is_null(batch["text"])
        yield batch.filter(known).select(["id", "part", "fails"])
        rest = batch.filter(pc.invert(known))
        for text, *row in zip(*(rest[c].to_pylist() for c in ("text", "id", "part", "fails"))):
            trie.enter(text).append(row)
    marked = []
    for kept in trie.ends():
        least = min(_ordered(i) for i, _, _ in kept)
        marked += [(i, part, fails + "E" * (_ordered(i) > least)) for i, part, fails in kept]
    if marked:
        kinds = [batch.schema.field(c).type for c in ("id", "part", "fails")]
        yield pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*marked), kinds)], names=["id", "part", "fails"])


def document_failures(docs: DataFrame, part_col: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id, part, fails): the letters of the filters that each document fails, for every row of `docs`.

    A null text or part counts as empty. Rows without id come before all others; of
    equal texts with equal ids none is a copy of the other.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    total, rows = texts.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0)), F.count("*")).first()
    wanted = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_BYTES))
    ranges = min(wanted, PREFIX_RANGES)
    sample = texts.sample(min(1.0, SAMPLED_PER_RANGE * ranges / max(rows, 1)), seed=1).select(F.left("text", F.lit(PREFIX_CHARS)))
    bounds = separating_prefixes([(t or "").encode() for t, in sample.collect()], ranges)
    routed = texts.mapInArrow(_route(Slots(bounds, -(-wanted // ranges))), ROUTED.format(kind=kind))
    return routed.groupBy("slot").applyInArrow(_mark_copies, MARKED.format(kind=kind))


def audit_orders(counted: DataFrame) -> DataFrame:
    """What each filter does at every step of all 120 orders.

    `counted` has the number `n` of documents for each `part`, `fails` (letters of the
    failed filters), `good` and `toxic`. Returns a row for every part, filter_order and
    step with long counts: kept after the step, removed by it, redundant (failing, but
    removed earlier), unique_fails (failing no other filter), good_lost, toxic_lost, and
    shapley: what the step's filter removes, summed over all orders.
    """
    orders = F.lit(" ".join(map("".join, permutations(FILTERS))))
    steps = (counted.withColumn("filter_order", F.explode(F.split(orders, " ")))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumns({"filter": F.expr("substring(filter_order, step, 1)"), "earlier": F.expr("left(filter_order, step - 1)")})
             .withColumns({"failing": F.expr("contains(fails, filter)"), "gone": F.expr("translate(earlier, fails, '') <> earlier")}))
    removed = F.expr("failing and not gone")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    report = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(F.expr("not failing and not gone")).alias("kept"), total(removed).alias("removed"),
        total(F.expr("failing and gone")).alias("redundant"), total(F.expr("fails = filter")).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"), total(removed & F.col("toxic")).alias("toxic_lost"))
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return report.withColumn("shapley", shapley.cast("long")).drop("filter")


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "lang", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The report of `audit_orders` for every value of a column of `docs`, null counting as an empty string.

    `labels` has the id column, quality and toxic (1: good, toxic). Documents without
    a label are neither; of several labels of one document the largest count. Without
    documents the report is empty.
    """
    marks = labels.groupBy(F.col(id_col).alias("id")).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    counted = (document_failures(docs, part_col, text_col, id_col).join(marks, "id", "left").fillna(False, ["good", "toxic"])
               .groupBy("part", "fails", "good", "toxic").agg(F.count("*").alias("n")))
    return audit_orders(counted)
