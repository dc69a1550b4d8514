"""Join documents whose word n-gram sets overlap, and name the groups they form.

Two documents link when the Jaccard similarity of their sets of `size`-word
shingles reaches a threshold. The join is exact:

1. Documents with equal sets collapse into one class.
2. One exchange finds the shingles that more than one class holds. A class links
   to others only if enough of its shingles are shared, which drops most classes.
3. Of the rest, linked classes have a shingle in common among the rarest ones of
   both (prefix filter). Classes meet at the hub of such a shingle, the class
   among its holders that shares most.
4. Around each hub a T-occurrence search (DivideSkip) finds the links: short
   inverted lists are merged with a heap (very long merges count in an array
   instead), and classes that occur often enough are looked up in the long lists
   by binary search. Two classes that meet at several hubs are counted at the first.

Links are counted and joined where they are found: what leaves a task is one row for
each class, never a row for each link. A hub with very many classes is split into
pairs of bounded parts, so no task holds more than `PART_TOKENS` shingles twice.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from math import log2

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.components import components
from civicflow.llm.repeats import ASKED, answers, ask, blocks, bucket_count, give_back_memory, hashes_of, positions_of
from civicflow.llm.words import SPACED, mix, split_words, window_hashes, window_starts
from civicflow.session import shared_root

PART_TOKENS = 1 << 21
#: Bytes of a shingle's hash. Sets are compared within small groups, where so many bits never collide.
TOKEN_BYTES = 6
#: Weight of the list lengths in the number of long lists. Whole arrays are merged at once, so merging is
#: cheap next to looking up, and fewer lists count as long than where a heap does all.
LONG_LIST_WEIGHT = 1.0
#: Entries that a heap merges at most.
HEAP_ENTRIES = 64

SETS = "row long, n_shingles long, set long, tokens binary"


def _shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles, ordered by hash: hash, text number and word index; and each text's first word.

    A text of fewer words than `size` is one shingle as a whole.
    """
    words = split_words(column, SPACED, lower=True)
    word_hashes, counts = words.hashes(), words.counts
    at = window_starts(words.first, size)
    places, hashes = [at], [window_hashes(word_hashes, size)[at] if len(at) else at.astype(np.uint64)]
    for short in range(1, size):
        own = words.first[:-1][counts == short]
        if len(own):
            places.append(own)
            hashes.append(mix(window_hashes(word_hashes, short)[own] + np.uint64(short)))
    at, hashes = np.concatenate(places), np.concatenate(hashes)
    order = np.lexsort((at, hashes))
    at, hashes = at[order], hashes[order]
    text = np.searchsorted(words.first, at, side="right") - 1
    once = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[:len(hashes)]
    return hashes[once], text[once], at[once], words.first[:-1]


def _set_digests(hashes: np.ndarray, text: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each text's set of shingles: a sum, so the order doesn't matter."""
    by_text = mix(hashes[np.argsort(text, kind="stable")] ^ np.uint64(0x5851F42D4C957F2D))
    sums = np.append(np.uint64(0), np.cumsum(by_text, dtype=np.uint64))[np.append(0, np.cumsum(counts))]
    return mix(np.diff(sums) + counts.astype(np.uint64)).view(np.int64)


def _ask_shingles(size: int, buckets: int):
    """Ask for every distinct shingle of a block once; texts with a set that the block already has add none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, length in blocks(batch["text"]):
                part = batch.slice(start, length)
                hashes, text, at, first_words = _shingles(part["text"], size)
                counts = np.bincount(text, minlength=length)
                sets = _set_digests(hashes, text, counts)
                first_of_set = np.zeros(length, dtype=bool)
                first_of_set[np.unique(sets, return_index=True)[1]] = True
                mine = first_of_set[text]
                hashes, text, at = hashes[mine], text[mine], at[mine]

                new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
                group = np.cumsum(new) - 1
                several = np.bincount(group, minlength=1)[group] > 1
                by_place = np.argsort(at[new])
                texts = np.stack([part["row"].to_numpy(), counts, sets, first_of_set, first_words])
                marks = np.stack([hashes[several].view(np.int64), at[new][group[several]] << 32 | text[several]])
                yield ask(block, buckets, at[new][by_place], hashes[new][by_place],
                          texts.astype(np.int64).tobytes(), marks.astype(np.int64).tobytes(), TOKEN_BYTES)
                block += 1
        give_back_memory()
    return run


def _shared_shingles(threshold: int):
    """Per text of a block its shared shingles, rarest first, if they are enough for a link.

    How rare a shingle is, is the number of blocks that hold it.
    """
    def joined(parts: list[np.ndarray]) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int64), *parts])

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = next(r for r in rows if r["texts"] is not None)
        row, counts, sets, first_of_set, first_words = np.frombuffer(own["texts"], dtype=np.int64).reshape(5, -1)
        replies = [r for r in rows if r["positions"] is not None]
        at = joined([positions_of(r["positions"]) for r in replies])
        hashes = joined([hashes_of(r["hashes"], TOKEN_BYTES).view(np.int64) for r in replies])
        held = joined([positions_of(r["counts"]) for r in replies])

        # what several texts of this block hold was asked for once, at its first place
        near_hash, near_place = np.frombuffer(own["marks"], dtype=np.int64).reshape(2, -1)
        near_at, near_text = near_place >> 32, near_place & 0xFFFFFFFF
        blocks_with = np.ones(int(max(at.max(initial=0), near_at.max(initial=0))) + 1, dtype=np.int64)
        blocks_with[at] = held
        single = ~np.isin(at, near_at)
        text = np.concatenate([np.searchsorted(first_words, at[single], side="right") - 1, near_text])
        hashes = np.concatenate([hashes[single], near_hash & ((1 << 8 * TOKEN_BYTES) - 1)])
        held = np.concatenate([held[single], blocks_with[near_at]])

        hashes = hashes[np.lexsort((hashes, held, text))]
        ends = np.append(0, np.cumsum(np.bincount(text, minlength=len(counts))))
        enough = (first_of_set > 0) & (counts > 0) & (100 * np.diff(ends) >= threshold * counts)
        tokens = [hashes[a:b].tobytes() if ok else None for a, b, ok in zip(ends, ends[1:], enough)]
        return pa.table({"row": row, "n_shingles": counts, "set": sets, "tokens": pa.array(tokens, type=pa.binary())})
    return merge


def _prefix(threshold: int):
    """The shared shingles among the rarest ones of each class, one of which every linked class also has there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((4, 0), np.int64)]
            for own, n, raw in zip(batch["set"].to_pylist(), batch["n_shingles"].to_pylist(), batch["tokens"].to_pylist()):
                tokens = np.frombuffer(raw, dtype=np.int64)
                unshared = n - len(tokens)
                rare = tokens[:max(0, n - -(-threshold * n // 100) + 1 - unshared)]
                found.append(np.stack([rare, *[np.full(len(rare), x) for x in (own, unshared, len(tokens))]]))
            yield pa.record_batch([pa.array(x) for x in np.hstack(found)], names=["token", "set", "unshared", "length"])
    return run


class InvertedLists:
    """T-occurrence search over the shingle sets of some classes."""

    def __init__(self, sizes: np.ndarray, tokens: list[np.ndarray], threshold: int):
        self.sizes, self.threshold = sizes, threshold
        text = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
        tokens_ = np.concatenate(tokens)
        order = np.argsort(tokens_, kind="stable")
        ranked = tokens_[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        begins = np.append(np.flatnonzero(new), len(ranked))
        number = np.empty(len(ranked), dtype=np.int64)
        number[order] = np.cumsum(new) - 1
        self.lists = np.split(text[order], begins[1:-1])
        self.lengths = np.diff(begins)
        self.own = np.split(number, np.cumsum([len(t) for t in tokens])[:-1])

    def _merge(self, lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Classes in the lists, ascending, and how many lists hold each."""
        if sum(map(len, lists)) <= HEAP_ENTRIES:
            found = [(y, sum(1 for _ in same)) for y, same in groupby(heapq.merge(*(x.tolist() for x in lists)))]
            return np.array([y for y, _ in found], dtype=np.int64), np.array([n for _, n in found], dtype=np.int64)
        counts = np.bincount(np.concatenate(lists), minlength=len(self.sizes))
        found = np.flatnonzero(counts)
        return found, counts[found]

    def linked(self, x: int) -> np.ndarray:
        """Classes whose similarity with class x reaches the threshold."""
        numbers = self.own[x]
        numbers = numbers[self.lengths[numbers] > 1]
        need = -(-self.threshold * int(self.sizes[x]) // 100)
        if len(numbers) < need:
            return np.zeros(0, dtype=np.int64)
        numbers = numbers[np.argsort(self.lengths[numbers], kind="stable")]
        longest = int(self.lengths[numbers[-1]])
        n_long = min(need - 1, int(need / (LONG_LIST_WEIGHT * log2(longest) + 1)))
        lists = [self.lists[i] for i in numbers]
        found, counts = self._merge(lists[:len(lists) - n_long])
        # overlap o links the two if 100 o >= threshold (|x| + |y| - o)
        enough = -(-self.threshold * (self.sizes[x] + self.sizes[found]) // (100 + self.threshold))
        for left, holders in zip(range(n_long, 0, -1), lists[len(lists) - n_long:]):
            open_ = counts + left >= enough
            found, counts, enough = found[open_], counts[open_], enough[open_]
            if not len(found):
                break
            counts = counts + (holders[np.minimum(np.searchsorted(holders, found), len(holders) - 1)] == found)
        return found[(counts >= enough) & (found != x)]


def join_sets(sizes: np.ndarray, tokens: list[np.ndarray], threshold: int, weights: np.ndarray | None = None,
              parts: np.ndarray | None = None, met: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each set the least number of its connected component, and the weight of its links.

    With `parts`, only sets of different parts link. `met` lists for each set the
    earlier places where it was compared; sets that met before don't count again.
    """
    lists = InvertedLists(sizes, tokens, threshold)
    weights = np.ones(len(sizes), dtype=np.int64) if weights is None else weights
    label, links = np.arange(len(sizes)), np.zeros(len(sizes), dtype=np.int64)
    places: dict[int, list[int]] = {}
    for x, own in enumerate(met or ()):
        for place in own.tolist():
            places.setdefault(place, []).append(x)
    there = {place: np.array(x) for place, x in places.items()}
    for x in range(len(sizes)):
        found = lists.linked(x)
        if parts is not None:
            found = found[parts[found] != parts[x]]
        if not len(found):
            continue
        joined = np.unique(label[np.append(found, x)])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
        if met and len(met[x]):
            found = np.setdiff1d(found, np.concatenate([there[place] for place in met[x].tolist()]))
        links[x] = weights[found].sum()
    return label, links


def _join_group(threshold: int):
    def join(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table["set"].to_numpy(), return_index=True)
        rows = table.take(pa.array(first))
        hub, low, high = (rows[c][0].as_py() for c in ("hub", "low", "high"))
        tokens, hubs = ([np.frombuffer(x, dtype=np.int64) for x in rows["tokens"].to_pylist()], [np.array(x) for x in rows["hubs"].to_pylist()])
        label, links = join_sets(rows["n_shingles"].to_numpy(), tokens, threshold, rows["copies"].to_numpy(),
                                 rows["part"].to_numpy() if low != high else None, [h[h < hub] for h in hubs])
        told = (label != np.arange(len(nodes))) | (links > 0)
        return pa.table({"a": nodes[told], "b": nodes[label[told]], "links": links[told]})
    return join


def shingle_sets(docs: DataFrame, size: int, threshold: int, text_col: str, row_col: str) -> DataFrame:
    """Per document the size and 64-bit digest of its set; shared shingles for one document of each set that can link."""
    texts = docs.select(F.col(text_col).alias("text"), F.col(row_col).alias("row"))
    asked = texts.mapInArrow(_ask_shingles(size, bucket_count(texts, "text")), ASKED)
    return answers(asked, counted=True, width=TOKEN_BYTES).groupBy("block").applyInArrow(_shared_shingles(threshold), SETS)


def set_links(sets: DataFrame, threshold: int) -> DataFrame:
    """Rows (a, b, links) of set digests: the pairs connect all linked sets, and the sum of `links` over a set is the
    number of documents with other sets that it links to. No row stands for every link."""
    able = sets.where("tokens is not null")
    postings = able.mapInArrow(_prefix(threshold), "token long, set long, unshared long, length long")
    hubs = (postings.groupBy("token").agg(F.min(F.struct("unshared", "set"))["set"].alias("hub"), F.min("set").alias("a"), F.max("set").alias("b"))
            .where("a < b").select("token", "hub"))
    members = postings.join(hubs, "token").select("hub", "set", "length").distinct().checkpoint()
    sizes = members.groupBy("hub").agg(F.ceil(F.sum("length") / PART_TOKENS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    met = (members.join(sizes, "hub").withColumn("part", part)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("hub", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "set"))
    tokens = (able.groupBy("set").agg(F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"))
              .join(sets.groupBy("set").agg(F.count("*").alias("copies")), "set")
              .join(members.groupBy("set").agg(F.collect_list("hub").alias("hubs")), "set"))
    return met.join(tokens, "set").groupBy("hub", "low", "high").applyInArrow(_join_group(threshold), "a long, b long, links long")


def link_similar(docs: DataFrame, size: int = 5, threshold: int = 80, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Group documents that are linked, directly or through others.

    `threshold` is the least Jaccard similarity in percent. Returns every row of
    `docs` with n_shingles, n_links, the number of other documents that it links to
    directly, component_id, the smallest id of its group (null ids count only where a
    group has no other), and group_key, which tells groups apart even if ids repeat
    (null for a text without words); these replace input columns of the same name. A text of fewer than `size` words is one shingle; an empty or
    null text has none, links with nothing and is its own group.
    """
    shared_root(docs.sparkSession)
    rows = docs.drop("n_shingles", "n_links", "component_id", "group_key").withColumn("__row", F.xxhash64(text_col))
    sets = shingle_sets(rows, size, threshold, text_col, "__row").checkpoint()
    links = set_links(sets, threshold).checkpoint()
    others = links.groupBy(F.col("a").alias("__set")).agg(F.sum("links").alias("__others"))
    copies = sets.groupBy(F.col("set").alias("__set")).agg((F.count("*") - 1).alias("__copies"))
    n_links = F.when(F.col("n_shingles") > 0, F.col("__copies") + F.coalesce("__others", F.lit(0))).otherwise(0)
    set_of = (sets.groupBy("row").agg(F.first("n_shingles").alias("n_shingles"), F.first("set").alias("__set"))
              .join(components(links).withColumnsRenamed({"node": "__set", "component": "__group"}), "__set", "left")
              .join(copies, "__set").join(others, "__set", "left")
              .select(F.col("row").alias("__row"), "n_shingles", n_links.cast("long").alias("n_links"), F.coalesce("__group", "__set").alias("__group")))
    # everything up to here is about ids and hashes; the documents themselves are joined once
    least = (rows.select("__row", id_col).join(set_of, "__row").groupBy("__group").agg(F.min(id_col).alias("__least")))
    labels = set_of.join(least, "__group").select("__row", "n_shingles", "n_links", "__least", F.when(F.col("n_shingles") > 0, F.col("__group")).alias("group_key"))
    return (rows.join(labels, "__row")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("__least")).otherwise(F.col(id_col)))
            .drop("__row", "__least"))
