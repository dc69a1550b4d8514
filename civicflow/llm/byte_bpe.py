"""Byte-level BPE: texts to token ids and back, many pieces at a time.

A text is split into pieces (words with the space before them, numbers, runs of
marks, white space), and each distinct piece is encoded once. Pieces of similar
length share one padded matrix of token ids, one piece per row. In each round
every row merges its leftmost pair of least rank, found in a hash table of pairs;
rows close the gap, and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.llm.repeats import blocks, give_back_memory
from civicflow.llm.words import mix, text_bytes, window_totals

NOTHING = np.int32(2**31 - 1)
#: Longer pieces are merged one by one with a heap: their rows would make a matrix mostly padding.
LONGEST_ROW = 256
ROWS_AT_ONCE = 1 << 14
#: Bytes of text encoded at a time. The working arrays take about 50 times as much.
TEXT_BYTES = 1 << 20
#: Distinct pieces a worker remembers between blocks.
REMEMBERED = 600_000

OTHER, SPACE, LETTER, NUMBER = range(4)
#: The characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


class HashTable:
    """Open-addressing table from 64-bit keys (not negative) to 32-bit values."""

    def __init__(self, size: int):
        bits = max(4, int(np.ceil(np.log2(size * 3 + 1))))
        self.shift, self.mask, self.used = np.uint64(64 - bits), np.int64((1 << bits) - 1), 0
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.values = np.full(1 << bits, NOTHING, dtype=np.int32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that the table doesn't hold yet."""
        self.used += len(keys)
        slot = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] < 0)
            placed = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[placed]], self.values[slot[placed]] = keys[placed], values[placed]
            rest = np.ones(len(keys), dtype=bool)
            rest[placed] = False
            keys, values, slot = keys[rest], values[rest], (slot[rest] + 1) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or NOTHING."""
        slot = self._slot(keys)
        there = self.keys[slot]
        out = np.where(there == keys, self.values[slot], NOTHING)
        open_ = np.flatnonzero((there != keys) & (there >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            there = self.keys[slot[open_]]
            found = there == keys[open_]
            out[open_[found]] = self.values[slot[open_[found]]]
            open_ = open_[~found & (there >= 0)]
        return out


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of many ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every Unicode character."""
    kinds = np.fromiter(({"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), dtype=np.uint8)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def piece_starts(characters: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin, given their code points and the places between texts.

    The same pieces as those of the pattern published with the rank files:
    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
    """
    n = len(characters)
    padded = np.append(characters, np.zeros(3, characters.dtype))
    kind = character_kinds()[characters]
    edge = np.zeros(n + 1, dtype=bool)
    edge[edges] = True
    edge[0] = edge[n] = True
    start = edge[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    blank = characters == 0x20
    # a blank joins the piece after it, and leaves the white space before it
    joined = np.append(False, blank[:-1]) & (kind != SPACE) & ~edge[:n]
    start &= ~joined
    before_word = (kind == SPACE) & ~edge[1:] & np.append(kind[1:] != SPACE, False)
    start |= before_word
    quote = np.flatnonzero((characters == 0x27) & start & ~edge[1:])
    one, two = padded[quote + 1], padded[quote + 2]
    pair = ~edge[np.minimum(quote + 2, n)]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long_ = pair & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
    start[quote[short | long_] + 1] = False
    after = np.concatenate([quote[short] + 2, quote[long_] + 3])
    start[after[after < n]] = True
    return np.flatnonzero(start)


class Vocabulary:
    """Tokens of a rank file (one base64 token and its rank per line)."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
        pairs = [(self.ranks[t[:i]], self.ranks[t[i:]], r) for t, r in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        left, right, merged = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        self.table = HashTable(len(pairs))
        self.table.insert((left << 32) | right, merged.astype(np.int32))
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        size = max(self.ranks.values()) + 1
        self.tokens = [b""] * size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(self.tokens), dtype=np.uint8)
        self.forget()

    def forget(self) -> None:
        self.known = HashTable(REMEMBERED)
        self.piece_ids, self.piece_lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each merged pair, or NOTHING; an id below 0 is padding and merges with nothing."""
        out = self.table.find((left.astype(np.int64) << 32) | np.maximum(right, 0))
        out[(left < 0) | (right < 0)] = NOTHING
        return out

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and how many belong to each text."""
        data, offsets = text_bytes(column)
        text = data.tobytes().decode()
        characters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        edges = offsets if len(characters) == len(data) else np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        starts = piece_starts(characters, edges)
        ends = np.append(starts[1:], len(characters))[:len(starts)]
        keys = (mix(window_totals(characters, starts, ends) + (ends - starts).astype(np.uint64)) >> np.uint64(1)).astype(np.int64)
        numbers = self.known.find(keys)
        if (numbers == NOTHING).any():
            if len(self.piece_lengths) > REMEMBERED:
                self.forget()
                numbers[:] = NOTHING
            missing = np.flatnonzero(numbers == NOTHING)
            fresh, at, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            ids, lengths = self.encode_pieces([text[a:b].encode() for a, b in zip(starts[missing[at]].tolist(), ends[missing[at]].tolist())])
            new = np.arange(len(self.piece_lengths), len(self.piece_lengths) + len(fresh), dtype=np.int32)
            if self.known.used + len(fresh) <= 2 * REMEMBERED:
                self.known.insert(fresh, new)
            numbers[missing] = new[back]
            self.piece_ids = np.concatenate([self.piece_ids, ids])
            self.piece_lengths = np.concatenate([self.piece_lengths, lengths])
        id_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        lengths = self.piece_lengths[numbers]
        ids = self.piece_ids[spread(id_starts[numbers], lengths)]
        return ids, np.diff(np.append(0, np.cumsum(lengths))[np.searchsorted(starts, edges)])

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces one after the other, and how many belong to each piece."""
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), dtype=np.int32, count=len(pieces))
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        known, long_ = np.flatnonzero(whole >= 0), np.flatnonzero((whole < 0) & (sizes > LONGEST_ROW))
        done = [(known, whole[known], np.ones(len(known), np.int64))]
        for i in long_.tolist():
            ids = self.merge_long(pieces[i])
            done.append((np.array([i]), ids, np.array([len(ids)])))
        width = 2
        while width <= LONGEST_ROW:
            rows = np.flatnonzero((whole < 0) & (sizes <= width) & (sizes > width // 2))
            for a in range(0, len(rows), ROWS_AT_ONCE):
                some = rows[a:a + ROWS_AT_ONCE]
                done.append((some, *self.merge_rows([pieces[i] for i in some.tolist()], width)))
            width *= 2
        counts = np.zeros(len(pieces), dtype=np.int64)
        for rows, _, own in done:
            counts[rows] = own
        starts = np.cumsum(counts) - counts
        out = np.empty(int(counts.sum()), dtype=np.int32)
        for rows, ids, own in done:
            out[spread(starts[rows], own)] = ids
        return out, counts

    def merge_rows(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge all pieces of up to `width` bytes at the same time, one per row of a padded matrix."""
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ids = np.full((len(pieces), width + 1), -1, dtype=np.int32)
        ids[np.repeat(np.arange(len(pieces)), lengths), spread(np.zeros(len(pieces), np.int64), lengths)] = (
            self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)])
        pair = self.merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), width)
        merged = np.full((len(pieces), width), -1, dtype=np.int32)
        row = np.arange(len(pieces))
        while len(row):
            at = pair.argmin(axis=1)
            best = pair[np.arange(len(row)), at]
            over = best == NOTHING
            if over.any():
                merged[row[over], :ids.shape[1] - 1] = ids[over, :-1]
                row, ids, pair, at, best = row[~over], ids[~over], pair[~over], at[~over], best[~over]
                if not len(row):
                    break
            lengths[row] -= 1
            used = int(lengths[row].max())
            k = np.arange(len(row))
            column = np.arange(used + 1)
            shifted = column + (column > at[:, None])  # closes the gap that the merge leaves
            ids = np.take_along_axis(ids, shifted, axis=1)
            ids[k, at] = best
            pair = np.take_along_axis(pair, shifted[:, :used], axis=1)
            pair[k, at] = self.merged(ids[k, at], ids[k, at + 1])
            inner = at > 0
            pair[k[inner], at[inner] - 1] = self.merged(ids[k[inner], at[inner] - 1], ids[k[inner], at[inner]])
        return merged[merged >= 0], lengths

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, with a heap of pairs over a linked list."""
        ids = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)]
        ranks = self.merged(ids[:-1], ids[1:])
        ids, n = ids.tolist(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(ranks) if r != NOTHING]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    merged = self.ranks.get(self.tokens[ids[a]] + self.tokens[ids[b]])
                    if merged is not None:
                        heapq.heappush(heap, (merged, a, ids[a], ids[b]))
        return np.array([x for x in ids if x >= 0], dtype=np.int32)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of each run of ids."""
        lengths = self.lengths[ids]
        raw = self.bytes[spread(self.starts[ids], lengths)].tobytes()
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))].tolist()
        return [raw[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def read_ranks(path: str) -> bytes:
    """A rank file's contents, to be sent with the tasks; its size is that of the vocabulary."""
    with open(path, "rb") as file:
        return file.read()


def encode_column(column: pa.Array, vocab: Vocabulary) -> pa.Array:
    """Token ids of each text of a column, working on at most `TEXT_BYTES` or one text at a time."""
    ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for start, length in blocks(column, TEXT_BYTES):
        own, own_counts = vocab.encode(column.slice(start, length))
        ids.append(own)
        counts.append(own_counts)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), type=pa.int32()), pa.array(np.concatenate(ids)))


def encode(text: Column | str, ranks: bytes) -> Column:
    """Token ids of a text, as an array of int; an empty or null text has none."""
    def run(column: pa.Array) -> pa.Array:
        out = encode_column(column, vocabulary(ranks))
        give_back_memory()
        return out
    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that token ids stand for, as binary; null has none. Cast to string for a text."""
    def run(column: pa.Array) -> pa.Array:
        vocab, out = vocabulary(ranks), []
        for start in range(0, len(column), 256):
            part = column.slice(start, 256)
            counts = pa.compute.fill_null(pa.compute.list_value_length(part), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            out += vocab.decode(part.flatten().to_numpy(zero_copy_only=False), counts)
        return pa.array(out, type=pa.binary())
    return F.arrow_udf(run, "binary")(ids)
