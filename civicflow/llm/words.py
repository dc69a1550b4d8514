"""Words of a text column as byte ranges and 64-bit hashes, for a whole Arrow column at once.

A word is a maximal run of bytes that are no separators. All separators are
ASCII, so working on UTF-8 bytes splits exactly where the characters would.
Rolling hashes are Rabin-Karp polynomials modulo 2**64: one running sum gives
the hash of any byte range or word window by a subtraction and a product with
an inverse power.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_SEGMENT = 1 << 18
_U64 = np.uint64


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = False
    return table


SPACED = _separators((0x09, 0x0D), (0x20, 0x20))
ALPHANUMERIC = _separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base & 0xFFFFFFFFFFFFFFFF, dtype=_U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_tables: list[np.ndarray] = []


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, grown to the size asked for."""
    if not _tables or len(_tables[0]) < size:
        size = max(size, _SEGMENT + 64)
        _tables[:] = [_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)]
    return _tables[0], _tables[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    v = values.astype(_U64)
    v ^= v >> _U64(30)
    v *= _U64(0xBF58476D1CE4E5B9)
    v ^= v >> _U64(27)
    v *= _U64(0x94D049BB133111EB)
    v ^= v >> _U64(31)
    return v


def window_totals(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each range of values; the ranges ascend and don't overlap."""
    out = np.empty(len(starts), dtype=_U64)
    i = 0
    while i < len(out):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SEGMENT, side="right")))
        low, high = int(starts[i]), int(ends[j - 1])
        power, inverse = _power_tables(high - low + 1)
        total = np.zeros(high - low + 1, dtype=_U64)
        np.cumsum((values[low:high].astype(_U64) + _U64(1)) * power[:high - low], out=total[1:])
        begin, end = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (total[end] - total[begin]) * inverse[begin]
        i = j
    return out


@dataclass
class Words:
    """Words of consecutive texts; text i owns the words first[i] up to first[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        out = window_totals(self.data, self.starts, self.ends)
        return mix(out + (self.ends - self.starts).astype(_U64) * _U64(0xD6E8FEB86659FD93))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, table: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Words of each text of a string column; `table` tells which bytes belong to words."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = table[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edge] = inside[edge]
    stops[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every run of `size` consecutive word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=_U64)
    out = np.empty(count, dtype=_U64)
    power, inverse = _power_tables(_SEGMENT + size)
    for a in range(0, count, _SEGMENT):
        part = words[a:a + _SEGMENT + size - 1]
        total = np.zeros(len(part) + 1, dtype=_U64)
        np.cumsum(part * power[:len(part)], out=total[1:])
        n = len(part) - size + 1
        out[a:a + n] = (total[size:] - total[:n]) * inverse[:n]
    return mix(out)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Word indexes at which a window of `size` words of one text begins, over all texts."""
    per_text = np.maximum(np.diff(first) - size + 1, 0)
    before = np.cumsum(per_text) - per_text
    return np.repeat(first[:-1] - before, per_text) + np.arange(per_text.sum())
