"""Find which hashes occur more than once in a whole corpus, in one compact exchange.

Texts are handled in blocks of a few megabytes. A block sorts its hashes into
buckets and sends each bucket one row: the hashes as packed bytes and their
positions in the block. Spark groups the rows by bucket, so equal hashes meet,
each group counts them, and the answer goes back to the block that asked. A hash
repeated within a block is sent once, so a passage found in a third of all
texts costs one entry for each block, not one for each copy. The number of
buckets follows the corpus size, which bounds the memory of a group.

The answer names positions inside a block, so the input must come in the same
order when Spark has to read a part again: a stored table or a checkpoint.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.words import mix

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 2 << 20
#: Bytes sent of each hash. The bucket, chosen by all 64 bits, tells more of it, and buckets grow in number with the corpus.
HASH_BYTES = 7


def give_back_memory() -> None:
    """Return freed memory to the system: a Python worker waits for its next task with all that it holds."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(work: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """A function of a group that gives memory back after every group."""
    def run(table: pa.Table) -> pa.Table:
        out = work(table)
        give_back_memory()
        return out
    return run


ASKED = "bucket long, block long, positions binary, hashes binary, texts binary, marks binary"
ANSWERED = "block long, positions binary, hashes binary, counts binary, texts binary, marks binary"


def bucket_count(docs: DataFrame, text_col: str) -> int:
    """Buckets so that each takes the hashes of about two megabytes of text."""
    total = docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    return max(16, -(-total // BUCKET_BYTES))


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Split a string column into (start, length) pieces of about `size` bytes each."""
    sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start, taken = 0, 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(sizes, taken + size, side="right")))
        yield start, end - start
        start, taken = end, int(sizes[end - 1])


def _pack(hashes: np.ndarray, width: int) -> np.ndarray:
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :width]


def hashes_of(raw: bytes, width: int) -> np.ndarray:
    """Hashes as `ask` and the answers pack them, without the bytes left out."""
    wide = np.zeros((len(raw) // width, 8), dtype=np.uint8)
    wide[:, :width] = np.frombuffer(raw, dtype=np.uint8).reshape(-1, width)
    return wide.view(np.uint64).ravel()


def pack_positions(positions: np.ndarray) -> bytes:
    """Ascending positions as byte planes, whose upper ones compress to almost nothing."""
    return np.ascontiguousarray(positions.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def positions_of(raw: bytes) -> np.ndarray:
    """Positions, or counts, from their byte planes."""
    planes = np.frombuffer(raw, dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def ask(block: int, buckets: int, positions: np.ndarray, hashes: np.ndarray, texts: bytes, marks: bytes,
        width: int = HASH_BYTES) -> pa.RecordBatch:
    """Rows that ask for one block's hashes (distinct, positions ascending), and one row that keeps what it must remember."""
    bucket = (mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)) % np.uint64(buckets)).astype(np.uint16 if buckets < 65536 else np.int64)
    order = np.argsort(bucket, kind="stable")
    used, begins = np.unique(bucket[order], return_index=True)
    ends = np.append(begins[1:], len(order))
    packed, positions = _pack(hashes[order], width), positions[order]
    rows = [(int(b), block, pack_positions(positions[i:j]), packed[i:j].tobytes(), None, None)
            for b, i, j in zip(used, begins, ends)]
    rows.append((block % buckets, block, None, None, texts, marks))
    names = [f.split()[0] for f in ASKED.split(", ")]
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
    return pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*rows), kinds)], names=names)


def _answer(counted: bool, width: int):
    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        asked = [r for r in rows if r["hashes"] is not None]
        out = [(r["block"], None, None, None, r["texts"], r["marks"]) for r in rows if r["hashes"] is None]
        if asked:
            hashes = np.concatenate([hashes_of(r["hashes"], width) for r in asked])
            order = np.argsort(hashes)
            ranked = hashes[order]
            new = np.append(True, ranked[1:] != ranked[:-1])
            size = np.diff(np.append(np.flatnonzero(new), len(ranked)))
            counts = np.empty(len(hashes), dtype=np.int64)
            counts[order] = np.repeat(size, size)
            i = 0
            for r in asked:
                positions = positions_of(r["positions"])
                count, own = counts[i:i + len(positions)], hashes[i:i + len(positions)]
                i += len(positions)
                again = count > 1
                if again.any():
                    out.append((r["block"], pack_positions(positions[again]), _pack(own[again], width).tobytes() if counted else None,
                                pack_positions(count[again]) if counted else None, None, None))
        kinds = [pa.int64(), *[pa.binary()] * 5]
        names = [f.split()[0] for f in ANSWERED.split(", ")]
        columns = zip(*out) if out else [[] for _ in names]
        return pa.table([pa.array(c, type=t) for c, t in zip(columns, kinds)], names=names)
    return answer


def answers(asked: DataFrame, counted: bool = False, width: int = HASH_BYTES) -> DataFrame:
    """Per block: the positions whose hash another block also holds (with `counted`: the hashes and in how many blocks)."""
    return asked.groupBy("bucket").applyInArrow(tidy(_answer(counted, width)), ANSWERED)
