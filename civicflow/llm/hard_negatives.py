"""Mine hard negatives for training an embedding model: rows of another label that score just below a positive.

Vectors are scaled to whole numbers, so scores are exact. Each vector is also
rotated and kept as one bit per dimension, with its alignment: the inner product of
the rotated vector with the unit vector that the bits stand for. Both together bound
any score:

    <v, q> = align <bits, q> + <rest, q>,   |<rest, q>| <= |rest| |q minus its share along bits|

by Cauchy and Schwarz, as the rest of v is at a right angle to its bits. <bits, q>
comes from popcounts over the bit planes of the rotated query. Only rows whose
interval reaches the best scores found so far are scored exactly.

Queries meet all rows in cells of bounded size. Each cell returns its few best rows
for each query, and these are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import shared_root

#: Rows and queries of one cell.
CELL_ROWS = 8192
CELL_QUERIES = 8192
PLANES = 8
#: Rows of the highest estimates that are scored first, to have a bound for the others.
FIRST_SCORED = 64
CODED = "id long, label string, anchor boolean, vector binary, bits binary, align double, rest double"


def rotation(dims: int, seed: int = 0) -> np.ndarray:
    """A random rotation; the same for equal arguments."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def _encode(dims: int):
    """One-bit code, alignment and length of the rest of every vector."""
    def run(batches):
        turn = rotation(dims)
        for batch in batches:
            vectors = np.zeros((len(batch), dims), dtype=np.int64)
            for i, v in enumerate(batch["scaled"].to_pylist()):
                vectors[i, :len(v)] = v
            turned = vectors @ turn
            align = np.abs(turned).sum(axis=1) / np.sqrt(dims)
            rest = np.sqrt(np.maximum(0, (turned ** 2).sum(axis=1) - align ** 2))
            yield pa.record_batch({"id": batch["id"], "label": batch["label"], "anchor": batch["anchor"],
                                   "vector": pa.array([v.tobytes() for v in vectors], type=pa.binary()),
                                   "bits": pa.array([w.tobytes() for w in _words(turned > 0)], type=pa.binary()), "align": align, "rest": rest})
    return run


class Cell:
    """Coded rows against which queries are scored."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("id")
        self.ids = table["id"].to_numpy()
        self.labels = np.array(table["label"].to_pylist(), dtype=object)
        self.vectors = _matrix(table["vector"], np.int64)
        self.bits = _matrix(table["bits"], np.uint64)
        self.align, self.rest = table["align"].to_numpy(), table["rest"].to_numpy()
        self.dims = self.vectors.shape[1]
        self.turn = rotation(self.dims)
        # products of whole numbers this small are exact as floats, whose product is much faster
        self.floats = self.vectors.astype(np.float64)
        self.largest = int(np.abs(self.vectors).max(initial=0))

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest possible score of every row."""
        turned = query @ self.turn
        low = turned.min()
        step = max((turned.max() - low) / (2 ** PLANES - 1), 1e-300)
        levels = np.rint((turned - low) / step).astype(np.int64)
        rounded = low + step * levels
        planes = _words((levels[None, :] >> np.arange(PLANES)[:, None] & 1).astype(bool))
        positive = low * np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        for j, plane in enumerate(planes):
            positive += step * 2 ** j * np.bitwise_count(self.bits & plane).sum(axis=1, dtype=np.int64)
        along = (2 * positive - rounded.sum()) / np.sqrt(self.dims)
        off = np.linalg.norm(turned - rounded)
        length = np.linalg.norm(turned)
        across = np.sqrt(np.maximum(0, length ** 2 - np.maximum(0, np.abs(along) - off) ** 2))
        estimate = self.align * along
        error = self.align * off + self.rest * across + 1e-9 * length * (self.align + self.rest) + 1e-6
        return estimate - error, estimate + error

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products."""
        if self.largest * int(np.abs(query).max(initial=0)) * self.dims < 1 << 53:
            query = query.astype(np.float64)
            found = self.floats[rows] @ query if 2 * len(rows) < len(self.ids) else (self.floats @ query)[rows]
            return found.astype(np.int64)
        return self.vectors[rows] @ query

    def best(self, query: np.ndarray, allowed: np.ndarray, count: int, bands: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each band (least, largest score) the `count` best allowed rows in it: row numbers and scores; ties by id."""
        low, high = self.bounds(query)
        rows = np.flatnonzero(allowed & (high >= bands[:, 0].min(initial=0)) & (low <= bands[:, 1].max(initial=0)))
        first = rows[np.argsort(-(low + high)[rows], kind="stable")[:FIRST_SCORED]]
        known = np.sort(self.scores(query, first))[::-1]
        wanted = np.zeros(len(rows), dtype=bool)
        for least, largest in bands:
            inside = known[(known >= least) & (known <= largest)]
            wanted |= (high[rows] >= (inside[count - 1] if len(inside) >= count else least)) & (low[rows] <= largest)
        rows = rows[wanted]
        scores = self.scores(query, rows)
        order = np.lexsort((rows, -scores))
        rows, scores = rows[order], scores[order]
        out = []
        for least, largest in bands:
            inside = np.flatnonzero((scores >= least) & (scores <= largest))[:count]
            out.append((rows[inside], scores[inside]))
        return out


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


EVERY_SCORE = np.array([[-(1 << 62), 1 << 62]])


def _positives(count: int):
    """The best rows of a query's own label in one cell."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(rows):
            cell = Cell(rows)
            for anchor, label, vector in zip(*(queries[c].to_pylist() for c in ("id", "label", "vector"))):
                allowed = (cell.labels == label) & (cell.ids != anchor)
                (at, scores), = cell.best(np.frombuffer(vector, dtype=np.int64), allowed, count, EVERY_SCORE)
                found += zip([anchor] * len(at), cell.ids[at].tolist(), scores.tolist())
        return _table(found, ["anchor_id", "positive_id", "positive_score"])
    return run


def _negatives(count: int, least: int, most: int):
    """The best rows of other labels in one cell whose scores lie within `least` and `most` percent of a positive's."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(rows):
            cell = Cell(rows)
            for anchor, label, vector, positives in zip(*(queries[c].to_pylist() for c in ("id", "label", "vector", "positives"))):
                bands = np.array([(-(-least * p["positive_score"] // 100), most * p["positive_score"] // 100) for p in positives])
                for p, (at, scores) in zip(positives, cell.best(np.frombuffer(vector, dtype=np.int64), cell.labels != label, count, bands)):
                    found += ((anchor, p["positive_id"], p["positive_score"], i, s) for i, s in zip(cell.ids[at].tolist(), scores.tolist()))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return run


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table([pa.array(c, type=pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names=names)


def _in_cells(queries: DataFrame, rows: DataFrame, query_parts: int, row_parts: int, search, schema: str) -> DataFrame:
    """Run a search of every block of queries in every block of rows."""
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    own = queries.select(*[F.col(c).alias(c) for c in queries.columns])  # columns apart from those of `rows`
    left = own.withColumns({"q": part(query_parts), "r": numbers(row_parts)})
    right = rows.withColumns({"r": part(row_parts), "q": numbers(query_parts)})
    return left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInArrow(search, schema)


def _first(found: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
    """The `count` best rows of each key, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                        scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a band of scores.

    `anchors` is a condition that tells which rows are queries. Components are
    multiplied by `scale` and rounded down; a score is the inner product of such vectors.
    Positives are the first rows of the anchor's label, without the anchor; negatives the
    first of other labels with least/100 <= negative_score / positive_score <= most/100,
    which no row meets for a negative positive_score. Higher scores come first, ties by id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    Rows without id, label or vector, with a missing or infinite component, or with one too
    large for scores of 64 bits take no part. Shorter vectors count as padded with zeros.
    Of rows with equal ids, the one of the least label and vector counts.
    """
    shared_root(rows.sparkSession)
    usable = (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("v"),
                          F.coalesce(anchors, F.lit(False)).alias("anchor"))
              .where("id is not null and label is not null and v is not null")
              .where("forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    dims, count = usable.agg(F.coalesce(F.max(F.size("v")), F.lit(0)), F.count("*")).first()
    dims = max(dims, 1)
    limit = int((2.0 ** 62 / 100 / dims) ** 0.5)
    whole = (usable.withColumn("scaled", F.transform("v", lambda x: F.floor(x.cast("double") * scale)))
             .where(F.forall("scaled", lambda x: F.abs(x) <= limit))
             .groupBy("id").agg(F.min(F.struct("label", "scaled", "anchor")).alias("row")).select("id", "row.*"))
    coded = whole.mapInArrow(_encode(dims), CODED).checkpoint()
    queries = coded.where("anchor").select("id", "label", "vector")
    parts = -(-queries.count() // CELL_QUERIES) or 1, -(-count // CELL_ROWS) or 1

    near = _in_cells(queries, coded, *parts, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    known = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    hard = _in_cells(queries.join(known, "id"), coded, *parts, _negatives(negatives, least, most),
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (_first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
