"""Score documents by a conditional random field that labels every line good or bad.

A line is described by its own shape (symbols, capitals, repeated words and so
on) and by that of the lines before and after it. A linear chain ties the labels
of neighbouring lines together. The forward-backward pass gives each line's
probability of being good; their mean, weighted by line length, is calibrated to
the probability that the whole document is good.

Only documents carry labels, so the lines of bad documents begin as bad and are
labelled anew by the model itself in `ROUNDS` rounds: prose between junk then
counts as good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.repeats import blocks
from civicflow.llm.words import SPACED, mix, split_words

#: Documents that score at least this much count as good.
GOOD = 0.7
ROUNDS = 3
STEPS = 150
#: Long texts are learned from in chains of so many lines.
PIECE = 40
FEATURES = ("words", "word_length", "capitals", "digits", "bars", "symbols", "marks", "exclaimed", "foreign",
            "same_as_before", "distinct", "ends_sentence", "starts_upper")


def _has(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


BYTE_KINDS = {"capitals": _has(bytes(range(65, 91))), "digits": _has(b"0123456789"), "bars": _has(b"|"),
              "symbols": _has(b"#*$%&<>{}[]=_\\/~^@"), "marks": _has(b".,;:?'\"()-"), "exclaimed": _has(b"!"),
              "foreign": _has(bytes(range(128, 256)))}
SENTENCE_END = _has(b".!?:;\"')")


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line that has a word, and the first line of each text."""
    words = split_words(column, SPACED)
    n = len(words.starts)
    if not n:
        return np.zeros((0, len(FEATURES))), np.zeros(0), np.zeros(len(column) + 1, dtype=np.int64)
    text = np.repeat(np.arange(len(column)), words.counts)
    row = np.cumsum(words.data == 10)[words.starts] + text
    new = np.append(True, row[1:] != row[:-1])
    begins = np.flatnonzero(new)
    line = np.cumsum(new) - 1
    counts = np.diff(np.append(begins, n))
    starts, ends = words.starts[begins], words.ends[begins + counts - 1]
    length = ends - starts
    hashes = words.hashes()
    repeated = np.append(False, (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1]))
    own = mix(hashes ^ mix(line.astype(np.uint64)))
    distinct = np.bincount(line[np.unique(own, return_index=True)[1]], minlength=len(begins))
    columns = {"words": np.log1p(counts), "word_length": np.log(length / counts),
               "same_as_before": np.add.reduceat(repeated.astype(np.int64), begins) / counts, "distinct": distinct / counts,
               "ends_sentence": SENTENCE_END[words.data[ends - 1]], "starts_upper": BYTE_KINDS["capitals"][words.data[starts]]}
    for name, table in BYTE_KINDS.items():
        seen = np.append(0, np.cumsum(table[words.data], dtype=np.int64))
        columns[name] = (seen[ends] - seen[starts]) / length
    return np.column_stack([columns[f] for f in FEATURES]).astype(float), length.astype(float), np.searchsorted(begins, words.first)


def _with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it in its text (0 at the edges), and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    edges = first[:-1][np.diff(first) > 0]
    before[edges] = 0
    after[edges[1:] - 1] = 0
    return np.hstack([features, before, after, np.ones((len(features), 1))])


@dataclass
class LineModel:
    """Weights of a two-label chain; label 1 is good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)
    prior: float = 0.5

    def inputs(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return _with_neighbours((features - self.mean) / self.scale, first)

    def marginals(self, inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over all texts at once: each line's chance of being good, and the expected label changes."""
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")
        begin, counts = first[:-1][order], counts[order]
        active = np.searchsorted(-counts, -np.arange(1, int(counts.max(initial=0)) + 1), side="right")
        score = np.clip(inputs @ self.weights, -30, 30)
        emit = np.column_stack([1 / (1 + np.exp(score)), 1 / (1 + np.exp(-score))])
        step = np.exp(self.moves)
        forward, backward, changes = np.empty_like(emit), np.ones_like(emit), np.zeros((2, 2))
        for t, k in enumerate(active):
            at = begin[:k] + t
            now = emit[at] * (forward[at - 1] @ step if t else 1.0)
            forward[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(len(active) - 1, 0, -1):
            at = begin[:active[t]] + t
            ahead = emit[at] * backward[at]
            both = forward[at - 1][:, :, None] * step * ahead[:, None, :]
            changes += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back = ahead @ step.T
            backward[at - 1] = back / back.sum(axis=1, keepdims=True)
        joint = forward * backward
        return joint[:, 1] / joint.sum(axis=1), changes

    def line_means(self, good: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean chance of a text's lines, weighted by their length; nan without lines."""
        sums = [np.append(0, np.cumsum(x))[first] for x in (good * length, length)]
        with np.errstate(invalid="ignore"):
            return np.diff(sums[0]) / np.diff(sums[1])

    def score(self, column: pa.Array) -> np.ndarray:
        features, length, first = line_features(column)
        good, _ = self.marginals(self.inputs(features, first), first)
        slope, shift = self.calibration
        means = self.line_means(good, length, first)
        return np.where(np.isnan(means), self.prior, 1 / (1 + np.exp(-(slope * means + shift))))


class _Ascent:
    """Adam steps up the gradient of a log-likelihood."""

    def __init__(self, size: int, rate: float):
        self.first, self.second, self.rate, self.t = np.zeros(size), np.zeros(size), rate, 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.t += 1
        self.first = 0.9 * self.first + 0.1 * gradient
        self.second = 0.999 * self.second + 0.001 * gradient**2
        return self.rate * (self.first / (1 - 0.9**self.t)) / (np.sqrt(self.second / (1 - 0.999**self.t)) + 1e-9)


def train(texts: pa.Array, labels: np.ndarray) -> LineModel:
    """Fit the chain and its calibration to labelled texts (1 good, 0 bad)."""
    return fit(*line_features(texts), labels)


def fit(features: np.ndarray, length: np.ndarray, first: np.ndarray, labels: np.ndarray) -> LineModel:
    """`train` for texts whose line features are known."""
    width = 3 * len(FEATURES) + 1
    model = LineModel(features.mean(axis=0) if len(features) else np.zeros(len(FEATURES)),
                      features.std(axis=0) + 1e-6 if len(features) else np.ones(len(FEATURES)), np.zeros(width), np.zeros((2, 2)))
    model.prior = (float(labels.sum()) + 1) / (len(labels) + 2)
    if not len(features) or len(set(labels.tolist())) < 2:
        return LineModel(model.mean, model.scale, model.weights, model.moves, (0.0, float(np.log(model.prior / (1 - model.prior)))), model.prior)
    inputs = model.inputs(features, first)
    of_line = np.repeat(labels, np.diff(first))
    good = of_line.astype(float)
    pieces = np.unique(np.concatenate([first, *[np.arange(a, b, PIECE) for a, b in zip(first, first[1:])]]))
    follows = np.ones(len(good), dtype=bool)
    follows[pieces[:-1]] = False
    at = np.flatnonzero(follows)
    for _ in range(ROUNDS):
        seen = np.zeros((2, 2))
        np.add.at(seen, (good[at - 1].astype(int), good[at].astype(int)), 1)
        ascent = _Ascent(width + 4, 0.1)
        for _ in range(STEPS):
            chance, changes = model.marginals(inputs, pieces)
            gradient = np.append((good - chance) @ inputs - 0.1 * model.weights, (seen - changes - 0.1 * model.moves).ravel()) / len(good)
            move = ascent.step(gradient)
            model.weights = model.weights + move[:width]
            model.moves = model.moves + move[width:].reshape(2, 2)
        chance, _ = model.marginals(inputs, first)
        good = np.where(of_line == 1, 1.0, chance > 0.5)
    means = model.line_means(chance, length, first)
    known = ~np.isnan(means)
    slope, shift = np.zeros(2)
    ascent = _Ascent(2, 0.2)
    for _ in range(2000):
        off = labels[known] - 1 / (1 + np.exp(-(slope * means[known] + shift)))
        move = ascent.step(np.array([(off * means[known]).mean() - 1e-5 * slope, off.mean()]))
        slope, shift = slope + move[0], shift + move[1]
    model.calibration = (float(slope), float(shift))
    return model


def train_on(docs: DataFrame, labels: DataFrame, sample: int = 8000, text_col: str = "text", id_col: str = "doc_id",
             label_col: str = "quality") -> LineModel:
    """Fit a model to at most `sample` labelled documents, chosen by a hash of their id.

    The sample bounds what is learned from; every document is scored.

    Rows without id or label teach nothing; a repeated id counts with its least label.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.min(label_col).alias("__label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(sample))
    rows = (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
            .select("__label", _packed_features(text_col).alias("lines"), F.xxhash64(id_col, text_col).alias("place"))
            .orderBy("place").limit(sample).toArrow())
    width = len(FEATURES) + 1
    lines = [np.frombuffer(raw, dtype=np.float32).reshape(-1, width) for raw in rows["lines"].to_pylist()]
    both = np.concatenate([np.zeros((0, width), np.float32), *lines]).astype(float)
    first = np.cumsum([0, *map(len, lines)])
    return fit(both[:, :-1], both[:, -1], first, rows["__label"].to_numpy().astype(float))


def _packed_features(text: Column | str) -> Column:
    """Features and length of each line as packed 32-bit floats, so that no text goes to the driver."""
    def run(column: pa.Array) -> pa.Array:
        out = []
        for start, n in blocks(column):
            features, length, first = line_features(column.slice(start, n))
            both = np.column_stack([features, length]).astype(np.float32)
            out += [both[a:b].tobytes() for a, b in zip(first, first[1:])]
        return pa.array(out, type=pa.binary())
    return F.arrow_udf(run, "binary")(text)


def quality(text: Column | str, model: LineModel) -> Column:
    """Chance from 0 to 1 that a text is good; a text without words gets the share of good documents."""
    def run(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *[model.score(column.slice(a, n)) for a, n in blocks(column)]]))
    return F.arrow_udf(run, "double")(text)
