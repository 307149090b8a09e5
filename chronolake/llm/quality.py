"""Quality scores from gradient-boosted trees over statistics of each text.

A text is described by some twenty numbers: shares of letters, marks and lines,
word lengths, and how much of it repeats. Each number is sorted into one of 64
bins, trees are grown from sums of gradients per bin, and the finished trees are
flat arrays, so numpy walks all trees for thousands of texts at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.llm.words import IS_SPACED_WORD, U64, mix, split_words, text_slices, texts_as_binary

TRAIN_ROWS = 40_000         # labelled texts to learn from, about
BINS = 64
TREES, DEPTH = 80, 4
RATE = 0.15                 # share of each tree's correction that is applied
LEAST_WEIGHT, DAMPING = 5.0, 1.0    # of the rows in a leaf; added to every leaf's weight
ROWS_AT_ONCE = 8192

# Kinds of bytes: capitals, small letters, digits, blanks, line ends, sentence marks, other marks, other letters.
KINDS = 8
KIND = np.full(256, 6, np.int64)
KIND[128:] = 7
for kind, letters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789",
                                b" \t", b"\n\v\f\r", b".,;:!?'\"()-")):
    KIND[list(letters)] = kind


def _repeated(row: np.ndarray, code: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of each row's codes are distinct, and how often its commonest one occurs."""
    both, count = np.unique((row.astype(U64) << U64(40)) | (code >> U64(24)), return_counts=True)
    owner = (both >> U64(40)).astype(np.int64)
    most = np.zeros(rows, np.int64)
    np.maximum.at(most, owner, count)
    return np.bincount(owner, minlength=rows), most


def _kinds(data: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Bytes of each kind in texts of the given sizes."""
    owner = np.repeat(np.arange(len(size)) * KINDS, size)
    return np.bincount(owner + KIND[data], minlength=len(size) * KINDS).reshape(-1, KINDS)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text; all are 0 for null and empty ones."""
    found = []
    for low, high, data, edges in text_slices(texts):
        rows = high - low
        per_row = lambda owner, weights=None: np.bincount(owner, weights, rows)
        size = np.diff(edges)
        shares = _kinds(data, size) / np.maximum(size, 1)[:, None]
        words = split_words(data, edges, IS_SPACED_WORD)
        count = np.diff(words.first)
        some = np.maximum(count, 1)
        row = np.repeat(np.arange(rows), count)
        length = (words.end - words.start).astype(float)
        mean = per_row(row, length) / some
        head, tail = KIND[data[words.start]], KIND[data[words.end - 1]]
        longest = np.zeros(rows)
        np.maximum.at(longest, row, length)
        distinct, most = _repeated(row, words.code, rows)
        # Runs of three words within a text.
        third = np.flatnonzero(row[2:] == row[:-2])
        with np.errstate(over="ignore"):
            code = mix(mix(words.code[third] + U64(1)) * U64(3) + mix(words.code[third + 1]) * U64(5) + words.code[third + 2])
        triples, often = _repeated(row[third], code, rows)
        lines = per_row(np.repeat(np.arange(rows), size), data == 10)
        found.append(np.column_stack([
            np.log1p(size), np.log1p(count), shares, mean, np.sqrt(np.maximum(per_row(row, length ** 2) / some - mean ** 2, 0)),
            np.log1p(longest), distinct / some, most / some, triples / np.maximum(count - 2, 1),
            often / np.maximum(count - 2, 1), per_row(row, head == 0) / some, per_row(row, tail == 5) / some,
            per_row(row, tail == 6) / some, per_row(row, (length == 1) & (head > 4)) / some, lines / some]))
    return np.concatenate(found) if found else np.zeros((0, KINDS + 14))


@dataclass
class Trees:
    """Full binary trees: node ``i`` of a tree has children ``2i + 1`` and ``2i + 2``."""

    edges: np.ndarray       # of bins, for each statistic
    feature: np.ndarray     # statistic that each inner node looks at
    cut: np.ndarray         # highest bin that goes left
    leaf: np.ndarray
    base: float

    def score(self, numbers: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        out = np.empty(len(numbers))
        trees = np.arange(len(self.leaf))
        for low in range(0, len(numbers), ROWS_AT_ONCE):
            bins = binned(numbers[low:low + ROWS_AT_ONCE], self.edges)
            rows, node = np.arange(len(bins))[:, None], np.zeros((len(bins), len(trees)), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (bins[rows, self.feature[trees, node]] > self.cut[trees, node])
            out[low:low + len(bins)] = self.leaf[trees, node - (1 << DEPTH) + 1].sum(axis=1)
        return 1 / (1 + np.exp(-(out + self.base)))


def binned(numbers: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, x) for e, x in zip(edges, numbers.T)])


def grow(numbers: np.ndarray, label: np.ndarray) -> Trees:
    """Trees that tell rows with label 1 from those with label 0."""
    edges = np.quantile(numbers, np.arange(1, BINS) / BINS, axis=0).T
    bins = binned(numbers, edges)
    rows, width = bins.shape
    cell = np.arange(width) * BINS + bins
    share = (label.sum() + 1) / (rows + 2)
    total = np.full(rows, np.log(share / (1 - share)))
    base = float(total[0]) if rows else 0.0
    feature = np.zeros((TREES, (1 << DEPTH) - 1), np.int64)
    cut, leaf = np.full(feature.shape, BINS), np.zeros((TREES, 1 << DEPTH))
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = chance - label, chance * (1 - chance)
        node = np.zeros(rows, np.int64)
        for level in range(DEPTH):
            place = (node[:, None] * (width * BINS) + cell).ravel()
            left, held = (np.bincount(place, np.repeat(x, width), (width * BINS) << level)
                          .reshape(-1, width, BINS).cumsum(axis=2) for x in (slope, weight))
            right, rest = left[:, :, -1:] - left, held[:, :, -1:] - held
            gain = left ** 2 / (held + DAMPING) + right ** 2 / (rest + DAMPING)
            gain -= left[:, :, -1:] ** 2 / (held[:, :, -1:] + DAMPING)
            gain[(held < LEAST_WEIGHT) | (rest < LEAST_WEIGHT)] = 0
            best = gain.reshape(1 << level, -1).argmax(axis=1)
            split = gain.reshape(1 << level, -1).max(axis=1) > 1e-9
            inner = slice((1 << level) - 1, (2 << level) - 1)
            feature[tree, inner] = best // BINS
            cut[tree, inner] = np.where(split, best % BINS, BINS)
            node = 2 * node + (bins[np.arange(rows), feature[tree, inner][node]] > cut[tree, inner][node])
        slopes, weights = (np.bincount(node, x, 1 << DEPTH) for x in (slope, weight))
        leaf[tree] = -RATE * slopes / (weights + DAMPING)
        total += leaf[tree][node]
    return Trees(edges, feature, cut, leaf, base)


def fit(docs: DataFrame, labels: DataFrame, learn: Column | None = None, train_rows: int = TRAIN_ROWS):
    """A column function that scores texts from 0 to 1, learned from ``docs`` and ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); ``learn`` limits the rows to
    learn from. About ``train_rows`` labelled texts are drawn by a hash of their
    ids; only their statistics leave the tasks. Of several labels of one document the
    highest counts; null ids and labels count for nothing. Null and empty texts get the score of a text
    of size 0. Without labelled texts every score is 0.5.
    """
    marks = (labels.filter("doc_id is not null and quality is not null")
             .filter(F.lit(True) if learn is None else learn).groupBy("doc_id").agg(F.max("quality").alias("quality")))
    share = train_rows / max(marks.count(), 1)
    drawn = marks.filter(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) < int(1_000_000 * min(share, 1)))

    def describe(text: pa.Array) -> pa.Array:
        numbers = statistics(text)
        ends = np.arange(len(numbers) + 1, dtype=np.int32) * numbers.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers.ravel()))

    described = F.arrow_udf(describe, "array<double>").asNondeterministic()
    rows = (docs.select("doc_id", F.expr(texts_as_binary()).alias("text")).join(F.broadcast(drawn), "doc_id")
            .select("quality", described("text").alias("numbers")).toArrow())
    if not len(rows):
        return lambda text: F.lit(0.5)
    numbers = rows["numbers"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    trees = grow(numbers, rows["quality"].to_numpy().astype(float))
    # Marked as non-deterministic so that a later filter does not score twice.
    scored = F.arrow_udf(lambda text: pa.array(trees.score(statistics(text))), "double").asNondeterministic()
    return lambda text: scored(F.expr(texts_as_binary(text)))
