"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

The classifier is linear over which words and word beginnings a text has. It
minimises the non-negative positive-unlabelled risk: unlabelled texts count as
clean, less the share of toxic ones that the class prior expects among them,
and the clean part of the risk is kept from falling below zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.llm.storage import unused
from chronolake.llm.words import (BYTE_CODES, IS_ALNUM_WORD, U64, mix, split_words, text_slices,
                                  texts_as_binary)

BITS = 20                   # features are hashed to 2 ** BITS weights
BEGINNINGS = (4, 5)         # bytes of a word's beginning that are features too
TOXIC_ROWS = 2_500          # most confirmed toxic texts to learn from
OTHER_ROWS = 6_000         # most unlabelled texts to learn from
EPOCHS = 60
LOST, MISSED = 0.005, 0.02   # shares of labelled clean and toxic texts that may be taken for the other
TOXIC, CLEAN, UNKNOWN = 1, 0, -1


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, one after another, and their counts."""
    found, counts = [np.zeros(0, np.int32)], []
    for _, _, data, edges in text_slices(texts):
        words = split_words(data, edges, IS_ALNUM_WORD)
        row = np.repeat(np.arange(len(edges) - 1), np.diff(words.first)).astype(U64)
        kinds, rows = [words.code], [row]
        with np.errstate(over="ignore"):
            for size in BEGINNINGS:
                long = words.end - words.start >= size
                code = np.full(int(long.sum()), size, U64)
                for i in range(size):
                    code = mix(code + BYTE_CODES[words.data[words.start[long] + i]])
                kinds.append(code)
                rows.append(row[long])
        both = np.unique(np.concatenate(rows) << U64(BITS) | np.concatenate(kinds) >> U64(64 - BITS))
        found.append((both & U64((1 << BITS) - 1)).astype(np.int32))
        counts.append(np.bincount((both >> U64(BITS)).astype(np.int64), minlength=len(edges) - 1))
    return np.concatenate(found), np.concatenate(counts) if counts else np.zeros(0, np.int64)


def sums(weights: np.ndarray, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the weights of each text's features."""
    total = np.concatenate([[0.0], np.cumsum(weights[found], dtype=np.float64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(toxic: pa.Array, others: pa.Array, prior: float, epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk at the given class prior."""
    (f1, n1), (f0, n0) = features(toxic), features(others)
    # A feature seen in one or two toxic texts says nothing about others.
    seen = np.bincount(f1, minlength=1 << BITS)
    useful = np.flatnonzero(seen >= 3)
    column = np.full(1 << BITS, -1, np.int32)
    column[useful] = np.arange(len(useful), dtype=np.int32)

    def kept(found, counts):
        place, rows = column[found], np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        return place[place >= 0], np.bincount(rows[place >= 0], minlength=len(counts))

    (f1, n1), (f0, n0) = kept(f1, n1), kept(f0, n0)
    share1 = np.bincount(f1, minlength=len(useful)) / max(len(n1), 1)
    share0 = np.bincount(f0, minlength=len(useful)) / max(len(n0), 1)
    weights, bias = np.zeros(len(useful)), np.log(prior / (1 - prior))
    # Steps are larger for features that toxic texts have more often than chance.
    step = np.maximum(share1 - share0, 0) / (share1 + share0 + 1e-3)
    speed, speed_bias = np.zeros(len(useful)), 0.0
    for _ in range(epochs):
        p1, p0 = sigmoid(sums(weights, f1, n1) + bias), sigmoid(sums(weights, f0, n0) + bias)
        negative = -np.log(1 - p0 + 1e-12).mean() + prior * np.log(1 - p1 + 1e-12).mean()
        # Gradients by text: toxic texts as toxic, and the clean part unless it is negative.
        g1, g0 = -prior * (1 - p1) / len(p1), np.zeros(len(p0))
        if negative >= 0:
            g1, g0 = g1 - prior * p1 / len(p1), p0 / max(len(p0), 1)
        slope = np.bincount(f1, np.repeat(g1, n1), len(useful)) + 1e-5 * weights
        slope += np.bincount(f0, np.repeat(g0, n0), len(useful))
        speed, speed_bias = 0.9 * speed - 20 * step * slope, 0.9 * speed_bias - 2 * (g1.sum() + g0.sum())
        weights, bias = weights + speed, bias + speed_bias
    full = np.zeros(1 << BITS, np.float32)
    full[useful] = weights
    return full, float(bias)


def learn_weights(texts: pa.Array, kind: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias from texts that are TOXIC, CLEAN or UNKNOWN; the last two are trained on alike.

    Labelled texts correct the bias, as the prior may be wrong for the corpus: few of the clean
    ones may score as toxic (LOST) and, as far as that allows, few of the toxic ones as clean (MISSED).
    How many texts of the corpus are toxic doesn't matter for that.
    """
    toxic, clean = (texts.filter(pa.array(kind == k)) for k in (TOXIC, CLEAN))
    weights, bias = train(toxic, texts.filter(pa.array(kind != TOXIC)), prior)
    if len(clean):
        low, high = (np.quantile(sums(weights, *features(t)) + bias, q) for t, q in ((clean, 1 - LOST), (toxic, MISSED)))
        bias -= max(low, min(high, 0.0))
    return weights, float(bias)


def fit(docs: DataFrame, labels: DataFrame, learn: Column | None = None, toxic_rows: int = TOXIC_ROWS,
        other_rows: int = OTHER_ROWS):
    """A column function that scores texts, learned from ``docs`` and ``labels``.

    ``labels`` has ``doc_id`` and ``toxic``; ``learn`` limits the rows to learn
    from. At most ``toxic_rows`` confirmed toxic texts and ``other_rows`` texts
    taken as unlabelled are drawn, by a hash of their ids. The class prior is
    the toxic share of the labelled rows. Texts labelled as clean among the latter settle
    which score means 0.5. Without toxic labels or documents every score is 0.
    """
    learn = F.lit(True) if learn is None else learn
    marks = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")).filter(learn))
    counts = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    if not counts.get(1) or docs.isEmpty():
        return lambda text: F.lit(0.0)
    prior = min(counts[1] / sum(counts.values()), 0.9)
    # Smallest hashes first, so the draw is the same in every run.
    order = F.xxhash64("doc_id", F.lit("draw"))
    chosen = marks.filter("toxic = 1").orderBy(order, "doc_id").limit(toxic_rows)
    # Unlabelled texts come from all learnable rows, toxic ones included.
    pool = docs.filter(learn & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    others = pool.orderBy(order, "doc_id").limit(other_rows).join(
        marks.withColumnRenamed("toxic", "label"), "doc_id", "left").select(
            "doc_id", F.when(F.col("label") == 0, CLEAN).otherwise(UNKNOWN).alias("toxic"))
    drawn = F.broadcast(chosen.select("doc_id", "toxic").unionByName(others.select("doc_id", "toxic")))
    rows = docs.select("doc_id", F.expr(texts_as_binary()).alias("text")).join(drawn, "doc_id").toArrow()
    kind = rows["toxic"].to_numpy()
    texts = rows["text"].combine_chunks().cast(pa.large_binary())
    weights, bias = learn_weights(texts, kind, prior)

    def score(text: pa.Array) -> pa.Array:
        return pa.array(sigmoid(sums(weights, *features(text)) + bias))

    # Marked as non-deterministic so that a later filter does not score twice.
    scored = F.arrow_udf(score, "double").asNondeterministic()
    return lambda text: scored(F.expr(texts_as_binary(text)))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows of ``docs`` that score below ``threshold``, columns unchanged.

    Null and empty texts have no features and are kept.
    """
    score = fit(docs, labels)
    name, = unused(docs, "_score")
    return docs.withColumn(name, score("text")).filter(F.col(name) < threshold).drop(name)
