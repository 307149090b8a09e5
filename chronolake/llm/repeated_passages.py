"""Long passages that several documents share, found with a sparse suffix array.

A passage is shared if each of its runs of PASSAGE_WORDS words is. Suffixes are
kept at minimisers only: words whose short n-gram has the smallest fingerprint
among its neighbours, which are the same words of a shared passage in every
document. The suffixes are sorted so that those with the same words stand side
by side, and neighbours are compared:

* neighbours that agree on all words that a passage around them can have are
  matched at once;
* neighbours that agree on the first words only lie near the end of a shared
  passage. They are extended: the runs of PASSAGE_WORDS to their left and
  right are taken from the texts and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.storage import stored
from chronolake.llm.words import (IS_SPACED_WORD, U64, Words, mix, shingles, split_words, text_slices,
                                  texts_as_binary)

PASSAGE_WORDS = 50
WINDOW = 16                                 # one suffix at least starts in so many words
KEY_WORDS = PASSAGE_WORDS - WINDOW + 1      # words of a passage from its first suffix on
GRAM_WORDS = 4
NEAR = 2                                    # suffixes compared on either side

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def run_coder(codes: np.ndarray):
    """Function that gives the codes of runs of words from their first words and ends."""
    with np.errstate(over="ignore"):
        up, down = (np.cumprod(np.append(U64(1), np.full(len(codes), base, U64))) for base in (BASE, INVERSE))
        sums = np.append(U64(0), np.cumsum(codes * up[:-1]))

    def code(first: np.ndarray, end: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((sums[end] - sums[first]) * down[first] + (end - first).astype(U64))
    return code


def _slide(values: np.ndarray, size: int, pick) -> np.ndarray:
    """Least or greatest of each ``size`` (a power of two) neighbours."""
    step = 1
    while step < size:
        values = pick(values[:len(values) - step], values[step:])
        step *= 2
    return values


def suffix_starts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Minimisers with KEY_WORDS words after them, in texts long enough for a passage, and their texts."""
    codes = words.code
    if len(codes) < PASSAGE_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = shingles(codes, GRAM_WORDS)
    least = _slide(grams, WINDOW, np.minimum)
    # A gram is chosen if some window around it has no smaller one.
    around = np.concatenate([np.zeros(WINDOW - 1, U64), least, np.zeros(WINDOW - 1, U64)])
    places = np.flatnonzero(_slide(around, WINDOW, np.maximum) == grams)
    row = np.searchsorted(words.first, places, side="right") - 1
    fits = (places + KEY_WORDS <= words.first[row + 1]) & (np.diff(words.first)[row] >= PASSAGE_WORDS)
    return places[fits], row[fits]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key`` stands for a suffix's first words, ``around`` for all words of passages that it can be the first in.

    ``place`` holds the suffix's word number, and how many of those words lie before and after it.
    """
    for batch in batches:
        document = batch["document"].to_numpy()
        for low, _, data, edges in text_slices(batch["text"]):
            words = split_words(data, edges, IS_SPACED_WORD)
            places, row = suffix_starts(words)
            code = run_coder(words.code)
            left = np.minimum(places - words.first[row], WINDOW - 1)
            right = np.minimum(words.first[row + 1] - places, PASSAGE_WORDS)
            around = mix(code(places - left, places + right) + left.astype(U64))
            yield pa.RecordBatch.from_arrays(
                [code(places, places + KEY_WORDS).view(np.int64), around.view(np.int64), document[low + row],
                 (places - words.first[row]) * 1024 + left * 64 + right], ["key", "around", "document", "place"])


SUFFIX = "key long, around long, document long, place long"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted suffixes that have a match: ``whole`` if with all words around them, ``extend`` if it may have fewer.

    Suffixes of one document with the same words count as one neighbour. Where the part of the
    sorted suffixes that this task has begins or ends, the unseen neighbours may match.
    """
    held, decided = np.zeros((4, 0), np.int64), 0       # the last suffixes, and how many neighbours of them are done
    for batch in chain(batches, [None]):
        if batch is not None:
            held = np.concatenate([held, np.stack([batch[i].to_numpy() for i in range(4)])], axis=1)
        if not held.shape[1]:
            continue
        starts = np.flatnonzero(np.append(True, (held[:3, 1:] != held[:3, :-1]).any(axis=0)))
        key, around = held[0, starts], held[1, starts]
        ready = len(starts) if batch is None else len(starts) - NEAR - 1     # the last one may go on
        if ready <= decided:
            continue
        at = np.arange(decided, ready)
        whole, extend = np.zeros(len(at), bool), np.zeros(len(at), bool)
        for step in (*range(-NEAR, 0), *range(1, NEAR + 1)):
            seen = (at + step >= 0) & (at + step < len(starts))
            other = np.where(seen, at + step, at)
            same = around[other] == around[at]
            whole |= seen & same & (key[other] == key[at])
            extend |= ~seen | (~same & (key[other] == key[at]))
        edges = np.append(starts, held.shape[1])
        sizes = np.diff(edges)[at]
        whole, extend = np.repeat(whole, sizes), np.repeat(extend, sizes)
        found = np.flatnonzero(whole | extend)
        rows = held[:, edges[decided]:edges[ready]][:, found]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (rows[2], rows[3], whole[found], extend[found])],
                                         ["document", "place", "whole", "extend"])
        kept = max(ready - NEAR, 0)
        held, decided = held[:, edges[kept]:], ready - kept


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Codes and places of the runs of PASSAGE_WORDS that have one of the suffixes among their first WINDOW words."""
    for batch in batches:
        document, starts = batch["document"].to_numpy(), batch["starts"]
        counts = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(starts).to_numpy())])
        places = starts.flatten().to_numpy()
        for low, high, data, edges in text_slices(batch["text"]):
            words = split_words(data, edges, IS_SPACED_WORD)
            row = np.repeat(np.arange(high - low), np.diff(counts[low:high + 1]))
            start = words.first[row] + places[counts[low]:counts[high]]
            near = (start[:, None] - np.arange(WINDOW)).reshape(-1)
            row = np.repeat(row, WINDOW)
            near = np.unique(near[(near >= words.first[row]) & (near + PASSAGE_WORDS <= words.first[row + 1])])
            row = np.searchsorted(words.first, near, side="right") - 1
            codes = run_coder(words.code)(near, near + PASSAGE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [codes.view(np.int64), document[low + row], near - words.first[row]], ["key", "document", "place"])


def in_several(runs: DataFrame, name: str) -> DataFrame:
    """Rows of ``runs`` (``key``, ``document``) whose key occurs in two documents or more."""
    # Stored on its own, so that Spark can split the join of a very common key.
    shared = stored(runs.groupBy("key").agg(F.min("document").alias("one"), F.max("document").alias("other"))
                    .filter("one < other").select("key"), name)
    return runs.join(shared, "key")


def _merge(ranges: pa.Array) -> pa.Array:
    """Word ranges (first word * 128 + length) of each row in order, those that touch as one."""
    out = []
    for row in ranges:
        at = np.sort(row.values.to_numpy())
        first, end = at >> 7, np.maximum.accumulate((at >> 7) + (at & 127))
        cuts = np.flatnonzero(first[1:] > end[:-1])
        out.append([{"first": a, "last": b - 1}
                    for a, b in zip(first[np.append(0, cuts + 1)].tolist(), end[np.append(cuts, len(at) - 1)].tolist())])
    return pa.array(out, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))


SPANS = "array<struct<first:bigint, last:bigint>>"


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans``: word ranges of each document that others repeat.

    A passage has PASSAGE_WORDS words or more. A-Z are lower-cased and words
    are runs without ASCII blanks. Rows with one id and one text count as one
    document and come back once; copies under other ids repeat each other
    whole. Null and shorter texts have no spans. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.expr(texts_as_binary()).alias("text"),
                       F.xxhash64("doc_id", "text").alias("document"))
    order = ["key", "around", "document"]
    suffixes = (docs.select("document", "text").mapInArrow(_suffixes, SUFFIX)
                .repartitionByRange(*order).sortWithinPartitions(*order))
    matches = stored(suffixes.mapInArrow(_compare, "document long, place long, whole boolean, extend boolean"), "matches")
    lists = matches.filter("extend").groupBy("document").agg(F.collect_set(F.expr("place div 1024")).alias("starts"))
    # Merged by sorting at any size: the lists grow with the texts.
    texts = docs.select("document", "text").join(lists.hint("merge"), "document")
    runs = stored(texts.mapInArrow(_runs, "key long, document long, place long"), "runs")
    left, right = F.expr("place div 64 % 16"), F.expr("place % 64")
    ranges = matches.filter("whole").select(
        "document", ((F.expr("place div 1024") - left) * 128 + left + right).alias("range")).unionByName(
        in_several(runs, "shared_runs").select("document", (F.col("place") * 128 + PASSAGE_WORDS).alias("range")))
    merge = F.arrow_udf(_merge, SPANS)
    found = ranges.groupBy("document").agg(F.collect_set("range").alias("ranges")).select(
        "document", merge("ranges").alias("spans"))
    return (docs.select("doc_id", "document").dropDuplicates(["document"]).join(found, "document", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))
