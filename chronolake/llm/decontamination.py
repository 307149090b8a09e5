"""Benchmark passages in documents, found by multi-pattern search over words.

Patterns are runs of consecutive benchmark words. A cursor looks at the last
two words under it: a shift table tells how far it can jump without missing a
pattern, and where the jump is zero, the patterns that end in those two words
are compared directly (the Wu-Manber search, with words as characters). Numpy
moves the cursors of many text segments at once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.storage import stored, unused
from chronolake.llm.words import IS_ALNUM_WORD, U64, Words, mix, split_words, text_slices, texts_as_binary

WINDOW_WORDS = 10
SEGMENT = 64                # window ends that one cursor covers
BLOCK_BYTES = 16 << 20      # benchmark text searched for at a time
FOUND = "struct<n_words:bigint, spans:array<struct<first:bigint, last:bigint>>, items:array<string>>"
FOUND_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ("items", pa.list_(pa.string()))])


def _pair(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Fingerprint of the two words that end at each place."""
    with np.errstate(over="ignore"):
        return mix(codes[at - 1] * U64(3) + codes[at])


class PatternTable:
    """Word patterns of one length, with their shift and suffix tables."""

    def __init__(self, patterns: np.ndarray, owners: list[str]):
        patterns, which = np.unique(patterns, axis=0, return_inverse=True)
        self.length = patterns.shape[1]
        self.owners: list[set[str]] = [set() for _ in patterns]
        for i, owner in zip(which.reshape(-1).tolist(), owners):
            self.owners[i].add(owner)
        if self.length == 1:
            self.patterns, self.suffix = patterns, patterns[:, 0]
            return
        bits = min(max(12, math.ceil(math.log2(patterns.size)) + 3), 26)
        self.drop = U64(64 - bits)
        self.shift = np.full(1 << bits, self.length - 1, np.int64)
        flat = patterns.reshape(-1)
        rows = np.arange(len(patterns)) * self.length
        for at in range(1, self.length):
            blocks = _pair(flat, rows + at) >> self.drop
            np.minimum.at(self.shift, blocks, self.length - 1 - at)
        suffix = _pair(flat, rows + self.length - 1)
        order = np.argsort(suffix)
        self.patterns, self.suffix = patterns[order], suffix[order]
        self.owners = [self.owners[i] for i in order.tolist()]

    def possible_ends(self, words: Words) -> np.ndarray:
        """Ends of windows that the shift table cannot rule out."""
        low, high = words.first[:-1] + self.length - 1, words.first[1:]
        if self.length == 1:
            return np.arange(len(words.code))
        pieces = np.maximum(-(-(high - low) // SEGMENT), 0)
        begin = np.repeat(low, pieces) + SEGMENT * (
            np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        end = np.minimum(begin + SEGMENT, np.repeat(high, pieces))
        found = []
        while len(begin):
            jump = self.shift[_pair(words.code, begin) >> self.drop]
            found.append(begin[jump == 0])
            begin = begin + np.maximum(jump, 1)
            going = begin < end
            begin, end = begin[going], end[going]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First words and pattern numbers of all occurrences."""
        ends = self.possible_ends(words)
        suffix = words.code[ends] if self.length == 1 else _pair(words.code, ends)
        low, high = (np.searchsorted(self.suffix, suffix, side) for side in ("left", "right"))
        count = high - low
        starts = np.repeat(ends, count) - self.length + 1
        pattern = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        for i in range(self.length):
            same = words.code[starts + i] == self.patterns[pattern, i]
            starts, pattern = starts[same], pattern[same]
        return starts, pattern


def pattern_tables(items: pa.Array, texts: pa.Array, window: int) -> list[PatternTable]:
    """Tables of all windows of benchmark texts, one for each pattern length."""
    by_length: dict[int, tuple[list, list]] = {}
    names = ["" if i is None else str(i) for i in items.to_pylist()]
    for low, high, data, edges in text_slices(texts):
        words = split_words(data, edges, IS_ALNUM_WORD)
        for i, a, b in zip(range(low, high), words.first.tolist(), words.first[1:].tolist()):
            if a < b:
                size = min(window, b - a)
                rows, owners = by_length.setdefault(size, ([], []))
                rows.append(np.lib.stride_tricks.sliding_window_view(words.code[a:b], size))
                owners += [names[i]] * (b - a - size + 1)
    return [PatternTable(np.concatenate(rows), owners) for rows, owners in by_length.values()]


def search_texts(texts: pa.Array, before: pa.Array, tables: list[PatternTable]) -> pa.Array:
    """FOUND values of whole texts, joined with those found ``before`` (null: none)."""
    out = []
    earlier = before.to_pylist() if before.null_count < len(before) else [None] * len(texts)
    for low, high, data, edges in text_slices(texts):
        words = split_words(data, edges, IS_ALNUM_WORD)
        cover = np.zeros(len(words.code) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for table in tables:
            starts, patterns = table.matches(words)
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + table.length, -1)
            rows = np.searchsorted(words.first, starts, side="right") - 1
            for row, pattern in zip(rows.tolist(), patterns.tolist()):
                items.setdefault(row, set()).update(table.owners[pattern])
        first = words.first
        for row in range(high - low):
            if old := earlier[low + row]:
                items.setdefault(row, set()).update(old["items"])
                for span in old["spans"]:
                    cover[first[row] + span["first"]] += 1
                    cover[first[row] + span["last"] + 1] -= 1
        hit = np.cumsum(cover)[:-1] > 0
        for row, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist())):
            spans = []
            if row in items:
                turns = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]])))
                spans = [{"first": x, "last": y - 1} for x, y in turns.reshape(-1, 2).tolist()]
            out.append({"n_words": b - a, "spans": spans, "items": sorted(items.get(row, ()))})
    return pa.array(out, FOUND_TYPE)


def _searcher(tables: list[PatternTable]):
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        return search_texts(texts, before, tables)

    # Marked as non-deterministic so that a later filter does not search twice.
    return F.arrow_udf(search, FOUND).asNondeterministic()


def find_passages(docs: DataFrame, benchmark: DataFrame, name: str = "found",
                  window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``name`` of type FOUND: benchmark passages in ``text``.

    A-Z are lower-cased; words are runs of ASCII letters, digits and non-ASCII
    characters. Every run of ``window`` words of a benchmark text is a pattern,
    and so is a whole shorter text that has words. ``spans`` are the ranges of
    document words inside any occurrence, ``items`` the ids of the benchmark
    rows with an occurring pattern, in string order (repeated ids once, a null
    id as ""). Null and wordless texts have no words, spans or items. An input
    column called ``name`` is replaced. Benchmarks of more than ``block_bytes``
    are searched for in several passes, so what a task holds stays bounded.
    """
    items = benchmark.select("item_id", F.expr(texts_as_binary()).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(math.ceil(size / block_bytes), 1)
    docs = docs.withColumn(name, F.lit(None).cast(FOUND))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        tables = pattern_tables(part["item_id"].combine_chunks(), part["text"].combine_chunks(), window)
        docs = docs.withColumn(name, _searcher(tables)(F.expr(texts_as_binary()), name))
        if block + 1 < blocks:
            docs = stored(docs, "passages")
    return docs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` without any benchmark passage, columns unchanged."""
    name, = unused(docs, "_found")
    return find_passages(docs, benchmark, name).filter(F.size(f"{name}.spans") == 0).drop(name)
