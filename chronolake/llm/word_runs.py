"""Stretches of text that repeat themselves, found by block convolution over words.

A run is a stretch in which words ``period`` apart are the same. For periods from
``size`` to twice that, every run holds a whole block of ``size`` words, cut at
multiples of ``size``, whose copy one period later lies in the run too. Copies are
where the sum of squared differences between the block and the words after it is
zero; an exact number-theoretic transform gives these sums for all distances of
many blocks at once. What is found this way is extended both ways to a whole run.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chronolake.llm.words import IS_SPACED_WORD, U64, Words, split_words, text_slices, texts_as_binary

LEAST_WORDS = 24            # of a run
LEAST_PERIODS = 3
FIRST_BLOCK = 8             # words; fits a run of LEAST_WORDS at any period below twice this
CELLS = 1 << 20             # numbers transformed at a time, or one longer block
STEP = 32                   # words by which runs are extended at a time
PRIME, ROOT = 3 * 2**30 + 1, 5      # products of two remainders fit 64 bits; transforms of up to 2 ** 30 numbers
FOUND = "struct<n_words:bigint, runs:array<struct<start:bigint, length:bigint, period:bigint>>, collapsed:binary>"


@cache
def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first ``size / 2`` powers of a root of unity of order ``size``."""
    root, powers = pow(ROOT, (PRIME - 1) // size, PRIME), np.ones(1, U64)
    root = pow(root, -1, PRIME) if inverse else root
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * U64(pow(root, len(powers), PRIME)) % U64(PRIME)])
    return powers


def _less(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a - b`` as a remainder; anything larger could overflow the next product."""
    return a - b + (a < b) * U64(PRIME)


def transform(rows: np.ndarray) -> np.ndarray:
    """Transform of each row, in bit-reversed order."""
    size = width = rows.shape[1]
    while width > 1:
        pairs = rows.reshape(len(rows), size // width, 2, width // 2)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % U64(PRIME), _less(a, b) * _powers(width, False) % U64(PRIME)], axis=2)
        width //= 2
    return rows.reshape(-1, size)


def restore(rows: np.ndarray) -> np.ndarray:
    """Rows whose ``transform`` is given."""
    size, width = rows.shape[1], 2
    while width <= size:
        pairs = rows.reshape(len(rows), size // width, 2, width // 2)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _powers(width, True) % U64(PRIME)
        rows = np.stack([(a + b) % U64(PRIME), _less(a, b)], axis=2)
        width *= 2
    return rows.reshape(-1, size) * U64(pow(size, -1, PRIME)) % U64(PRIME)


def copies(values: np.ndarray, blocks: np.ndarray, size: int, nearest: int, farthest: int) -> tuple[np.ndarray, ...]:
    """Blocks and distances from ``nearest`` up to ``farthest`` at which the squared differences sum to zero.

    ``blocks`` are places in ``values``, which are remainders and must go on for
    ``size + farthest`` places after each.
    """
    span = farthest - nearest + size - 1
    width = 1 << (span - 1).bit_length()
    rows, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low in range(0, len(blocks), max(CELLS // width, 1)):
        part = blocks[low:low + max(CELLS // width, 1)]
        block = np.zeros((len(part), width), U64)
        own = values[part[:, None] + np.arange(size)]
        block[:, -np.arange(size)] = own            # backwards, so that the product correlates
        after = np.zeros((len(part), width), U64)
        after[:, :span] = values[part[:, None] + nearest + np.arange(span)]
        products = restore(transform(block) * transform(after) % U64(PRIME))[:, :farthest - nearest]
        squares = np.zeros((len(part), span + 1), U64)
        np.cumsum(after[:, :span] ** 2 % U64(PRIME), axis=1, out=squares[:, 1:])
        total = (squares[:, size:] - squares[:, :-size]) + (own ** 2 % U64(PRIME)).sum(axis=1, dtype=U64)[:, None]
        row, distance = np.nonzero(total % U64(PRIME) == products * U64(2) % U64(PRIME))
        rows.append(part[row])
        distances.append(distance + nearest)
    return np.concatenate(rows), np.concatenate(distances)


def _extend(code: np.ndarray, at: np.ndarray, distance: np.ndarray, limit: np.ndarray, way: int) -> np.ndarray:
    """How far words from ``at`` on equal those at ``distance``, going right (1) or left (-1), ``limit`` at most."""
    length, going = np.zeros(len(at), np.int64), np.arange(len(at))
    steps = np.arange(STEP)
    while len(going):
        reach = length[going, None] + steps
        inside = reach < limit[going, None]
        place = np.where(inside, at[going, None] + way * reach, 0)
        same = inside & (code[place] == code[np.where(inside, place + distance[going, None], 0)])
        more = np.where(same.all(axis=1), STEP, np.argmin(same, axis=1))
        length[going] += more
        going = going[more == STEP]
    return length


def _new_distances(code, low, high, block, distance, size):
    """Leave out distances that can't be the shortest period of a run.

    Three or more copies in so short a reach lie evenly spaced in one stretch of
    the period ``gap``, and so does the block in its own. If both are one stretch, its
    run is known from shorter blocks. If not, a longer period takes the end or
    the beginning of one stretch to that of the other.
    """
    first = np.searchsorted(block, block)
    many = np.searchsorted(block, block, side="right") - first >= 3
    # Uneven distances: a sum was zero by chance. They all stay, and words are compared later.
    uneven = np.zeros(len(block), np.int64)
    np.add.at(uneven, first[1:], (first[1:] == first[:-1]) & (
        np.diff(distance) != distance[np.minimum(first[1:] + 1, len(block) - 1)] - distance[first[1:]]))
    many &= uneven[first] == 0
    heads = np.flatnonzero(many & (first == np.arange(len(block))))
    if not len(heads):
        return block, distance
    b, gap, copy = block[heads], distance[heads + 1] - distance[heads], block[heads] + distance[heads]
    left = lambda at: at - _extend(code, at - 1, gap, np.minimum(at - low[heads], 8 * size), -1)
    right = lambda at: at + gap + _extend(code, at, gap, np.minimum(high[heads] - gap - at, 8 * size), 1)
    starts, ends = left(copy) - left(b), right(copy) - right(b)
    head = np.searchsorted(heads, first, side="right") - 1
    kept = ~many | (distance == starts[head]) | (distance == ends[head])
    return block[kept], distance[kept]


def find_runs(code: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, length and period of every run, and its text; text ``i`` owns words ``first[i]:first[i + 1]``."""
    words = np.diff(first)
    text = np.repeat(np.arange(len(words)), words)
    # How far away the same word comes again in its text.
    order = np.argsort(code, kind="stable")
    again = np.full(len(code) + 1, len(code) + 1, np.int64)
    alike = (code[order[1:]] == code[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    again[order[:-1][alike]] = (order[1:] - order[:-1])[alike]
    found = [np.zeros((0, 3), np.int64)]
    size, nearest = FIRST_BLOCK, 1
    while (long := np.flatnonzero(words >= max(LEAST_WORDS, LEAST_PERIODS * nearest))).size:
        farthest = 2 * size
        count = (words[long] - nearest) // size
        owner = np.repeat(long, count)
        block = first[owner] + size * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
        # A block with a word that doesn't come again in reach has no copy there.
        gone = np.concatenate([[0], np.cumsum(again >= farthest)])
        block = block[gone[block + size] == gone[block]]
        if len(block):
            values = np.concatenate([code % U64(PRIME), np.zeros(size + farthest, U64)])
            block, distance = copies(values, block, size, nearest, farthest)
            fits = block + distance + size <= first[text[block] + 1]
            block, distance = block[fits], distance[fits]
            if nearest > 1:
                block, distance = _new_distances(code, first[text[block]], first[text[block] + 1], block, distance, size)
            same = _extend(code, block, distance, np.full(len(block), size), 1) == size
            block, distance = block[same], distance[same]
            # Neighbouring blocks with the same distance are one piece of a run.
            order = np.lexsort((block, distance))
            block, distance = block[order], distance[order]
            joined = np.zeros(len(block), bool)
            joined[1:] = (distance[1:] == distance[:-1]) & (block[1:] == block[:-1] + size) & (
                text[block[1:]] == text[block[:-1]])
            heads = np.flatnonzero(~joined)
            end = block[np.append(heads[1:], len(block)) - 1] + size if len(heads) else block
            start, period = block[heads], distance[heads]
            low, high = first[text[start]], first[text[start] + 1]
            start = start - _extend(code, start - 1, period, start - low, -1)
            end = end + _extend(code, end, period, high - period - end, 1) + period
            whole = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append(np.stack([start, end, period], axis=1)[whole])
        size = nearest = 2 * size
    start, end, period = np.concatenate(found).T
    # The same stretch also repeats at multiples of its shortest period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    shortest = np.ones(len(start), bool)
    shortest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[shortest], end[shortest], period[shortest]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    return start, end - start, period, text[start]


def _joined(words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text with one blank between them, as bytes and offsets."""
    start, length = words.start[kept], (words.end - words.start)[kept]
    data = np.full(int(length.sum()) + len(length), 32, np.uint8)
    place = np.cumsum(length + 1) - length - 1
    inside = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    data[np.repeat(place, length) + inside] = words.data[np.repeat(start, length) + inside]
    first = np.concatenate([[0], np.cumsum(kept)])[words.first]
    ends = np.append(place, len(data))
    last = ends[first[1:]][first[1:] > first[:-1]] - 1      # the blank after a text's last word
    return np.delete(data, last), ends[first] - np.concatenate([[0], np.cumsum(first[1:] > first[:-1])])


def search_texts(texts: pa.Array) -> pa.Array:
    """FOUND values of whole texts."""
    parts = []
    for _, _, data, edges in text_slices(texts):
        words = split_words(data, edges, IS_SPACED_WORD, lower=False)
        start, length, period, text = find_runs(words.code, words.first)
        cover = np.zeros(len(words.code) + 1, np.int64)
        np.add.at(cover, start + period, 1)
        np.add.at(cover, start + length, -1)
        collapsed, offsets = _joined(words, np.cumsum(cover)[:-1] == 0)
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.first[text], length, period)],
                                          ["start", "length", "period"])
        ends = np.searchsorted(text, np.arange(len(edges))).astype(np.int32)
        parts.append(pa.StructArray.from_arrays(
            [pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(ends), runs),
             pa.Array.from_buffers(pa.binary(), len(edges) - 1,
                                   [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(collapsed)])],
            ["n_words", "runs", "collapsed"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([
        ("n_words", pa.int64()),
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.binary())]))


def word_runs(text: str = "text") -> Column:
    """Runs in the texts of a column, as a value of type FOUND.

    Words are what ASCII blanks separate, case included, and are numbered from 0. A run
    has at least 24 words and three periods, no shorter period, and can't be
    extended either way. ``runs`` lists them by start, then period.
    ``collapsed`` is the UTF-8 text without the words after the first period
    of any run, one blank between words. Null and blank texts have no words or runs and collapse to
    nothing. Every text is searched on its own, so repeated rows and other columns don't matter.
    """
    # Marked as non-deterministic so that no later step searches twice.
    return F.arrow_udf(search_texts, FOUND).asNondeterministic()(F.expr(texts_as_binary(text)))
