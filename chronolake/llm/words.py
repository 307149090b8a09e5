"""Word and shingle fingerprints of whole Arrow batches of texts, with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
# Bytes handled at a time. Memory is about 40 times this, or 40 times the longest text.
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANKS = (9, 10, 11, 12, 13, 32)
IS_SPACED_WORD = ~np.isin(np.arange(256), BLANKS)
# ASCII letters and digits, and every byte of a longer UTF-8 character.
IS_ALNUM_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b > 127 for b in range(256)])
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.int64).astype(U64)


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns words ``first[i]:first[i+1]``."""

    first: np.ndarray
    start: np.ndarray   # first byte of each word in ``data``
    end: np.ndarray
    code: np.ndarray    # 64-bit fingerprint of each word
    data: np.ndarray    # bytes of the texts, lower-cased if the words are
    edges: np.ndarray   # text ``i`` owns bytes ``edges[i]:edges[i+1]``


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def unmix(x: np.ndarray) -> np.ndarray:
    """The integers that ``mix`` made ``x`` of."""
    x = (x ^ (x >> U64(31)) ^ (x >> U64(62))) * U64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = (x ^ (x >> U64(27)) ^ (x >> U64(54))) * U64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> U64(30)) ^ (x >> U64(60))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Parts of a text column as (first row, end row, bytes, byte edges).

    A null text counts as empty. A part holds SLICE_BYTES, or one longer text.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, side="right")) - 1
        high = min(max(high, low + 1), len(texts))
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def word_bounds(data: np.ndarray, edges: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, ...]:
    """First byte and end of each run of bytes that ``is_word`` marks, and which bytes lie in runs.

    A run ends where its text does.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] |= inside[edges]
    start = np.flatnonzero(opens)
    stops = np.zeros(len(data) + 1, bool)
    stops[1:] = inside[:-1] & ~inside[1:]
    cut = edges[edges > 0]
    stops[cut] |= inside[cut - 1]
    return start, np.flatnonzero(stops), inside


def split_words(data: np.ndarray, edges: np.ndarray, is_word: np.ndarray, lower: bool = True) -> Words:
    """Split texts into runs of the bytes that ``is_word`` marks, A-Z lower-cased first if ``lower``."""
    data = LOWER[data] if lower else data
    start, end, inside = word_bounds(data, edges, is_word)
    code = np.zeros(0, U64)
    if len(start):
        length = end - start
        held = np.flatnonzero(inside)
        depth = np.arange(len(held)) - np.repeat(np.cumsum(length) - length, length)
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(int(length.max()) + 1, 0x9E3779B97F4A7C15, U64))
            code = mix(np.add.reduceat(BYTE_CODES[data[held]] * powers[depth],
                                       np.cumsum(length) - length))
    return Words(np.searchsorted(start, edges), start, end, code, data, edges)


def shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every run of ``size`` word codes (all of them if fewer)."""
    size = min(size, len(codes))
    if not size:
        return codes
    count = len(codes) - size + 1
    with np.errstate(over="ignore"):
        out = np.full(count, size, U64)
        for i in range(size):
            out = (out ^ (out >> U64(32))) * U64(0xD6E8FEB86659FD93) + codes[i:i + count]
        return mix(out)


def texts_as_binary(column: str = "text") -> str:
    """SQL for a text column as UTF-8 bytes, which Arrow then hands over unchanged."""
    return f"cast({column} as binary)"
