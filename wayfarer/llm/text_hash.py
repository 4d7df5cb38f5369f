"""Vectorised hashing of words, shingles and byte n-grams over Arrow text columns.

Texts are read as one byte buffer per batch, so no Python string is made. A
word is a run of ASCII letters and digits or non-ASCII bytes; ASCII capitals
count as small letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20  # hashing works on pieces of about this size to bound memory

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for low, high in ((48, 57), (97, 122), (128, 255)):
        table[low : high + 1] = np.arange(low, high + 1)
    table[65:91] = np.arange(97, 123)
    return table


WORD_BYTES = _word_bytes()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins (one more offset than rows); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that end at a byte between words."""
    begin = 0
    while begin < len(data):
        end = begin + PIECE_BYTES
        while end < len(data):
            gap = np.flatnonzero(WORD_BYTES[data[end : end + 4096]] == 0)
            if len(gap):
                end += int(gap[0])
                break
            end += 4096
        end = min(end, len(data))
        yield begin, end
        begin = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in order, and the range of words of each row (as offsets)."""
    hashes, starts = [], []
    for begin, end in _pieces(data):
        low = WORD_BYTES[data[begin:end]]
        is_word = low > 0
        first = is_word.copy()
        first[1:] &= ~is_word[:-1]
        rows = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        first[rows] |= is_word[rows]
        at = np.flatnonzero(first)
        if len(at):
            sums = np.add.reduceat(low * _powers(_BASE, len(low)), at)
            hashes.append(mix(sums * _powers(_BASE_INVERSE, len(low))[at]))
            starts.append(at + begin)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and their range per row.

    A row of fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(bounds)
    ends = np.repeat(bounds[1:], counts)
    at = np.arange(len(words))
    total = words.copy()
    for step in range(1, size):
        follower = np.zeros(len(words), np.uint64)
        follower[:-step or None] = words[step:]
        follower[at + step >= ends] = 0
        total = total * _BASE + follower
    keep = at <= np.maximum(ends - size, np.repeat(bounds[:-1], counts))
    per_row = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(per_row)])
