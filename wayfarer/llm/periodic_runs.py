"""Periodic runs of words: stretches that repeat a phrase over and over.

The suffixes of a text's words are sorted, and neighbours with a common prefix
form the intervals of a tree. Joining intervals from the longest prefix upwards
brings the occurrences of each phrase together. Two occurrences from different
parts of an interval end their common phrase where the text stops agreeing; if
different words stand before them it can't begin earlier either, so they are a
maximal pair. A pair no further apart than the least number of repetitions
allows is a run, with their distance as its period: nothing is left to extend.

An interval whose occurrences all follow one word is a list of a single class;
two such lists of the same class have no maximal pair and are joined unseen.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

LEAST_WORDS = 6
LEAST_REPEATS = 4
SEARCHED_ROWS = 500  # rows whose results a worker holds at once
RUNS = T.ArrayType(T.StructType([T.StructField(part, T.LongType()) for part in ("start", "length", "period")]))

_MIXED = -2  # the class of a list whose occurrences follow different words


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes and the words that each has in common with the one before it.

    Ranks by the first 1, 2, 4, ... words are kept, so that common prefixes
    are put together from them; there are as many as the longest repeat needs.
    """
    n = len(words)
    ranks = [np.append(np.unique(words, return_inverse=True)[1], -1).astype(np.int32)]
    while ranks[-1].max() < n - 1:
        last, width = ranks[-1], 1 << (len(ranks) - 1)
        after = np.full(n, -1, np.int64)
        after[: max(n - width, 0)] = last[width:n]
        both = last[:n].astype(np.int64) * (n + 1) + after + 1
        ranks.append(np.append(np.unique(both, return_inverse=True)[1], -1).astype(np.int32))
    order = np.empty(n, np.int64)
    order[ranks[-1][:n]] = np.arange(n)
    common = np.zeros(n, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = order[:-1] + common[1:], order[1:] + common[1:]
        same = ranks[level][np.minimum(a, n)] == ranks[level][np.minimum(b, n)]
        common[1:] += same.astype(np.int64) << level
    return order, common


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """All runs of a sequence of word numbers: (start, length, smallest period), by start and then period.

    A run has at least ``least_words`` words and ``least_repeats`` (2 or more) periods.
    """
    if len(words) < max(least_words, least_repeats):
        return []
    order, common = _sorted_suffixes(words)
    # two occurrences share all of their run but one period
    least_common = min(max(least_words - period, (least_repeats - 1) * period) for period in range(1, least_words + 1))
    deep = common >= least_common
    if not deep.any():
        return []
    before = np.concatenate([[-1], words[:-1]]).tolist()
    found: dict[tuple[int, int], int] = {}

    def joined(a: tuple[list[int], int], b: tuple[list[int], int], depth: int) -> tuple[list[int], int]:
        (few, few_class), (many, many_class) = (a, b) if len(a[0]) <= len(b[0]) else (b, a)
        if few_class != many_class or few_class == _MIXED:
            farthest = depth // (least_repeats - 1)
            for x in few:
                at = bisect_left(many, x)
                for y in many[max(at - 1, 0) : at + 1]:
                    first, period = min(x, y), abs(x - y)
                    if period <= farthest and depth + period >= least_words and before[x] != before[y]:
                        key = (first, depth + period)
                        found[key] = min(found.get(key, period), period)
            many_class = many_class if few_class == many_class else _MIXED
        if len(few) * 16 < len(many):
            for x in few:
                insort(many, x)
        else:
            many = sorted(many + few)
        return many, many_class

    # each stretch of neighbours with a long enough common prefix is a tree of its own
    edges = np.flatnonzero(np.diff(np.concatenate([[False], deep, [False]]).astype(np.int8)))
    for first, end in edges.reshape(-1, 2).tolist():
        suffixes, depths = order[first - 1 : end].tolist(), common[first:end].tolist()
        open_intervals: list[tuple[int, tuple[list[int], int]]] = []
        here = ([suffixes[0]], before[suffixes[0]])
        for suffix, depth in zip(suffixes[1:], depths, strict=True):
            while open_intervals and open_intervals[-1][0] >= depth:
                deeper, earlier = open_intervals.pop()
                here = joined(earlier, here, deeper)
            open_intervals.append((depth, here))
            here = ([suffix], before[suffix])
        while open_intervals:
            deeper, earlier = open_intervals.pop()
            here = joined(earlier, here, deeper)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of every run only its first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def with_periodic_runs(
    docs: DataFrame,
    text_col: str = "text",
    runs_col: str = "runs",
    collapsed_col: str = "collapsed",
    least_words: int = LEAST_WORDS,
    least_repeats: int = LEAST_REPEATS,
) -> DataFrame:
    """``docs`` with all periodic runs of every whole text, and the text without their repetitions.

    Words are what ASCII white space separates, numbered from 0. ``runs_col``
    lists start, length and smallest period of every run, by start and then
    period; ``collapsed_col`` keeps of each run its first period, with single
    spaces between words. A null or blank text has no runs and collapses to an
    empty text. Columns of these names are replaced; rows are neither shuffled
    nor compared with each other. A text needs about 4 bytes of memory a word
    for every doubling of its longest repeat.
    """

    kept = docs.drop(runs_col, collapsed_col)
    schema = T.StructType(list(kept.schema.fields)).add(runs_col, RUNS).add(collapsed_col, "string")
    text_at = kept.columns.index(text_col)
    names, arrow_runs = schema.names, pa.list_(pa.struct([(part, pa.int64()) for part in RUNS.elementType.names]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SEARCHED_ROWS):
                part = batch.slice(at, SEARCHED_ROWS)
                all_runs, collapsed = [], []
                for text in part.column(text_at).to_pylist():
                    words = (text or "").encode("utf-8", "replace").split()  # splits at ASCII white space only
                    numbers: dict[bytes, int] = {}
                    sequence = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
                    runs = find_runs(sequence, least_words, least_repeats)
                    all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                    collapsed.append(collapse(words, runs).decode())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(all_runs, arrow_runs), pa.array(collapsed, pa.string())], names=names)

    return kept.mapInArrow(search, schema)
