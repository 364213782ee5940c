"""Periodic runs in texts: stretches of words that repeat with a fixed period.

A run is a stretch whose words equal those one period before them, at least two
periods long, that no neighbouring word continues.  All runs of a text come
from its Lyndon roots: at each word the longest Lyndon factor, under the order
of the words and under its reverse, gives the one period worth trying.  Each
candidate is extended in both directions by its longest common extension,
which two suffix trees (of the words and of their reversal) answer in constant
time as the depth of a lowest common ancestor.

Building trees costs far more than reading words, so only stretches that can
hold a run get them: every word of a run stands in a group of ``GROUP`` words
that occurs again in the same text.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
# With runs of MIN_WORDS or more, some group of this many words recurs one period on.
GROUP = MIN_WORDS // 2
# Distinct words numbered before the numbering starts afresh; bounds a task's memory.
NUMBERED_WORDS = 1_000_000
RUNS_TYPE = pa.struct([("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.string())])
RUNS_FIELDS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


class SuffixTree:
    """The suffix tree of a sequence of positive integers, with longest common extensions."""

    def __init__(self, values: list[int]):
        self.text = [*values, 0]  # the closing zero is smaller than every word
        self._build(max(self.text) + 1)
        self._tour()

    def _build(self, width: int) -> None:
        """Ukkonen's construction; ``edges`` maps node * width + first word to the node below."""
        text = self.text
        edges: dict[int, int] = {}
        begin, end, link = [0], [0], [0]
        size = len(text)
        node = edge = length = waiting = 0
        for i, value in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = edges.get(key)
                if below is None:
                    edges[key] = len(begin)
                    begin.append(i)
                    end.append(size)
                    link.append(0)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    first = begin[below]
                    span = end[below] - first
                    if length >= span:
                        edge += span
                        length -= span
                        node = below
                        continue
                    if text[first + length] == value:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    split = len(begin)
                    edges[key] = split
                    edges[split * width + value] = split + 1
                    edges[split * width + text[first + length]] = below
                    begin += (first, i)
                    end += (first + length, size)
                    link += (0, 0)
                    begin[below] = first + length
                    if unlinked:
                        link[unlinked] = split
                    unlinked = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        self.below = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        self.first = np.searchsorted(keys[order] // width, np.arange(len(begin) + 1)).tolist()
        self.spans = (np.array(end) - np.array(begin)).tolist()

    def _tour(self) -> None:
        """Visit the leaves in order, noting the depth at which each parts from the leaf before it.

        These depths are all that an ancestor query needs of the tour: the lowest
        common ancestor of two leaves is the shallowest parting between them.
        """
        below, first, spans = self.below, self.first, self.spans
        leaves: list[int] = []
        partings: list[int] = []
        parting = 0
        stack = [(0, 0, -1)]
        while stack:
            node, depth, apart = stack.pop()
            if apart >= 0:
                parting = apart
            low, high = first[node], first[node + 1]
            if low == high:
                leaves.append(depth)
                partings.append(parting)
                continue
            for at in range(high - 1, low, -1):
                child = below[at]
                stack.append((child, depth + spans[child], depth))
            child = below[low]
            stack.append((child, depth + spans[child], -1))
        size = len(self.text)
        starts = size - np.array(leaves)
        self.rank = np.empty(size, np.int64)
        self.rank[starts] = np.arange(size)
        self.minima = [np.array(partings, np.int32)]
        reach = 1
        while 2 * reach <= size:
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-reach], last[reach:]))
            reach *= 2

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words from positions ``a`` and ``b`` (different ones) on."""
        x, y = self.rank[a], self.rank[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << int(k))])
        return out


def _next_lower(rank: list[int]) -> list[int]:
    """For each position the next one with a lower rank; the length where there is none."""
    size = len(rank)
    found = [size] * size
    for i in range(size - 2, -1, -1):
        own, j = rank[i], i + 1
        while j < size and rank[j] > own:
            j = found[j]
        found[i] = j
    return found


def runs_of(values: np.ndarray, least: int = MIN_WORDS) -> np.ndarray:
    """All runs of at least ``least`` and two periods' length in positive integers, as rows start, length, period."""
    size = len(values)
    forward, backward = SuffixTree(values.tolist()), SuffixTree(values[::-1].tolist())
    rank = forward.rank[:size]
    found = []
    for order in (rank, -rank):
        # The longest Lyndon factor at i ends where the next lower suffix starts.
        after = np.array(_next_lower(order.tolist()))
        i = np.flatnonzero(after < size)
        j = after[i]
        right = j + forward.common(i, j)
        left = i.copy()
        inner = i > 0
        left[inner] -= backward.common(size - i[inner], size - j[inner])
        found.append(np.stack([left, right - left, j - i], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least, 2 * runs[:, 2])]
    return np.unique(runs, axis=0)


def repeating_stretches(numbers: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) covered by groups of words that occur more than once; runs lie within them."""
    if len(numbers) < MIN_WORDS:
        return []
    factor = np.uint64(0x9E3779B97F4A7C15)
    pairs = numbers[:-1] * factor + numbers[1:]
    pairs ^= pairs >> np.uint64(29)
    groups = (pairs[:-4] * factor + pairs[2:-2]) * factor + pairs[4:]
    ordered = np.sort(groups)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return []
    starts = np.flatnonzero(np.isin(groups, again))
    cut = np.flatnonzero(np.diff(starts) > GROUP) + 1
    firsts, lasts = starts[np.r_[0, cut]], starts[np.r_[cut - 1, len(starts) - 1]] + GROUP
    return [(a, b) for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True) if b - a >= MIN_WORDS]


def word_runs(numbers: np.ndarray) -> np.ndarray:
    """The runs of a text whose words are given as numbers, by start and period."""
    found = []
    for start, end in repeating_stretches(numbers):
        _, values = np.unique(numbers[start:end], return_inverse=True)
        found.append(runs_of(values + 1) + [start, 0, 0])
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed_words(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not len(runs):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]


def scan_runs(texts: pa.Array) -> pa.Array:
    numbered: defaultdict[bytes, int] = defaultdict(count(1).__next__)
    sizes, kept, rows = [], [], []
    for text in texts.cast(pa.binary()):
        words = (text.as_py() or b"").split()
        if len(numbered) > NUMBERED_WORDS:
            numbered.clear()
        runs = word_runs(np.fromiter(map(numbered.__getitem__, words), np.uint64, len(words)))
        sizes.append(len(runs))
        rows.append(runs)
        kept.append(b" ".join(collapsed_words(words, runs)))
    columns = np.concatenate([np.empty((0, 3), np.int64), *rows])
    items = pa.StructArray.from_arrays([pa.array(columns[:, k]) for k in range(3)], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), items)
    return pa.StructArray.from_arrays([lists, pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def with_periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``periodic`` (in place of a column of that name) for every whole ``text``.

    ``runs`` lists start, length and period of each run in words, by start and
    period.  ``collapsed`` holds the words, joined by single spaces, without
    those that a run repeats after its first period.  Words are separated by
    ASCII white space; case counts.  Null texts and texts without words have no
    runs and an empty ``collapsed``.  Repeated rows each keep their row.
    """

    @F.arrow_udf(RUNS_FIELDS)
    def scanned(texts: pa.Array) -> pa.Array:
        return scan_runs(texts)

    return docs.withColumn("periodic", scanned("text"))
