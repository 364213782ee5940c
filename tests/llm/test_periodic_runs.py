"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from restock.llm import periodic_runs, queries


def slow_runs(words, least=12):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if len(stretch) >= max(least, 2 * period) and not smaller:
                found.append((start, len(stretch), period))
            start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(draw):
    words = [draw.choice("ab" if draw.random() < 0.5 else "abcdefgh") for _ in range(draw.randint(0, 70))]
    if len(words) > 4 and draw.random() < 0.6:
        start = draw.randrange(len(words))
        period = draw.randint(1, max(1, (len(words) - start) // 2))
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("least", [2, 12])
def test_all_runs_are_found(least):
    draw = random.Random(least)
    for _ in range(600):
        words = made_up_words(draw)
        numbers = np.array([ord(w) for w in words], np.uint64)
        if least == 12:
            got = periodic_runs.word_runs(numbers)
        elif len(words) > 1:
            got = periodic_runs.runs_of(numbers.astype(np.int64), least)
        else:
            continue
        assert sorted(map(tuple, got.tolist()), key=lambda r: (r[0], r[2])) == slow_runs(words, least)


def test_query_values(spark):
    draw = random.Random(3)
    texts = [" \t".join(made_up_words(draw)) for _ in range(200)]
    # Odd rows made up for the test: no text, no words, odd characters, repeated rows, a very long text.
    texts += [None, "", " \n", "Über \x1c über " * 9, texts[0], texts[0], "one two three " * 60_000 + " ".join(map(str, range(100_000)))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, periodic string")
    got = {r.doc_id: r for r in queries.run_digests(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = (text or "").encode().split()
        runs = slow_runs(words)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        row = got[i]
        assert row.n_runs == len(runs)
        assert (row.start, row.length, row.period) == (best or (None,) * 3)
        assert row.exponent_milli == (best and 1000 * best[1] // best[2])
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        again = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert row.collapsed_sha256 == hashlib.sha256(b" ".join(w for k, w in enumerate(words) if k not in again)).hexdigest()
    long = got[len(texts) - 1]
    assert (long.n_runs, long.start, long.length, long.period) == (1, 0, 180_000, 3)


def test_repeats_of_rows_other_columns_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b " * 8, "x")] * 2, "doc_id long, text string, runs string")
    rows = periodic_runs.with_periodic_runs(docs).collect()
    assert [(r.runs, r.periodic.collapsed, [tuple(x) for x in r.periodic.runs]) for r in rows] == [("x", "a b", [(0, 16, 2)])] * 2
    assert periodic_runs.with_periodic_runs(docs.limit(0)).count() == 0
