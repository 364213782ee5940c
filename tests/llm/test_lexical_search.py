"""Ranked search against scores summed term by term in whole numbers."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from restock.llm import lexical_search, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def slow_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow_search(items, docs, top=20):
    counts = [(key, Counter(slow_terms(text))) for key, text in docs]
    counts = [(key, c, c.total()) for key, c in counts if c]
    n_documents, n_words = len(counts), sum(n for _, _, n in counts)
    frequency = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for key, c, n in counts:
            norm = 75 + 25 * n * n_documents // n_words
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm)) for t in slow_terms(text) if c[t])
            if score > 0 and key is not None:
                scored.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up(draw, n):
    return " ".join(draw.choice(["Über", "the", "x,y", "cat", "DOG", "a1", "mat."] + [f"w{draw.randrange(300)}"] * 6) for _ in range(n))


@pytest.mark.parametrize("cells, terms", [(1 << 23, 4096), (3000, 7)])
def test_ranking_matches_scores_summed_by_term(spark, monkeypatch, cells, terms):
    monkeypatch.setattr(lexical_search, "TILE_CELLS", cells)
    monkeypatch.setattr(lexical_search, "TILE_TERMS", terms)
    draw = random.Random(6)
    docs = [(k, made_up(draw, draw.randint(0, 60))) for k in range(400)]
    # Odd rows made up for the test: no text, no terms, one text often, a repeated row, no id, a very long text.
    docs += [(400, None), (401, " ,. ")] + [(500 - k, "the cat w7 w8") for k in range(60)] + [docs[3], (None, "the w9 cat"), (600, made_up(draw, 50_000))]
    items = [(f"i{k}", made_up(draw, draw.randint(1, 30))) for k in range(25)] + [("copies", "w7 w8 w8"), ("none", None), ("unknown", "zzz"), ("i0", "cat")]
    got = lexical_search.best_documents(
        spark.createDataFrame([(*i, "clash") for i in items], "item_id string, text string, score string"), spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, key string")
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == slow_search(items, docs)


def test_products_are_exact_for_large_weights():
    draw = np.random.default_rng(1)
    weights = draw.integers(0, 2**36, (3, 5000))
    impacts = draw.integers(0, 10**6, (5000, 2))
    terms, column = (x.ravel() for x in np.indices(impacts.shape))
    got = lexical_search.WeightMatrix(weights).scores(terms, column, impacts.ravel(), 2)
    assert (got == weights @ impacts).all()


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lexical_search.best_documents(items, docs.limit(0)).count() == 0
    assert lexical_search.best_documents(items.limit(0), docs).count() == 0
    assert lexical_search.best_documents(items, docs).count() == 1


def test_query_over_tables(spark, data_root):
    folder = f"{data_root}/odd"
    read = lambda table, *columns: [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]
    got = queries.benchmark_search(spark, folder).collect()
    assert sorted(map(tuple, got)) == slow_search(read("benchmark", "item_id", "text"), read("documents", "doc_id", "text"))
