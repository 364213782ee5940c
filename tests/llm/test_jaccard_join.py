"""Groups of similar shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from restock.llm import jaccard_join, queries


def slow_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


def slow_groups(docs):
    sets = {key: slow_set(text) for key, text in docs}
    group = {key: key for key in sets}
    keys = sorted(sets)
    holding = {}
    for key in keys:
        for s in sets[key]:
            holding.setdefault(s, []).append(key)
    for a in keys:
        for b in {k for s in sets[a] for k in holding[s] if k > a}:
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in keys}


def near_copies(draw, n_bases, n_copies):
    """Texts made up for the test: copies with a few words changed, so that many pairs lie near the limit."""
    texts = []
    for _ in range(n_bases):
        base = [draw.choice(["Über", "the", "cat"] + [f"w{draw.randrange(200)}"] * 9) for _ in range(draw.choice([5, 8, 40, 150, 400]))]
        for _ in range(n_copies):
            words = list(base)
            for _ in range(draw.randint(0, max(1, len(words) // 40))):
                words[draw.randrange(len(words))] = draw.choice(["dog", "CAT", "x"])
            texts.append(" ".join(words[draw.randint(0, len(words) // 20) :]))
    return texts


@pytest.mark.parametrize("block, leaf", [(4096, 48), (7, 4)])
def test_groups_match_all_pairs(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "LEAF", leaf)
    draw = random.Random(8)
    shared = " ".join(f"p{k}" for k in range(60))
    texts = [None, "", " \n", "one", "One", "one two", "a b c d", "a b c d e", *near_copies(draw, 25, 14)]
    texts += [f"{shared} {t}" for t in near_copies(draw, 30, 1)]  # a passage that unrelated texts share
    texts += [" ".join(map(str, range(60_000))), " ".join(map(str, range(100, 60_000)))]
    docs = [(k + 5, t) for k, t in enumerate(texts)]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, set_key string")
    got = jaccard_join.similarity_groups(table).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == slow_groups(docs) and len(got) == len(docs)


def test_regions_divided_by_pivots_keep_all_links():
    draw = random.Random(2)
    shingles = jaccard_join.Shingles()
    sets = list({s.tobytes(): s for s in map(shingles.of, near_copies(draw, 12, 60)) if len(s)}.values())
    region = jaccard_join.Region(np.arange(len(sets)), sets)
    similar = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            assert region.part[i] == region.part[j] or not similar(a, b)
    assert all(similar(sets[a], sets[b]) for a, b in region.links)


def test_missing_ids_repeats_and_no_rows(spark):
    text = "a b c d e f"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (None, "x y z w v"), (3, None)], "doc_id long, text string")
    rows = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in jaccard_join.similarity_groups(docs).collect())
    assert rows == [("3", 0, 3), ("7", 3, 7), ("7", 3, 7), ("None", 2, None), ("None", 3, 7)]
    assert jaccard_join.similarity_groups(docs.limit(0)).count() == 0


def test_query_over_tables(spark, data_root):
    folder = f"{data_root}/odd"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = queries.similar_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == slow_groups(docs)
