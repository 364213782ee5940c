"""The values that the queries derive from their operators, on a small folder of made-up tables."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from restock.llm import queries
from restock.llm.piece_codec import lattice_words


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(9)
    prose = lambda n: " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 8))) for _ in range(n))
    passages = {f"i{k}": prose(15) for k in range(4)} | {"i10": prose(4)}
    texts = [prose(80) for _ in range(60)] + ["## || %% " * 40 for _ in range(20)]
    texts += [f"{prose(30)} {passages['i3'].upper()}, {passages['i10']}. {prose(5)}", passages["i1"], None, "", passages["i1"], prose(40_000)]
    base = str(tmp_path_factory.mktemp("values"))
    rows = [(i, t, "en", "web", "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(list(passages.items()), "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    labels = [(i, int(i < 60), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base, texts


def test_passages(spark, folder):
    base, texts = folder
    got = {r.doc_id: r for r in queries.benchmark_passages(spark, base).collect()}
    digest = lambda *items: hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
    assert len(got) == len(texts)
    assert (got[80].n_hit, got[80].n_items, got[80].items_sha256, got[80].contaminated) == (19, 2, digest("i3", "i10"), True)
    assert [(got[i].n_words, got[i].n_hit, got[i].items_sha256) for i in (81, 84)] == [(15, 15, digest("i1"))] * 2
    assert [(got[i].n_words, got[i].items_sha256, got[i].contaminated) for i in (0, 82, 83)] == [(80, digest(), False), (0, digest(), False), (0, digest(), False)]
    assert (got[85].n_words, got[85].n_hit) == (40_000, 0)


def test_verdicts(spark, folder):
    base, texts = folder
    got = {r.doc_id: r for r in queries.rule_verdicts(spark, base).collect()}
    assert [got[i].n_words for i in (0, 60, 82, 83, 85)] == [80, 120, 0, 0, 40_000]
    assert all(got[i].kept and not got[i].base_failed for i in range(60)) and not any(got[i].kept for i in range(60, 80))


def best_count(word, pieces):
    """Pieces of the most probable segmentation, by trying them all."""
    best = {0: (0.0, 0)}
    for end in range(1, len(word) + 1):
        options = [(best[start][0] + pieces[word[start:end]][1], best[start][1] + 1) for start in range(end) if start in best and word[start:end] in pieces]
        if options:
            best[end] = max(options, key=lambda x: x[0])
    return best[len(word)][1]


def test_token_counts(spark, folder):
    base, texts = folder
    pieces = queries.piece_vocabulary().pieces
    got = {r.doc_id: r.n_tokens for r in queries.document_token_counts(spark, base).collect()}
    assert len(got) == len(texts)
    for i in [*range(40), 81, 84, 85]:
        assert got[i] == sum(best_count(w, pieces) for w in lattice_words(texts[i])), i
