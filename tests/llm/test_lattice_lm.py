"""Lattice scores against all segmentations written out, and counts made word by word."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest

from restock.llm import lattice_lm
from restock.llm.pieces import PieceVocabulary
from restock.llm.words import spaced_words


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return PieceVocabulary.load(f.read())


def slow_probability(text, v):
    if not text:
        return 1.0
    found = math.exp(v.byte_log * len(text[0].encode())) * slow_probability(text[1:], v)
    for n in range(1, len(text) + 1):
        if text[:n] in v.pieces:
            found += math.exp(v.pieces[text[:n]][1]) * slow_probability(text[n:], v)
    return found


def test_sum_over_segmentations(vocabulary):
    for word in ["the", "Über", "of,", "x\U0001f600y", "nation"]:
        assert lattice_lm.lattice_log10(word.encode(), vocabulary) == pytest.approx(math.log10(slow_probability("▁" + word, vocabulary)))
    assert -1e5 < lattice_lm.lattice_log10(b"q" * 5000, vocabulary) < -1000  # no underflow


def test_document_scores(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(lattice_lm, "COMMON", 20)
    draw = random.Random(6)
    texts = [None, "", "unseen", "The the THE"] + [" ".join(draw.choice(["the", "of", "é", "cat.", f"w{draw.randint(0, 50)}"]) for _ in range(draw.randint(1, 60))) for _ in range(40)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = {r.doc_id: r for r in lattice_lm.document_scores(docs, "doc_id % 3 <> 2", vocabulary).collect()}
    c = Counter(w for i, t in enumerate(texts) if i % 3 != 2 for w in [*spaced_words(t), b""])
    total, distinct = c.total(), len(c)
    for i, t in enumerate(texts):
        tokens = [*spaced_words(t), b""]
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in c for w in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((c[w] + 1) / (total + distinct + 1)) for w in tokens))
        assert r.score == pytest.approx(sum(math.log10((c[w] + distinct * 10 ** lattice_lm.lattice_log10(w, vocabulary)) / (total + distinct)) for w in tokens))


def test_no_training_rows_and_no_rows(spark, vocabulary):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    scores = lattice_lm.document_scores(docs, "doc_id > 5", vocabulary).collect()
    assert len(scores) == 3 and all(r.n_known == 0 and r.score < 0 and r.base_score == 0 for r in scores)
    assert lattice_lm.document_scores(docs.limit(0), "true", vocabulary).count() == 0
