"""The stages over a small made-up corpus: each drops what it should and keeps the rest."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    clean = [prose(200) for _ in range(60)]
    passage = prose(40)
    # Made-up texts: clean prose, a copy, a copied benchmark passage, short and empty rows, symbols in place of prose.
    texts = [*clean, clean[0], prose(90) + " " + passage + " " + prose(90), "too short", "", None, " ".join(["$$ ## %%"] * 90)]
    base = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([(i, 1 if i < 60 else 0, 0) for i in [*range(30), 62, 63, 65]], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def test_run_keeps_clean_documents_once(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "piece_ids"]
    rows = result.collect()
    assert sorted(r.doc_id for r in rows) == list(range(60)) and all(r.piece_ids for r in rows)


def test_stages_return_the_columns_they_get(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for table in (docs, docs.limit(0)):
            assert stage(spark, table, folder).columns == docs.columns
