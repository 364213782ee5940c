"""Token shards against the tokenizer itself, by an exact round trip."""

from __future__ import annotations

import gc
import glob
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from restock.llm import token_shards as ts

# Texts made up for the test: runs of white space, odd characters, contractions, a special token's string.
TEXTS = [
    "Hello world, it's  me.\n\nAgain   and again \n x", "", None, " leading", "trailing  ", "a\tb c  d", "don't 's 123 4a5",
    "<|endoftext|> at the start", "in<|endoftext|>the middle, \n<|endoftext|>\n .<|endoftext|>, and the end <|endoftext|>", "<|endoftext|>", "<|endoftext |>", "naïve 日本語 \U0001f600 ok", "x" * 5000, " \n \n ", "one\x1ctwo \x1c three", "Hello world, it's  me.\n\nAgain   and again \n x",
]


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def expected(tokenizer_json: str, texts) -> list[list[int]]:
    t = Tokenizer.from_str(tokenizer_json)
    return [[*e.ids, 2] for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def test_shards_hold_the_tokenizers_ids(spark, tmp_path, tokenizer_json):
    rows = [(100 - i, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    folder = str(tmp_path / "shards")
    ts.write_shards(docs, tokenizer_json, 2, folder, shard_text_bytes=1000)
    got = {r.doc_id: r for r in ts.with_global_start(ts.read_documents(spark, folder, 2)).collect()}
    start = 0
    want = dict(zip((r[0] for r in rows), expected(tokenizer_json, TEXTS), strict=True))
    for key in sorted(want):
        ids = want[key]
        assert (got[key].start, got[key].n_tokens, got[key].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    shards = []
    for p in glob.glob(f"{folder}/part-*"):
        with open(p, "rb") as f:
            shards.append(ts.Shard(f.read(), 2))
    assert len(shards) > 1
    for key, ids in want.items():
        assert [list(x) for s in shards if (x := s.tokens(key)) is not None] == [ids]
    assert all(s.tokens(-5) is None for s in shards)


def test_null_and_repeated_keys_and_empty_table(spark, tmp_path, tokenizer_json):
    docs = spark.createDataFrame([(None, "no key"), (7, "first"), (7, "second one"), (None, None)], "doc_id long, text string")
    got = ts.document_token_index(docs, tokenizer_json, 2, str(tmp_path / "a")).collect()
    assert sorted(r.n_tokens for r in got if r.doc_id is None) == sorted(map(len, expected(tokenizer_json, ["no key", ""])))
    assert sum(r.doc_id == 7 for r in got) == 2
    assert sorted(r.start for r in got) == sorted({r.start for r in got})
    assert ts.document_token_index(docs.limit(0), tokenizer_json, 2, str(tmp_path / "b")).count() == 0


def test_encoding_does_not_search_for_reference_cycles(tokenizer_json, monkeypatch):
    encoder = ts.WordEncoder(tokenizer_json, 2)
    word_ids, searching = encoder.word_ids, []
    monkeypatch.setattr(encoder, "word_ids", lambda words: searching.append(gc.isenabled()) or word_ids(words))
    texts = ["some words, made up for the test", "and more words"]
    ids = encoder.encode(pa.array(texts))
    assert searching == [False] and gc.isenabled()
    assert [np.frombuffer(x, "<u2").tolist() for x in ids.to_pylist()] == [x[:-1] for x in expected(tokenizer_json, texts)]


def test_cut_texts_give_the_tokenizers_ids(tokenizer_json):
    # Made-up texts of odd neighbours: white space of many kinds, contractions, marks, digits, other scripts, an added token.
    parts = [*"ab1'.,-( \n\t\r", "  ", " \n", "\n\n", "'s", "'ll", " the", "\x1c", "\x7f", "\x85", "\u00a0", "\u2003", "\u3000", "\u200b", "\ufeff", "\u0301", "é", "Ω", "日", "ー", "\u0663", "\U0001f600", "<|endoftext|>"]
    pick = random.Random(3)
    texts = ["".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(20_000)]
    ids = ts.WordEncoder(tokenizer_json, 2).encode(pa.array(["before", *texts]).slice(1))
    assert [np.frombuffer(x, "<u2").tolist() for x in ids.to_pylist()] == [x[:-1] for x in expected(tokenizer_json, texts)]


def test_kept_words_take_few_bytes(tokenizer_json):
    encoder = ts.WordEncoder(tokenizer_json, 2)
    n = 100_000
    # Made-up words of four letters, each once.
    words = pa.array([" ".join("".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(n))])
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(words)
        assert tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow < 40 * n
    finally:
        tracemalloc.stop()


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    slots = ts.PerfectHash.build(keys).slots(keys)
    assert sorted(slots) == list(range(len(keys)))
