"""Passages of benchmark items against a search at every word."""

from __future__ import annotations

import random
import re

from restock.llm import decontamination as dc


def slow_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def slow_hits(text, items):
    words, hit, found = slow_words(text), set(), set()
    for item_id, item in items:
        w = slow_words(item)
        n = min(len(w), 10)
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_every_shared_window_is_found(spark):
    # Texts and items made up for the test, from few words, so that chance overlaps of all lengths occur.
    draw = random.Random(8)
    make = lambda n, of="abc": " ".join(draw.choice(of) for _ in range(n))
    items = [(i, make(draw.randint(8, 30), "abcdé")) for i in range(30)] + [(40, "Ä single"), (41, ""), (42, None), (43, "x y z u v w q"), (44, make(25, "abcd")), (45, make(10))]
    texts = [None, "", "...", "X-Y z,U v_w q", "ä single", "Ä SINGLE thing", make(5)]
    texts += [make(draw.randint(5, 200), draw.choice(["abc", "abcdé", "abcdefghij"])) for _ in range(60)]
    texts += [make(20, "efgh") + "! " + items[k][1].upper().replace("É", "é") + " " + make(9, "efgh") for k in range(12)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.row.doc_id: r for r in dc.find_passages(docs, benchmark).collect()}
    want = {i: slow_hits(t, items) for i, t in enumerate(texts)}
    assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in got.items()} == want
    assert {r.doc_id for r in dc.without_passages(docs, benchmark).collect()} == {i for i, w in want.items() if not w[1]}
    assert dc.without_passages(docs, benchmark.limit(0)).count() == len(texts)
    assert dc.without_passages(docs.limit(0), benchmark).columns == docs.columns


def test_repeated_rows_keep_their_rows(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (1, "clean")], "doc_id long, text string")
    found = dc.find_passages(docs, spark.createDataFrame([("q", text), ("q", text), (None, "clean")], "item_id string, text string")).collect()
    assert sorted((r.n_hit, r.n_items) for r in found) == [(0, 0), (10, 1), (10, 1), (10, 1)]
