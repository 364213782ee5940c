"""Quality rules against counts made word by word."""

from __future__ import annotations

import random
import re
from collections import Counter

from restock.llm import quality_rules as qr


def slow_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measures(spark):
    draw = random.Random(2)
    texts = [None, "", " \t\n", "a", "a b", "a b c", "a a a a", "x\ny\nx\n\n \n", "É <b>#1</b>\x85 | | é \U0001f600$", "b\x0bc\x0cb c b c"]
    texts += [" ".join(draw.choice("abcde") for _ in range(draw.randint(3, 90))).replace("e a", "e\na") for _ in range(40)]
    docs = spark.createDataFrame([(i, t, None, "s", "clash", True) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, measures string, kept boolean")
    got = {r.doc_id: r for r in qr.quality_verdicts(docs).collect()}
    for i, text in enumerate(texts):
        m = got[i].measures
        want = slow_measures(text)
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == want, text
        assert got[i].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (got[i].kept and got[i].base_failed)


def test_limits_follow_the_group(spark):
    # Made up for the test: one source writes tables, so its bars are normal; elsewhere they are junk.
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(6))
    prose = lambda: " ".join(word() for _ in range(80))
    table = lambda: " | ".join(word() for _ in range(80))
    rows = [(i, prose(), "en", "news") for i in range(300)] + [(1000 + i, table(), "en", "tables") for i in range(300)]
    rows += [(5000, table(), "en", "news"), (5001, table(), "en", "tables"), (5002, table(), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in qr.accepted(docs).collect()}
    assert kept == {r[0] for r in rows} - {5000}
    assert qr.accepted(docs).columns == docs.columns
    assert qr.accepted(docs.limit(0)).count() == 0


def test_small_languages_have_limits(spark):
    # Made up for the test: prose, and the same with a symbol after every word.
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(6))
    prose = lambda: " ".join(word() for _ in range(80))
    junk = lambda: " # ".join(word() for _ in range(80))
    rare = [(1000, prose(), "is", "news"), (1001, junk(), "is", "news"), (1002, junk(), None, None)]
    for others in (20, 200):
        rows = [(i, prose(), "en", "news") for i in range(others)] + rare
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        assert {r.doc_id for r in qr.accepted(docs).collect()} == {r[0] for r in rows} - {1001, 1002}
