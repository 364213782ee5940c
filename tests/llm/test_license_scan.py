"""Licence scans against a search at every word and hand-made notices."""

from __future__ import annotations

import random
from pathlib import Path

from restock.llm import license_scan as ls
from restock.llm.words import plain_words

# Texts made up for the test.
TEXTS = [
    None, "", "...", "Mit License; MIT LICENSE mit license", "cc by cc by-nc by", "A cc\x7fby ccby Apache-License é",
    "x Licensed under the Apache License, Version 2.0. y", "This work is licensed under the GNU General Public License, version 3.",
    "intro words " + ls.TEMPLATES["MIT"][0].replace("free of charge", "free of any charge") + " outro", "the of and in this software is provided to any person",
]


def slow_places(words):
    found = []
    for i in range(len(words)):
        for phrase, label in ls.PHRASES.items():
            p = [w.encode() for w in phrase.split()]
            if words[i : i + len(p)] == p:
                found.append((i, label))
    return found


def test_phrases_and_templates(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, license_scan string")
    got = {r.doc_id: r.license_scan for r in ls.with_license_scan(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = plain_words(text)
        places = slow_places(words)
        starts = [p for p, _ in places]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert got[3].n_base == 3 and got[6].labels == "Apache-2.0,apache" and got[7].labels == "GPL-3.0,gpl"
    assert got[8].labels == "MIT" and got[8].score > 0.9 and got[9].score == 0 == got[0].score
    assert ls.with_license_scan(docs.limit(0)).count() == 0


def test_runs_are_the_longest_common_ones():
    draw = random.Random(3)
    make = lambda n: " ".join(draw.choice("abc") for _ in range(n))
    templates = {"x": [make(40), make(25)], "y": [make(30)]}
    automaton = ls.LicenseAutomaton(templates)
    flat = [plain_words(t) for texts in templates.values() for t in texts]
    text = plain_words(make(300))

    def stands(run, t):
        return any(t[i : i + len(run)] == run for i in range(len(t)))

    want = set()
    for k, t in enumerate(flat):
        for end in range(1, len(text) + 1):
            size = max(n for n in range(end + 1) if n == 0 or stands(text[end - n : end], t))
            if size >= ls.MIN_RUN and (end == len(text) or not stands(text[end - size : end + 1], t)):
                want.add((k, end - size, size))
    got = {(k, start, size) for k, runs in automaton.runs(text).items() for start, at, size in runs}
    assert got == want and want
    assert all(flat[k][at : at + n] == text[s : s + n] for k, runs in automaton.runs(text).items() for s, at, n in runs)


def test_short_notices_before_words_of_longer_ones():
    # Texts made up for the test.
    automaton = ls.known_licenses()
    for text in ["Licensed under the Apache License, Version 2.0. The parser", 'Licensed under the Apache License, Version 2.0 (the "License"). The parser', "Licensed under the Apache License, Version 2.0"]:
        *_, labels, score, spans = ls.scan_text(text, automaton)
        assert (labels, score, spans) == ("Apache-2.0,apache", 1.0, [("Apache-2.0", 0, 7, 1.0)]), text


def labels_of(text: str) -> str:
    return ",".join(sorted({label for label, *_ in ls.known_licenses().spans(plain_words(text))}))


def test_related_licences_are_told_apart():
    for label, texts in ls.TEMPLATES.items():
        for text in texts:
            assert labels_of(f"Some words before. {text} And some after.") == label, text
    # Two notices in one text, and a notice many times over; made up for the test.
    gpl, bsd = ls.TEMPLATES["GPL-2.0"][1], ls.TEMPLATES["BSD-2-Clause"][0]
    assert labels_of(f"{gpl} Parts are under other terms: {bsd}") == "BSD-2-Clause,GPL-2.0"
    spans = ls.known_licenses().spans(plain_words(f"{gpl} next file " * 500))
    assert len(spans) == 500 and {s[0] for s in spans} == {"GPL-2.0"}


def test_full_licence_texts_with_edits():
    folder = Path(ls.__file__).parent / "licenses"
    for file in folder.iterdir():
        text = file.read_text(encoding="utf-8")
        label = file.name.removesuffix(".txt")
        assert labels_of(text) == label
        words = text.split()
        for at in range(150, len(words), 300):  # a changed word now and then
            words[at] = "changed"
        assert labels_of(" ".join(words)) == label
        assert label not in labels_of(" ".join(words[: len(words) // 2])).split(",")
