"""Licence notices in documents: exact phrases, and spans shared with licence templates.

All templates go into one generalised suffix automaton over words.  A text
streams through it word by word; the automaton always knows the longest run up
to the current word that stands in each template, so a short notice is found
where a longer one goes on with its words.  Long runs of one template are
chained in order, and the share of the template they cover is its score.
Licences share most of their words with their relatives, so of two licences
found in the same place only the one that explains more of the text counts.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from importlib.resources import files
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.words import plain_words

# Phrases whose presence alone gives the label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices and grants by SPDX identifier, as their publishers word them; full texts of the longer licences are in ``licenses``.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law
        or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program
        is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.""",
    ],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version. This program
        is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.""",
    ],
    "LGPL-3.0": [
        "licensed under the GNU Lesser General Public License, version 3",
        """This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This
        library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details.""",
    ],
    "LGPL-2.1": [
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License
        as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version. This
        library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details.""",
    ],
    "AGPL-3.0": [
        "licensed under the GNU Affero General Public License, version 3",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This
        program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for more details.""",
    ],
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
        is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software.""",
    ],
    "BSD-2-Clause": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution.""",
    ],
    "BSD-3-Clause": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution. Neither the name of the
        copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
        with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": [
        """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work""",
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software
        to the public domain worldwide. This software is distributed without any warranty.""",
    ],
}
# A run shorter than this many words is chance; a template is found when its chained runs cover this share.
MIN_RUN = 5
MIN_COVERED = 0.8
# In a long licence phrases recur; runs under this share of it do not tell where in the licence they stand.
MIN_SHARE = 0.02

SCAN_TYPE = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label: string, first: long, last: long, covered: double>>"


class LicenseAutomaton:
    """Suffix automaton of several word sequences; each state knows where its run first ends in each sequence."""

    def __init__(self, templates: dict[str, list[str]] = TEMPLATES):
        self.next: list[dict[bytes, int]] = [{}]
        self.length, self.link = [0], [-1]
        self.ends: list[dict[int, int]] = [{}]
        self.labels: list[str] = []
        self.sizes: list[int] = []
        for label, texts in templates.items():
            for text in texts:
                last = 0
                words = plain_words(text)
                for at, word in enumerate(words):
                    last = self._extend(last, word)
                    self.ends[last].setdefault(len(self.labels), at)
                self.labels.append(label)
                self.sizes.append(len(words))
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            above = self.ends[self.link[state]]
            for template, at in self.ends[state].items():
                above[template] = min(at, above.get(template, at))
        # Per state and template: words and first end of the longest end of the state's run that stands there.
        self.held: list[dict[int, tuple[int, int]]] = [{} for _ in self.length]
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            if self.length[state] >= MIN_RUN:
                self.held[state] = self.held[self.link[state]] | {template: (self.length[state], at) for template, at in self.ends[state].items()}

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.length) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the run of ``state`` and ``word``, parted from longer runs where needed."""
        found = self.next[state][word]
        if self.length[found] == self.length[state] + 1:
            return found
        part = self._state(self.length[state] + 1, dict(self.next[found]), self.link[found])
        self.link[found] = part
        while state >= 0 and self.next[state].get(word) == found:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def runs(self, words: list[bytes]) -> dict[int, list[tuple[int, int, int]]]:
        """Per template the runs (start in text, start in template, words) that the next word does not extend there."""
        following, length, link, start = self.next, self.length, self.link, self.next[0]
        found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        # Templates with a long run up to the current word: its words, and where it first ends there.
        current: dict[int, tuple[int, int]] = {}

        def advance(end: int, state: int, size: int) -> dict[int, tuple[int, int]]:
            """The long runs that end with the word at ``end``; those before it that did not go on are recorded."""
            longest = {template: (min(size, n), last) for template, (n, last) in self.held[state].items()} if size >= MIN_RUN else {}
            for template, (n, last) in current.items():
                if template not in longest or longest[template][0] <= n:
                    found[template].append((end - n, last + 1 - n, n))
            return longest

        state = size = 0
        for at, word in enumerate(words):
            if not state:
                if word in start:
                    state, size = start[word], 1
                continue
            step = following[state].get(word)
            if step is None:
                while state >= 0 and word not in following[state]:
                    state = link[state]
                if state < 0:
                    state = size = 0
                else:
                    state, size = following[state][word], length[state] + 1
            else:
                state, size = step, size + 1
            if current or size >= MIN_RUN:
                current = advance(at, state, size)
        advance(len(words), 0, 0)
        return found

    def spans(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """Template spans in a text: label, first and last word, share of the template covered."""
        spans: list[Span] = []
        for template, runs in self.runs(words).items():
            size = self.sizes[template]
            chain: list[tuple[int, int, int]] = []

            def finish(chain=chain, template=template, size=size) -> None:
                shared = sum(n for *_, n in chain)
                if shared >= MIN_COVERED * size:
                    spans.append(Span(chain[0][0], chain[-1][0] + chain[-1][2] - 1, self.labels[template], shared, min(1.0, shared / size)))
                chain.clear()

            for start, at, n in runs:
                if n < MIN_SHARE * size:
                    continue
                if chain and (at < chain[-1][1] + chain[-1][2] or start < chain[-1][0] + chain[-1][2] or start - chain[0][0] > 2 * size):
                    finish()
                chain.append((start, at, n))
            finish()
        return [(s.label, s.first, s.last, s.covered) for s in best_explained(spans)]


class Span(NamedTuple):
    """Words ``first`` to ``last`` of a text, of which ``shared`` stand in a template: the share ``covered`` of it."""

    first: int
    last: int
    label: str
    shared: int
    covered: float


def best_explained(spans: list[Span]) -> list[Span]:
    """The spans in order, without those that a span of another licence explains better.

    Two spans compete where more than half of the shorter one lies in the
    other.  More shared words win, then the larger covered share.
    """
    spans = sorted(spans)
    beaten: set[Span] = set()
    open_spans: list[Span] = []
    for span in spans:
        open_spans = [s for s in open_spans if s.last >= span.first]
        for other in open_spans:
            common = min(span.last, other.last) - span.first + 1
            if other.label != span.label and 2 * common > min(span.last - span.first, other.last - other.first) + 1:
                beaten.add(min(span, other, key=lambda s: (s.shared, s.covered)))
        open_spans.append(span)
    return [s for s in spans if s not in beaten]


@cache
def known_licenses() -> LicenseAutomaton:
    """The automaton of all notices and full licence texts, built once in each Python process."""
    templates = {label: list(texts) for label, texts in TEMPLATES.items()}
    for file in sorted(files("restock.llm").joinpath("licenses").iterdir(), key=lambda f: f.name):
        templates.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return LicenseAutomaton(templates)


def phrase_places(words: list[bytes], phrases: dict[str, str] = PHRASES) -> list[tuple[int, str]]:
    """Every place (index of the first word, label) where the words of a phrase follow each other."""
    line = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in phrases.items():
        wanted = b" " + phrase.encode() + b" "
        at, index, counted = line.find(wanted), 0, 0
        while at >= 0:
            index += line.count(b" ", counted, at)
            counted = at
            places.append((index, label))
            at = line.find(wanted, at + 1)
    return places


def scan_text(text: str | None, automaton: LicenseAutomaton) -> tuple:
    words = plain_words(text)
    places = phrase_places(words)
    spans = automaton.spans(words)
    starts = [at for at, _ in places]
    base = {label for _, label in places}
    score = max([float(bool(base)) * 0.5, *(covered for *_, covered in spans)])
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | {s[0] for s in spans})), score, spans


def with_license_scan(docs: DataFrame) -> DataFrame:
    """``docs`` with ``license_scan`` (in place of a column of that name), a struct of what stands in every whole text.

    n_words; n_base, first_word and last_word: number of phrase places, and the
    smallest and largest index of their first words (null without one);
    base_labels and labels: labels of the phrases, and with those of templates;
    score: 0 without a notice, 0.5 for a phrase alone, else the largest covered
    share of a template; spans: the template spans.  Null texts have no words,
    and repeated rows each keep their row.
    """

    @F.pandas_udf(SCAN_TYPE)
    def license_scan(texts: pd.Series) -> pd.DataFrame:
        automaton = known_licenses()
        names = [f.split()[0] for f in SCAN_TYPE.split(", ")[:7]] + ["spans"]
        rows = pd.DataFrame([scan_text(t, automaton) for t in texts], columns=names)
        rows["spans"] = [[dict(zip(("label", "first", "last", "covered"), s, strict=True)) for s in spans] for spans in rows["spans"]]
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn("license_scan", license_scan("text"))
