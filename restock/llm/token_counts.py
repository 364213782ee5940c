"""How many vocabulary pieces each document takes, without making the ids.

The distinct pre-tokens of a batch of documents form a trie.  Best scores from
the left depend on the prefix only, so each trie node is scored once for all
pre-tokens below it; where a pre-token ends, its number of pieces is stored.
In sorted order the trie is walked depth first with one stack of scores, so no
node outlives its branch.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.pieces import SPACE, PieceVocabulary, pre_tokens

# Texts whose pre-tokens share a trie: as many as make up this many characters.
TRIE_CHARACTERS = 1 << 24


def piece_counts(words: Iterable[str], vocabulary: PieceVocabulary) -> dict[str, int]:
    """Pieces of the most probable segmentation of each word."""
    table, longest = vocabulary.pieces, vocabulary.longest
    scores, counts = [0.0], [0]
    terminal: dict[str, int] = {}
    before = ""
    for word in sorted(words):
        shared = len(os.path.commonprefix((before, word)))
        del scores[shared + 1 :], counts[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, n = float("-inf"), 0
            for start in range(max(0, end - longest), end):
                edge = table.get(word[start:end])
                if edge and scores[start] + edge[1] > top:
                    top, n = scores[start] + edge[1], counts[start] + 1
            if word[end - 1] not in table:
                size = len(word[end - 1].encode())
                score = scores[end - 1] + vocabulary.byte_log * size
                if score > top:
                    top, n = score, counts[end - 1] + size
            scores.append(top)
            counts.append(n)
        terminal[word] = counts[-1]
        before = word
    return terminal


def text_counts(texts: list[str], vocabulary: PieceVocabulary) -> list[tuple[int, int]]:
    """Pre-tokens and pieces of each text."""
    split = [pre_tokens(t.replace(SPACE, "\n")) for t in texts]  # the mark itself goes by bytes, as a break does
    counts = piece_counts({w for words in split for w in words}, vocabulary)
    marks = (len(SPACE.encode()) - 1) if SPACE in "".join(texts) else 0
    return [(len(words), sum(map(counts.__getitem__, words)) + marks * t.count(SPACE)) for words, t in zip(split, texts, strict=True)]


def with_token_counts(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``docs`` with ``token_counts`` (in place of a column of that name): n_pre_tokens and n_tokens (long) of every whole text.

    Null and empty texts have the one token of the leading space.  Of segmentations
    with equal scores the one whose last piece is longest counts.  Repeated rows each keep their row.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n_pre_tokens long, n_tokens long")
    def token_counts(texts: pd.Series) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        part: list[str] = []
        size = 0
        for text in texts:
            part.append(text or "")
            size += len(part[-1])
            if size >= TRIE_CHARACTERS:
                found += text_counts(part, held.value)
                part, size = [], 0
        found += text_counts(part, held.value)
        return pd.DataFrame(found, columns=["n_pre_tokens", "n_tokens"])

    return docs.withColumn("token_counts", token_counts("text"))
