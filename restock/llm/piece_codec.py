"""Encoding texts to SentencePiece ids by the best path through a lattice, and decoding them.

The lattice of a word has an edge for each substring that the piece table
holds, and one edge of byte pieces for a character that is no piece.  The best
path is folded from left to right over the edges grouped by their end.  A task
solves each distinct word once, in sorted order, so that words share the work
on a common beginning.  Nothing is shuffled: a join of all word occurrences to
a segmented word table would move several times the text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.pieces import SPACE, PieceVocabulary, pre_tokens

# Distinct words whose ids a task keeps; the store starts afresh when full.
KEPT_WORDS = 300_000
# Texts whose words are solved together: as many as make up this many characters.
TOGETHER = 1 << 20
# Stands for a visible space mark inside a text, which goes by its bytes; no word is empty.
MARK = ""


def lattice_words(text: str) -> list[str]:
    """The words of a text that have a lattice each, in order."""
    first, *others = text.split(SPACE)
    words = pre_tokens(first)
    for part in others:
        words.append(MARK)
        if part:  # no space is put before a later part
            head, *rest = pre_tokens(part)
            words += [head[1:], *rest] if len(head) > 1 else rest
    return words


class PieceEncoder(dict):
    """Encodes with one vocabulary; as a mapping it holds the ids of words, as bytes."""

    def __init__(self, vocabulary: PieceVocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        # Every piece with its log probability and id; mere ends of pieces lead on but are no edges.
        self.edges = {piece[n:]: (float("-inf"), None) for piece in vocabulary.pieces for n in range(1, len(piece))}
        self.edges.update({piece: (log, [i]) for piece, (i, log) in vocabulary.pieces.items()})

    def solve(self, words: Iterable[str]) -> None:
        """Store the most probable segmentation of each word; of equals, the one whose last piece is longest."""
        edges, byte_ids, byte_log = self.edges.get, self.vocabulary.byte_ids, self.vocabulary.byte_log
        scores: list[float] = [0.0]
        back: list[tuple[int, list[int]]] = [(0, [])]
        before = ""
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del scores[shared + 1 :], back[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                top, at, edge = float("-inf"), (start, []), edges(word[start])
                if not (edge and edge[1]):
                    spelled = word[start].encode()
                    top, at = scores[start] + byte_log * len(spelled), (start, [byte_ids[b] for b in spelled])
                while edge:
                    if edge[1] and scores[start] + edge[0] >= top:
                        top, at = scores[start] + edge[0], (start, edge[1])
                    start -= 1
                    edge = edges(word[start:end]) if start >= 0 else None
                scores.append(top)
                back.append(at)
            before, end, path = word, len(word), array("i")
            while end:
                end, ids = back[end]
                path.extend(reversed(ids))
            path.reverse()
            self[word] = path.tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = list(map(lattice_words, texts))
        distinct = set().union(*split)
        if len(self) + len(distinct) > KEPT_WORDS:
            self.clear()
        self[MARK] = array("i", [self.vocabulary.byte_ids[b] for b in SPACE.encode()]).tobytes()
        self.solve(distinct.difference(self))
        return [np.frombuffer(b"".join(map(self.__getitem__, words)), np.intc) for words in split]


def with_piece_ids(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``docs`` with ``piece_ids`` (array of int), in place of a column of that name, for every whole text.

    Null texts count as empty, and repeated rows each keep their row.  The vocabulary
    is of the byte-pair kind, whose own encoder merges pairs in a fixed order; here each
    word takes its most probable pieces.  Texts decode exactly, but the ids often
    differ from that encoder's, so they suit models trained on ids made here.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def piece_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = PieceEncoder(held.value)
        for texts in batches:
            part: list[str] = []
            size = 0
            for text in texts:
                part.append(text or "")
                size += len(part[-1])
                if size >= TOGETHER:
                    yield pd.Series(encoder.encode(part), dtype=object)
                    part, size = [], 0
            yield pd.Series(encoder.encode(part), dtype=object)

    return docs.withColumn("piece_ids", piece_ids("text"))


def piece_spellings(vocabulary: PieceVocabulary) -> list[bytes]:
    """What each id stands for in a text."""
    spelled = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in vocabulary.pieces.items()}
    spelled |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
    return [spelled.get(i, b"") for i in range(max(spelled) + 1)]


def decode(ids: np.ndarray, spellings: list[bytes]) -> str:
    """The text of ids that ``encode`` gave."""
    return b"".join(map(spellings.__getitem__, ids.tolist())).decode()[1:]


def with_decoded_text(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``encoded`` with ``decoded_text``, the text of its ``piece_ids``; null stays null."""
    held = encoded.sparkSession.sparkContext.broadcast(piece_spellings(vocabulary))

    @F.pandas_udf("string")
    def decoded(lists: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else decode(ids, held.value) for ids in lists], dtype=object)

    return encoded.withColumn("decoded_text", decoded("piece_ids"))
