"""Ranked lexical search of a set of query items over all documents, as blocked matrix products.

The distinct terms of the items are few, so both sides become dense: a tile of
items is a matrix of term weights, a tile of documents one of term impacts, and
their product holds every score at once.  All weights and impacts are whole
numbers.  Products are taken in float64 over so few terms at a time that no
partial sum reaches 2**53, which makes them exact in whatever order the matrix
library adds; blocks are then added as 64-bit integers.

Documents are read once per tile of items: their counts of the tile's terms
are written, the statistics of the whole table come from what was written, and
a second step scores it.  Each task keeps the best documents of every item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.storage import written
from restock.llm.words import plain_words

TOP = 20
# Items times terms of one tile of items; bounds what is sent to the tasks (8 bytes a cell).
TILE_CELLS = 1 << 23
# Documents scored at a time, and terms multiplied at a time.
TILE_DOCUMENTS = 512
TILE_TERMS = 4096
# Weights are split into digits of this many bits: a digit times an impact below
# 2**20, summed over 2**12 terms, stays below 2**52.
DIGIT_BITS = 20
# Constants of the term saturation: a term's impact grows to SCALE / 1000.
SCALE = 1_000_000_000
LENGTH_PERCENT = 25
SATURATION = 12
COUNTS_FIELDS = "key long, n_words long, terms binary, counts binary"
FOUND_FIELDS = "item long, score long, key long"


class ItemTile:
    """Some items with the numbers of their terms."""

    def __init__(self, texts: list[str | None]):
        self.terms: dict[bytes, int] = {}
        self.items = [[self.terms.setdefault(w, len(self.terms)) for w in plain_words(t)] for t in texts]

    def weights(self, weight: np.ndarray) -> np.ndarray:
        """Items by terms: each term's weight times its repeats in the item."""
        repeats = np.zeros((len(self.items), len(self.terms)), np.int64)
        for row, item in zip(repeats, self.items, strict=True):
            np.add.at(row, item, 1)
        return repeats * weight


def item_tiles(items: DataFrame) -> Iterator[tuple[list, ItemTile]]:
    """The ids and terms of ``items`` (item_id, text), in tiles of bounded size."""
    ids, texts, words = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        words += len(row.text or "") // 2 + 1  # at most
        if words * len(ids) >= TILE_CELLS:
            yield ids, ItemTile(texts)
            ids, texts, words = [], [], 0
    if ids:
        yield ids, ItemTile(texts)


def term_counts(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Words of every whole text and its counts of ``terms``: two arrays of 32-bit integers."""
    kept = docs.sparkSession.sparkContext.broadcast(terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = kept.value.get
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column("text"):
                words = plain_words(text.as_py())
                held, times = np.unique(np.array([t for t in map(number, words) if t is not None], np.int32), return_counts=True)
                sizes.append(len(words))
                found.append(held.tobytes())
                counts.append(times.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sizes, pa.int64()), pa.array(found, pa.binary()), pa.array(counts, pa.binary())], ["key", "n_words", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("key"), "text").mapInArrow(counted, COUNTS_FIELDS)


def document_frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    """The number of documents that hold each term."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=n_terms)
        held = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    out = np.zeros(n_terms, np.int64)
    for term, n in counted.select("terms").mapInArrow(added, "term long, n long").groupBy("term").agg(F.sum("n")).toLocalIterator():
        out[term] = n
    return out


def term_weights(frequencies: np.ndarray, n_documents: int) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in frequencies], np.int64)


class WeightMatrix:
    """Term weights of items, cut into blocks of terms and digits whose products with impacts are exact."""

    def __init__(self, weights: np.ndarray):
        self.size = len(weights)
        self.blocks = []
        for start in range(0, weights.shape[1], TILE_TERMS):
            left, digits = weights[:, start : start + TILE_TERMS], []
            while left.any():
                digits.append((left & (1 << DIGIT_BITS) - 1).astype(np.float64))
                left = left >> DIGIT_BITS
            self.blocks.append((start, left.shape[1], digits))

    def scores(self, terms: np.ndarray, column: np.ndarray, impacts: np.ndarray, n_documents: int) -> np.ndarray:
        """Items by documents: the sum of weight times impact; each impact stands at its term and document."""
        out = np.zeros((self.size, n_documents), np.int64)
        for start, width, digits in self.blocks:
            at = slice(None) if len(self.blocks) == 1 else (terms >= start) & (terms < start + width)
            dense = np.zeros((width, n_documents))
            dense[terms[at] - start, column[at]] = impacts[at]
            for place, digit in enumerate(digits):
                out += (digit @ dense).astype(np.int64) << DIGIT_BITS * place
        return out


class BestDocuments:
    """The best documents of each item so far; equal scores go to the smaller key."""

    def __init__(self, n_items: int, top: int):
        self.top = top
        self.least = np.ones(n_items, np.int64)  # scores below it cannot enter
        self.rows = [np.empty((0, 2), np.int64) for _ in range(n_items)]

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        """Take in a tile of scores (items by documents)."""
        entering = scores >= self.least[:, None]
        for item in np.flatnonzero(entering.any(axis=1)):
            at = np.flatnonzero(entering[item])
            rows = np.concatenate([self.rows[item], np.stack([scores[item, at], keys[at]], axis=1)])
            rows = rows[np.lexsort((rows[:, 1], -rows[:, 0]))][: self.top]
            self.rows[item] = rows
            if len(rows) == self.top:  # a tie with the last may still enter by its key
                self.least[item] = rows[-1, 0]


def best_of_tile(counted: DataFrame, tile: ItemTile, top: int) -> DataFrame:
    """item (its number in the tile), score and key of the ``top`` documents of each item in every task's part."""
    totals = counted.agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    n_documents, n_words = int(totals[0]), max(int(totals[1]), 1)
    weights = tile.weights(term_weights(document_frequencies(counted, len(tile.terms)), n_documents))
    sent = counted.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = WeightMatrix(sent.value)
        best = BestDocuments(matrix.size, top)
        for whole in batches:
            for start in range(0, len(whole), TILE_DOCUMENTS):
                batch = whole.slice(start, TILE_DOCUMENTS)
                held = batch.column("terms").to_pylist()
                terms = np.frombuffer(b"".join(held), np.int32)
                times = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.int32).astype(np.int64)
                column = np.repeat(np.arange(len(held)), [len(x) // 4 for x in held])
                lengths = batch.column("n_words").to_numpy()
                norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * n_documents // n_words
                impacts = SCALE * times // (1000 * times + SATURATION * norm[column])
                best.add(matrix.scores(terms, column, impacts, len(held)), batch.column("key").to_numpy())
        items = np.repeat(np.arange(matrix.size), [len(r) for r in best.rows])
        rows = np.concatenate([np.empty((0, 2), np.int64), *best.rows])
        yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["item", "score", "key"])

    return counted.filter("key is not null").mapInArrow(scored, FOUND_FIELDS)


def best_documents(items: DataFrame, docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of each item: item_id, rank (from 1), doc_id, score.

    ``items`` has item_id and text, ``docs`` an integer doc_id and text; other
    columns are ignored.  A term is a run of letters, digits and non-ASCII
    characters, A-Z folded to lower case; null texts have none.  Only scores
    above 0 count, and equal scores rank by ascending doc_id, so items without
    terms or without matches have no rows.  Repeated documents each take a
    place, repeated items each get their own ranking, and documents without a
    doc_id cannot be returned and are left out of the ranking only.
    """
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    out = None
    for ids, tile in item_tiles(items):
        counted = written(term_counts(docs, tile.terms), "term-counts")
        found = best_of_tile(counted.filter("n_words > 0"), tile, top)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(ids)), "item long, item_id " + id_type)
        part = ranked.join(F.broadcast(names), "item").select("item_id", "rank", F.col("key").alias("doc_id"), "score")
        out = part if out is None else out.union(part)
    empty = spark.createDataFrame([], "item_id " + id_type + ", rank int, doc_id long, score long")
    return empty if out is None else out
