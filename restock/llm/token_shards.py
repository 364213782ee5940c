"""Token ids of documents in raw binary shards with a perfect-hash index for access by key.

A shard file holds, back to back, the ids of its documents as little-endian
integers of the narrowest width that fits the vocabulary, each document closed
by the end id.  Behind the ids stands an index block: a minimal perfect hash
maps every document key to a slot with the key's fingerprint, the position of
its first id and its number of ids, so one document is found in constant time
without a search and without storing keys in a tree.  The last bytes give the
block's length.  Shards follow each other in ascending key order.

Spark's text writer lays down the files: a row is a document's ids, and the
"line separator" is the end id itself.  This gives raw bytes on any file system
that Spark writes, with its commit protocol.
"""

from __future__ import annotations

import gc
import io
import math
import os
import string
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.llm.storage import written

# Bytes of text whose ids go to one shard, about.
SHARD_TEXT_BYTES = 64 << 20
# Distinct words whose ids a task keeps; the store starts afresh when full.
KEPT_WORDS = 800_000
# Bytes of text that a task encodes at a time, about.
PORTION_BYTES = 4 << 20
# New words that the tokenizer gets as one text.
WORDS_PER_TEXT = 1000
MAGIC = b"IDSHARD1"
DOCUMENT_FIELDS = "shard string, doc_id long, position long, n_tokens long, ids_crc32 long"


# --- perfect hash -------------------------------------------------------------

def mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit keys (the splitmix64 finaliser)."""
    x = keys.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """A minimal perfect hash of distinct integers, built level by level.

    Each level hashes the keys left over into a bit field; keys alone in their
    bit are placed, the others go on to the next level.  A key's slot is the
    number of placed bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = [int(level.sum()) for level in levels]
        self.before = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        self.ranks = [np.cumsum(level) - 1 for level in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            bits = max(2, 2 * len(keys))
            at = (mixed(keys, len(levels)) % np.uint64(bits)).astype(np.int64)
            alone = np.bincount(at, minlength=bits) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys that certainly were not in the build."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            at = (mixed(keys[left], depth) % np.uint64(len(level))).astype(np.int64)
            hit = level[at]
            found[left[hit]] = self.before[depth] + self.ranks[depth][at[hit]]
            left = left[~hit]
        return found


# --- one shard ----------------------------------------------------------------

def index_block(keys: list[int | None], counts: list[int]) -> bytes:
    """The index of a shard whose documents have these keys and numbers of ids.

    Documents with a null key and repeats of a key are listed in order but have
    no slot: a key leads to its first document.
    """
    known = np.array([k is not None for k in keys], bool)
    listed = np.array([k or 0 for k in keys], np.int64)
    counts = np.array(counts, np.int64)
    starts = np.cumsum(counts) - counts
    own, first = np.unique(listed[known], return_index=True)
    at = np.flatnonzero(known)[first]
    phash = PerfectHash.build(own)
    slots = phash.slots(own)
    prints, begin, length = np.zeros(len(own), np.uint32), np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
    prints[slots], begin[slots], length[slots] = fingerprints(own), starts[at], counts[at]
    out = io.BytesIO()
    levels = {f"level_{i}": np.packbits(level) for i, level in enumerate(phash.levels)}
    sizes = np.array([len(level) for level in phash.levels], np.int64)
    np.savez(out, keys=listed, known=known, counts=counts, prints=prints, begin=begin, length=length, sizes=sizes, **levels)
    return out.getvalue()


class Shard:
    """A shard's bytes with access by key."""

    def __init__(self, content: bytes, width: int):
        end = len(content) - width  # the writer closes the index block with a separator as well
        if content[end - 8 : end] != MAGIC:
            raise ValueError("not a token shard, or cut short")
        size = int.from_bytes(content[end - 16 : end - 8], "little")
        block = np.load(io.BytesIO(content[end - 16 - size : end - 16]))
        self.keys, self.known, self.counts = block["keys"], block["known"], block["counts"]
        self.prints, self.begin, self.length = block["prints"], block["begin"], block["length"]
        levels = [np.unpackbits(block[f"level_{i}"], count=int(n)).astype(bool) for i, n in enumerate(block["sizes"])]
        self.phash = PerfectHash(levels)
        self.ids = np.frombuffer(content, f"<u{width}", int(self.counts.sum()))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of the first id and number of ids per key; -1 and 0 for keys without a document."""
        if not len(self.prints):
            return np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        slots = self.phash.slots(keys)
        held = (slots >= 0) & (self.prints[slots] == fingerprints(keys))
        return np.where(held, self.begin[slots], -1), np.where(held, self.length[slots], 0)

    def tokens(self, key: int) -> np.ndarray | None:
        """The ids of one document, the end id included; None for an unknown key."""
        begin, length = self.find(np.array([key], np.int64))
        return None if begin[0] < 0 else self.ids[begin[0] : begin[0] + length[0]]


# --- encoding -----------------------------------------------------------------

@contextmanager
def without_cycle_search() -> Iterator[None]:
    """Within it, Python does not look for reference cycles: among many new objects that takes long, and there are none."""
    before = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if before:
            gc.enable()


def kind_table() -> np.ndarray:
    """The kind of each byte of UTF-8 text, as far as it decides where a pre-token starts."""
    kinds = np.full(256, OTHER, np.uint8)
    kinds[0x21:0x7F] = MARK
    for kind, characters in {LETTER: string.ascii_letters, DIGIT: string.digits, APOSTROPHE: "'", SPACE: " ", LINE_BREAK: "\n"}.items():
        kinds[list(characters.encode())] = kind
    # First bytes of characters beyond ASCII, without those that white space starts with too.
    kinds[[x for x in range(0xC3, 0xF5) if x not in (0xE1, 0xE2, 0xE3, 0xEF)]] = WIDE
    return kinds


def pair_table(*pairs: tuple[tuple[int, ...], tuple[int, ...]]) -> np.ndarray:
    """Whether a kind of byte followed by another is among ``pairs``, by 8 * first + second."""
    table = np.zeros(64, bool)
    for firsts, seconds in pairs:
        for first, second in product(firsts, seconds):
            table[8 * first + second] = True
    return table


OTHER, LETTER, DIGIT, MARK, APOSTROPHE, WIDE, SPACE, LINE_BREAK = range(8)
ASCII_VISIBLE = (LETTER, DIGIT, MARK, APOSTROPHE)
KINDS = kind_table()
# An apostrophe may belong to the letters behind it ('s, 'll).
ENDS_BETWEEN = pair_table(
    ((LETTER,), (DIGIT, MARK, APOSTROPHE)), ((DIGIT,), (LETTER, MARK, APOSTROPHE)), ((MARK,), (LETTER, DIGIT)), ((APOSTROPHE,), (DIGIT,)), (ASCII_VISIBLE, (LINE_BREAK,))
)
SPACE_OF_WORD = pair_table(((SPACE,), (*ASCII_VISIBLE, WIDE)))
BREAK_BEFORE_WORD = pair_table(((LINE_BREAK,), (*ASCII_VISIBLE, WIDE)))


def word_starts(data: np.ndarray) -> np.ndarray:
    """Whether a pre-token of byte-level BPE certainly starts at each byte of UTF-8 text, whatever stands around.

    That is so where letters, digits and marks meet, before a line break behind them, at
    the space before a visible character, and behind a line break alone between two such.
    """
    kinds = KINDS[data]
    pairs = kinds[:-1] * np.uint8(8) + kinds[1:]
    starts = np.zeros(len(data), bool)
    starts[1:] = ENDS_BETWEEN[pairs]
    starts[2:] |= starts[1:-1] & BREAK_BEFORE_WORD[pairs[1:]]
    starts[:-1] |= SPACE_OF_WORD[pairs]
    return starts


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    The texts are cut only where the tokenizer itself always starts a new
    pre-token, so the ids are those of the tokenizer over the whole text.
    Words and their ids are kept in Arrow arrays, which take a few bytes for each.
    """

    def __init__(self, tokenizer_json: str, width: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Texts that spell out an added token, which the tokenizer knows as a whole, are not cut.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.type = np.dtype(f"<u{width}")
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    @without_cycle_search()
    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as bytes.

        NumPy cuts the texts and Arrow puts the ids together; the tokenizer sees each distinct word once.
        """
        _, edges, data = texts.buffers()
        edges = np.frombuffer(edges, np.int32)[texts.offset : texts.offset + len(texts) + 1]
        if edges[0] == edges[-1]:
            return pa.array([b""] * len(texts), pa.binary())
        data = data.slice(int(edges[0]), int(edges[-1] - edges[0]))
        edges = edges - edges[0]
        starts = word_starts(np.frombuffer(data, np.uint8))
        starts[edges[1:] - 1] = False  # what stands behind a text's last byte is another text
        for token in self.added:
            for at in np.flatnonzero(pc.match_substring(texts, token)):
                starts[edges[at] : edges[at + 1]] = False
        starts[edges[:-1][edges[:-1] < edges[-1]]] = True
        cuts = np.append(np.flatnonzero(starts), edges[-1]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data).dictionary_encode()
        found = self.word_ids(words.dictionary).take(words.indices)
        _, ends, ids = found.buffers()
        ends = np.frombuffer(ends, np.int32)[np.searchsorted(cuts, edges)]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), ids])

    def word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words, as bytes."""
        if len(self.words) > KEPT_WORDS:
            self.forget()
        at = pc.index_in(words, self.words)
        new = words.filter(at.is_null())
        # Words without white space inside go to the tokenizer as lines of a text, the others one by one.
        in_line = pc.and_(pc.match_substring_regex(new, r"^ ?[^\pZ\pC]+$"), len(self.line_break) == 1)
        lines, others = new.filter(in_line), new.filter(pc.invert(in_line))
        added = np.argsort(np.argsort(~in_line.to_numpy(zero_copy_only=False), kind="stable")) + len(self.words)
        at = pc.replace_with_mask(at, at.is_null(), pa.array(added, pa.int32()))
        self.words = pa.concat_arrays([self.words, lines, others])
        self.ids = pa.concat_arrays([self.ids, self.line_ids(lines.to_pylist()), self.separate_ids(others.to_pylist())])
        return self.ids.take(at)

    def separate_ids(self, words: list[str]) -> pa.Array:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([np.array(e.ids, self.type).tobytes() for e in found], pa.binary())

    def line_ids(self, words: list[str]) -> pa.Array:
        """The ids of words from texts with a word in each line; a line break is one id, which no word has."""
        parts = [pa.array([], pa.binary())]
        for at in range(0, len(words), WORDS_PER_TEXT):
            text = "\n".join([*words[at : at + WORDS_PER_TEXT], ""])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.type)
            breaks = ids == self.line_break[0]
            ends = np.flatnonzero(breaks) - np.arange(np.count_nonzero(breaks))
            edges = (np.append(0, ends) * self.type.itemsize).astype(np.int32)
            parts.append(pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(edges), pa.py_buffer(ids[~breaks])]))
        return pa.concat_arrays(parts)


def portions(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut texts into slices of about ``PORTION_BYTES``; a longer text may stand alone."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // PORTION_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in pairwise(edges):
        if end > start:
            yield texts.slice(start, end - start)


def id_width(tokenizer_json: str) -> int:
    """Bytes of one id: 2 where all ids fit, else 4."""
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4


def write_shards(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str, shard_text_bytes: int = SHARD_TEXT_BYTES) -> None:
    """Encode every text of ``docs`` (doc_id, text; null: empty) into shards under ``folder``.

    Null keys come first.  An empty table gives shards without documents.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = id_width(tokenizer_json)
    kept_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(kept_json.value, width)
        keys: list[int | None] = []
        counts: list[int] = []
        for batch in batches:
            keys += batch.column("doc_id").to_pylist()
            for texts in portions(batch.column("text")):
                ids = encoder.encode(texts)
                counts += (pc.binary_length(ids).to_numpy() // width + 1).tolist()
                yield pa.RecordBatch.from_arrays([ids], ["ids"])
        block = index_block(keys, counts)
        yield pa.RecordBatch.from_arrays([pa.array([block + len(block).to_bytes(8, "little") + MAGIC], pa.binary())], ["ids"])

    (
        docs.repartitionByRange(max(1, math.ceil(size / shard_text_bytes)), "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encoded, "ids binary")
        .select(F.col("ids").cast("string").alias("value"))
        .write.option("lineSep", end_id.to_bytes(width, "little").decode("latin-1"))
        .option("encoding", "ISO-8859-1")
        .text(folder)
    )


def read_documents(spark: SparkSession, folder: str, width: int) -> DataFrame:
    """Look up every document of the shards under ``folder`` by its key; one row per document.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                shard = Shard(content.as_buffer().to_pybytes(), width)
                begin, length = shard.find(shard.keys)
                listed = np.cumsum(shard.counts) - shard.counts
                again = np.ones(len(shard.keys), bool)  # null keys and repeats of a key stand where they are listed
                again[np.unique(shard.keys, return_index=True)[1]] = False
                direct = again | ~shard.known
                begin, length = np.where(direct, listed, begin), np.where(direct, shard.counts, length)
                sums = [zlib.crc32(shard.ids[b : b + n].astype("<u4").tobytes()) for b, n in zip(begin, length, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path.as_py()] * len(sums), pa.string()),
                        pa.array(shard.keys, pa.int64(), mask=~shard.known),
                        pa.array(begin, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    ["shard", "doc_id", "position", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(documents, DOCUMENT_FIELDS)


def with_global_start(documents: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all documents before each one, over all shards in key order.

    Only one row per shard is ordered in a single task.
    """
    shards = documents.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"), F.min("doc_id").alias("first_key"), F.max("position").alias("last"))
    earlier = Window.orderBy(F.col("first_key").asc_nulls_first(), "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("shard_tokens").over(earlier), F.lit(0)).alias("shard_start"))
    return documents.join(starts, "shard").withColumn("start", F.col("shard_start") + F.col("position"))


def document_token_index(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str) -> DataFrame:
    """Write the shards of ``docs``, read them back and return each document's place, length and checksum."""
    write_shards(docs, tokenizer_json, end_id, folder)
    found = written(read_documents(docs.sparkSession, folder, id_width(tokenizer_json)), "token-index")
    return with_global_start(found).select("doc_id", "start", "n_tokens", "ids_crc32")
