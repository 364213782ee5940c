"""Log probability of documents under word counts and a subword lattice.

A word's probability sums over all its segmentations into vocabulary pieces,
each weighted by the piece probabilities, by a forward recursion in log space.
Whole words seen in training are further edges of the lattice: their counts
share the mass with the pieces as in Dirichlet smoothing, the pieces weighing
as much as there are distinct words.  So frequent words score by their counts
and unseen ones still get what their parts are worth.

Words that hold a stated share of all tokens are few by arithmetic; their
counts go to every task.  Only the rarer words are joined, so no key is hot.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.pieces import SPACE, PieceVocabulary
from restock.llm.storage import written
from restock.llm.words import spaced_words

# A word is common if it has at least one in so many of all tokens; there are no more common words than this.
COMMON = 500_000
# Distinct words whose counts a task gathers before it passes them on.
GATHERED = 500_000
# The token after the last word of a document; no word is empty.
END = b""


def lattice_log10(word: bytes, vocabulary: PieceVocabulary) -> float:
    """log10 of the summed probability of all segmentations of a word and the space before it."""
    if word == END:
        return vocabulary.end_log / math.log(10)
    table, longest = vocabulary.pieces, vocabulary.longest
    text = SPACE + word.decode()
    forward = [0.0]
    for end in range(1, len(text) + 1):
        ways = [forward[end - 1] + vocabulary.byte_log * len(text[end - 1].encode())]
        for start in range(max(0, end - longest), end):
            if edge := table.get(text[start:end]):
                ways.append(forward[start] + edge[1])
        top = max(ways)
        forward.append(top + math.log(sum([math.exp(x - top) for x in ways])))
    return forward[-1] / math.log(10)


def word_counts(docs: DataFrame, trained: str) -> DataFrame:
    """Every word of ``docs`` with its count in the rows where ``trained`` holds (0 for words of others only)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text, train in zip(batch.column("text").to_pylist(), batch.column("train").to_pylist(), strict=True):
                words = spaced_words(text)
                words.append(END)
                if train:
                    counts.update(words)
                else:
                    for word in words:
                        counts.setdefault(word, 0)
                if len(counts) > GATHERED:
                    yield _count_rows(counts)
                    counts.clear()
        yield _count_rows(counts)

    rows = docs.select("text", F.coalesce(F.expr(trained), F.lit(False)).alias("train")).mapInArrow(counted, "word binary, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _count_rows(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def document_scores(docs: DataFrame, trained: str, vocabulary: PieceVocabulary) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text), learning from the rows where the SQL condition ``trained`` holds.

    Tokens are the words and one end per document; null texts have the end
    only.  Returns one row per document: doc_id, n_tokens, n_known (tokens seen
    in training), train_tokens, base_score (log10 probability by add-one
    counts) and score (log10 probability by the lattice).
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("double")
    def spelled(words: pd.Series) -> pd.Series:
        return pd.Series([lattice_log10(bytes(w), held.value) for w in words], dtype="float64")

    words = written(word_counts(docs, trained).withColumn("spelled", spelled("word")), "word-scores")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    weight = max(1, distinct)
    by_parts = F.col("spelled") + math.log10(weight)
    # log10(n + weight * lattice) without leaving log space for long words.
    model = F.when(F.col("n") > 0, F.log10(F.col("n") + F.pow(F.lit(10.0), by_parts))).otherwise(by_parts)
    scored = words.select("word", (F.col("n") > 0).cast("long").alias("known"), F.log10(F.col("n") + 1).alias("base"), (model - math.log10(total + weight)).alias("model"))
    # At least total / COMMON tokens each: at most COMMON rows.
    common = scored.join(words.filter(F.col("n") * COMMON >= max(1, total)).filter("n > 1").select("word"), "word", "left_semi")
    known = docs.sparkSession.sparkContext.broadcast({bytes(w): (k, b, m) for w, k, b, m in common.toArrow().to_pandas().itertuples(index=False)})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                out: list[tuple] = []
                for nth, text in zip(part.column("nth").to_pylist(), part.column("text").to_pylist(), strict=True):
                    counts = Counter(spaced_words(text))
                    tokens = counts.total() + 1
                    counts[END] += 1
                    seen, base, model = 0, 0.0, 0.0
                    for word, n in counts.items():
                        if found := table.get(word):
                            seen += n * found[0]
                            base += n * found[1]
                            model += n * found[2]
                        else:
                            out.append((nth, word, n, 0, 0, 0.0, 0.0))
                    # The sums so far travel under a key that is no word, so that they spread evenly.
                    out.append((nth, b" %d" % nth, 0, tokens, seen, base, model))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), ROW_TYPES, strict=True)], ROW_NAMES)

    numbered = docs.select(F.monotonically_increasing_id().alias("nth"), "doc_id", "text")
    ids = written(numbered, "numbered")
    rare = ids.select("nth", "text").mapInArrow(split, ", ".join(f"{n} {t}" for n, t in zip(ROW_NAMES, ("long", "binary", "long", "long", "long", "double", "double"), strict=True)))
    joined = rare.join(scored, "word", "left")
    times = lambda c: F.coalesce(F.col("n") * F.col(c), F.lit(0))
    sums = joined.groupBy("nth").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("seen") + times("known")).alias("n_known"),
        F.sum(F.col("base_sum") + times("base")).alias("base"),
        F.sum(F.col("model_sum") + times("model")).alias("score"),
    )
    return ids.select("nth", "doc_id").join(sums, "nth").select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"), "score"
    )


ROW_NAMES = ["nth", "word", "n", "tokens", "seen", "base_sum", "model_sum"]
ROW_TYPES = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
