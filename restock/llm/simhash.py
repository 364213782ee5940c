"""Near-duplicate documents by SimHash and a multi-index of fingerprint halves.

A document's fingerprint has a bit set where more than half of the 64-bit
hashes of its word shingles have it.  Fingerprints that differ in at most two
bits are linked.  The index holds every fingerprint under each of its two
halves.  Of two linked fingerprints either the upper halves differ in one bit
at most or the lower halves are equal, so a fingerprint looks up the 33 upper
halves around its own and one lower half, and the whole distance decides.

Copies with small changes can share a half by the thousand.  Fingerprints that
meet such a crowded half are compared through their neighbouring values
instead: each is entered under its own value and under each value that one
flipped bit gives.  Two fingerprints two bits apart meet under the values
halfway between them, and no value holds more than 65 fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.components import component_roots
from restock.llm.storage import written
from restock.llm.words import spaced_words

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Shingles whose bits are counted at a time; bounds memory on very long texts.
COUNTED_AT_ONCE = 1 << 16
# A half shared by more fingerprints than this is crowded; bounds the comparisons of one lookup.
CROWDED = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint; zero for texts without words."""
    from xxhash import xxh64_intdigest

    words = spaced_words(text)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    hashes = np.array([xxh64_intdigest(run, HASH_SEED) for run in map(b" ".join, runs)], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[start : start + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a long column ``fingerprint`` (in place of one of that name)."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprints("text"))


def _half_keys(max_bits: int | None = None) -> Column:
    """The keys of both halves of ``fingerprint``; with ``max_bits``, those where its links can be found."""
    upper = F.shiftrightunsigned("fingerprint", 32)
    lower = F.col("fingerprint").bitwiseAND(F.lit((1 << 32) - 1)).bitwiseOR(F.lit(1 << 32))
    keys = []
    for segment, half in enumerate((upper, lower)):
        # Both halves beyond these distances would make more than max_bits together.
        radius = 0 if max_bits is None else (max_bits - segment) // 2
        flips = [0] * (radius >= 0) + [1 << bit for bit in range(32)] * (radius > 0)
        keys += [half.bitwiseXOR(F.lit(flip).cast("long")) for flip in flips]
    return F.explode(F.array(*keys)).alias("key")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values at most ``max_bits`` (0 to 2) apart."""
    if not 0 <= max_bits <= 2:
        raise ValueError("the index finds fingerprints up to two bits apart")
    # The table is small beside what its lookups become, so it is spread over all tasks first.
    spread = prints.select("fingerprint").repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    table = prints.select("fingerprint", _half_keys())
    lookups = spread.select("fingerprint", _half_keys(max_bits))
    full = written(table.groupBy("key").count().filter(F.col("count") > crowded).select("key"), "crowded-halves")
    held = table.join(full, "key", "left_anti").groupBy("key").agg(F.collect_list("fingerprint").alias("members"))
    near = F.filter("members", lambda m: (m > F.col("fingerprint")) & (F.bit_count(m.bitwiseXOR(F.col("fingerprint"))) <= max_bits))
    links = lookups.join(held, "key").select(F.col("fingerprint").alias("a"), F.explode(near).alias("b"))
    crowd = lookups.join(full, "key", "left_semi").select("fingerprint").distinct()
    return links.union(neighbour_links(crowd, max_bits)).distinct()


def neighbour_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """The links of fingerprints however many share a half, by the values one bit around each.

    Two bits apart, all fingerprints under a value are linked to the smallest of them.
    """
    flips = [0] + [1 << bit for bit in range(64)]
    signed = [int(np.uint64(x).astype(np.int64)) for x in flips]
    near = prints.select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("flip"))
    values = near.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")).agg(
        F.min("fingerprint").alias("lowest"), F.collect_list("fingerprint").alias("members"), F.max(F.col("flip") == 0).alias("held")
    )
    if max_bits < 2:  # the smallest under a value may be two bits off, the value itself is not
        values = values.filter("held").withColumn("lowest", F.col("value"))
    links = values.filter(F.size("members") > 1).select(F.col("lowest").alias("a"), F.explode("members").alias("b"))
    return links.filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def group_table(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """For each distinct fingerprint of ``prints`` (doc_id, fingerprint) the smallest doc_id of its group."""
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "fingerprints")
    roots = component_roots(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min(F.struct(F.col("lowest").isNull().alias("no_id"), "lowest", "fingerprint")).alias("chosen"))
    return written(
        rooted.join(groups, "root").select("fingerprint", F.col("chosen.lowest").alias("component_id"), F.col("chosen.fingerprint").alias("chosen")), "duplicate-groups"
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    ``component_id`` is the smallest doc_id that links lead to; null where no
    document of the group has an id.  Texts that are null or without words
    share the fingerprint zero.  Repeated rows each keep their row.
    """
    prints = written(with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text"), "document-fingerprints")
    groups = group_table(prints, max_bits).drop("chosen")
    return prints.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id, else any.

    Rows are chosen by number in a narrow table, so the texts move once.
    """
    numbered = with_fingerprints(docs.select(F.struct(*docs.columns).alias("row"), "text"), shingle_words).select("row", "fingerprint", F.monotonically_increasing_id().alias("number"))
    rows = written(numbered, "fingerprinted")  # written, the numbers stay as they are
    prints = rows.select(F.col("row.doc_id").alias("doc_id"), "fingerprint", "number")
    chosen = group_table(prints, max_bits).filter("fingerprint = chosen").select(F.col("fingerprint").alias("print"), "component_id")
    same = (F.col("fingerprint") == F.col("print")) & F.col("doc_id").eqNullSafe(F.col("component_id"))
    kept = prints.join(chosen, same, "left_semi").groupBy("fingerprint").agg(F.min("number").alias("number"))
    return rows.join(kept, "number", "left_semi").select("row.*")
