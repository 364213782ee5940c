"""Documents that contain passages of benchmark items, found by winnowing.

A shared passage is a window of ten consecutive words of an item; an item of
fewer words is one window.  Of every window only the smallest hash of its short
word runs is kept as fingerprint.  Equal windows have equal fingerprints, so a
join of few fingerprints misses no shared window.  Where a fingerprint meets,
the windows around it are compared whole, and all words of equal windows count
as hit.  All of it is built-in column work.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.storage import written

WINDOW_WORDS = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """Lower-cased (A to Z only) runs of letters, digits and non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _run_hashes(words: Column | str, size: int, salt: int) -> Column:
    """Hash of each run of ``size`` words, in order."""
    words = F.col(words) if isinstance(words, str) else words
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(F.lit(salt), w, *[F.get(words, i + k) for k in range(1, size)]))


def _fingerprints(words: str, length: int) -> Column:
    """The smallest run hash of each window of ``length`` words, in order.

    Runs are a little longer than half a window, so that few texts share one by chance.
    """
    run = length // 2 + 1
    per_window = length - run + 1

    def smallest(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (per_window - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: F.least(h, *[F.get(hashes, i + k) for k in range(1, per_window)])) if per_window > 1 else starts

    # The run hashes are bound once as the element of a one-element array.
    return F.transform(F.array(_run_hashes(words, run, length)), smallest)[0]


def _windows(words: str, length: int) -> Column:
    """Fingerprint, hash and start of each window of ``length`` words."""
    zipped = F.arrays_zip(_fingerprints(words, length).alias("fingerprint"), _run_hashes(words, length, -length).alias("whole"))
    return F.transform(zipped, lambda w, i: F.struct(w["fingerprint"].alias("fingerprint"), w["whole"].alias("whole"), i.alias("start"), F.lit(length).alias("length")))


def item_windows(benchmark: DataFrame) -> tuple[DataFrame, list[int]]:
    """All windows of the items (item_id, fingerprint, whole), and the window lengths that occur, ten at most."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words("text").alias("words"))
    by_length = [F.when(F.least(F.size("words"), F.lit(WINDOW_WORDS)) == n, _windows("words", n)) for n in range(1, WINDOW_WORDS + 1)]
    found = items.select("item_id", F.explode(F.coalesce(*by_length)).alias("window")).select("item_id", "window.*").drop("start").distinct()
    windows = written(found, "item-windows")
    return windows, sorted(r[0] for r in windows.select("length").distinct().collect())


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Compare every whole text of ``docs`` with every item of ``benchmark`` (item_id, text).

    Returns one row per document: ``row`` (its columns), n_words, n_hit, n_items
    and items (sorted ids as text).  Null texts have no words; items without
    words or id have no part in it.
    """
    windows, lengths = item_windows(benchmark.filter("item_id is not null"))
    split = docs.select(F.monotonically_increasing_id().alias("nth"), F.struct(*docs.columns).alias("row"), _words("text").alias("words"))
    prints = F.flatten(F.array(F.array().cast("array<bigint>"), *[F.array_distinct(_fingerprints("words", n)) for n in lengths]))
    marked = written(split.select("nth", "row", F.size("words").cast("long").alias("n_words"), prints.alias("prints")), "fingerprinted")

    wanted = written(windows.select("fingerprint").distinct(), "item-fingerprints")
    met = written(marked.select("nth", F.explode("prints").alias("fingerprint")).join(wanted, "fingerprint", "left_semi").select("nth").distinct(), "met")
    near = marked.join(met, "nth", "left_semi").select("nth", _words("row.text").alias("words"))
    around = near.select("nth", F.explode(F.flatten(F.array(*[_windows("words", n) for n in lengths]))).alias("window")).select("nth", "window.*") if lengths else None
    if around is None:
        return marked.select("row", "n_words", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"), F.array().cast("array<string>").alias("items"))
    equal = written(around.join(written(windows.select("fingerprint", "whole").distinct(), "windows"), ["fingerprint", "whole"], "left_semi"), "equal-windows")

    places = F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1)))
    hits = equal.groupBy("nth").agg(F.size(F.array_distinct(places)).cast("long").alias("n_hit"))
    items = equal.select("nth", "fingerprint", "whole").distinct().join(windows, ["fingerprint", "whole"]).groupBy("nth").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    found = written(hits.join(items, "nth"), "passages")
    return marked.join(found, "nth", "left").select(
        "row", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.greatest(F.size("items"), F.lit(0)).cast("long").alias("n_items"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with any item."""
    return find_passages(docs, benchmark).filter("n_hit = 0").select("row.*")
