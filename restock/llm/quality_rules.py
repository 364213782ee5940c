"""Rules that reject junk documents, with limits learned per language and source.

Fixed rules come first (too few words, mostly repeated passages).  The others
compare a document with its peers: per language and source, mergeable quantile
sketches hold how each measure is spread, and a document far above the upper
quartile of its group is rejected.  The limits of a group are blended with those
of its language, and these with those of the whole corpus, the more the smaller
the group, so every document has limits.  All of it is built-in column work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.storage import written

SPACES = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A limit stands this many interquartile ranges above the upper quartile.
SPREADS = 6.0
# A group of this many documents has limits halfway between its own and those of its language, a language
# halfway to those of the corpus.  Larger ones rely on themselves, so that no single document tips the scale.
# Limits are blended as ratios: a wide limit of mixed peers then says little against a narrow one.
BLENDED_DOCUMENTS = 100
# Sketch size; rank errors stay below a tenth of a percent.
SKETCH_K = 4096
# Measures compared with the group, each with the least interquartile range to assume:
# where nearly all documents have the same value, small differences are no fault.
MEASURES = {"symbols_per_word": 0.02, "marks_per_word": 0.05, "dup_line_share": 0.1, "repeat_share": 0.05, "word_length": 1.0}


def _repeated_words(windows: Column) -> Column:
    """Words in three-word windows whose hash occurs twice or more among ``windows``."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(pairs: Column) -> Column:
        beside = lambda x, i: (x["h"] == F.get(pairs, i + 1)["h"]) | (x["h"] == F.get(pairs, i - 1)["h"])
        starts = F.transform(F.filter(pairs, beside), lambda x: x["i"])
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda p: F.array(p, p + 1, p + 2)))))

    # The sorted pairs are bound once as the element of a one-element array.
    found = F.transform(F.array(ordered), repeated)[0]
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(found)


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``measures``: the word, symbol and repetition counts of every whole text.

    Null texts have no words.  Words are runs between ASCII white space.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.select(F.struct(*docs.columns).alias("row"), text.alias("whole"), words.alias("words"), lines.alias("lines"))
    windows = F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    parts = parts.select("row", "whole", "words", "lines", windows.alias("windows"))
    measures = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("whole", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.regexp_count("whole", F.lit(r"[!-/:-@\[-`{-~]")).cast("long").alias("n_marks"),
        F.size("lines").cast("long").alias("n_lines"),
    )
    return parts.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "measures"], measures.alias("measures"))


def base_failed() -> Column:
    m = F.col("measures")
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def _relative() -> dict[str, Column]:
    m = F.col("measures")
    words = F.greatest(m["n_words"], F.lit(1))
    return {
        "symbols_per_word": m["n_symbols"] / words,
        "marks_per_word": m["n_marks"] / words,
        "dup_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "repeat_share": m["n_repeat_words"] / words,
        "word_length": m["word_chars"] / words,
    }


def group_limits(measured: DataFrame) -> DataFrame:
    """The largest accepted value of each measure, per lang and source, from sketches of all documents."""
    values = measured.filter(~base_failed()).select("lang", "source", *[v.cast("double").alias(k) for k, v in _relative().items()])
    groups = written(values.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(k, F.lit(SKETCH_K)).alias(k) for k in MEASURES]), "group-sketches")
    langs = groups.groupBy(F.col("lang").alias("of")).agg(F.sum("n").alias("lang_n"), *[F.kll_merge_agg_double(k, F.lit(SKETCH_K)).alias(f"lang_{k}") for k in MEASURES])
    corpus = langs.agg(*[F.kll_merge_agg_double(f"lang_{k}", F.lit(SKETCH_K)).alias(f"corpus_{k}") for k in MEASURES])
    both = groups.join(langs, groups["lang"].eqNullSafe(langs["of"])).crossJoin(corpus)

    def own_limit(sketch: str, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (0.25, 0.75))
        return high + SPREADS * F.greatest(high - low, F.lit(least))

    def limit(k: str, least: float) -> Column:
        blended = own_limit(f"corpus_{k}", least)
        for sketch, n in ((f"lang_{k}", F.col("lang_n")), (k, F.col("n"))):
            weight = n / (n + BLENDED_DOCUMENTS)
            blended = F.pow(own_limit(sketch, least), weight) * F.pow(blended, 1 - weight)
        return blended.alias(f"most_{k}")

    return written(both.select("lang", "source", *[limit(k, least) for k, least in MEASURES.items()]), "group-limits")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``docs`` without their texts, with ``measures``, ``base_failed`` and ``kept``.

    ``kept`` is false for documents that fail a fixed rule or exceed a limit of
    their group; documents without lang or source form groups of their own.
    """
    measured = written(with_measures(docs).drop("text"), "measured")
    return _judged(measured)


def _judged(measured: DataFrame) -> DataFrame:
    limits = group_limits(measured).select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[f"most_{k}" for k in MEASURES])
    within = F.lit(True)
    for k, value in _relative().items():
        within &= value <= F.col(f"most_{k}")
    same = measured["lang"].eqNullSafe(limits["of_lang"]) & measured["source"].eqNullSafe(limits["of_source"])
    own = [measured[c] for c in measured.columns if c not in ("base_failed", "kept")]
    return measured.join(limits, same, "left").select(*own, base_failed().alias("base_failed"), (~base_failed() & within).alias("kept"))


def accepted(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns only."""
    packed = docs.select(F.struct(*docs.columns).alias("row"), "text", "lang", "source")
    judged = _judged(written(with_measures(packed).drop("text"), "measured"))
    return judged.filter("kept").select("row.*")
