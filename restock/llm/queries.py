"""Each operator applied to its whole table: functions of a session and the folder of tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import decontamination, jaccard_join, lattice_lm, lexical_search, license_scan, periodic_runs, piece_codec, quality_rules, simhash, token_counts, token_shards, warc
from restock.llm.pieces import PieceVocabulary
from restock.settings import run_folder

END_ID = 2


def tokenizer_file(name: str) -> Path:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def piece_vocabulary() -> PieceVocabulary:
    return PieceVocabulary.load(tokenizer_file("piece_bpe_32k.model").read_bytes())


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token shards of all documents, read back by key."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer_json = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    return token_shards.document_token_index(docs, tokenizer_json, END_ID, run_folder(spark, "token-shards"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    vocabulary = piece_vocabulary()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    decoded = piece_codec.with_decoded_text(piece_codec.with_piece_ids(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), (F.coalesce("text", F.lit("")) == F.col("decoded_text")).alias("round_trip"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and template spans in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return license_scan.with_license_scan(docs).select("doc_id", "license_scan.*")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and vocabulary pieces of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return token_counts.with_token_counts(docs, piece_vocabulary()).select("doc_id", "token_counts.*")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document and whether the quality rules keep it."""
    judged = quality_rules.quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [F.col("measures")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", "kept")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = decontamination.find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("row.doc_id", "n_words", "n_hit", "n_items", digest, (F.col("n_hit") > 0).alias("contaminated"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document; every seventh id or so is held out of the counts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = "crc32(cast(doc_id as string)) % 7 = 2"
    scored = lattice_lm.document_scores(docs, f"not {held_out}", piece_vocabulary())
    return scored.select("doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """WARC archives of all pages, read back with every payload checked."""
    archives = run_folder(spark, "archives")
    warc.write_archives(warc.payload_chunks(spark.read.parquet(f"{folder}/pages.parquet")), archives)
    return warc.archived_pages(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document of ``docs`` (doc_id, text): their number, the longest one, and checksums."""
    scanned = periodic_runs.with_periodic_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return scanned.select("doc_id", "collapsed", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256")).select(
        "doc_id",
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        "runs_sha256",
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.best_documents(spark.read.parquet(f"{folder}/benchmark.parquet"), spark.read.parquet(f"{folder}/documents.parquet"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of documents that similar shingle sets lead to."""
    return jaccard_join.similarity_groups(spark.read.parquet(f"{folder}/documents.parquet"))
