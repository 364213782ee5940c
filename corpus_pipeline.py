"""From raw documents to piece ids for training, in stages that each leave a table.

A stage takes the session, the documents that the stage before it kept and the
folder of tables, and returns the documents it keeps.  Each result is written
as Parquet, so a lost executor repeats tasks of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.llm import decontamination, pairwise_quality, piece_codec, quality_rules, simhash
from restock.llm.queries import piece_vocabulary
from restock.llm.storage import written


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or stand far outside their language and source."""
    return quality_rules.accepted(docs)


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose learned score is poor; the model learns from all labelled documents."""
    known = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pairwise_quality.accepted(docs, pairwise_quality.fit_model(known, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of every text."""
    return piece_codec.with_piece_ids(docs, piece_vocabulary())


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("quality_classifier", pass_quality_classifier),
    ("near_duplicates", keep_one_near_duplicate),
    ("benchmark_passages", remove_benchmark_passages),
    ("piece_ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table through all stages; returns the documents kept, with their piece ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
