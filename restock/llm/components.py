"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.storage import written


def _linked_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to its smallest neighbour."""
    both = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    linked = both.join(lowest, "a")
    if larger:
        return linked.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return linked.select("b", "low").union(lowest.select("a", "low")).filter("b <> low").toDF("a", "b").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each node of ``edges`` (a, b: long) can reach, itself left out.

    Alternates two star steps, which halve long chains; every round is written,
    so lineage stays short.  Nodes without edges, and the roots, have no row.
    """
    edges = written(edges.filter("a <> b").select("a", "b").distinct(), "links")
    state = None
    while True:
        edges = written(_linked_to_smallest(_linked_to_smallest(edges, larger=True), larger=False), "links")
        # Each round only lowers link ends; equal count and sums mean that nothing moved.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
