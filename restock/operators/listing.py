"""Audits of the lake built from a recursive file listing (``path, size_bytes, modified_at``).

Paths are parsed once with a regular expression into zone, feed, partition
date and file name; every audit is then a filter and a grouped count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions import is_data_file, lake_path_parts

# Feeds the lake is expected to hold.
EXPECTED_FEEDS = ("orders", "stock")


def parsed_listing(listing: DataFrame) -> DataFrame:
    """The listing with ``zone, feed, partition_date, name`` parsed from each path."""
    parts = lake_path_parts(F.col("path"))
    return listing.select("*", *[c.alias(n) for n, c in parts.items()])


def _expected(df: DataFrame) -> DataFrame:
    return df.where(F.col("feed").isin(list(EXPECTED_FEEDS)))


def ingestion_manifest(listing: DataFrame) -> DataFrame:
    """Every lake file of the expected feeds by date, with empty files and feeds without data flagged."""
    files = _expected(parsed_listing(listing).where(F.col("zone") == "raw"))
    data = is_data_file(F.col("feed"), F.col("name"))
    status = (
        F.when(~data, F.lit("ignored"))
        .when(F.col("size_bytes") > 0, F.lit("ok"))
        .otherwise(F.lit("empty"))
    )
    rows = files.select("feed", "partition_date", F.col("path").alias("file"), "size_bytes", status.alias("status"))
    feeds = listing.sparkSession.createDataFrame([(f,) for f in EXPECTED_FEEDS], "feed string")
    with_ok = rows.where(F.col("status") == "ok").select("feed").distinct()
    no_data = feeds.join(with_ok, "feed", "left_anti").select(
        "feed",
        F.lit(None).cast("date").alias("partition_date"),
        F.lit(None).cast("string").alias("file"),
        F.lit(None).cast("long").alias("size_bytes"),
        F.lit("no data").alias("status"),
    )
    return rows.unionByName(no_data)


def listed_partitions(listing: DataFrame) -> DataFrame:
    """Date partitions of the expected feeds that exist, with their file count and bytes."""
    files = _expected(parsed_listing(listing).where(F.col("zone") == "raw"))
    return files.groupBy("feed", "partition_date").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("size_bytes").cast("long").alias("total_bytes")
    )


def feed_completeness(listing: DataFrame) -> DataFrame:
    """Store-days of the orders feed whose file is missing or empty.

    Stores and dates are those of any order file; each store's days with a
    non-empty file are taken from the list of all days.
    """
    files = parsed_listing(listing).where(
        (F.col("zone") == "raw") & (F.col("feed") == "orders") & F.col("name").rlike(r"^pos_[^/]+\.jsonl$")
    )
    files = files.select(
        F.regexp_extract("name", r"^pos_(.+)\.jsonl$", 1).alias("pos_id"),
        F.col("partition_date").alias("orders_date"),
        "size_bytes",
    )
    # Days are one per calendar date of the feed, a short list: a scalar
    # subquery gathers them once and each store compares its own days with it.
    all_days = files.select(F.sort_array(F.collect_set("orders_date"))).scalar()
    per_store = files.groupBy("pos_id").agg(
        F.collect_set(F.when(F.col("size_bytes") > 0, F.col("orders_date"))).alias("full"),
        F.collect_set(F.when(F.col("size_bytes") <= 0, F.col("orders_date"))).alias("empty"),
    )
    gaps = per_store.select("pos_id", "empty", F.explode(F.array_except(all_days, F.col("full"))).alias("orders_date"))
    return gaps.select(
        "pos_id",
        "orders_date",
        F.when(F.array_contains("empty", F.col("orders_date")), F.lit("empty")).otherwise(F.lit("missing")).alias("status"),
    )


def late_file_arrivals(listing: DataFrame) -> DataFrame:
    """Lake data files that arrived on a later day than the date they belong to."""
    files = _expected(parsed_listing(listing).where(F.col("zone") == "raw"))
    files = files.where(is_data_file(F.col("feed"), F.col("name")))
    late = F.datediff(F.to_date("modified_at"), F.col("partition_date"))
    return files.select("path", "feed", "partition_date", "modified_at", late.alias("days_late")).where(
        F.col("days_late") > 0
    )


def dates_needing_rerun(listing: DataFrame) -> DataFrame:
    """Feed dates whose files arrived or changed after that day, in the lake or the landing zone."""
    files = _expected(parsed_listing(listing)).where(is_data_file(F.col("feed"), F.col("name")))
    late = files.where(F.to_date("modified_at") > F.col("partition_date"))
    return late.groupBy("feed", "partition_date").agg(
        F.count(F.lit(1)).alias("late_files"), F.max("modified_at").alias("last_modified")
    )
