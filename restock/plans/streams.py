"""Streaming jobs: running SKU totals and alerts, and incremental landing of order files.

Each job starts its stream with an ``availableNow`` trigger, so it takes
every file present in micro-batches and stops, and then returns the
current state of its outputs.  Run it again with the same ``out`` folder
and it resumes from its checkpoint (``out/_checkpoint``), taking only the
files that arrived since.  A scheduler can run it every few minutes, or
the ``start_*`` functions of ``restock.streaming`` can run it continuously.

A micro-batch takes ``files_per_batch`` files.  Each one costs the same few steps
however little it takes, so where many files wait, it takes more
(:func:`files_at_once`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from restock.settings import few_listing_tasks, few_stream_partitions, file_count, run_folder
from restock.streaming import landing as landing_stream
from restock.streaming import orders as order_stream
from restock.tables import Tables


# Micro-batches that take all files of a feed, about, however many there are.
BATCHES_PER_FEED = 20


def files_at_once(spark: SparkSession, root: str, files_per_batch: int) -> int:
    """Files of a micro-batch: ``files_per_batch``, or more where the feed would take over ``BATCHES_PER_FEED`` batches."""
    return max(files_per_batch, math.ceil(file_count(spark, root) / BATCHES_PER_FEED))


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else run_folder(spark, name)


def run_sku_day_stream(
    spark: SparkSession, feed_root: str, out: str, products: DataFrame | None = None, files_per_batch: int = 1000
) -> None:
    """Take every order file present under ``feed_root`` into the totals (and alerts) under ``out``."""
    lines = order_stream.order_feed_stream(spark, feed_root, files_at_once(spark, feed_root, files_per_batch))
    with few_listing_tasks(spark), few_stream_partitions(spark):
        order_stream.start_sku_day_stream(lines, out, f"{out}/_checkpoint", products).awaitTermination()


def streaming_sku_demand(
    spark: SparkSession, feed_root: str, out: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Running lines and units per SKU and day of the raw orders feed, late lines included."""
    root = _out(spark, out, "sku_day_stream")
    run_sku_day_stream(spark, feed_root, root, None, files_per_batch)
    return order_stream.current_totals(spark, root)


def streaming_spike_alerts(
    spark: SparkSession, folder: str, feed_root: str, out: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Demand-spike alerts per day as the feed streams in, against the product table of ``folder``."""
    products = Tables(spark, folder).products
    root = _out(spark, out, "sku_day_stream")
    run_sku_day_stream(spark, feed_root, root, products, files_per_batch)
    return order_stream.current_spike_alerts(spark, root, products)


def streaming_unknown_sku_alerts(
    spark: SparkSession, folder: str, feed_root: str, out: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Alerts for ordered SKUs that are no product, per day, as the feed streams in."""
    products = Tables(spark, folder).products
    root = _out(spark, out, "sku_day_stream")
    run_sku_day_stream(spark, feed_root, root, products, files_per_batch)
    return order_stream.current_unknown_sku_alerts(spark, root)


def incremental_order_ingest(
    spark: SparkSession, folder: str, orders_root: str, out: str | None = None, files_per_batch: int = 100
) -> DataFrame:
    """Land the order files that arrived under ``orders_root``; the lake lines of the dates that received one.

    A file that arrives again under its name, corrected, is landed again.  The
    lake kept before landing is the order-line table of ``folder``.
    """
    root = _out(spark, out, "landing_stream")
    landing_stream.log_arrivals(spark, orders_root, root, files_at_once(spark, orders_root, files_per_batch))
    arrivals = landing_stream.arrival_stream(spark, root)
    with few_listing_tasks(spark), few_stream_partitions(spark):
        landing_stream.start_order_landing_stream(arrivals, root, f"{root}/_checkpoint").awaitTermination()
    return landing_stream.current_landed_lines(Tables(spark, folder).order_lines, root)
