"""Jobs over the lake's raw feeds, its file listing and the landing zone.

Each job takes ``(spark, folder)`` plus optional parameters and returns a
lazy DataFrame over the input tables under ``folder``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions import checked_int
from restock.operators import demand, landing, listing
from restock.schemas import ORDER_LINES_DECLARED, STOCK_TYPED
from restock.settings import as_date, shared_dir
from restock.sources import catalog
from restock.tables import Tables


def scan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line feed with its declared columns only, every row as stored."""
    lines = Tables(spark, folder).order_lines
    return lines.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDER_LINES_DECLARED.fields])


def load_stock_day(spark: SparkSession, folder: str, d: dt.date | str | None = None) -> DataFrame:
    """The typed stock snapshot of d; quantity text that is not a 32-bit integer fails the job."""
    day = demand.stock_of_day(Tables(spark, folder).stock, as_date(d))
    return day.select(
        "warehouse_id",
        "sku_id",
        checked_int(F.col("available_quantity"), "available_quantity", "int").alias("available_quantity"),
        checked_int(F.col("reserved_quantity"), "reserved_quantity", "int").alias("reserved_quantity"),
        "stock_date",
    ).select(*[f.name for f in STOCK_TYPED.fields])


def ingestion_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return listing.ingestion_manifest(Tables(spark, folder).file_listing)


def sync_partitions(spark: SparkSession, folder: str, lake_root: str | None = None, database: str = "restock_lake") -> DataFrame:
    """Make the catalog's date partitions of both feeds match the listed directories; the partitions with files and bytes.

    Both feeds are registered as tables under ``database`` over ``lake_root`` where they are
    not yet.  Partitions whose directory is gone are dropped, new ones added.
    """
    root = lake_root or f"{shared_dir(spark)}/lake"
    tables = catalog.create_feed_tables(spark, f"{root}/raw/orders", f"{root}/raw/stock", database)
    listed = listing.listed_partitions(Tables(spark, folder).file_listing)
    # One row per feed and calendar date.
    dates = listed.select("feed", "partition_date").collect()
    for feed, table in tables.items():
        catalog.set_partition_dates(spark, table, {r.partition_date for r in dates if r.feed == feed})
    present = [(feed, d) for feed, table in tables.items() for d in catalog.partition_dates(spark, table)]
    return listed.join(spark.createDataFrame(present, "feed string, partition_date date"), ["feed", "partition_date"])


def feed_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return listing.feed_completeness(Tables(spark, folder).file_listing)


def late_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return listing.late_file_arrivals(Tables(spark, folder).file_listing)


def dates_needing_rerun(spark: SparkSession, folder: str) -> DataFrame:
    return listing.dates_needing_rerun(Tables(spark, folder).file_listing)


def landing_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_line_errors(Tables(spark, folder).landing_text)
