"""Access to the input tables of one data folder (one Parquet dataset per table)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Input tables of the job, by name.
INPUT_TABLES = (
    "pos_order_lines",
    "stock_snapshots",
    "product_master",
    "supplier_master",
    "warehouse_master",
    "pos_landing_text",
    "stock_landing_text",
    "file_listing",
)


class Tables:
    """Lazily opened input tables under ``folder`` (``<folder>/<name>.parquet``)."""

    names = INPUT_TABLES

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.read("pos_order_lines")

    @cached_property
    def stock(self) -> DataFrame:
        return self.read("stock_snapshots")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("product_master")

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.read("supplier_master")

    @cached_property
    def warehouses(self) -> DataFrame:
        return self.read("warehouse_master")

    @cached_property
    def landing_text(self) -> DataFrame:
        return self.read("pos_landing_text")

    @cached_property
    def stock_landing_text(self) -> DataFrame:
        return self.read("stock_landing_text")

    @cached_property
    def file_listing(self) -> DataFrame:
        return self.read("file_listing")
