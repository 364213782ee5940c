"""The lake after landing: files that landed in place of those of the same name, and all others as they were.

Both feeds work alike.  A landed file is one part of a published table, so landing
it again replaces all of its lines, readable and unreadable ones, and a file without
any readable line still replaces the lake file.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from restock.functions import lake_path_parts
from restock.sources.published import Run, current_parts, read_current

LINES, QUARANTINE = "lines", "quarantine"
ORDER_LAKE = StructType(
    [
        StructField("order_id", StringType(), True),
        StructField("sku_id", StringType(), True),
        StructField("quantity_ordered", IntegerType(), True),
        StructField("source_file", StringType(), True),
        StructField("orders_date", DateType(), True),
    ]
)
STOCK_LAKE = StructType(
    [
        StructField("warehouse_id", StringType(), True),
        StructField("sku_id", StringType(), True),
        StructField("available_quantity", StringType(), True),
        StructField("reserved_quantity", StringType(), True),
        StructField("source_file", StringType(), True),
        StructField("stock_date", DateType(), True),
    ]
)
LAKE_COLUMNS = ["order_id", "sku_id", "quantity_ordered", "orders_date", "source_file"]
STOCK_COLUMNS = ["warehouse_id", "sku_id", "available_quantity", "reserved_quantity", "stock_date", "source_file"]
# Unreadable lines keep their landing path and number; ``lake_file`` is the file they would have gone to.
QUARANTINED = StructType(
    [
        StructField("source_file", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("reason", StringType(), True),
        StructField("line", StringType(), True),
        StructField("lake_file", StringType(), True),
    ]
)


def land_checked_lines(checked: DataFrame, good: DataFrame, bad: DataFrame, root: str, date_column: str) -> Run:
    """Publish the lines of the landing files in ``checked`` under ``root``; returns the run.

    ``good`` and ``bad`` are derived from ``checked``, which is kept meanwhile, so
    that each line is checked once.
    """
    run = Run(checked.sparkSession, root)
    checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Files of even size for each date, however many stores or warehouses it has.
        run.write(LINES, good.hint("rebalance", F.col(date_column)), date_column)
        run.write(QUARANTINE, bad.select(*QUARANTINED.names))
        run.record(checked.select(F.col("lake_file").alias("part")))
    finally:
        checked.unpersist()
    return run


def part_dates(parts: DataFrame) -> DataFrame:
    """The distinct dates of lake files: ``landed_date``."""
    return parts.select(lake_path_parts(F.col("part"))["partition_date"].alias("landed_date")).distinct()


def lake_after_landing(table: DataFrame, root: str, schema: StructType, days: DataFrame | list) -> DataFrame:
    """Rows of ``days`` in the lake: those of ``table`` whose file was not replaced, and the landed ones.

    ``days`` is a list of dates or a DataFrame with a column ``landed_date``.
    """
    spark, date_column = table.sparkSession, schema.names[-1]
    landed = read_current(spark, root, LINES, schema, "source_file")
    replaced = current_parts(spark, root).select(F.col("part").alias("source_file"))

    def of_days(rows: DataFrame) -> DataFrame:
        if isinstance(days, DataFrame):
            return rows.join(days, rows[date_column] == days["landed_date"], "left_semi")
        return rows.where(F.col(date_column).isin(days))

    kept = of_days(table).join(replaced, "source_file", "left_anti")
    return kept.select(*schema.names).unionByName(of_days(landed))


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable lines of the files as they last landed: ``source_file, line_no, reason, line``."""
    return read_current(spark, root, QUARANTINE, QUARANTINED, "lake_file").drop("lake_file")
