"""Jobs that follow up on landed files and on the stock of each day: amended orders and store deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from restock.operators import allocation, demand
from restock.plans import runs
from restock.settings import as_date, run_folder
from restock.sources.published import Run, read_current
from restock.tables import Tables

AMENDMENTS = StructType(
    [
        StructField("quantity_sent", LongType(), True),
        StructField("quantity_corrected", LongType(), True),
        StructField("difference", LongType(), True),
        StructField("sku_id", StringType(), True),
        StructField("run_date", DateType(), True),
        StructField("supplier_id", StringType(), True),
    ]
)
AMENDMENT_COLUMNS = ["run_date", "supplier_id", "sku_id", "quantity_sent", "quantity_corrected", "difference"]


def order_amendments(spark: SparkSession, folder: str, d: dt.date | str | None = None, out: str | None = None) -> DataFrame:
    """What suppliers must be told after late and corrected files: the corrected plan minus the orders sent.

    Catches up on the landing zone, then compares each date up to d (the last one
    planned) that received a file with its plan from before.  One output per
    date and supplier is written under ``out``.  Dates whose corrected stock
    cannot be planned have no amendments; ``runs.reprocess_failures`` of ``out/catch_up/plans``
    lists them.
    """
    last = as_date(d)
    root = (out or run_folder(spark, "amendments")).rstrip("/")
    t = Tables(spark, folder)
    runs.catch_up_run(spark, folder, f"{root}/catch_up")
    # One row per calendar date that received a file.
    days = [x for x in runs.published_dates(spark, f"{root}/catch_up/plans") if x <= last]
    run = Run(spark, root)
    if days:
        failed = runs.reprocess_failures(spark, f"{root}/catch_up/plans").select("run_date")
        sent = demand.dated_plan(t.order_lines, t.stock, t.products, t.suppliers, days).join(failed, "run_date", "left_anti")
        corrected = runs.published_plans(spark, f"{root}/catch_up/plans").where(F.col("run_date").isin(days))
        changes = demand.quantity_differences(sent, corrected)
    else:
        changes = spark.createDataFrame([], AMENDMENTS)
    run.write("amendments", changes.select(*AMENDMENTS.names).repartition("run_date", "supplier_id"), "run_date", "supplier_id")
    run.record(days)
    return read_current(spark, root, "amendments", AMENDMENTS, "run_date").where(F.col("run_date") <= F.lit(last)).select(*AMENDMENT_COLUMNS)


def store_replenishment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What the warehouses send each store on every date of the history to replace what it sold.

    Dates whose stock cannot be read have no rows; they are listed with the reason in
    ``failed_dates`` under ``out`` (:func:`restock.plans.runs.reprocess_failures`).
    """
    root = (out or run_folder(spark, "store_replenishment")).rstrip("/")
    t = Tables(spark, folder)
    # One row per calendar date of the history.
    days = sorted(r.orders_date for r in t.order_lines.select("orders_date").distinct().collect())
    if not days:
        return allocation.store_allocations(t.order_lines, t.stock)
    failures = demand.stock_day_failures(t.stock, days)
    run = Run(spark, root)
    run.write("failed_dates", failures)
    shared = allocation.store_allocations(t.order_lines, t.stock).join(failures, F.col("orders_date") == F.col("run_date"), "left_anti")
    run.write("allocations", shared)
    run.record(days)
    return spark.read.schema(shared.schema).parquet(run.folder("allocations"))
