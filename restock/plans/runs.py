"""Jobs that write: feed exports, landing, the nightly run, its summary and the archive.

Every job writes under an output folder it is given, or, when none is
given, under a fresh folder inside the session's shared folder
(``spark.checkpoint.dir``).  Landing, reprocessing and the nightly run publish
their outputs as complete runs (``restock.sources.published``): a run that
fails leaves the outputs of earlier runs as they were, a rerun of a date or
file replaces all of its outputs, and every other date or file is left alone.
Each job reads back what it wrote: the written table is the lineage cut, and
later steps never recompute the plan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from restock.functions import is_invalid_int_text, lenient_int
from restock.operators import demand, exceptions, landing, master
from restock.schemas import EXCEPTIONS, ORDER_LINES_DECLARED, PLAN, PLAN_COLUMNS, STOCK_TYPED, SUMMARY_LINES, VIOLATIONS
from restock.settings import as_date, history_dates, run_folder
from restock.sources import lake, landed_lake
from restock.sources.published import Run, current_folder, current_parts, read_current
from restock.tables import Tables

SUMMARY_TITLE = "REPLENISHMENT RUN SUMMARY"
SUMMARY_CLOCK = "2026-01-15 22:00:00"
RUN_DATE = StructField("run_date", DateType(), True)
DATED_PLAN = StructType([*PLAN.fields, RUN_DATE])
FAILED_DATES = StructType([StructField("run_date", DateType(), True), StructField("invalid_values", LongType(), True), StructField("reason", StringType(), True)])
# Tables that the nightly run keeps for audit, each partitioned by run_date.
ARCHIVE = {
    "plan": DATED_PLAN,
    "supplier_orders": StructType([*[f for f in PLAN.fields if f.name != "supplier_id"], RUN_DATE, PLAN["supplier_id"]]),
    "exceptions": StructType([*EXCEPTIONS.fields, RUN_DATE]),
    "summary": StructType([*SUMMARY_LINES.fields, RUN_DATE]),
}


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else run_folder(spark, name)


def _dims(t: Tables) -> dict[str, DataFrame]:
    return {"suppliers": t.suppliers, "products": t.products, "warehouses": t.warehouses}


# --- feed exports: write the raw layouts and read them back ----------------


def export_order_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every order line in the raw JSON Lines layout and read it back."""
    root = _out(spark, out, "order_feed")
    lake.write_orders_jsonl(Tables(spark, folder).order_lines, root)
    back = lake.read_orders_jsonl(spark, root)
    return back.select("order_id", "sku_id", "quantity_ordered", "order_date", "orders_date")


def export_stock_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every stock row as headed CSV, a directory per date, and read it back."""
    root = _out(spark, out, "stock_feed")
    lake.write_stock_csv(Tables(spark, folder).stock, root)
    back = lake.read_stock_csv(spark, root)
    return back.select("warehouse_id", "sku_id", "available_quantity", "reserved_quantity", "stock_date")


def export_master_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save the three master tables as headed CSV; return the products as read back."""
    root = _out(spark, out, "master_csv")
    for table, df in _dims(Tables(spark, folder)).items():
        lake.write_master_csv(df, f"{root}/{table}")
    return lake.read_master_csv(spark, f"{root}/products", "products")


# --- landing ---------------------------------------------------------------


def land_orders(
    spark: SparkSession,
    order_lines: DataFrame,
    landing_text: DataFrame,
    out: str,
    dates: list[dt.date] | None = None,
) -> DataFrame:
    """Land the landing zone's order files (of ``dates``) into the lake kept under ``out``.

    A landed file replaces the lake file of the same name, also where none of
    its lines can be read; other files stay.  Unreadable lines are listed by
    :func:`restock.sources.landed_lake.quarantined_lines`.  Returns the lake
    lines of every date that received a file (or of ``dates``), files that
    landed earlier included.
    """
    checked = landing.checked_order_lines(landing_text, dates)
    run = landed_lake.land_checked_lines(checked, *landing.split_checked(checked), out, "orders_date")
    days = landed_lake.part_dates(run.parts()) if dates is None else sorted(set(dates))
    return landed_lake.lake_after_landing(order_lines, out, landed_lake.ORDER_LAKE, days).select(*landed_lake.LAKE_COLUMNS)


def land_stock(
    spark: SparkSession, stock: DataFrame, landing_text: DataFrame, out: str, dates: list[dt.date] | None = None
) -> DataFrame:
    """Land the landing zone's stock files as :func:`land_orders` lands order files; the stock of the same dates."""
    checked = landing.checked_stock_lines(landing_text, dates)
    run = landed_lake.land_checked_lines(checked, *landing.split_checked_stock(checked), out, "stock_date")
    days = landed_lake.part_dates(run.parts()) if dates is None else sorted(set(dates))
    return landed_lake.lake_after_landing(stock, out, landed_lake.STOCK_LAKE, days).select(*landed_lake.STOCK_COLUMNS)


def land_stock_days(spark: SparkSession, landing_root: str, lake_root: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Land the stock CSV files of the given dates (default: every date landed) into the lake.

    Files are read as text fields, so no raw value is lost.  Each landed
    date's lake directory is replaced as a whole by a dynamic partition
    overwrite; other dates stay.  Returns the lake rows of the landed dates.
    """
    landed = lake.read_stock_csv(spark, landing_root)
    if dates is not None:
        landed = landed.where(F.col("stock_date").isin(sorted(set(dates))))
    lake.write_stock_lake(landed, lake_root)
    days = landed.select("stock_date").distinct()
    return lake.read_stock_csv(spark, lake_root).join(days, "stock_date", "left_semi")


def ingest_order_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land every order file of the landing zone; the lake lines of the landed dates."""
    t = Tables(spark, folder)
    return land_orders(spark, t.order_lines, t.landing_text, _out(spark, out, "ingest"))


ORDERS_TABLE = StructType([*ORDER_LINES_DECLARED.fields[:-1], StructField("order_date", StringType(), True), ORDER_LINES_DECLARED["orders_date"]])
STOCK_TABLE = StructType([*STOCK_TYPED.fields[:-1], StructField("file_stock_date", StringType(), True), STOCK_TYPED["stock_date"]])
REJECTED = StructType([StructField(n, StringType(), True) for n in ("warehouse_id", "sku_id", "column_name", "value", "source_file")] + [STOCK_TYPED["stock_date"]])


def compact_feeds(spark: SparkSession, orders_root: str, stock_root: str, out: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Rewrite the raw text feeds (of ``dates``) as typed columnar tables by date under ``out``.

    Files are of even size, however many stores a day has.  Stock quantities that
    are no integers become NULL and are listed, with their rows, by
    :func:`rejected_quantities`.  A date converted again replaces that date only.
    Returns ``feed, partition_date, row_count, units, rejected_values`` of all dates, read back.
    """
    orders = lake.read_orders_jsonl(spark, orders_root)
    stock = lake.read_stock_csv(spark, stock_root)
    if dates is not None:
        orders, stock = orders.where(F.col("orders_date").isin(dates)), stock.where(F.col("stock_date").isin(dates))
    columns = ("available_quantity", "reserved_quantity")
    typed = stock.withColumns({c: lenient_int(F.col(c), "int") for c in columns})
    texts = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    rejected = stock.select("*", texts.alias("q")).where(is_invalid_int_text(F.col("q.value"), "int")).select("warehouse_id", "sku_id", "q.*", "source_file", "stock_date")
    for root, table, schema, column, others in (
        ("orders", orders, ORDERS_TABLE, "orders_date", {}),
        ("stock", typed, STOCK_TABLE, "stock_date", {"rejected": rejected}),
    ):
        run = Run(spark, f"{out}/{root}")
        run.write("rows", table.select(*schema.names).hint("rebalance", F.col(column)), column)
        for name, rows in others.items():
            run.write(name, rows)
        run.record(spark.read.schema(schema).parquet(run.folder("rows")).select(F.col(column).cast("string").alias("part")))
    refused = rejected_quantities(spark, out).groupBy("stock_date").agg(F.count(F.lit(1)).alias("rejected_values"))
    stocks = compacted(spark, out, "stock").groupBy("stock_date").agg(F.count(F.lit(1)).alias("row_count"), F.sum("available_quantity").alias("units"))
    lines = compacted(spark, out, "orders").groupBy("orders_date").agg(F.count(F.lit(1)).alias("row_count"), F.sum("quantity_ordered").alias("units"))
    zero = F.lit(0).cast("long")
    return lines.select(F.lit("orders").alias("feed"), F.col("orders_date").alias("partition_date"), "row_count", F.coalesce("units", zero).alias("units"), zero.alias("rejected_values")).union(
        stocks.join(refused, "stock_date", "left").select(F.lit("stock"), "stock_date", "row_count", F.coalesce("units", zero), F.coalesce("rejected_values", zero))
    )


def compacted(spark: SparkSession, out: str, feed: str) -> DataFrame:
    """A compacted feed (``orders`` or ``stock``), every date as last converted."""
    schema = ORDERS_TABLE if feed == "orders" else STOCK_TABLE
    return read_current(spark, f"{out}/{feed}", "rows", schema, schema.names[-1])


def rejected_quantities(spark: SparkSession, out: str) -> DataFrame:
    """The stock quantity texts that :func:`compact_feeds` could not convert, with their rows."""
    return read_current(spark, f"{out}/stock", "rejected", REJECTED, "stock_date")


# --- master data -----------------------------------------------------------


def refresh_master_data(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check the master extracts; replace the master tables only when no rule is broken.

    The violation report is written first and read back; the tables are
    then written in load order (suppliers, products, warehouses), skipping
    an empty extract, only if the report is empty.
    """
    root = _out(spark, out, "master")
    dims = _dims(Tables(spark, folder))
    master.master_violations(dims).write.mode("overwrite").parquet(f"{root}/violations")
    report = spark.read.schema(VIOLATIONS).parquet(f"{root}/violations")
    if report.isEmpty():
        master.replace_master_tables(dims, f"{root}/tables")
    return report


# --- the nightly run -------------------------------------------------------


def _summary_lines(plan: DataFrame, exception_rows: DataFrame, d: dt.date, clock: str, title: str) -> DataFrame:
    """The run summary as numbered text lines, built from the written plan and report.

    Totals come from one aggregate row; the breakdown has one line per
    supplier, numbered by a window over the per-supplier counts (one row per
    supplier, a short list).
    """
    ds = d.isoformat()
    totals = run_totals(plan, exception_rows, d).select(
        F.col("total_order_lines").alias("n_lines"),
        F.col("suppliers_processed").alias("n_suppliers"),
        F.col("exceptions_found").alias("n_exceptions"),
    )
    head = [
        F.lit("=" * 48),
        F.lit(title),
        F.lit("=" * 48),
        F.lit(f"Date: {ds}"),
        F.lit(f"Execution Time: {clock}"),
        F.lit(""),
        F.lit("RESULTS:"),
        F.lit("-" * 8),
        F.concat(F.lit("Total Order Lines: "), F.col("n_lines").cast("string")),
        F.concat(F.lit("Suppliers Processed: "), F.col("n_suppliers").cast("string")),
        F.concat(F.lit("Exceptions Found: "), F.col("n_exceptions").cast("string")),
        F.lit(""),
        F.lit("OUTPUT FILES:"),
        F.lit("-" * 13),
        F.lit(f"All Orders: output/supplier_orders/{ds}/all_orders_{ds}.jsonl"),
        F.lit(f"Supplier Orders: output/supplier_orders/{ds}/order_*_{ds}.jsonl"),
        F.lit(f"Exceptions: logs/exceptions/{ds}_exceptions.jsonl"),
        F.lit(""),
        F.lit("SUPPLIER BREAKDOWN:"),
        F.lit("-" * 19),
    ]
    header = totals.select(
        F.posexplode(F.array(*head)).alias("pos", "line")
    ).select((F.col("pos") + 1).cast("int").alias("line_no"), "line")
    per_supplier = plan.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n"))
    order = F.row_number().over(Window.orderBy("supplier_id"))
    breakdown = per_supplier.select(
        (order + len(head)).cast("int").alias("line_no"),
        F.format_string("%-20s %5d items", F.concat("supplier_id", F.lit(":")), F.col("n")).alias("line"),
    )
    return header.unionByName(breakdown)


def daily_run(
    spark: SparkSession,
    folder: str,
    d: dt.date | str | None = None,
    out: str | None = None,
    clock: str = SUMMARY_CLOCK,
    title: str = SUMMARY_TITLE,
) -> DataFrame:
    """The nightly job of d; returns ``run_date, total_order_lines, suppliers_processed, exceptions_found``.

    Steps: land the landing files dated d into the lake, report master-data
    violations (advisory), write the plan of d over the landed lines, one
    output per supplier, the exception report and the summary.  Each is kept
    as a table partitioned by ``run_date`` for audit (:data:`ARCHIVE`), and the
    plan, supplier orders and exceptions also as JSON Lines, the summary as
    text, in the folders that :func:`run_output` names.  The run counts only once all
    of this is written.  Invalid stock text on d fails it before that, and what
    an earlier run of d left stays.
    """
    d = as_date(d)
    root = _out(spark, out, "daily_run")
    t = Tables(spark, folder)
    lines = land_orders(spark, t.order_lines, t.landing_text, f"{root}/landing", [d])
    run = Run(spark, root)
    dated = F.lit(d).alias("run_date")

    run.write("master_violations", master.master_violations(_dims(t)))

    plan = demand.replenishment_plan(lines, t.stock, t.products, t.suppliers, d, sort=False)
    run.write("plan", plan.select("*", dated), "run_date")
    written = spark.read.schema(DATED_PLAN).parquet(run.folder("plan")).drop("run_date")
    run.write("supplier_orders", written.select("*", dated).repartition("supplier_id"), "run_date", "supplier_id")
    write_jsonl(written.orderBy("supplier_id", "sku_id"), run.folder("all_orders_jsonl"))
    write_supplier_outputs(written, run.folder("supplier_orders_jsonl"))

    report = exceptions.exception_report(lines, t.stock, t.products, d)
    run.write("exceptions", report.select("*", dated), "run_date")
    reported = spark.read.schema(ARCHIVE["exceptions"]).parquet(run.folder("exceptions")).drop("run_date")
    write_jsonl(reported, run.folder("exceptions_jsonl"))

    run.write("summary", _summary_lines(written, reported, d, clock, title).select("*", dated), "run_date")
    # The plain-text copy: a few dozen lines plus one per supplier, in order.
    text = spark.read.schema(ARCHIVE["summary"]).parquet(run.folder("summary")).orderBy("line_no")
    text.select(F.coalesce("line", F.lit("")).alias("value")).coalesce(1).write.text(run.folder("summary_text"))

    run.record([d])
    return run_totals(written, reported, d)


def run_output(spark: SparkSession, out: str, name: str, d: dt.date) -> str:
    """The folder of an output of d's latest complete nightly run under ``out``.

    ``name`` is ``all_orders_jsonl``, ``supplier_orders_jsonl``,
    ``exceptions_jsonl``, ``summary_text`` or ``master_violations``.
    """
    return current_folder(spark, out, name, d)


def publish_plans(plan: DataFrame, failures: DataFrame, root: str, dates: list[dt.date]) -> DataFrame:
    """Publish the plans (with ``run_date``) and failed dates of ``dates`` under ``root``; the plan rows as written."""
    spark = plan.sparkSession
    run = Run(spark, root)
    run.write("failed_dates", failures)
    # Spread each date over its suppliers, so no task writes a whole date.
    run.write("plan", plan.repartition("run_date", "supplier_id"), "run_date")
    run.record(dates)
    return spark.read.schema(DATED_PLAN).parquet(run.folder("plan"))


def published_plans(spark: SparkSession, out: str) -> DataFrame:
    """The latest published plan of every date under ``out``, with ``run_date``."""
    return read_current(spark, out, "plan", DATED_PLAN, "run_date")


def published_dates(spark: SparkSession, out: str) -> list[dt.date]:
    """The dates that were planned under ``out``, failed ones included: one for each calendar date."""
    return sorted(dt.date.fromisoformat(r.part) for r in current_parts(spark, out).select("part").collect())


def reprocess_dates(spark: SparkSession, folder: str, dates=None, out: str | None = None) -> DataFrame:
    """Recompute the plan of each listed date from the raw partitions, in one job.

    Each recomputed date replaces only its own plan, also where it now has no
    rows, and only once all dates are written.  Dates whose stock holds invalid
    quantity text contribute no rows; :func:`reprocess_failures` lists them.
    Returns the plan rows of the listed dates as written.
    """
    ds = sorted({as_date(x) for x in (dates or history_dates())})
    root = _out(spark, out, "reprocess")
    t = Tables(spark, folder)
    plan = demand.dated_plan(t.order_lines, t.stock, t.products, t.suppliers, ds)
    return publish_plans(plan, demand.stock_day_failures(t.stock, ds), root, ds).select(*PLAN_COLUMNS)


def reprocess_failures(spark: SparkSession, out: str) -> DataFrame:
    """Dates under ``out`` that could not be planned when last tried: ``run_date, invalid_values, reason``."""
    return read_current(spark, out, "failed_dates", FAILED_DATES, "run_date")


def catch_up_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land every waiting order and stock file, then plan again each date that received one.

    The landed feeds are kept under ``out/orders`` and ``out/stock``, the plans
    under ``out/plans``: read them with :func:`published_plans`, and the dates whose landed
    stock holds invalid quantity text with :func:`reprocess_failures`.  Returns
    the plan rows of the dates that received a file.
    """
    root = _out(spark, out, "catch_up")
    t = Tables(spark, folder)
    orders = landing.checked_order_lines(t.landing_text)
    stock = landing.checked_stock_lines(t.stock_landing_text)
    landed = [
        landed_lake.land_checked_lines(orders, *landing.split_checked(orders), f"{root}/orders", "orders_date"),
        landed_lake.land_checked_lines(stock, *landing.split_checked_stock(stock), f"{root}/stock", "stock_date"),
    ]
    received = landed_lake.part_dates(landed[0].parts().union(landed[1].parts()))
    # One row per calendar date that received a file.
    days = sorted(r.landed_date for r in received.distinct().collect())
    if not days:
        return spark.createDataFrame([], PLAN)
    lines = landed_lake.lake_after_landing(t.order_lines, f"{root}/orders", landed_lake.ORDER_LAKE, days)
    day_stock = landed_lake.lake_after_landing(t.stock, f"{root}/stock", landed_lake.STOCK_LAKE, days)
    plan = demand.dated_plan(lines, day_stock, t.products, t.suppliers, days)
    return publish_plans(plan, demand.stock_day_failures(day_stock, days), f"{root}/plans", days).select(*PLAN_COLUMNS)


def run_totals(plan: DataFrame, report: DataFrame, d: dt.date) -> DataFrame:
    """One row of run totals: plan rows, distinct plan suppliers and exception rows."""
    exceptions_found = report.select(F.count(F.lit(1))).scalar()
    return plan.agg(
        F.count(F.lit(1)).cast("long").alias("total_order_lines"),
        F.count_distinct("supplier_id").cast("long").alias("suppliers_processed"),
    ).select(
        F.lit(d.isoformat()).alias("run_date"),
        "total_order_lines",
        "suppliers_processed",
        exceptions_found.cast("long").alias("exceptions_found"),
    )


def write_jsonl(rows: DataFrame, path: str) -> None:
    """Publish rows as JSON Lines under ``path`` (replaced as a whole), one object per row, NULLs written out."""
    rows.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_supplier_outputs(plan: DataFrame, path: str) -> None:
    """One JSON Lines output per supplier under ``path``, rows in SKU order, NULLs written out.

    ``path`` is overwritten as a whole, so a supplier without lines in this
    write has no output left from an earlier one.
    """
    (
        plan.repartition("supplier_id")
        .sortWithinPartitions("supplier_id", "sku_id")
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .partitionBy("supplier_id")
        .json(path)
    )


def read_supplier_outputs(spark: SparkSession, path: str) -> DataFrame:
    """Supplier outputs written by :func:`write_supplier_outputs`, in the 13 plan columns."""
    # The supplier id comes from the directory, so it closes the read schema.
    schema = StructType([f for f in PLAN.fields if f.name != "supplier_id"] + [PLAN["supplier_id"]])
    df = spark.read.schema(schema).option("basePath", path).json(path)
    return df.select(*PLAN_COLUMNS)


def archived(spark: SparkSession, out: str, dataset: str) -> DataFrame:
    """One dataset of the nightly runs under ``out`` (a key of :data:`ARCHIVE`), every date as its latest run left it."""
    return read_current(spark, out, dataset, ARCHIVE[dataset], "run_date")


def archive_counts(spark: SparkSession, out: str, d: dt.date) -> DataFrame:
    """Rows archived for d per dataset: ``dataset, run_date, row_count``."""
    parts = [
        archived(spark, out, name)
        .where(F.col("run_date") == F.lit(d))
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.lit(name).alias("dataset"), F.lit(d).alias("run_date"), "row_count")
        for name in ARCHIVE
    ]
    return reduce(DataFrame.unionByName, parts)


def archive_run(spark: SparkSession, folder: str, d: dt.date | str | None = None, out: str | None = None) -> DataFrame:
    """Run the nightly job of d and report what its archive holds for d."""
    d = as_date(d)
    root = _out(spark, out, "archive_run")
    daily_run(spark, folder, d, out=root)
    return archive_counts(spark, root, d)


def run_summary(
    spark: SparkSession,
    folder: str,
    d: dt.date | str | None = None,
    out: str | None = None,
    clock: str = SUMMARY_CLOCK,
    title: str = SUMMARY_TITLE,
) -> DataFrame:
    """Run the nightly job of d and return its summary text lines."""
    d = as_date(d)
    root = _out(spark, out, "run_summary")
    daily_run(spark, folder, d, out=root, clock=clock, title=title)
    return archived(spark, root, "summary").where(F.col("run_date") == F.lit(d)).select("line_no", "line")


def export_plan_by_supplier(spark: SparkSession, folder: str, d: dt.date | str | None = None, out: str | None = None) -> DataFrame:
    """Write the plan of d as one output per supplier and return the rows read back."""
    d = as_date(d)
    root = _out(spark, out, "supplier_orders")
    t = Tables(spark, folder)
    plan = demand.replenishment_plan(t.order_lines, t.stock, t.products, t.suppliers, d, sort=False)
    run = Run(spark, root)
    write_supplier_outputs(plan, run.folder("supplier_orders_jsonl"))
    run.record([d])
    return read_supplier_outputs(spark, run_output(spark, root, "supplier_orders_jsonl", d))


# --- archive of the plan history ---------------------------------------------


def archive_plan_history(spark: SparkSession, folder: str, root: str, dates: list[dt.date] | None = None) -> None:
    """Archive the plan of every date in one job, partitioned by ``run_date``.

    Dates whose stock fails the strict cast have no plan and no archived rows.
    """
    reprocess_dates(spark, folder, dates, root)


def read_archived_orders(
    spark: SparkSession,
    folder: str,
    d: dt.date | str | None = None,
    supplier: str = "SUP_0000001",
    out: str | None = None,
) -> DataFrame:
    """Archive the plan history, then fetch what was ordered from one supplier on d.

    The filter on ``run_date`` prunes the archive to d's directories.
    """
    d = as_date(d)
    root = _out(spark, out, "plan_archive")
    archive_plan_history(spark, folder, root)
    mine = (F.col("run_date") == F.lit(d)) & (F.col("supplier_id") == F.lit(supplier))
    return published_plans(spark, root).where(mine).select(*PLAN_COLUMNS)


__all__ = [
    "archive_run",
    "catch_up_run",
    "daily_run",
    "export_master_csv",
    "export_order_feed",
    "export_plan_by_supplier",
    "export_stock_feed",
    "ingest_order_feed",
    "read_archived_orders",
    "refresh_master_data",
    "run_summary",
]
