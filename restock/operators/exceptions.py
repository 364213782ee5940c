"""Advisory data-quality exceptions of one run date.

The three checks are independent: an unknown SKU without stock appears in
two of them.  They only advise; the plan is computed without them.  Anti
joins are written as ``left_anti`` (not an outer join plus ``IS NULL``).  Order
lines are counted per SKU before any join, so a hot SKU is one row there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.operators.demand import lines_of_day, stock_of_day
from restock.schemas import EXCEPTION_COLUMNS
from restock.settings import SPIKE_FACTOR

# Exception types, severities and messages of the report.
UNKNOWN_SKU = ("missing_supplier_mapping", "high", "SKU found in orders but not mapped to any supplier")
NO_SNAPSHOT = ("missing_inventory_data", "medium", "No inventory snapshot available for this SKU")
SPIKE = ("abnormal_demand_spike", "medium")
# Repeats of one row that a single task writes.
REPEATS_AT_ONCE = 1_000_000


def unknown_sku_line_counts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines per distinct SKU value (NULL is one value) that is no product: ``sku_id, order_count``.

    Lines are counted per SKU first, so only one row per SKU meets the product list.
    """
    counts = lines.groupBy("sku_id").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.join(products.select("sku_id").distinct(), "sku_id", "left_anti")


def missing_supplier_mapping(order_lines: DataFrame, products: DataFrame, d: dt.date) -> DataFrame:
    """Ordered SKUs of d that are not in the product table, with their number of lines."""
    counts = unknown_sku_line_counts(lines_of_day(order_lines, d), products)
    return counts.select(
        F.lit(UNKNOWN_SKU[0]).alias("exception_type"),
        F.lit(UNKNOWN_SKU[1]).alias("severity"),
        "sku_id",
        F.col("order_count").cast("long").alias("order_count"),
        F.lit(UNKNOWN_SKU[2]).alias("message"),
    )


def repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says; that column is dropped.

    Large numbers are cut into chunks that go to different tasks, so no task
    writes all repeats of one row.
    """
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((F.col(times) - 1) / REPEATS_AT_ONCE))
    cut = rows.withColumn("_chunk", F.explode(chunks)).repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "sku_id", "_chunk")
    size = F.least(F.lit(REPEATS_AT_ONCE), F.col(times) - F.col("_chunk") * REPEATS_AT_ONCE)
    return cut.withColumn("_repeat", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop("_chunk", "_repeat", times)


def missing_inventory_data(order_lines: DataFrame, stock: DataFrame, d: dt.date) -> DataFrame:
    """One row per order line of d whose SKU has no stock row on d in any warehouse.

    Any stock row counts as present, whatever its quantities.  Lines are counted
    per SKU before they meet the stock; n such lines still give n identical rows.
    """
    stocked = stock_of_day(stock, d).select("sku_id").distinct()
    counts = lines_of_day(order_lines, d).groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    return repeated(counts.join(stocked, "sku_id", "left_anti"), "n").select(
        F.lit(NO_SNAPSHOT[0]).alias("exception_type"),
        F.lit(NO_SNAPSHOT[1]).alias("severity"),
        "sku_id",
        F.lit(None).cast("long").alias("order_count"),
        F.lit(NO_SNAPSHOT[2]).alias("message"),
    )


def demand_spikes(demand: DataFrame, products: DataFrame, factor: int = SPIKE_FACTOR, keys: tuple[str, ...] = ()) -> DataFrame:
    """Product groups whose units exceed ``factor`` times their safety stock, strictly.

    ``demand`` holds one row per (keys, SKU) with ``total_ordered``.  Pairing
    a line with every product row of its SKU and grouping by SKU, name and
    safety stock equals the SKU's units times the number of product rows in
    the group, which is what is computed: lines never meet products one by one.
    """
    groups = products.groupBy("sku_id", "product_name", "safety_stock").agg(F.count(F.lit(1)).alias("copies"))
    units = (F.col("total_ordered") * F.col("copies")).cast("long")
    joined = demand.join(groups, "sku_id", "inner").withColumn("units", units)
    spiking = joined.where(F.col("units") > F.col("safety_stock").cast("long") * F.lit(factor))
    message = F.format_string(f"Demand (%d) exceeds {factor}x safety stock (%d)", F.col("units"), F.col("safety_stock"))
    return spiking.select(
        *keys,
        F.lit(SPIKE[0]).alias("exception_type"),
        F.lit(SPIKE[1]).alias("severity"),
        "sku_id",
        F.col("units").alias("order_count"),
        message.alias("message"),
    )


def abnormal_demand_spike(order_lines: DataFrame, products: DataFrame, d: dt.date, factor: int = SPIKE_FACTOR) -> DataFrame:
    """Known SKUs whose units ordered on d exceed ``factor`` times their safety stock."""
    demand = (
        lines_of_day(order_lines, d)
        .where(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(F.sum("quantity_ordered").cast("long").alias("total_ordered"))
    )
    return demand_spikes(demand, products, factor)


def exception_report(order_lines: DataFrame, stock: DataFrame, products: DataFrame, d: dt.date) -> DataFrame:
    """The union, duplicates kept, of the three checks of d."""
    return reprocess_exceptions(order_lines, stock, products, [d]).drop("run_date")


def reprocess_exceptions(order_lines: DataFrame, stock: DataFrame, products: DataFrame, dates) -> DataFrame:
    """The exception report of every listed date in one job, tagged with ``run_date``.

    Order lines are read once: lines and units per date and SKU decide all three
    checks, so one row per date and SKU meets the stock and the products.
    """
    ds = sorted(set(dates))
    ordered = (
        order_lines.where(F.col("orders_date").isin(ds))
        .groupBy(F.col("orders_date").alias("run_date"), "sku_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity_ordered").cast("long").alias("units"))
    )
    stocked = stock.where(F.col("stock_date").isin(ds)).select(F.col("stock_date").alias("run_date"), "sku_id", F.lit(True).alias("stocked")).distinct()
    # The product rows of a SKU that differ in name or safety stock are checked apart, as in demand_spikes.
    groups = products.groupBy("sku_id", "product_name", "safety_stock").agg(F.count(F.lit(1)).alias("copies"))
    known = groups.groupBy("sku_id").agg(F.collect_list(F.struct("safety_stock", "copies")).alias("products"))
    joined = ordered.join(stocked, ["run_date", "sku_id"], "left").join(known, "sku_id", "left")

    def row(kind: str, severity: str, count: Column, message: Column, times: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("exception_type"), F.lit(severity).alias("severity"), count.cast("long").alias("order_count"), message.alias("message"), times.alias("times")
        )

    one = F.lit(1).cast("long")
    unknown = F.when(F.col("products").isNull(), F.array(row(UNKNOWN_SKU[0], UNKNOWN_SKU[1], F.col("lines"), F.lit(UNKNOWN_SKU[2]), one)))
    unstocked = F.when(F.col("stocked").isNull(), F.array(row(NO_SNAPSHOT[0], NO_SNAPSHOT[1], F.lit(None), F.lit(NO_SNAPSHOT[2]), F.col("lines"))))
    spiking = F.filter("products", lambda p: F.col("units") * p["copies"] > F.lit(SPIKE_FACTOR).cast("long") * p["safety_stock"])

    def spike(p: Column) -> Column:
        units = F.col("units") * p["copies"]
        return row(SPIKE[0], SPIKE[1], units, F.format_string(f"Demand (%d) exceeds {SPIKE_FACTOR}x safety stock (%d)", units, p["safety_stock"]), one)

    found = F.flatten(F.array_compact(F.array(unknown, unstocked, F.transform(spiking, spike))))
    rows = joined.select("run_date", "sku_id", F.explode(found).alias("e")).select("run_date", "sku_id", "e.*")
    return repeated(rows, "times").select("run_date", *EXCEPTION_COLUMNS)
