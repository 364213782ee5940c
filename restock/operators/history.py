"""Demand history, feed volume, stock health and plan summaries.

Everything here is a grouped aggregation over the fact tables, so Spark
combines partial sums on the map side and the hot SKU costs no more than
any other.  Where a result needs totals of the whole table (a share, the
last day of the feed) they come from a scalar subquery, not from a join to
a one-row table or a value fetched to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.functions import is_invalid_int_text, lenient_int, store_of_order
from restock.operators.demand import lines_of_day, stock_of_day


def _units(col: str = "quantity_ordered"):
    return F.sum(col).cast("long")


def sku_demand_history(order_lines: DataFrame) -> DataFrame:
    """Lines and units per day and SKU over the whole history."""
    return order_lines.groupBy("orders_date", "sku_id").agg(
        F.count(F.lit(1)).alias("lines"), _units().alias("total_ordered")
    )


def pos_line_counts(order_lines: DataFrame, d: dt.date) -> DataFrame:
    """Order lines per store on d, the store read from the order id."""
    return (
        lines_of_day(order_lines, d)
        .groupBy(store_of_order(F.col("order_id")).alias("pos_id"))
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def store_daily_volume(order_lines: DataFrame) -> DataFrame:
    """Lines, distinct orders and units per store and day, for feed-volume monitoring."""
    return order_lines.groupBy(store_of_order(F.col("order_id")).alias("pos_id"), "orders_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(_units(), F.lit(0).cast("long")).alias("units"),
    )


def category_daily_demand(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and units per product category and day.

    Lines are first summed per day and SKU; only those totals meet the
    distinct (SKU, category) pairs, so a SKU in two categories counts in both.
    """
    per_sku = order_lines.groupBy("orders_date", "sku_id").agg(
        F.count(F.lit(1)).alias("lines"), _units().alias("units")
    )
    categories = products.select("sku_id", "category").distinct()
    return (
        per_sku.join(categories, "sku_id", "inner")
        .groupBy("orders_date", "category")
        .agg(
            F.sum("lines").cast("long").alias("lines"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        )
    )


def rolling_demand_average(order_lines: DataFrame, window_days: int = 7) -> DataFrame:
    """Trailing ``window_days`` average of daily units per SKU, every day filled in.

    Each SKU gets one row per day from its first ordered day to the last day
    of the feed.  Days before the feed's first day do not count in the mean.
    """
    known = order_lines.where(F.col("sku_id").isNotNull())
    daily = known.groupBy("sku_id", "orders_date").agg(F.coalesce(_units(), F.lit(0).cast("long")).alias("units"))
    # Scalar subqueries: the feed's first and last day stay inside the plan.
    first_day = order_lines.select(F.min("orders_date")).scalar()
    last_day = order_lines.select(F.max("orders_date")).scalar()
    span = daily.groupBy("sku_id").agg(F.min("orders_date").alias("first_date"))
    days = span.select("sku_id", F.explode(F.sequence(F.col("first_date"), last_day)).alias("orders_date"))
    dense = days.join(daily, ["sku_id", "orders_date"], "left").withColumn(
        "units", F.coalesce(F.col("units"), F.lit(0).cast("long"))
    )
    day_no = F.unix_date(F.col("orders_date"))
    w = Window.partitionBy("sku_id").orderBy(day_no).rangeBetween(-(window_days - 1), 0)
    counted = F.datediff(F.col("orders_date"), F.greatest(F.date_sub(F.col("orders_date"), window_days - 1), first_day)) + 1
    return dense.select(
        "sku_id", "orders_date", "units", (F.sum("units").over(w) / counted).cast("double").alias("avg_7d")
    )


def stockout_days(stock: DataFrame) -> DataFrame:
    """Per SKU, the days with stock rows and those on which nothing was available.

    Days whose stock holds unreadable quantity text are left out entirely.
    """
    bad = is_invalid_int_text(F.col("available_quantity")) | is_invalid_int_text(F.col("reserved_quantity"))
    bad_days = stock.groupBy("stock_date").agg(F.max(bad.cast("int")).alias("bad")).where("bad = 1")
    kept = stock.join(bad_days.select("stock_date"), "stock_date", "left_anti")
    per_day = kept.groupBy("sku_id", "stock_date").agg(
        F.coalesce(F.sum(lenient_int(F.col("available_quantity"))), F.lit(0)).alias("available")
    )
    return per_day.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("days_stocked"),
        F.count(F.when(F.col("available") <= 0, F.lit(1))).alias("stockout_days"),
    )


def warehouse_stock_summary(stock: DataFrame) -> DataFrame:
    """Stock totals per warehouse and day, with unreadable quantity values counted."""
    avail, res = F.col("available_quantity"), F.col("reserved_quantity")
    invalid = is_invalid_int_text(avail).cast("long") + is_invalid_int_text(res).cast("long")
    return stock.groupBy("warehouse_id", "stock_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("sku_id").alias("skus"),
        F.coalesce(F.sum(lenient_int(avail)), F.lit(0)).cast("long").alias("total_available"),
        F.coalesce(F.sum(lenient_int(res)), F.lit(0)).cast("long").alias("total_reserved"),
        F.sum(invalid).cast("long").alias("invalid_values"),
    )


def unknown_warehouse_stock(stock: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock rows per warehouse and day from warehouses missing in the warehouse table."""
    return (
        stock.join(warehouses.select("warehouse_id"), "warehouse_id", "left_anti")
        .groupBy("warehouse_id", "stock_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def invalid_stock_quantities(stock: DataFrame) -> DataFrame:
    """Quarantine list: one row per stock row and quantity column holding unreadable text."""
    cols = ("available_quantity", "reserved_quantity")
    flagged = F.array_compact(
        F.array(
            *[
                F.when(is_invalid_int_text(F.col(c), "int"), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                for c in cols
            ]
        )
    )
    return stock.select("warehouse_id", "sku_id", "stock_date", "source_file", F.explode(flagged).alias("v")).select(
        "warehouse_id", "sku_id", "stock_date", "source_file", "v.column_name", "v.value"
    )


def order_basket_sizes(order_lines: DataFrame) -> DataFrame:
    """Distribution of lines per order, per day."""
    sizes = order_lines.groupBy("orders_date", "order_id").agg(F.count(F.lit(1)).alias("lines_per_order"))
    return sizes.groupBy("orders_date", "lines_per_order").agg(F.count(F.lit(1)).alias("orders"))


def returns_by_sku(order_lines: DataFrame) -> DataFrame:
    """Returned units per day and SKU, from lines with negative quantities."""
    return (
        order_lines.where(F.col("sku_id").isNotNull() & (F.col("quantity_ordered") < 0))
        .groupBy("orders_date", "sku_id")
        .agg(F.count(F.lit(1)).alias("return_lines"), (-_units()).alias("returned_units"))
    )


def order_line_anomalies(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Daily profile of suspicious order lines.

    The unknown-SKU test runs on per-(day, SKU) counts, so only one row per
    SKU and day meets the product list.
    """
    q = F.col("quantity_ordered")
    per_sku = order_lines.groupBy("orders_date", "sku_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(q.isNull(), 1)).alias("null_quantity"),
        F.count(F.when(q == 0, 1)).alias("zero_quantity"),
        F.count(F.when(q < 0, 1)).alias("negative_quantity"),
    )
    known = products.select("sku_id").distinct().withColumn("known", F.lit(True))
    flagged = per_sku.join(known, "sku_id", "left")
    return flagged.groupBy("orders_date").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("sku_id").isNull(), F.col("lines"))), F.lit(0)).cast("long").alias("null_sku"),
        F.coalesce(
            F.sum(F.when(F.col("sku_id").isNotNull() & F.col("known").isNull(), F.col("lines"))), F.lit(0)
        ).cast("long").alias("unknown_sku"),
        F.sum("null_quantity").cast("long").alias("null_quantity"),
        F.sum("zero_quantity").cast("long").alias("zero_quantity"),
        F.sum("negative_quantity").cast("long").alias("negative_quantity"),
    )


def misdated_order_lines(order_lines: DataFrame) -> DataFrame:
    """Lines whose in-file date is NULL or differs from their date directory."""
    written = F.date_format("orders_date", "yyyy-MM-dd")
    return (
        order_lines.where(~F.col("order_date").eqNullSafe(written))
        .groupBy("orders_date", "order_date")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def misdated_stock_rows(stock: DataFrame) -> DataFrame:
    """Stock rows whose in-file date is NULL or differs from their date directory."""
    written = F.date_format("stock_date", "yyyy-MM-dd")
    return (
        stock.where(~F.col("file_stock_date").eqNullSafe(written))
        .groupBy("stock_date", "file_stock_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def repeated_order_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines that occur more than once identically; reported, never removed."""
    cols = ["order_id", "sku_id", "quantity_ordered", "order_date", "orders_date", "source_file"]
    return order_lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def products_without_supplier(products: DataFrame, order_lines: DataFrame, d: dt.date) -> DataFrame:
    """Products with no supplier, which the plan leaves out, with their demand on d."""
    demand = lines_of_day(order_lines, d).groupBy("sku_id").agg(_units().alias("units"))
    return (
        products.where(F.col("supplier_id").isNull())
        .join(demand, "sku_id", "left")
        .select("sku_id", "product_name", F.coalesce(F.col("units"), F.lit(0).cast("long")).alias("daily_demand"))
    )


# Rows and columns of the hash grid that spreads the pairs of warehouses and products.
GRID_SIDE = 16


def warehouse_sku_grid(warehouses: DataFrame, products: DataFrame, stock: DataFrame, d: dt.date) -> DataFrame:
    """Every warehouse paired with every product, flagging the pairs with a snapshot on d.

    The grid itself is the result; :func:`_spread_pairs` spreads the pairing evenly.
    """
    grid = _spread_pairs(warehouses.select("warehouse_id").distinct(), products.select("sku_id").distinct(), GRID_SIDE)
    seen = stock_of_day(stock, d).select("warehouse_id", "sku_id").distinct().withColumn("seen", F.lit(True))
    return grid.join(seen, ["warehouse_id", "sku_id"], "left").select(
        "warehouse_id", "sku_id", F.coalesce(F.col("seen"), F.lit(False)).alias("has_snapshot")
    )


def _spread_pairs(site_ids: DataFrame, skus: DataFrame, n: int) -> DataFrame:
    """All (warehouse_id, sku_id) pairs as an equi-join over an n × n hash grid.

    Each warehouse hashes to a column of the grid and is copied to every row;
    each SKU hashes to a row and is copied to every column.  Joining on the
    cell gives every pair exactly once, and each cell pairs about 1/n of the
    warehouses with 1/n of the SKUs, so the work is split evenly across n²
    join keys instead of landing on one task.
    """
    cells = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    w = site_ids.select(
        "warehouse_id", F.pmod(F.xxhash64("warehouse_id"), F.lit(n)).alias("col"), cells.alias("row")
    )
    s = skus.select("sku_id", F.pmod(F.xxhash64("sku_id"), F.lit(n)).alias("row"), cells.alias("col"))
    return w.join(s, ["row", "col"]).select("warehouse_id", "sku_id")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table and whether it holds any data."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("has_data", F.col("row_count") > 0)


# ---------------------------------------------------------------------------
# Top-k reports: the limit is the feature.  orderBy + limit plans as a
# per-partition top-k followed by a merge of k rows per partition.


def top_skus_by_demand(order_lines: DataFrame, d: dt.date, k: int = 20) -> DataFrame:
    """The k SKUs with the most units ordered on d, ties broken by SKU."""
    per_sku = (
        lines_of_day(order_lines, d)
        .where(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(F.coalesce(_units(), F.lit(0).cast("long")).alias("units"), F.count(F.lit(1)).alias("lines"))
    )
    top = per_sku.orderBy(F.col("units").desc(), F.col("sku_id").asc()).limit(k)
    w = Window.orderBy(F.col("units").desc(), F.col("sku_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "sku_id", "units", "lines")


def top_suppliers_by_units(plan: DataFrame, k: int = 10) -> DataFrame:
    """The k suppliers with the most units to order in a plan."""
    per = plan.groupBy("supplier_id").agg(
        F.sum("order_quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    top = per.orderBy(F.col("units").desc(), F.col("supplier_id").asc()).limit(k)
    w = Window.orderBy(F.col("units").desc(), F.col("supplier_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "supplier_id", "units", "lines")


# ---------------------------------------------------------------------------
# Plan summaries


def supplier_breakdown(plan: DataFrame) -> DataFrame:
    """Plan lines (not units) per supplier."""
    return plan.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("line_count"))


def supplier_order_value(plan: DataFrame) -> DataFrame:
    """Plan lines, units and money value per supplier, exact to the cent."""
    value = F.col("order_quantity").cast("decimal(20,0)") * F.col("unit_price")
    return plan.groupBy("supplier_id").agg(
        F.min("supplier_name").alias("supplier_name"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_quantity").cast("long").alias("units"),
        F.sum(value).cast("decimal(38,2)").alias("value"),
    )


def category_plan_summary(plan_with_category: DataFrame) -> DataFrame:
    """Plan lines and units to order per product category."""
    return plan_with_category.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_quantity").cast("long").alias("units")
    )


# ---------------------------------------------------------------------------
# Sketches: bounded-memory estimates that merge across partitions.


def approx_distinct_orders_per_store(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per store over the whole history (HyperLogLog++)."""
    return order_lines.groupBy(store_of_order(F.col("order_id")).alias("pos_id")).agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("distinct_orders")
    )


def approx_distinct_skus_per_day(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL SKU values per day (HyperLogLog++)."""
    return order_lines.groupBy("orders_date").agg(
        F.approx_count_distinct("sku_id", rsd).cast("double").alias("distinct_skus")
    )


def approx_quantity_quantiles(order_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of the line quantity per SKU (Greenwald-Khanna summaries)."""
    q = F.col("quantity_ordered")
    pct = F.percentile_approx(q, [0.5, 0.9], accuracy)
    return (
        order_lines.where(F.col("sku_id").isNotNull() & q.isNotNull())
        .groupBy("sku_id")
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
        .select("sku_id", "n", F.col("p")[0].cast("int").alias("p50"), F.col("p")[1].cast("int").alias("p90"))
    )


def heavy_skus(order_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """SKUs that each hold at least ``min_share`` of all order lines.

    Line counts per SKU are exact: a grouped count costs one partial
    aggregate per task, which is as cheap as a frequency sketch here.
    """
    total = order_lines.select(F.count(F.lit(1))).scalar()
    counts = order_lines.where(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("sku_id", (F.col("n") / total).cast("double").alias("share")).where(
        F.col("share") >= F.lit(min_share)
    )
