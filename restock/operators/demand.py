"""Demand, stock and the replenishment plan.

Each function maps DataFrames to a DataFrame and leaves planning to
Catalyst.  Order lines and stock rows are aggregated per SKU (and date)
*before* they meet the product catalog: partial aggregation absorbs the hot
SKU on the map side, and the joins that follow see one row per SKU instead of
one row per order line or warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions import (
    checked_int,
    date_text,
    is_invalid_int_text,
    lenient_int,
    order_quantity_expr,
    raw_demand_expr,
)
from restock.schemas import PLAN_COLUMNS


def _distinct_dates(dates: Iterable[dt.date]) -> list[dt.date]:
    out = sorted(set(dates))
    if not out:
        raise ValueError("at least one date is needed")
    return out


def lines_of_day(order_lines: DataFrame, d: dt.date) -> DataFrame:
    """Order lines whose date directory is d; the in-file date plays no part."""
    return order_lines.where(F.col("orders_date") == F.lit(d))


def stock_of_day(stock: DataFrame, d: dt.date) -> DataFrame:
    """Stock rows whose date directory is d."""
    return stock.where(F.col("stock_date") == F.lit(d))


def sku_daily_demand(order_lines: DataFrame, d: dt.date) -> DataFrame:
    """Units ordered per SKU on d over all stores: ``sku_id, total_ordered``.

    SKUs are grouped exactly as written; repeated lines count and NULL
    quantities add nothing (a group of only NULL quantities sums to NULL).
    """
    return (
        lines_of_day(order_lines, d)
        .groupBy("sku_id")
        .agg(F.sum("quantity_ordered").cast("long").alias("total_ordered"))
    )


def stock_position(stock: DataFrame, d: dt.date) -> DataFrame:
    """Units available and reserved per SKU on d, summed over every warehouse.

    Quantities are cast strictly: a text that is neither NULL nor an optional
    minus and digits fails the job, so a bad day yields no rows at all.
    """
    day = stock_of_day(stock, d)
    return day.groupBy("sku_id").agg(
        F.sum(checked_int(F.col("available_quantity"), "available_quantity")).alias("total_available"),
        F.sum(checked_int(F.col("reserved_quantity"), "reserved_quantity")).alias("total_reserved"),
    )


def supplier_catalog(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products paired with their supplier rows (inner join on supplier_id).

    A product with a NULL or unknown supplier drops out; a repeated product
    or supplier row repeats the pair, as the plan is defined on rows.
    """
    return products.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "inner")


def _plan_from_totals(catalog: DataFrame, demand: DataFrame, position: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join per-SKU demand and stock onto the catalog and compute the need."""
    joined = catalog.join(demand, keys, "left").join(position, keys, "left")
    daily = F.coalesce(F.col("total_ordered"), F.lit(0).cast("long"))
    available = F.coalesce(F.col("total_available"), F.lit(0).cast("long"))
    reserved = F.coalesce(F.col("total_reserved"), F.lit(0).cast("long"))
    return joined.select(
        *keys,
        "supplier_id",
        "supplier_name",
        "product_name",
        "category",
        "pack_size",
        "min_order_qty",
        F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
        "safety_stock",
        daily.alias("daily_demand"),
        available.alias("available_stock"),
        reserved.alias("reserved_stock"),
    ).withColumn(
        "raw_demand",
        raw_demand_expr(F.col("daily_demand"), F.col("safety_stock"), F.col("available_stock"), F.col("reserved_stock")),
    )


NET_DEMAND_COLUMNS = [
    "supplier_id", "supplier_name", "sku_id", "product_name", "pack_size", "min_order_qty",
    "unit_price", "daily_demand", "available_stock", "reserved_stock", "raw_demand",
]


def net_demand(
    order_lines: DataFrame, stock: DataFrame, products: DataFrame, suppliers: DataFrame, d: dt.date
) -> DataFrame:
    """Shortfall against safety stock on d for every product that has a supplier, zeros included."""
    catalog = supplier_catalog(products, suppliers)
    plan = _plan_from_totals(catalog, sku_daily_demand(order_lines, d), stock_position(stock, d), ["sku_id"])
    return plan.select(*NET_DEMAND_COLUMNS)


def with_order_quantity(net: DataFrame) -> DataFrame:
    """Add ``order_quantity``: 0 without a need, the MOQ below it, else whole packs."""
    return net.withColumn(
        "order_quantity", order_quantity_expr(F.col("raw_demand"), F.col("min_order_qty"), F.col("pack_size"))
    )


def _finish_plan(net: DataFrame, order_date: Column) -> DataFrame:
    return (
        with_order_quantity(net)
        .where(F.col("order_quantity") > 0)
        .withColumn("order_date", order_date)
    )


def plan_rows(
    order_lines: DataFrame, stock: DataFrame, products: DataFrame, suppliers: DataFrame, d: dt.date
) -> DataFrame:
    """Plan rows of d with the product columns the plan does not publish (category, safety stock)."""
    catalog = supplier_catalog(products, suppliers)
    net = _plan_from_totals(catalog, sku_daily_demand(order_lines, d), stock_position(stock, d), ["sku_id"])
    return _finish_plan(net, F.lit(d.isoformat()))


def replenishment_plan(
    order_lines: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    d: dt.date,
    sort: bool = True,
) -> DataFrame:
    """What to buy on d, from which supplier and how much.

    Rows with a positive order quantity, in the 13 plan columns, ordered by
    supplier and SKU.  Fails if day d's stock holds an invalid quantity text.
    """
    plan = plan_rows(order_lines, stock, products, suppliers, d).select(*PLAN_COLUMNS)
    return plan.orderBy("supplier_id", "sku_id") if sort else plan


# ---------------------------------------------------------------------------
# Several dates in one job


def stock_day_failures(stock: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """Dates whose stock holds quantity text that is neither NULL nor an integer.

    ``run_date, invalid_values, reason``; one row per failing date.
    """
    ds = _distinct_dates(dates)
    bad = is_invalid_int_text(F.col("available_quantity")).cast("long") + is_invalid_int_text(
        F.col("reserved_quantity")
    ).cast("long")
    return (
        stock.where(F.col("stock_date").isin(ds))
        .groupBy(F.col("stock_date").alias("run_date"))
        .agg(F.sum(bad).alias("invalid_values"))
        .where(F.col("invalid_values") > 0)
        .withColumn(
            "reason",
            F.format_string("stock of %s holds %d invalid quantity texts", date_text(F.col("run_date")), F.col("invalid_values")),
        )
    )


def dated_net_demand(
    order_lines: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    dates: Iterable[dt.date],
) -> DataFrame:
    """The need of every catalog pair on every date, with a ``run_date`` column; dates with invalid stock text are left out."""
    ds = _distinct_dates(dates)
    lines = order_lines.where(F.col("orders_date").isin(ds))
    demand = lines.groupBy(F.col("orders_date").alias("run_date"), "sku_id").agg(
        F.sum("quantity_ordered").cast("long").alias("total_ordered")
    )
    day_stock = stock.where(F.col("stock_date").isin(ds))
    position = day_stock.groupBy(F.col("stock_date").alias("run_date"), "sku_id").agg(
        F.sum(lenient_int(F.col("available_quantity"))).alias("total_available"),
        F.sum(lenient_int(F.col("reserved_quantity"))).alias("total_reserved"),
    )
    # Every catalog pair is planned on every date: the dates come from the
    # caller, so the array is small and the explode stays a narrow projection.
    catalog = supplier_catalog(products, suppliers).withColumn(
        "run_date", F.explode(F.array(*[F.lit(d) for d in ds]))
    )
    net = _plan_from_totals(catalog, demand, position, ["run_date", "sku_id"])
    return net.join(stock_day_failures(stock, ds).select("run_date"), "run_date", "left_anti")


def dated_plan(
    order_lines: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    dates: Iterable[dt.date],
) -> DataFrame:
    """The plan of every date in one job, with a ``run_date`` column.

    Demand and stock are aggregated by (date, SKU), so no date sees another's
    data.  Dates whose stock fails the strict cast contribute no rows; list
    them with :func:`stock_day_failures`.
    """
    net = dated_net_demand(order_lines, stock, products, suppliers, dates)
    return _finish_plan(net, date_text(F.col("run_date"))).select("run_date", *PLAN_COLUMNS)


def safety_stock_scenarios(
    order_lines: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    dates: Iterable[dt.date],
    percents: Iterable[int],
) -> DataFrame:
    """What the plan of each date would order and cost with other safety stocks.

    ``run_date, safety_percent, plan_lines, units, value``.  Demand and stock are
    summed once; only the rule is applied again for each percentage of the
    safety stock, rounded up to whole units.  Dates with invalid stock text have no rows.
    """
    ds = _distinct_dates(dates)
    shares = F.array(*[F.lit(p) for p in sorted(set(percents))])
    net = dated_net_demand(order_lines, stock, products, suppliers, ds).withColumn("safety_percent", F.explode(shares))
    safety = F.ceil(F.col("safety_stock").cast("long") * F.col("safety_percent") / F.lit(100).cast("decimal(3,0)"))
    need = raw_demand_expr(F.col("daily_demand"), safety, F.col("available_stock"), F.col("reserved_stock"))
    quantity = F.col("order_quantity")
    ordered = with_order_quantity(net.withColumn("raw_demand", need)).where(quantity > 0)
    totals = ordered.groupBy("run_date", "safety_percent").agg(
        F.count(F.lit(1)).alias("plan_lines"), F.sum(quantity).alias("units"), F.sum(quantity.cast("decimal(19,0)") * F.col("unit_price")).alias("value")
    )
    # A plan without rows still has totals.
    planned = order_lines.sparkSession.createDataFrame([(d,) for d in ds], "run_date date").join(stock_day_failures(stock, ds), "run_date", "left_anti")
    every = planned.select("run_date", F.explode(shares).alias("safety_percent")).join(totals, ["run_date", "safety_percent"], "left")
    return every.select(
        "run_date",
        "safety_percent",
        F.coalesce("plan_lines", F.lit(0)).cast("long").alias("plan_lines"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("value", F.lit(0)).cast("decimal(38,2)").alias("value"),
    )


def reprocess_dates(
    order_lines: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    dates: Iterable[dt.date],
) -> DataFrame:
    """Plan rows of every listed date, exactly as a single-date plan of each would give."""
    return dated_plan(order_lines, stock, products, suppliers, dates).select(*PLAN_COLUMNS)


# ---------------------------------------------------------------------------
# Carried-forward stock


def asof_stock_position(stock: DataFrame, d: dt.date) -> DataFrame:
    """Stock per SKU on d from each warehouse's latest snapshot on or before d.

    For every (warehouse, SKU) the rows of its latest stock date not after d
    are taken, repeats included; valid quantities are summed over warehouses
    and invalid or NULL texts add nothing.  ``as_of_min`` is the oldest
    snapshot date used for the SKU.
    """
    past = stock.where(F.col("stock_date") <= F.lit(d))
    per_pair = past.groupBy("warehouse_id", "sku_id", "stock_date").agg(
        F.sum(lenient_int(F.col("available_quantity"))).alias("available"),
        F.sum(lenient_int(F.col("reserved_quantity"))).alias("reserved"),
    )
    # Latest date per (warehouse, SKU): a second aggregation over the small
    # per-pair totals, carrying the totals of that date along with max_by.
    latest = per_pair.groupBy("warehouse_id", "sku_id").agg(
        F.max("stock_date").alias("stock_date"),
        F.max_by(F.struct("available", "reserved"), "stock_date").alias("t"),
    )
    return latest.groupBy("sku_id").agg(
        F.coalesce(F.sum("t.available"), F.lit(0)).cast("long").alias("total_available"),
        F.coalesce(F.sum("t.reserved"), F.lit(0)).cast("long").alias("total_reserved"),
        F.min("stock_date").alias("as_of_min"),
    )


def asof_replenishment_plan(
    order_lines: DataFrame, stock: DataFrame, products: DataFrame, suppliers: DataFrame, d: dt.date
) -> DataFrame:
    """The plan of d with carried-forward stock in place of same-day stock."""
    catalog = supplier_catalog(products, suppliers)
    position = asof_stock_position(stock, d).drop("as_of_min")
    net = _plan_from_totals(catalog, sku_daily_demand(order_lines, d), position, ["sku_id"])
    return _finish_plan(net, F.lit(d.isoformat())).select(*PLAN_COLUMNS).orderBy("supplier_id", "sku_id")


# ---------------------------------------------------------------------------
# Stock health around the plan


def negative_net_stock(stock: DataFrame, d: dt.date) -> DataFrame:
    """SKUs on d with more units reserved than available (NULL totals read as 0)."""
    pos = stock_position(stock, d)
    avail = F.coalesce(F.col("total_available"), F.lit(0).cast("long"))
    res = F.coalesce(F.col("total_reserved"), F.lit(0).cast("long"))
    return pos.where(res > avail).select(
        "sku_id", "total_available", "total_reserved", (avail - res).alias("net_stock")
    )


def days_of_cover(order_lines: DataFrame, stock: DataFrame, products: DataFrame, d: dt.date, window_days: int = 7) -> DataFrame:
    """Days of trailing average demand that each product's net stock covers on d.

    The average covers the ``window_days`` days ending on d, days without
    lines counting 0.  NULL cover when the average is 0 or below.
    """
    start = d - dt.timedelta(days=window_days - 1)
    recent = order_lines.where(F.col("orders_date").between(F.lit(start), F.lit(d)))
    units = recent.groupBy("sku_id").agg(F.sum("quantity_ordered").cast("long").alias("units"))
    pos = stock_position(stock, d).select(
        "sku_id",
        (F.coalesce(F.col("total_available"), F.lit(0)) - F.coalesce(F.col("total_reserved"), F.lit(0)))
        .cast("long")
        .alias("net"),
    )
    skus = products.select("sku_id").distinct()
    out = skus.join(units, "sku_id", "left").join(pos, "sku_id", "left")
    avg = (F.coalesce(F.col("units"), F.lit(0)) / F.lit(float(window_days))).cast("double")
    net = F.coalesce(F.col("net"), F.lit(0).cast("long"))
    return out.select(
        "sku_id",
        net.alias("net_stock"),
        avg.alias("avg_daily_demand"),
        F.when(avg > 0, net / avg).cast("double").alias("days_of_cover"),
    )


def plan_changes(before_plan: DataFrame, after_plan: DataFrame) -> DataFrame:
    """Lines added, removed or changed between two plans, keyed by supplier and SKU."""
    def qty(plan: DataFrame, name: str) -> DataFrame:
        return plan.groupBy("supplier_id", "sku_id").agg(F.sum("order_quantity").cast("long").alias(name))

    both = qty(before_plan, "quantity_before").join(
        qty(after_plan, "quantity_after"), ["supplier_id", "sku_id"], "full_outer"
    )
    change = (
        F.when(F.col("quantity_before").isNull(), F.lit("added"))
        .when(F.col("quantity_after").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return both.where(~F.col("quantity_before").eqNullSafe(F.col("quantity_after"))).select(
        "supplier_id", "sku_id", "quantity_before", "quantity_after", change.alias("change")
    )


def quantity_differences(sent: DataFrame, corrected: DataFrame) -> DataFrame:
    """Per date, supplier and SKU the units ordered in two dated plans, where they differ.

    ``run_date, supplier_id, sku_id, quantity_sent, quantity_corrected, difference``.
    """
    keys = ["run_date", "supplier_id", "sku_id"]
    zero = F.lit(0).cast("long")
    both = sent.select(*keys, F.col("order_quantity").alias("sent"), zero.alias("corrected")).unionByName(
        corrected.select(*keys, zero.alias("sent"), F.col("order_quantity").alias("corrected"))
    )
    sums = both.groupBy(*keys).agg(F.sum("sent").alias("quantity_sent"), F.sum("corrected").alias("quantity_corrected"))
    return sums.withColumn("difference", F.col("quantity_corrected") - F.col("quantity_sent")).where("difference <> 0")
