"""Jobs over a folder of input tables that return the plan, the checks and the reports.

Each job takes ``(spark, folder)`` plus optional parameters with the
defaults of the nightly run, opens the tables under ``folder`` and returns
a lazy DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators import allocation, assortment, demand, exceptions, forecast, history, master, rollforward
from restock.settings import HISTORY_END, HISTORY_START, as_date, history_dates, shared_dir
from restock.tables import Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# --- the plan --------------------------------------------------------------


def replenishment_plan(spark: SparkSession, folder: str, d: dt.date | str | None = None) -> DataFrame:
    """What to buy on d from each supplier, ordered by supplier and SKU."""
    t = _t(spark, folder)
    return demand.replenishment_plan(t.order_lines, t.stock, t.products, t.suppliers, as_date(d))


def net_demand(spark: SparkSession, folder: str, d=None) -> DataFrame:
    t = _t(spark, folder)
    return demand.net_demand(t.order_lines, t.stock, t.products, t.suppliers, as_date(d))


def sku_daily_demand(spark: SparkSession, folder: str, d=None) -> DataFrame:
    return demand.sku_daily_demand(_t(spark, folder).order_lines, as_date(d))


def stock_position(spark: SparkSession, folder: str, d=None) -> DataFrame:
    return demand.stock_position(_t(spark, folder).stock, as_date(d))


def asof_stock_position(spark: SparkSession, folder: str, d=None) -> DataFrame:
    return demand.asof_stock_position(_t(spark, folder).stock, as_date(d))


def asof_replenishment_plan(spark: SparkSession, folder: str, d=None) -> DataFrame:
    t = _t(spark, folder)
    return demand.asof_replenishment_plan(t.order_lines, t.stock, t.products, t.suppliers, as_date(d))


def reprocess_plan(spark: SparkSession, folder: str, dates=None) -> DataFrame:
    """Plan rows of several dates in one job, nothing written (``runs.reprocess_dates`` writes them)."""
    t = _t(spark, folder)
    return demand.reprocess_dates(t.order_lines, t.stock, t.products, t.suppliers, dates or history_dates())


def negative_net_stock(spark: SparkSession, folder: str, d=None) -> DataFrame:
    return demand.negative_net_stock(_t(spark, folder).stock, as_date(d))


def days_of_cover(spark: SparkSession, folder: str, d=None) -> DataFrame:
    t = _t(spark, folder)
    return demand.days_of_cover(t.order_lines, t.stock, t.products, as_date(d))


def plan_changes_between_dates(spark: SparkSession, folder: str, before=None, after=None) -> DataFrame:
    t = _t(spark, folder)
    b = as_date(before, dt.date(2026, 1, 14))
    a = as_date(after)
    plans = [demand.replenishment_plan(t.order_lines, t.stock, t.products, t.suppliers, x, sort=False) for x in (b, a)]
    return demand.plan_changes(*plans)


def _plan(t: Tables, d: dt.date) -> DataFrame:
    return demand.replenishment_plan(t.order_lines, t.stock, t.products, t.suppliers, d, sort=False)


def supplier_breakdown(spark: SparkSession, folder: str, d=None) -> DataFrame:
    return history.supplier_breakdown(_plan(_t(spark, folder), as_date(d)))


def supplier_order_value(spark: SparkSession, folder: str, d=None) -> DataFrame:
    return history.supplier_order_value(_plan(_t(spark, folder), as_date(d)))


def top_suppliers_by_units(spark: SparkSession, folder: str, d=None, k: int = 10) -> DataFrame:
    return history.top_suppliers_by_units(_plan(_t(spark, folder), as_date(d)), k)


def category_plan_summary(spark: SparkSession, folder: str, d=None) -> DataFrame:
    t = _t(spark, folder)
    rows = demand.plan_rows(t.order_lines, t.stock, t.products, t.suppliers, as_date(d))
    return history.category_plan_summary(rows)


# --- exceptions ------------------------------------------------------------


def exception_report(spark: SparkSession, folder: str, d=None) -> DataFrame:
    t = _t(spark, folder)
    return exceptions.exception_report(t.order_lines, t.stock, t.products, as_date(d))


def missing_supplier_mapping(spark: SparkSession, folder: str, d=None) -> DataFrame:
    t = _t(spark, folder)
    return exceptions.missing_supplier_mapping(t.order_lines, t.products, as_date(d))


def missing_inventory_data(spark: SparkSession, folder: str, d=None) -> DataFrame:
    t = _t(spark, folder)
    return exceptions.missing_inventory_data(t.order_lines, t.stock, as_date(d))


def abnormal_demand_spike(spark: SparkSession, folder: str, d=None) -> DataFrame:
    t = _t(spark, folder)
    return exceptions.abnormal_demand_spike(t.order_lines, t.products, as_date(d))


def reprocess_exceptions(spark: SparkSession, folder: str, dates=None) -> DataFrame:
    t = _t(spark, folder)
    return exceptions.reprocess_exceptions(t.order_lines, t.stock, t.products, dates or history_dates())


# --- history and feed monitoring ------------------------------------------


def sku_demand_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.sku_demand_history(_t(spark, folder).order_lines)


def pos_line_counts(spark: SparkSession, folder: str, d=None) -> DataFrame:
    return history.pos_line_counts(_t(spark, folder).order_lines, as_date(d))


def store_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return history.store_daily_volume(_t(spark, folder).order_lines)


def category_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return history.category_daily_demand(t.order_lines, t.products)


def rolling_demand_average(spark: SparkSession, folder: str) -> DataFrame:
    return history.rolling_demand_average(_t(spark, folder).order_lines)


def stockout_days(spark: SparkSession, folder: str) -> DataFrame:
    return history.stockout_days(_t(spark, folder).stock)


def warehouse_stock_summary(spark: SparkSession, folder: str) -> DataFrame:
    return history.warehouse_stock_summary(_t(spark, folder).stock)


def unknown_warehouse_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return history.unknown_warehouse_stock(t.stock, t.warehouses)


def invalid_stock_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return history.invalid_stock_quantities(_t(spark, folder).stock)


def order_basket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return history.order_basket_sizes(_t(spark, folder).order_lines)


def returns_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    return history.returns_by_sku(_t(spark, folder).order_lines)


def order_line_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return history.order_line_anomalies(t.order_lines, t.products)


def misdated_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return history.misdated_order_lines(_t(spark, folder).order_lines)


def misdated_stock_rows(spark: SparkSession, folder: str) -> DataFrame:
    return history.misdated_stock_rows(_t(spark, folder).stock)


def repeated_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return history.repeated_order_lines(_t(spark, folder).order_lines)


def products_without_supplier(spark: SparkSession, folder: str, d=None) -> DataFrame:
    t = _t(spark, folder)
    return history.products_without_supplier(t.products, t.order_lines, as_date(d))


def top_skus_by_demand(spark: SparkSession, folder: str, d=None, k: int = 20) -> DataFrame:
    return history.top_skus_by_demand(_t(spark, folder).order_lines, as_date(d), k)


def warehouse_sku_grid(spark: SparkSession, folder: str, d=None) -> DataFrame:
    """Every warehouse × product pair on d with its snapshot flag."""
    t = _t(spark, folder)
    return history.warehouse_sku_grid(t.warehouses, t.products, t.stock, as_date(d))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each input table but the stock landing text, which holds files on their way to the stock table."""
    t = _t(spark, folder)
    return history.table_row_counts({name: t.read(name) for name in t.names if name != "stock_landing_text"})


# --- sketches --------------------------------------------------------------


def approx_distinct_orders_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return history.approx_distinct_orders_per_store(_t(spark, folder).order_lines)


def approx_distinct_skus_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return history.approx_distinct_skus_per_day(_t(spark, folder).order_lines)


def approx_quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return history.approx_quantity_quantiles(_t(spark, folder).order_lines)


def approx_heavy_skus(spark: SparkSession, folder: str) -> DataFrame:
    return history.heavy_skus(_t(spark, folder).order_lines)


# --- master data -----------------------------------------------------------


def _dims(t: Tables) -> dict[str, DataFrame]:
    return {"suppliers": t.suppliers, "products": t.products, "warehouses": t.warehouses}


def master_not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return master.master_not_null_violations(_dims(_t(spark, folder)))


def master_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return master.master_duplicate_keys(_dims(_t(spark, folder)))


def master_bound_violations(spark: SparkSession, folder: str) -> DataFrame:
    return master.master_bound_violations(_dims(_t(spark, folder)))


def products_unknown_supplier(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return master.unknown_supplier_products(t.products, t.suppliers)


def master_violations(spark: SparkSession, folder: str) -> DataFrame:
    return master.master_violations(_dims(_t(spark, folder)))



# --- forecasting -----------------------------------------------------------


def demand_forecast_next_day(spark: SparkSession, folder: str, target=None, history_start=None) -> DataFrame:
    """Units each product is expected to sell on ``target`` (default: the run date), from the days before it.

    The history starts on the first day of the order lines unless ``history_start`` is given.
    """
    t = _t(spark, folder)
    shared_dir(spark)
    day = as_date(target)
    first = as_date(history_start, None) or t.order_lines.agg(F.min("orders_date")).first()[0]
    before = day - dt.timedelta(days=1)
    return forecast.demand_forecast(t.order_lines, t.products, day, min(first or before, before))


def multi_day_replenishment(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The plan rolled forward from ``start`` to ``end``, orders arriving after their supplier's lead time."""
    t = _t(spark, folder)
    first = as_date(start, HISTORY_START)
    last = as_date(end, HISTORY_END)
    return rollforward.multi_day_replenishment(t.order_lines, t.stock, t.products, t.suppliers, first, last)


# --- product control -------------------------------------------------------


def abc_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Products in classes A, B and C by their share of sales value."""
    t = _t(spark, folder)
    shared_dir(spark)
    return assortment.abc_classes(t.order_lines, t.products)


def recommended_safety_stock(spark: SparkSession, folder: str, z: float = assortment.SERVICE_Z) -> DataFrame:
    """Safety stock that demand swings and lead times call for, next to the level now set."""
    t = _t(spark, folder)
    return assortment.recommended_safety_stock(t.order_lines, t.products, t.suppliers, z)


def safety_stock_scenarios(spark: SparkSession, folder: str, dates=None, percents=(0, 50, 100, 150, 200)) -> DataFrame:
    """Plan lines, units and value of each date under lower and higher safety stock."""
    t = _t(spark, folder)
    ds = [as_date(d) for d in dates or history_dates()]
    return demand.safety_stock_scenarios(t.order_lines, t.stock, t.products, t.suppliers, ds, percents)


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's end-of-day stock against the day before minus units sold."""
    t = _t(spark, folder)
    return assortment.stock_reconciliation(t.stock, t.order_lines)


def supplier_delivery_check(spark: SparkSession, folder: str, dates=None) -> DataFrame:
    """For every order placed on ``dates`` whether its goods arrived after the supplier's lead time."""
    t = _t(spark, folder)
    orders = demand.reprocess_dates(t.order_lines, t.stock, t.products, t.suppliers, [as_date(d) for d in dates or history_dates()])
    return assortment.delivery_check(orders, t.suppliers, t.stock, t.order_lines)


def unknown_sku_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Mistyped SKU codes of the order history with the products they mean."""
    t = _t(spark, folder)
    return assortment.unknown_sku_repairs(t.order_lines, t.products)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that customers buy together, with how far beyond chance."""
    t = _t(spark, folder)
    return allocation.bought_together(t.order_lines, t.products)
