"""Product control reports on hand-worked cases and against the plan itself."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from restock.operators import assortment, demand
from restock.plans import planning
from restock.tables import Tables

DAY = dt.date(2026, 1, 10)


def test_classes_at_the_borders_and_with_ties(spark):
    # Made-up sales: 60 + 20 + 10 + 5 + 5 of 100, one unsold, one without a price, one returned more than sold.
    sales = {"a": 60, "c": 20, "b": 10, "e": 5, "d": 5, "none": 0, "free": 7, "back": -3}
    lines = spark.createDataFrame([(s, q) for s, q in sales.items() if q], "sku_id string, quantity_ordered int")
    products = spark.createDataFrame([(s, None if s == "free" else Decimal(1)) for s in sales] * 2, "sku_id string, unit_price decimal(10,2)")
    rows = {r.sku_id: r for r in assortment.abc_classes(lines, products).collect()}
    assert {s: (r.abc_class, int(r.value_before)) for s, r in rows.items() if r.sales_value} == {"a": ("A", 0), "c": ("A", 60), "b": ("B", 80), "d": ("B", 90), "e": ("C", 95)}
    assert [(s, rows[s].abc_class, rows[s].units) for s in ("back", "free", "none")] == [("back", "C", -3), ("free", "C", 7), ("none", "C", 0)]
    assert assortment.abc_classes(lines, products.limit(0)).count() == 0


def test_a_silent_warehouse_leaves_the_day_out(spark):
    row = lambda w, q, day: (w, "S", q, day)
    days = [DAY + dt.timedelta(days=i) for i in range(5)]
    stock = [row("W1", "10", days[0]), row("W2", "5", days[0]), row("W1", "20", days[1]), row("W2", "5", days[1]), row("W1", "20", days[2]), row("W1", "18", days[3]), row("W1", None, days[4])]
    stock = spark.createDataFrame(stock, "warehouse_id string, sku_id string, available_quantity string, stock_date date")
    lines = spark.createDataFrame([("S", 4, days[1]), ("S", None, days[1]), ("S", -1, days[1])], "sku_id string, quantity_ordered int, orders_date date")
    got = sorted(tuple(r)[1:] for r in assortment.stock_reconciliation(stock, lines).collect())
    assert got == [(days[1], 15, 3, 25, 13), (days[3], 20, 0, 18, -2)]


def test_full_safety_stock_gives_the_plan(spark, data_root):
    path = f"{data_root}/sf0.01"
    t = Tables(spark, path)
    rows = {(r.run_date, r.safety_percent): r for r in planning.safety_stock_scenarios(spark, path).collect()}
    plans = {}
    for r in demand.reprocess_dates(t.order_lines, t.stock, t.products, t.suppliers, {d for d, _ in rows}).collect():
        n, units, value = plans.get(r.order_date, (0, 0, Decimal(0)))
        plans[r.order_date] = (n + 1, units + r.order_quantity, value + r.order_quantity * (r.unit_price or 0))
    for day in {d for d, _ in rows}:
        full = rows[day, 100]
        assert (full.plan_lines, full.units, full.value) == plans.get(day.isoformat(), (0, 0, 0))
        assert rows[day, 0].units <= full.units <= rows[day, 200].units
    # A day with invalid stock text has no rows.
    assert dt.date(2026, 1, 6) not in {d for d, _ in rows} and len(rows) % 5 == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_status_follows_the_reconciled_stock(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    t = Tables(spark, path)
    lead = {}
    for r in t.suppliers.collect():
        lead.setdefault(r.supplier_id, []).append(r.lead_time_days)
    arrived = {(r.sku_id, r.stock_date): max(r.unexplained, 0) for r in planning.stock_reconciliation(spark, path).collect()}
    ordered = {}
    for r in planning_rows(spark, path):
        key = (dt.date.fromisoformat(r.order_date), r.supplier_id, r.sku_id)
        ordered[key] = ordered.get(key, 0) + r.order_quantity
    want = set()
    for (day, supplier, sku), n in ordered.items():
        due = day + dt.timedelta(days=max(max((x for x in lead[supplier] if x is not None), default=2), 0))
        got = arrived.get((sku, due))
        want.add((day, supplier, sku, n, due, got, "unknown" if got is None else "missing" if got == 0 else "short" if got < n else "complete"))
    rows = planning.supplier_delivery_check(spark, path).collect()
    assert set(map(tuple, rows)) == want and len(rows) == len(want)


def planning_rows(spark, path):
    t = Tables(spark, path)
    return demand.reprocess_dates(t.order_lines, t.stock, t.products, t.suppliers, planning.history_dates()).collect()
