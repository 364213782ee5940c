"""Hand-worked cases of the plan and exception rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from restock.operators import demand, exceptions
from restock.plans import runs

D = dt.date(2026, 1, 15)
PRODUCTS = "sku_id string, product_name string, category string, supplier_id string, pack_size int, min_order_qty int, unit_price decimal(10,2), safety_stock int"
SUPPLIERS = "supplier_id string, supplier_name string, contact_email string, lead_time_days int"
STOCK = "warehouse_id string, sku_id string, available_quantity string, reserved_quantity string, stock_date date"
LINES = "order_id string, sku_id string, quantity_ordered int, order_date string, orders_date date"

# Made-up master data: (sku, supplier, pack, moq, safety).
CATALOG = [
    ("K01", "S1", 10, 20, 50), ("K02", "S2", 6, 12, 30), ("K03", "S1", 24, 12, 10),
    ("K04", "S1", 24, 12, 10), ("K05", "S2", 12, 12, 40), ("K06", "S2", 1, 0, 10),
    ("K07", "S1", 6, 12, 10), ("K08", "S1", 1, 0, 10), ("K09", "S2", 1, 0, 10),
    ("K10", None, 1, 0, 10), ("K11", "S1", 1, 0, 10),
]
# Made-up stock: (sku, available, reserved, day), one row per warehouse.
STOCK_ROWS = [
    ("K01", "150", "20", D), ("K01", "50", "10", D), ("K02", "50", "10", D), ("K03", "10", "0", D),
    ("K04", "10", "0", D), ("K05", "10", "0", D), ("K06", "500", "0", D - dt.timedelta(days=1)),
    ("K07", "5", "20", D), ("K08", "100", "0", D), ("K09", "100", "0", D), ("K10", "0", "0", D),
    ("K11", "10", "0", D),
]
# Made-up order lines: (sku, quantity); K04's two lines are identical.
LINE_ROWS = [
    ("K01", 100), ("K01", 20), ("K02", 45), ("K03", 5), ("K04", 6), ("K04", 6), ("K06", 3), ("K06", 4),
    ("K07", 1), ("K08", 50), ("K09", 51), ("K10", 9), ("K11", 8), ("K11", -3), ("K11", None),
    ("K99", 2), ("K99", 3), (None, 4),
]


def _tables(spark, order_dates=None):
    products = spark.createDataFrame(
        [(s, f"name {s}", None, sup, pack, moq, Decimal("1.50"), safety) for s, sup, pack, moq, safety in CATALOG], PRODUCTS
    )
    suppliers = spark.createDataFrame([(s, f"Supplier {s}", None, 2) for s in ("S1", "S2", "S3")], SUPPLIERS)
    stock = spark.createDataFrame([(f"W{i % 2}", s, a, r, d) for i, (s, a, r, d) in enumerate(STOCK_ROWS)], STOCK)
    order_dates = order_dates or {}
    lines = spark.createDataFrame(
        [("ORD_20260115_00001_000001", s, q, order_dates.get(s, "2026-01-15"), D) for s, q in LINE_ROWS], LINES
    )
    return lines, stock, products, suppliers


@pytest.fixture(scope="module")
def result(spark):
    lines, stock, products, suppliers = _tables(spark)
    plan = demand.replenishment_plan(lines, stock, products, suppliers, D)
    report = exceptions.exception_report(lines, stock, products, D)
    return plan, report


def test_plan_lines_quantities_and_order(result):
    plan, _ = result
    got = [(r.supplier_id, r.sku_id, r.raw_demand, r.order_quantity, r.order_date) for r in plan.collect()]
    assert got == [
        ("S1", "K03", 5, 12, "2026-01-15"),
        ("S1", "K04", 12, 24, "2026-01-15"),
        ("S1", "K07", 26, 30, "2026-01-15"),
        ("S1", "K11", 5, 5, "2026-01-15"),
        ("S2", "K02", 35, 36, "2026-01-15"),
        ("S2", "K05", 30, 36, "2026-01-15"),
        ("S2", "K06", 17, 17, "2026-01-15"),
    ]


def test_gross_stock_is_published(result):
    plan, _ = result
    k07 = [r for r in plan.collect() if r.sku_id == "K07"][0]
    assert (k07.available_stock, k07.reserved_stock, k07.daily_demand) == (5, 20, 1)


def test_exception_rows(result):
    _, report = result
    rows = sorted((r.exception_type, r.sku_id or "", r.order_count) for r in report.collect())
    assert rows == sorted([
        ("missing_supplier_mapping", "K99", 2),
        ("missing_supplier_mapping", "", 1),
        ("missing_inventory_data", "K06", None),
        ("missing_inventory_data", "K06", None),
        ("missing_inventory_data", "K99", None),
        ("missing_inventory_data", "K99", None),
        ("missing_inventory_data", "", None),
        ("abnormal_demand_spike", "K09", 51),
    ], key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0))


def test_run_totals(result):
    plan, report = result
    totals = runs.run_totals(plan, report, D).first()
    assert (totals.total_order_lines, totals.suppliers_processed, totals.exceptions_found) == (7, 2, 8)


def test_in_file_date_changes_nothing(spark, result):
    plan, _ = result
    lines, stock, products, suppliers = _tables(spark, {"K02": "10/01/2026"})
    again = demand.replenishment_plan(lines, stock, products, suppliers, D)
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in plan.collect()]
