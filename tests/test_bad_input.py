"""Damaged inputs: invalid stock text, a supplier dropping out on rerun, awkward text, broken master rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from restock.operators import demand, master
from restock.plans import runs
from restock.settings import run_folder

D = dt.date(2026, 1, 15)
PRODUCTS = "sku_id string, product_name string, category string, supplier_id string, pack_size int, min_order_qty int, unit_price decimal(10,2), safety_stock int"
SUPPLIERS = "supplier_id string, supplier_name string, contact_email string, lead_time_days int"
STOCK = "warehouse_id string, sku_id string, available_quantity string, reserved_quantity string, stock_date date"
LINES = "order_id string, sku_id string, quantity_ordered int, order_date string, orders_date date"


def _world(spark, available="10"):
    products = spark.createDataFrame([("K1", "a", None, "S1", 1, 0, Decimal("1.00"), 10)], PRODUCTS)
    suppliers = spark.createDataFrame([("S1", "One", None, 2)], SUPPLIERS)
    stock = spark.createDataFrame([("W1", "K1", available, "0", D)], STOCK)
    lines = spark.createDataFrame([("ORD_20260115_00001_000001", "K1", 30, "2026-01-15", D)], LINES)
    return lines, stock, products, suppliers


@pytest.mark.parametrize("text", ["n/a", "", "1,200", "12.5", "4O", " 7"])
def test_plan_fails_on_invalid_stock_text(spark, text):
    lines, stock, products, suppliers = _world(spark, text)
    with pytest.raises(Exception, match="invalid integer text"):
        demand.replenishment_plan(lines, stock, products, suppliers, D).collect()


def test_null_stock_text_adds_nothing(spark):
    lines, stock, products, suppliers = _world(spark, None)
    row = demand.replenishment_plan(lines, stock, products, suppliers, D).first()
    assert (row.available_stock, row.raw_demand) == (0, 40)


def test_rerun_without_a_supplier_leaves_no_output_for_it(spark):
    path = run_folder(spark, "supplier_rerun")
    plan_cols = "supplier_id string, supplier_name string, order_date string, sku_id string, product_name string, pack_size int, min_order_qty int, unit_price decimal(10,2), daily_demand bigint, available_stock bigint, reserved_stock bigint, raw_demand bigint, order_quantity bigint"
    row = ("2026-01-15", "K", "n", 1, 0, Decimal("1.00"), 1, 0, 0, 11, 11)
    both = spark.createDataFrame([("S1", "One", *row), ("S2", "Two", *row)], plan_cols)
    runs.write_supplier_outputs(both, path)
    runs.write_supplier_outputs(both.where("supplier_id = 'S1'"), path)
    back = runs.read_supplier_outputs(spark, path)
    assert [r.supplier_id for r in back.collect()] == ["S1"]


def test_master_checks_on_damaged_products(spark):
    # Made-up damaged extract: a NULL name, a repeated key, an unknown supplier,
    # an over-long category and a zero pack size.
    products = spark.createDataFrame(
        [
            ("K1", None, None, "S1", 1, 0, None, 10),
            ("K2", "b", None, "S1", 1, 0, None, 10),
            ("K2", "b", None, "S1", 1, 0, None, 10),
            ("K3", "c", None, "SUP_NONE", 1, 0, None, 10),
            ("K4", "d", "x" * 101, "S1", 1, 0, None, 10),
            ("K5", "e", None, None, 0, 0, None, 10),
        ],
        PRODUCTS,
    )
    suppliers = spark.createDataFrame([("S1", "One", None, 2)], SUPPLIERS)
    warehouses = spark.createDataFrame([("W1", "North", None)], "warehouse_id string, warehouse_name string, location string")
    report = master.master_violations({"suppliers": suppliers, "products": products, "warehouses": warehouses})
    got = sorted((r.table_name, r.rule, r.column_name, r.key) for r in report.collect())
    assert got == sorted([
        ("products", "not_null", "product_name", "K1"),
        ("products", "primary_key", "sku_id", "K2"),
        ("products", "foreign_key", "supplier_id", "K3"),
        ("products", "length", "category", "K4"),
        ("products", "pack_size", "pack_size", "K5"),
    ])
