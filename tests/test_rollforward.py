"""The rolled plan against a plain day-by-day simulation, and its first day against the plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from restock.operators.rollforward import multi_day_replenishment
from restock.plans import planning

START, END = dt.date(2026, 1, 2), dt.date(2026, 1, 8)
DAYS = [START + dt.timedelta(days=i) for i in range((END - START).days + 1)]


def _order_qty(raw, moq, pack):
    if raw is None:
        return None
    if raw == 0:
        return 0
    if moq is not None and raw < moq:
        return moq
    if pack is None or pack <= 0:
        return None
    return -(-raw // pack) * pack


def _simulate(demand, start_stock, safety, moq, pack, lead):
    """Plain day loop for one product line: ``{day: (raw, qty, closing)}``."""
    on_hand, on_order, arrivals, out = start_stock, 0, {}, {}
    for i, day in enumerate(DAYS):
        arriving = arrivals.get(i, 0)
        on_order -= arriving
        on_hand += arriving
        raw = None if safety is None else max(0, demand.get(day, 0) + safety - (on_hand + on_order))
        qty = _order_qty(raw, moq, pack)
        placed = qty or 0
        arrivals[i + lead] = arrivals.get(i + lead, 0) + placed
        on_order += placed
        on_hand -= demand.get(day, 0)
        out[day] = (raw, qty, on_hand)
    return out


def test_rolled_plan_matches_simulation(spark):
    # Made-up master rows covering the odd cases: NULL safety stock, NULL MOQ, pack size 0,
    # NULL lead time (default 2), no stock snapshot, a product with a repeated row.
    suppliers = spark.createDataFrame(
        [("S1", "One", None, 1), ("S2", "Two", None, None), ("S3", "Three", None, 3)],
        "supplier_id string, supplier_name string, contact_email string, lead_time_days int",
    )
    products = spark.createDataFrame(
        [
            ("A", "a", None, "S1", 6, 12, None, 20),
            ("B", "b", None, "S2", 12, None, None, 50),
            ("C", "c", None, "S3", 0, 24, None, 10),
            ("D", "d", None, "S1", 1, 0, None, None),
            ("E", "e", None, "S3", 24, 48, None, 30),
            ("E", "e", None, "S3", 24, 48, None, 30),
            ("F", "f", None, None, 1, 1, None, 5),
        ],
        "sku_id string, product_name string, category string, supplier_id string, pack_size int, "
        "min_order_qty int, unit_price decimal(10,2), safety_stock int",
    )
    stock = spark.createDataFrame(
        [
            ("W1", "A", "30", "5", START),
            ("W2", "A", "10", None, START),
            ("W1", "B", "100", "120", START),
            ("W1", "C", "3", "0", START),
            ("W1", "D", "7", "0", START),
            ("W1", "A", "999", "0", START + dt.timedelta(days=1)),
        ],
        "warehouse_id string, sku_id string, available_quantity string, reserved_quantity string, stock_date date",
    )
    demand_rows = [
        ("A", 7, DAYS[0]), ("A", 40, DAYS[1]), ("A", None, DAYS[1]), ("A", -3, DAYS[4]),
        ("B", 90, DAYS[0]), ("B", 5, DAYS[6]), ("C", 30, DAYS[2]), ("D", 4, DAYS[3]),
        ("E", 500, DAYS[5]), ("E", 500, DAYS[5]), ("Z", 10, DAYS[0]), (None, 3, DAYS[0]),
    ]
    lines = spark.createDataFrame(demand_rows, "sku_id string, quantity_ordered int, orders_date date")

    got = multi_day_replenishment(lines, stock, products, suppliers, START, END).collect()

    def demand_of(sku):
        out = {}
        for s, q, d in demand_rows:
            if s == sku and q is not None:
                out[d] = out.get(d, 0) + q
        return out

    start = {"A": 35, "B": -20, "C": 3, "D": 7, "E": 0}
    spec = {"A": (20, 12, 6, 1), "B": (50, None, 12, 2), "C": (10, 24, 0, 3), "D": (None, 0, 1, 1), "E": (30, 48, 24, 3)}
    want = []
    for sku, (safety, moq, pack, lead) in spec.items():
        sim = _simulate(demand_of(sku), start[sku], safety, moq, pack, lead)
        copies = 2 if sku == "E" else 1
        want += [(sku, day, *sim[day]) for day in DAYS for _ in range(copies)]
    rows = sorted((r.sku_id, r.run_date, r.raw_demand, r.order_quantity, r.closing_stock) for r in got)
    assert rows == sorted(want, key=lambda r: (r[0], r[1]))
    for r in got:
        if r.order_quantity:
            assert r.arrival_date == r.run_date + dt.timedelta(days=r.lead_time_days)
        else:
            assert r.arrival_date is None
    assert any(r.order_quantity for r in got)


def test_same_day_delivery(spark):
    # Worked out by hand: 10 in stock, 4 sold a day, safety stock 20, packs of 5, no lead time.
    # Day 1 needs 4 + 20 - 10 = 14, orders 15 and closes at 21; day 2 needs 3, orders 5 and closes at 22.
    suppliers = spark.createDataFrame([("S", "s", None, 0)], "supplier_id string, supplier_name string, contact_email string, lead_time_days int")
    products = spark.createDataFrame(
        [("A", "a", None, "S", 5, 0, None, 20)],
        "sku_id string, product_name string, category string, supplier_id string, pack_size int, "
        "min_order_qty int, unit_price decimal(10,2), safety_stock int",
    )
    stock = spark.createDataFrame([("W", "A", "10", "0", DAYS[0])], "warehouse_id string, sku_id string, available_quantity string, reserved_quantity string, stock_date date")
    lines = spark.createDataFrame([("A", 4, d) for d in DAYS[:2]], "sku_id string, quantity_ordered int, orders_date date")
    rows = multi_day_replenishment(lines, stock, products, suppliers, DAYS[0], DAYS[1]).orderBy("run_date").collect()
    assert [(r.raw_demand, r.order_quantity, r.on_order_units, r.closing_stock) for r in rows] == [(14, 15, 0, 21), (3, 5, 0, 22)]


def test_first_day_orders_equal_the_plan(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rolled = planning.multi_day_replenishment(spark, folder, START, END)
    first = rolled.where(F.col("run_date") == F.lit(START)).where("order_quantity > 0")
    plan = planning.replenishment_plan(spark, folder, START)
    cols = ["supplier_id", "sku_id", "order_quantity"]
    assert first.select(*cols).exceptAll(plan.select(*cols)).count() == 0
    assert plan.select(*cols).exceptAll(first.select(*cols)).count() == 0
    per_day = rolled.groupBy("run_date").count().select("count").distinct().collect()
    assert len(per_day) == 1
