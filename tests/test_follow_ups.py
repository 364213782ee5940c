"""Amendments, store deliveries, product pairs, product history and compacted feeds on small cases."""

from __future__ import annotations

import datetime as dt
import io
import math
import re
from collections import Counter
from contextlib import redirect_stdout
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from restock.operators import allocation, demand
from restock.plans import amendments, planning, product_history, runs
from restock.schemas import PRODUCTS
from restock.settings import run_folder
from restock.tables import Tables

DAY = dt.date(2026, 1, 10)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sent_orders_and_differences_give_the_corrected_orders(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    t = Tables(spark, path)
    out = run_folder(spark, "amendments_test")
    rows = amendments.order_amendments(spark, path, out=out).collect()
    corrected = runs.published_plans(spark, f"{out}/catch_up/plans").collect()
    failed = {r.run_date for r in runs.reprocess_failures(spark, f"{out}/catch_up/plans").collect()}
    days = [d for d in runs.published_dates(spark, f"{out}/catch_up/plans") if d <= dt.date(2026, 1, 15) and d not in failed]
    total = Counter()
    for r in demand.dated_plan(t.order_lines, t.stock, t.products, t.suppliers, days).collect():
        total[r.run_date, r.supplier_id, r.sku_id] += r.order_quantity
    for r in rows:
        assert total[r.run_date, r.supplier_id, r.sku_id] == r.quantity_sent != r.quantity_corrected
        total[r.run_date, r.supplier_id, r.sku_id] += r.difference
    want = Counter()
    for r in corrected:
        if r.run_date in days:
            want[r.run_date, r.supplier_id, r.sku_id] += r.order_quantity
    assert +total == +want and rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scarce_stock_is_shared_fairly(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    t = Tables(spark, path)
    out = run_folder(spark, "stores_test")
    got = {(r.orders_date, r.sku_id, r.pos_id): (r.needed, r.allocated) for r in amendments.store_replenishment(spark, path, out=out).collect()}
    failed = {r.run_date for r in runs.reprocess_failures(spark, out).collect()}
    needs, stock = Counter(), Counter()
    for r in t.order_lines.collect():
        parts = r.order_id.split("_")
        if r.sku_id is not None and len(parts) > 2 and parts[2] and r.orders_date not in failed:
            needs[r.orders_date, r.sku_id, parts[2]] += r.quantity_ordered or 0
    for r in t.stock.where(~F.col("stock_date").isin(list(failed))).collect():
        stock[r.stock_date, r.sku_id] += int(r.available_quantity or 0) - int(r.reserved_quantity or 0)
    groups = {}
    for (day, sku, store), n in needs.items():
        if n > 0:
            groups.setdefault((day, sku), []).append((store, n))
    want = {}
    for key, stores in groups.items():
        held, total = max(stock[key], 0), sum(n for _, n in stores)
        shares = {s: (n if held >= total else held * n // total) for s, n in stores}
        rest = min(held, total) - sum(shares.values())
        for s, n in sorted(stores, key=lambda x: (-(Fraction(held * x[1], total) % 1), x[0]))[:rest]:
            shares[s] += 1
        want |= {(*key, s): (n, shares[s]) for s, n in stores}
    assert got == want and got


def test_pairs_of_products(spark):
    # Made-up baskets; repeats, returns and unknown products play no part.
    lines = [("o1", "a", 1), ("o1", "b", 2), ("o1", "b", 2), ("o2", "a", 1), ("o2", "b", 1), ("o2", "c", 1), ("o3", "c", 5), ("o3", "a", -1), ("o4", "x", 1), ("o4", None, 1), ("o5", "b", None)]
    lines = spark.createDataFrame(lines, "order_id string, sku_id string, quantity_ordered int")
    products = spark.createDataFrame([("a",), ("b",), ("c",), ("a",)], "sku_id string")
    baskets = [{"a", "b"}, {"a", "b", "c"}, {"c"}]
    alone, both = Counter(s for b in baskets for s in b), Counter(p for b in baskets for p in combinations(sorted(b), 2))
    want = {(a, b, n, alone[a], alone[b], n * 3 / (alone[a] * alone[b])) for (a, b), n in both.items()}
    assert set(map(tuple, allocation.bought_together(lines, products).collect())) == want


def test_pairs_are_not_shuffled_to_look_up_counts(spark, data_root):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as if the tables were large
    try:
        text = io.StringIO()
        with redirect_stdout(text):
            planning.products_bought_together(spark, f"{data_root}/sf0.001").explain()
    finally:
        spark.conf.set(key, before)
    assert set(re.findall(r"(\w+Join) \[sku_[ab]#", text.getvalue())) == {"BroadcastHashJoin"}


def test_pairs_read_and_shuffle_the_order_lines_once(spark, data_root):
    pairs = planning.products_bought_together(spark, f"{data_root}/sf0.001")
    pairs.collect()
    # What ran stands before the initial plan; whichever part of the query came first holds the exchange that the others reuse.
    ran = pairs._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0]
    assert len(re.findall(r"QueryStage \d+\n\W*Exchange hashpartitioning\(order_id#", ran)) == 1
    # Gathering an order's products in an aggregate would hold all orders of a task.
    assert "ObjectHashAggregate" not in ran


def test_pairs_cut_tasks_by_lines(spark, data_root, monkeypatch):
    tasks = spark.sparkContext.defaultParallelism + 3
    lines = Tables(spark, f"{data_root}/sf0.001").order_lines.count()
    monkeypatch.setattr(allocation, "LINES_PER_TASK", math.ceil(lines / tasks))
    text = io.StringIO()
    with redirect_stdout(text):
        planning.products_bought_together(spark, f"{data_root}/sf0.001").explain()
    assert set(re.findall(r"hashpartitioning\(order_id#\d+, (\d+)\)", text.getvalue())) == {str(tasks)}


def test_pairs_of_orders_without_id_and_with_odd_codes(spark):
    # Made-up lines: those without an order id form one order; codes differ in case, or are empty.
    lines = [(None, "b", 1), (None, "a", 1), (None, "a", 1), ("", "a", 1), ("", "B", 1), ("", "", 2), ("o", "b", 1), ("o", "b", 1)]
    products = spark.createDataFrame([("a",), ("b",), ("B",), ("",), ("unsold",)], "sku_id string")
    frame = lambda rows: spark.createDataFrame(rows, "order_id string, sku_id string, quantity_ordered int")
    got = allocation.bought_together(frame(lines), products).collect()
    assert sorted(map(tuple, got)) == [("", "B", 1, 1, 1, 3.0), ("", "a", 1, 1, 2, 1.5), ("B", "a", 1, 1, 2, 1.5), ("a", "b", 1, 2, 2, 0.75)]
    assert allocation.bought_together(frame([]), products).collect() == []


def test_pairs_over_tables_hold_known_products(spark, data_root):
    rows = planning.products_bought_together(spark, f"{data_root}/sf0.001").collect()
    assert all(r.sku_a < r.sku_b and 0 < r.orders_both <= min(r.orders_a, r.orders_b) for r in rows)


def test_product_versions_open_end_and_return(spark):
    root = run_folder(spark, "history_test")
    extract = lambda *packs: spark.createDataFrame([(s, "Name", None, "S", p, 0, None, 5) for s, p in packs], PRODUCTS)
    day = lambda n: DAY + dt.timedelta(days=n)
    product_history.add_extract(extract(("a", 1), ("a", 1), ("b", 1)), day(0), root)
    product_history.add_extract(extract(("a", 6)), day(1), root)
    last = extract(("a", 6), ("b", 1))
    want = [("a", 1, day(0), day(0)), ("a", 6, day(1), None), ("b", 1, day(0), day(0)), ("b", 1, day(3), None)]
    for _ in range(2):  # the latest extract again changes nothing
        product_history.add_extract(last, day(3), root)
        got = [(r.sku_id, r.pack_size, r.valid_from, r.valid_to) for r in product_history.product_versions(spark, root).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert sorted(r.pack_size for r in product_history.products_on(spark, root, day(0)).collect()) == [1, 1]
    with pytest.raises(ValueError, match="date order"):
        product_history.add_extract(last, day(2), root)
