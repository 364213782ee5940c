"""The nightly run, its summary and archive, and order landing against a plain reading of the rules."""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from restock.operators import demand
from restock.plans import runs
from restock.schemas import PLAN
from restock.settings import run_folder
from restock.tables import Tables

D = dt.date(2026, 1, 15)
LANDING = re.compile(r"^landing/orders/orders_date=(\d{4}-\d{2}-\d{2})/([^/]+\.jsonl)$")


def _parse(text):
    """Readable landing line as (order_id, sku, quantity), else None (blank or bad)."""
    if text.startswith("\ufeff"):
        text = text[1:]
    if not text.strip():
        return None
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    oid, sku, q = obj.get("order_id"), obj.get("sku-id"), obj.get("quantity_ordered")
    if oid is not None and not isinstance(oid, str) or sku is not None and not isinstance(sku, str):
        return None
    if q is not None:
        if isinstance(q, bool) or not isinstance(q, (int, float)) or not float(q).is_integer():
            return None
        if not -(2**31) <= q <= 2**31 - 1:
            return None
        q = int(q)
    return (oid, sku, q)


def _plain_landing(path):
    con = duckdb.connect()
    landing = con.execute(f"SELECT source_file, line_no, line FROM read_parquet('{path}/pos_landing_text.parquet')").fetchall()
    lake = con.execute(
        f"SELECT order_id, sku_id, quantity_ordered, orders_date, source_file FROM read_parquet('{path}/pos_order_lines.parquet')"
    ).fetchall()
    landed, days, replaced = [], set(), set()
    for source, _, text in landing:
        m = LANDING.match(source)
        if not m:
            continue
        day = dt.date.fromisoformat(m.group(1))
        target = f"raw/orders/orders_date={m.group(1)}/{m.group(2)}"
        days.add(day)
        replaced.add(target)
        parsed = _parse(text)
        if parsed is not None:
            landed.append((*parsed, day, target))
    kept = [r for r in lake if r[3] in days and r[4] not in replaced]
    return kept + landed


def _bag(rows):
    return sorted(tuple(str(x) for x in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_landing_matches_plain_rules_and_reruns_cleanly(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    out = run_folder(spark, "landing_test")
    first = _bag(runs.ingest_order_feed(spark, path, out=out).collect())
    assert first == _bag(_plain_landing(path))
    assert _bag(runs.ingest_order_feed(spark, path, out=out).collect()) == first


def test_daily_run_outputs_agree_with_its_totals(spark, data_root):
    path = f"{data_root}/sf0.01"
    out = run_folder(spark, "nightly_test")
    totals = runs.daily_run(spark, path, D, out=out).first()
    plan = runs.archived(spark, out, "plan").select(*PLAN.names)
    report = runs.archived(spark, out, "exceptions")
    assert totals["run_date"] == D.isoformat()
    assert totals["total_order_lines"] == plan.count()
    assert totals["suppliers_processed"] == plan.select("supplier_id").distinct().count()
    assert totals["exceptions_found"] == report.count()

    # The plan is the plan of d over the lake lines after landing d's files.
    t = Tables(spark, path)
    landed = runs.land_orders(spark, t.order_lines, t.landing_text, run_folder(spark, "nightly_land"), [D])
    want = demand.replenishment_plan(landed, t.stock, t.products, t.suppliers, D, sort=False)
    assert _bag(plan.collect()) == _bag(want.collect())

    # The published JSON Lines copies hold the same rows.
    all_orders = spark.read.schema(PLAN).json(runs.run_output(spark, out, "all_orders_jsonl", D))
    assert _bag(all_orders.collect()) == _bag(plan.collect())
    assert spark.read.json(runs.run_output(spark, out, "exceptions_jsonl", D)).count() == report.count()

    # Supplier outputs hold the same rows.
    per_supplier = runs.read_supplier_outputs(spark, runs.run_output(spark, out, "supplier_orders_jsonl", D))
    assert _bag(per_supplier.collect()) == _bag(plan.collect())

    # A rerun replaces d's outputs instead of adding to them.
    runs.daily_run(spark, path, D, out=out)
    assert runs.archived(spark, out, "plan").count() == totals["total_order_lines"]
    counts = {r["dataset"]: r["row_count"] for r in runs.archive_counts(spark, out, D).collect()}
    assert counts["plan"] == counts["supplier_orders"] == totals["total_order_lines"]
    assert counts["exceptions"] == totals["exceptions_found"]


def test_summary_text_layout(spark, data_root):
    path = f"{data_root}/sf0.01"
    out = run_folder(spark, "summary_test")
    lines = [r["line"] for r in runs.run_summary(spark, path, D, out=out).orderBy("line_no").collect()]
    plan = runs.archived(spark, out, "plan").select(*PLAN.names)
    report = runs.archived(spark, out, "exceptions")
    per = sorted((r[0], r[1]) for r in plan.groupBy("supplier_id").count().collect())
    head = [
        "=" * 48, "REPLENISHMENT RUN SUMMARY", "=" * 48, f"Date: {D}", "Execution Time: 2026-01-15 22:00:00", "",
        "RESULTS:", "-" * 8, f"Total Order Lines: {plan.count()}", f"Suppliers Processed: {len(per)}",
        f"Exceptions Found: {report.count()}", "", "OUTPUT FILES:", "-" * 13,
        f"All Orders: output/supplier_orders/{D}/all_orders_{D}.jsonl",
        f"Supplier Orders: output/supplier_orders/{D}/order_*_{D}.jsonl",
        f"Exceptions: logs/exceptions/{D}_exceptions.jsonl", "", "SUPPLIER BREAKDOWN:", "-" * 19,
    ]
    assert lines == head + [f"{s + ':':<20} {n:>5} items" for s, n in per]
    text = spark.read.text(runs.run_output(spark, out, "summary_text", D)).select(F.col("value")).collect()
    assert [r[0] for r in text] == lines
