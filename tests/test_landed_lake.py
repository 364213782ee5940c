"""Landed files replace their namesakes, whatever they hold and however often they land."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re

import duckdb
import pytest

from restock.plans import planning, runs, streams
from restock.settings import run_folder
from restock.sources import landed_lake
from restock.tables import Tables

DAY = dt.date(2026, 1, 16)


def _lake_file(name):
    return f"raw/orders/orders_date={DAY}/{name}.jsonl"


def _table(spark):
    """Made-up lake lines of two stores."""
    rows = [("O1", "OLD_1", 1, DAY, _lake_file("pos_001")), ("O2", "OLD_2", 2, DAY, _lake_file("pos_002"))]
    return spark.createDataFrame(rows, "order_id string, sku_id string, quantity_ordered int, orders_date date, source_file string")


def _text(spark, name, *lines):
    rows = [(f"landing/orders/orders_date={DAY}/{name}.jsonl", i, line) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")


def _good(sku):
    return json.dumps({"order_id": "O9", "sku-id": sku, "quantity_ordered": 5})


def _skus(df):
    return sorted(r.sku_id for r in df.collect())


def test_files_land_one_after_the_other_and_again(spark):
    out = run_folder(spark, "landing_steps")
    land = lambda *text: _skus(runs.land_orders(spark, _table(spark), _text(spark, *text), out))
    quarantine = lambda: sorted((r.line_no, r.reason) for r in landed_lake.quarantined_lines(spark, out).collect())
    assert land("pos_001", _good("NEW_1"), "cut off {") == ["NEW_1", "OLD_2"]
    assert quarantine() == [(2, "not_json")]
    # Another file of the same day: what the first one replaced stays replaced.
    assert land("pos_002", _good("NEW_2")) == ["NEW_1", "NEW_2"]
    # A corrected file without any readable line still replaces the old one.
    assert land("pos_001", "nothing readable") == ["NEW_2"]
    assert quarantine() == [(1, "not_json")]
    # A corrected file that is all good leaves nothing in quarantine.
    assert land("pos_001", _good("NEW_3")) == ["NEW_2", "NEW_3"]
    assert quarantine() == []
    assert land("pos_002", "") == ["NEW_3"]


def _write_file(spark, root, name, text):
    """Write one landing file under its name, on whatever file system ``root`` lies."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/landing/orders/orders_date={DAY}/{name}.jsonl")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    old = fs.getFileStatus(path).getModificationTime() if fs.exists(path) else 0
    out = fs.create(path, True)
    out.write(bytearray(text.encode()))
    out.close()
    if old:  # a correction has a later stamp, also where the clock of the file system is coarse
        fs.setTimes(path, old + 5000, -1)


def test_stream_lands_a_corrected_file_of_the_same_name(spark, tmp_path):
    zone, out = run_folder(spark, "stream_zone"), run_folder(spark, "stream_out")
    _table(spark).write.parquet(f"{tmp_path}/pos_order_lines.parquet")
    land = lambda: _skus(streams.incremental_order_ingest(spark, str(tmp_path), f"{zone}/landing/orders", out=out, files_per_batch=1))
    _write_file(spark, zone, "pos_001", _good("FIRST") + "\n" + _good("SECOND") + "\n")
    assert land() == ["FIRST", "OLD_2", "SECOND"]
    assert land() == ["FIRST", "OLD_2", "SECOND"]
    _write_file(spark, zone, "pos_001", _good("CORRECTED"))
    _write_file(spark, zone, "pos_003", "bad\n\n" + _good("THIRD") + "\n")
    assert land() == ["CORRECTED", "OLD_2", "THIRD"]
    assert land() == ["CORRECTED", "OLD_2", "THIRD"]
    assert [(r.source_file.rsplit("/", 1)[1], r.line_no) for r in landed_lake.quarantined_lines(spark, out).collect()] == [("pos_003.jsonl", 1)]


def test_many_waiting_files_land_in_few_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "BATCHES_PER_FEED", 2)
    zone, out = run_folder(spark, "backlog_zone"), run_folder(spark, "backlog_out")
    _table(spark).write.parquet(f"{tmp_path}/pos_order_lines.parquet")
    for i in range(6):
        _write_file(spark, zone, f"pos_10{i}", _good(f"NEW_{i}") + "\n")
    landed = streams.incremental_order_ingest(spark, str(tmp_path), f"{zone}/landing/orders", out=out, files_per_batch=1)
    assert _skus(landed) == [*(f"NEW_{i}" for i in range(6)), "OLD_1", "OLD_2"]
    assert spark.read.parquet(f"{out}/runs").count() == 2


def _plain_stock(path):
    """The stock lake after landing, and the quarantined lines, by Python's CSV reader."""
    query = duckdb.connect().execute
    landed, bad, files = [], [], set()
    for source, number, line in query(f"SELECT source_file, line_no, line FROM read_parquet('{path}/stock_landing_text.parquet')").fetchall():
        match = re.fullmatch(r"landing/stock/stock_date=([0-9-]{10})/([^/]+\.csv)", source)
        if not match:
            continue
        target = source.replace("landing/", "raw/", 1)
        files.add((target, match[1]))
        if number == 1 or not line.strip():
            continue
        fields = next(csv.reader(io.StringIO(line, newline="")))
        if len(fields) == 5:
            landed.append((*[f or None for f in fields[:4]], dt.date.fromisoformat(match[1]), target))
        else:
            bad.append((source, number))
    days, replaced = {dt.date.fromisoformat(d) for _, d in files}, {f for f, _ in files}
    lake = query(f"SELECT warehouse_id, sku_id, available_quantity, reserved_quantity, stock_date, source_file FROM read_parquet('{path}/stock_snapshots.parquet')").fetchall()
    return [r for r in lake if r[4] in days and r[5] not in replaced] + landed, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catching_up_plans_the_landed_dates(spark, data_root, tmp_path, folder):
    path = f"{data_root}/{folder}"
    t = Tables(spark, path)
    out = run_folder(spark, "catch_up_test")
    got = sorted(map(str, runs.catch_up_run(spark, path, out=out).collect()))
    stock, bad = _plain_stock(path)
    landed_stock = runs.land_stock(spark, t.stock, t.stock_landing_text, run_folder(spark, "stock_only"))
    assert sorted(map(str, landed_stock.collect())) == sorted(map(str, (landed_stock.sparkSession.createDataFrame(stock, landed_stock.schema)).collect()))
    assert sorted((r.source_file, r.line_no) for r in landed_lake.quarantined_lines(spark, f"{out}/stock").collect()) == sorted(bad)
    # Planning each date on its own over the landed lake gives the same rows.
    days = sorted({r[4] for r in stock} | {r.orders_date for r in runs.ingest_order_feed(spark, path).select("orders_date").distinct().collect()})
    lines = landed_lake.lake_after_landing(t.order_lines, f"{out}/orders", landed_lake.ORDER_LAKE, days)
    all_stock = landed_lake.lake_after_landing(t.stock, f"{out}/stock", landed_lake.STOCK_LAKE, days)
    lines.write.parquet(f"{tmp_path}/pos_order_lines.parquet")
    all_stock.write.parquet(f"{tmp_path}/stock_snapshots.parquet")
    t.products.write.parquet(f"{tmp_path}/product_master.parquet")
    t.suppliers.write.parquet(f"{tmp_path}/supplier_master.parquet")
    want, failed = [], []
    for day in days:
        try:
            want += planning.replenishment_plan(spark, str(tmp_path), day).collect()
        except Exception:  # a day with invalid stock text has no plan
            failed.append(day)
    assert got == sorted(map(str, want)) and got
    assert sorted(r.run_date for r in runs.reprocess_failures(spark, f"{out}/plans").collect()) == failed
    assert sorted(map(str, runs.catch_up_run(spark, path, out=out).collect())) == got
