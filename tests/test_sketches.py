"""Sketch queries stay within their stated error of the exact answers (computed by DuckDB)."""

from __future__ import annotations

import duckdb
import pytest

from restock.plans import planning

FOLDERS = ["sf0.01", "odd"]


def _lines(path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pos_order_lines AS SELECT * FROM read_parquet('{path}/pos_order_lines.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_orders_per_store_within_five_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = dict(_lines(path).execute(
        "SELECT split_part(order_id, '_', 3), COUNT(DISTINCT order_id) FROM pos_order_lines GROUP BY 1"
    ).fetchall())
    got = {r[0]: r[1] for r in planning.approx_distinct_orders_per_store(spark, path).collect()}
    assert set(got) == set(exact)
    for store, n in exact.items():
        assert abs(got[store] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_skus_per_day_within_five_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = dict(_lines(path).execute(
        "SELECT orders_date, COUNT(DISTINCT sku_id) FROM pos_order_lines GROUP BY 1"
    ).fetchall())
    got = {r[0]: r[1] for r in planning.approx_distinct_skus_per_day(spark, path).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_skus_cover_every_heavy_one(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    share = dict(_lines(path).execute(
        "SELECT sku_id, COUNT(*) / (SELECT COUNT(*) FROM pos_order_lines) FROM pos_order_lines "
        "WHERE sku_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r[0]: r[1] for r in planning.approx_heavy_skus(spark, path).collect()}
    assert {s for s, v in share.items() if v >= 0.01} <= set(got)
    for sku, est in got.items():
        assert share[sku] >= 0.009
        assert abs(est - share[sku]) <= 0.001


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_rank_within_one_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    con = _lines(path)
    values = {}
    for sku, q in con.execute(
        "SELECT sku_id, quantity_ordered FROM pos_order_lines WHERE sku_id IS NOT NULL AND quantity_ordered IS NOT NULL"
    ).fetchall():
        values.setdefault(sku, []).append(q)
    got = {r["sku_id"]: r for r in planning.approx_quantity_quantiles(spark, path).collect()}
    assert set(got) == set(values)
    for sku, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[sku]
        assert row["n"] == n
        slack = max(1.0, 0.01 * n)
        for value, q in ((row["p50"], 0.5), (row["p90"], 0.9)):
            lo = sum(1 for v in vs if v < value)
            hi = sum(1 for v in vs if v <= value) - 1
            assert hi >= lo, (sku, value)
            target = q * n
            assert lo - slack <= target <= hi + slack, (sku, q, value, lo, hi, n)
