"""The warehouse × product grid gives every pair exactly once."""

from __future__ import annotations

import datetime as dt

from restock.operators import history

DAY = dt.date(2024, 1, 2)


def _inputs(spark):
    warehouses = spark.createDataFrame(
        [("W1",), ("W2",), ("W3",), ("W3",), ("W4",), ("W5",), ("W6",), ("W7",)], "warehouse_id string"
    )
    products = spark.createDataFrame(
        [("S1",), ("S2",), ("S2",), ("S3",), ("S4",), ("S5",)], "sku_id string"
    )
    stock = spark.createDataFrame(
        [
            ("W1", "S1", DAY, 5),
            ("W1", "S1", DAY, 6),
            ("W3", "S4", DAY, 0),
            ("W2", "S2", DAY - dt.timedelta(days=1), 3),
        ],
        "warehouse_id string, sku_id string, stock_date date, quantity int",
    )
    return warehouses, products, stock


def _expected():
    seen = {("W1", "S1"), ("W3", "S4")}
    return sorted(
        (w, s, (w, s) in seen) for w in ["W1", "W2", "W3", "W4", "W5", "W6", "W7"] for s in ["S1", "S2", "S3", "S4", "S5"]
    )


def _rows(df):
    return sorted((r.warehouse_id, r.sku_id, r.has_snapshot) for r in df.collect())


def test_grid(spark):
    w, p, s = _inputs(spark)
    assert _rows(history.warehouse_sku_grid(w, p, s, DAY)) == _expected()
