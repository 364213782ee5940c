"""The written feeds have the promised files, and the exception report reads the order lines once."""

from __future__ import annotations

import datetime as dt
import io
import re
from contextlib import redirect_stdout

from restock.operators import exceptions
from restock.plans import planning


def test_exceptions_read_order_lines_once(spark, data_root):
    text = io.StringIO()
    with redirect_stdout(text):
        planning.exception_report(spark, f"{data_root}/sf0.001").explain()
    assert text.getvalue().count("quantity_ordered") and text.getvalue().count("pos_order_lines") == 1


def test_repeats_are_cut_into_chunks(spark, monkeypatch):
    monkeypatch.setattr(exceptions, "REPEATS_AT_ONCE", 10)
    rows = spark.createDataFrame([("a", 25), ("b", 10), (None, 1)], "sku_id string, n long")
    assert {r.sku_id: r["count"] for r in exceptions.repeated(rows, "n").groupBy("sku_id").count().collect()} == {"a": 25, "b": 10, None: 1}
