"""Landing-line checks: stated cases, and the job against a plain per-line check over the table."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest

from restock.functions import lake_path_parts
from restock.operators.landing import check_line, landing_line_errors, with_lake_file
from restock.plans import lake

# Made-up landing lines and the reason each must get (None: readable).
CASES = [
    ('{"order_id": "O1", "sku-id": "S1", "quantity_ordered": 3, "order_date": "2026-01-16"}', None),
    ('\ufeff{"order_id": "O1", "sku-id": "S1", "quantity_ordered": 3}', None),
    ("", "blank"),
    ("   \t", "blank"),
    ("\ufeff  ", "blank"),
    ('{"order_id": "O1", "sku-id": "S1"', "not_json"),
    ('{"order_id": "O1"} trailing', "not_json"),
    ("[1, 2]", "not_json"),
    ("null", "not_json"),
    ("x" * 500, "not_json"),
    ('{"order_id": 5}', "bad_order_id"),
    ('{"order_id": null, "sku-id": null, "quantity_ordered": null}', None),
    ('{"sku-id": ["S1"]}', "bad_sku"),
    ('{"quantity_ordered": "3"}', "bad_quantity"),
    ('{"quantity_ordered": 1e-1}', "bad_quantity"),
    ('{"quantity_ordered": 1e10}', "bad_quantity"),
    ('{"quantity_ordered": 1e1}', None),
    ('{"quantity_ordered": 2147483648}', "bad_quantity"),
    ('{"quantity_ordered": -2147483648}', None),
    ('{"quantity_ordered": true}', "bad_quantity"),
    ('{"quantity_ordered": NaN}', "not_json"),
    ('{"extra": 1}', None),
    ('{"order_id": "\\ud800"}', None),
    ("[" * 200_000, "not_json"),
    ('{"quantity_ordered": 10.00000000000000000001}', "bad_quantity"),
    ('{"quantity_ordered": 1' + "0" * 5000 + "}", "bad_quantity"),
    ('{"quantity_ordered": 1e99999999999999999999}', "bad_quantity"),
]


@pytest.mark.parametrize("line,reason", CASES)
def test_line_reasons(line, reason):
    assert check_line(line)[0] == reason


def _plain_reason(text):
    """A straightforward reading of the landing rules, for comparison."""
    if text.startswith("\ufeff"):
        text = text[1:]
    if text.strip() == "":
        return None
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if obj.get("order_id") is not None and not isinstance(obj["order_id"], str):
        return "bad_order_id"
    if obj.get("sku-id") is not None and not isinstance(obj["sku-id"], str):
        return "bad_sku"
    q = obj.get("quantity_ordered")
    if q is not None:
        whole = not isinstance(q, bool) and isinstance(q, (int, float)) and float(q).is_integer()
        if not whole or not (-(2**31) <= q <= 2**31 - 1):
            return "bad_quantity"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_errors_match_plain_check(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT source_file, line_no, line FROM read_parquet('{path}/pos_landing_text.parquet')"
    ).fetchall()
    want = sorted((f, n, r, t) for f, n, t in rows if (r := _plain_reason(t)) is not None)
    got = sorted(tuple(r) for r in lake.landing_line_errors(spark, path).collect())
    assert got == want


def test_stated_cases_as_a_job(spark):
    text = spark.createDataFrame([("f", i, line) for i, (line, _) in enumerate(CASES)], "source_file string, line_no int, line string")
    got = {r.line_no: r.reason for r in landing_line_errors(text).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(CASES) if reason not in (None, "blank")}


DAY = dt.date(2026, 1, 15)
# Made-up landing paths; only those of an order file in a date folder land.
ORDER_FILES = [f"landing/orders/orders_date={d}/{n}" for d in ("2026-01-15", "2026-01-16") for n in ("pos_1.jsonl", ".jsonl", "a b\n.jsonl")]
OTHER_FILES = [
    None,
    "",
    "landing/orders/orders_date=2026-01-15/pos_1.csv",
    "landing/orders/orders_date=2026-01-15/pos_1.jsonl\n",
    "landing/orders/orders_date=2026-01-15/jsonl",
    "landing/orders/orders_date=2026-01-15/",
    "landing/orders/orders_date=2026-01-15/more/pos_1.jsonl",
    "landing/orders/orders_date=2026-02-30/pos_1.jsonl",
    "landing/orders/orders_date=2026-1-15/pos_1.jsonl",
    "landing/orders/stock_date=2026-01-15/pos_1.jsonl",
    "landing/stock/stock_date=2026-01-15/all.csv",
    "raw/orders/orders_date=2026-01-15/pos_1.jsonl",
    "/landing/orders/orders_date=2026-01-15/pos_1.jsonl",
    "Landing/orders/orders_date=2026-01-15/pos_1.jsonl",
]


def test_only_order_files_land_and_repeats_stay(spark):
    text = spark.createDataFrame([(p,) for p in [*ORDER_FILES, *ORDER_FILES, *OTHER_FILES]], "source_file string")
    got = with_lake_file(text, "orders").collect()
    assert sorted(r.source_file for r in got) == sorted(ORDER_FILES * 2)
    parsed = {r.p: r.d for r in text.select(lake_path_parts(text.source_file)["partition_date"].alias("d"), text.source_file.alias("p")).collect()}
    assert all(r.lake_file == r.source_file.replace("landing/", "raw/", 1) and r.landed_date == parsed[r.source_file] for r in got)
    of_day = with_lake_file(text, "orders", [DAY]).collect()
    assert sorted(of_day) == sorted(r for r in got if r.landed_date == DAY) and len(of_day) == 6
    assert with_lake_file(text, "orders", []).collect() == []


def test_lines_of_other_dates_are_skipped_by_the_scan(spark, data_root):
    text = spark.read.parquet(f"{data_root}/sf0.001/pos_landing_text.parquet")
    plan = with_lake_file(text, "orders", [DAY])._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(source_file,landing/orders/orders_date=2026-01-15/)" in plan
