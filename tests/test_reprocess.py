"""Reprocessing many dates in one job equals planning each date on its own."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from restock.operators import demand
from restock.plans import planning, runs
from restock.settings import date_range, run_folder

DATES = date_range(dt.date(2026, 1, 4), dt.date(2026, 1, 12))


def _bag(df):
    return sorted((tuple(str(x) for x in r) for r in df.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reprocess_equals_plan_of_each_date(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    out = run_folder(spark, "reprocess_test")
    got = runs.reprocess_dates(spark, path, DATES + DATES[:2], out=out)
    want, failed = [], set()
    for d in DATES:
        try:
            want += _bag(planning.replenishment_plan(spark, path, d))
        except Exception:  # the single-date plan refuses a day with invalid stock text
            failed.add(d)
    assert _bag(got) == sorted(want)
    listed = {r["run_date"] for r in runs.reprocess_failures(spark, out).collect()}
    assert listed == failed


def test_rerun_of_one_date_replaces_only_that_date(spark, data_root):
    path = f"{data_root}/sf0.01"
    out = run_folder(spark, "reprocess_rerun")
    everything = _bag(runs.reprocess_dates(spark, path, DATES, out=out))
    runs.reprocess_dates(spark, path, [DATES[0]], out=out)
    assert _bag(runs.reprocess_dates(spark, path, DATES[1:2], out=out)) == _bag(planning.replenishment_plan(spark, path, DATES[1]))
    assert runs.published_plans(spark, out).count() == len(everything)


def test_rerun_with_bad_stock_leaves_no_rows_of_the_date(spark, data_root, tmp_path):
    day = DATES[0]
    source = f"{data_root}/sf0.001"
    for name in ("pos_order_lines", "product_master", "supplier_master"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    stock = spark.read.parquet(f"{source}/stock_snapshots.parquet")
    target = f"{tmp_path}/stock_snapshots.parquet"
    stock.write.parquet(target)
    out = run_folder(spark, "reprocess_bad_stock")
    assert runs.reprocess_dates(spark, str(tmp_path), [day, DATES[1]], out=out).count() > 0
    others = runs.published_plans(spark, out).where(F.col("run_date") != F.lit(day)).count()
    # Stock text made up for the test: every quantity of the day is unreadable.
    bad = F.when(F.col("stock_date") == F.lit(day), F.lit("n/a")).otherwise(F.col("available_quantity"))
    stock.withColumn("available_quantity", bad).write.mode("overwrite").parquet(target)
    assert runs.reprocess_dates(spark, str(tmp_path), [day], out=out).count() == 0
    assert runs.published_plans(spark, out).count() == others


def test_failed_rerun_changes_nothing(spark, data_root, monkeypatch):
    path = f"{data_root}/sf0.001"
    out = run_folder(spark, "reprocess_failing")
    runs.reprocess_dates(spark, path, DATES[:2], out=out)
    before = _bag(runs.published_plans(spark, out))
    assert before

    def failing_plan(*args):
        plan = demand.dated_plan(*args)
        # One row in the middle of the job fails, as a lost disk or a bug would.
        return plan.withColumn("supplier_name", F.when(F.crc32("sku_id") % 3 == 0, F.raise_error(F.lit("broken"))).otherwise(F.col("supplier_name")))

    with monkeypatch.context() as patched:
        patched.setattr(runs, "demand", SimpleNamespace(dated_plan=failing_plan, stock_day_failures=demand.stock_day_failures))
        with pytest.raises(Exception, match="broken"):
            runs.reprocess_dates(spark, path, DATES[:2], out=out)
    assert _bag(runs.published_plans(spark, out)) == before
    assert runs.reprocess_failures(spark, out).count() == 0
