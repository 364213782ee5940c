"""The next-day forecast: shape, and held-out accuracy against a seven-day mean."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from restock.operators.forecast import daily_units, demand_forecast
from restock.plans import planning

TARGET = dt.date(2026, 1, 15)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_seven_day_mean_on_held_out_day(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    fc = planning.demand_forecast_next_day(spark, path)
    lines = spark.read.parquet(f"{path}/pos_order_lines.parquet")
    skus = spark.read.parquet(f"{path}/product_master.parquet").select("sku_id").distinct()
    days = daily_units(lines, skus, dt.date(2026, 1, 8), TARGET)
    actual = days.where(F.col("day") == F.lit(TARGET)).select("sku_id", F.col("units").alias("actual"))
    mean7 = days.where(F.col("day") < F.lit(TARGET)).groupBy("sku_id").agg(F.avg("units").alias("mean7"))
    scores = (
        fc.join(actual, "sku_id")
        .join(mean7, "sku_id")
        .agg(
            F.avg(F.abs(F.col("predicted_units") - F.col("actual"))).alias("model"),
            F.avg(F.abs(F.col("mean7") - F.col("actual"))).alias("baseline"),
            F.count(F.lit(1)).alias("n"),
        )
        .first()
    )
    assert scores["n"] == skus.count() == fc.count()
    assert scores["model"] <= scores["baseline"]
    assert fc.where(F.col("predicted_units") < 0).count() == 0
    assert {r[0] for r in fc.select("forecast_date").distinct().collect()} == {TARGET}


def test_forecast_reads_no_line_of_the_target_day(spark):
    # Made-up lines: a flat history of 5 units a day, then 1000 units on the target day.
    rows = [("S1", 5, dt.date(2026, 1, d)) for d in range(2, 15)] + [("S1", 1000, TARGET), ("S2", None, TARGET)]
    lines = spark.createDataFrame(rows, "sku_id string, quantity_ordered int, orders_date date")
    products = spark.createDataFrame([("S1",), ("S2",), ("S2",)], "sku_id string")
    got = {r["sku_id"]: r["predicted_units"] for r in demand_forecast(lines, products, TARGET, dt.date(2026, 1, 2)).collect()}
    assert got == {"S1": 5.0, "S2": 0.0}
