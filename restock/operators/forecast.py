"""Next-day demand forecast per product, with the forecasting rule learned by backtest.

Daily units per SKU are laid out as a dense series over the history (a day
without lines counts 0).  For every day, window functions compute several
candidate forecasts from the days before it only: means and medians of the
last 7 and 14 days, a mean of the last 7 with the highest and lowest days
left out, the last day, and blends of the 7-day median and mean.  Each
candidate is scored by its mean absolute error on the history days that
have at least a week behind them; the candidate with the lowest error
forecasts the next day.

All of it is window and aggregate work per SKU after one aggregation of
the lines; only the score row (one number per candidate) reaches the driver.
The candidates are checkpointed (the session's checkpoint folder must be
set, as ``restock.settings.shared_dir`` ensures) before they are used twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Blend weights of the 7-day median against the 7-day mean.
BLEND_WEIGHTS = (0.25, 0.5, 0.75)
# A history day is scored only with at least this many days before it.
MIN_DAYS_BEHIND = 7


def daily_units(order_lines: DataFrame, skus: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``sku_id, day, units`` for every SKU of ``skus`` and day from start to end; 0 on days without lines.

    Lines are summed per SKU and day first (NULL quantities skipped), so the
    dense series is built from one row per SKU-day and a hot SKU is no bigger
    than any other.
    """
    totals = (
        order_lines.where(F.col("orders_date").between(F.lit(start), F.lit(end)))
        .groupBy("sku_id", F.col("orders_date").alias("day"))
        .agg(F.sum("quantity_ordered").cast("double").alias("units"))
    )
    days = skus.select("sku_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return days.join(totals, ["sku_id", "day"], "left").select(
        "sku_id", "day", F.coalesce("units", F.lit(0.0)).alias("units")
    )


def _median(values: Column) -> Column:
    """Median of a numeric array (mean of the two middle values for an even count)."""
    s = F.array_sort(values)
    n = F.size(s)
    lo = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(s, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / 2)


def _trimmed_mean(values: Column) -> Column:
    """Mean of an array without its largest and smallest value."""
    s = F.array_sort(values)
    inner = F.slice(s, 2, F.size(s) - 2)
    total = F.aggregate(inner, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(s) > 2, total / F.size(inner))


def candidate_forecasts(series: DataFrame) -> tuple[DataFrame, list[str]]:
    """Each row of a dense series with every candidate forecast made from the days before it."""
    by_sku = Window.partitionBy("sku_id").orderBy("day")
    last7 = by_sku.rowsBetween(-7, -1)
    last14 = by_sku.rowsBetween(-14, -1)
    out = (
        series.withColumn("_w7", F.collect_list("units").over(last7))
        .withColumn("_w14", F.collect_list("units").over(last14))
        .withColumn("mean7", F.avg("units").over(last7))
        .withColumn("mean14", F.avg("units").over(last14))
        .withColumn("median7", _median(F.col("_w7")))
        .withColumn("median14", _median(F.col("_w14")))
        .withColumn("trimmed7", _trimmed_mean(F.col("_w7")))
        .withColumn("last1", F.lag("units", 1).over(by_sku))
        .withColumn("_days_behind", F.size("_w14"))
    )
    names = ["mean7", "mean14", "median7", "median14", "trimmed7", "last1"]
    for w in BLEND_WEIGHTS:
        name = f"blend{int(w * 100)}"
        out = out.withColumn(name, F.col("median7") * w + F.col("mean7") * (1 - w))
        names.append(name)
    return out.drop("_w7", "_w14"), names


def demand_forecast(order_lines: DataFrame, products: DataFrame, target: dt.date, history_start: dt.date) -> DataFrame:
    """``sku_id, forecast_date, predicted_units`` for every product SKU on ``target``.

    Only days from ``history_start`` to the day before ``target`` are read.
    """
    last_day = target - dt.timedelta(days=1)
    skus = products.select("sku_id").distinct()
    history = daily_units(order_lines, skus, history_start, last_day)
    target_rows = skus.select("sku_id", F.lit(target).alias("day"), F.lit(None).cast("double").alias("units"))
    scored, names = candidate_forecasts(history.unionByName(target_rows))
    # Scoring and forecasting both read the candidates: save them once to the
    # shared checkpoint folder, so the order lines are scanned a single time.
    scored = scored.checkpoint(eager=True)

    backtest = scored.where((F.col("day") < F.lit(target)) & (F.col("_days_behind") >= MIN_DAYS_BEHIND))
    errors = backtest.agg(*[F.avg(F.abs(F.col("units") - F.col(n))).alias(n) for n in names]).first()
    usable = {n: errors[n] for n in names if errors[n] is not None}
    best = min(usable, key=usable.get) if usable else "mean7"

    return scored.where(F.col("day") == F.lit(target)).select(
        "sku_id",
        F.col("day").alias("forecast_date"),
        F.greatest(F.lit(0.0), F.coalesce(F.col(best), F.lit(0.0))).alias("predicted_units"),
    )
