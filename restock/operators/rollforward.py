"""Rolling the replenishment plan forward over several days.

Day by day, each product line starts from the stock it ended the day
before (the first day from that day's snapshot, available minus reserved),
receives the orders placed ``lead_time_days`` earlier, and orders again by
the plan rule: the need is demand plus safety stock minus the inventory
position, and the order is 0, the minimum order quantity, or the need in
whole packs.  The inventory position counts stock on hand plus orders
placed and not yet arrived, so a line does not order again for a need an
open order already covers.  Stock may go negative (unmet demand).

Each day depends on the orders of earlier days, which no window function
expresses.  Spark therefore builds one row per product line holding its
dense array of daily demand (lines are summed per SKU and day first, so a
hot SKU is one row like any other), and a vectorised pandas step walks the
days for a whole Arrow batch of lines at once: the loop runs over days,
never over rows.  The daily results are exploded back into rows in Spark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from restock.operators.demand import stock_position
from restock.schemas import MASTER_DEFAULTS

DEFAULT_LEAD_DAYS = MASTER_DEFAULTS["suppliers"]["lead_time_days"]
DAILY_ARRAYS = ("opening_stock", "arriving_units", "on_order_units", "raw_demand", "order_quantity", "closing_stock")
LONGS = ArrayType(LongType(), True)
ROLLFORWARD_COLUMNS = [
    "run_date", "supplier_id", "supplier_name", "sku_id", "product_name", "pack_size", "min_order_qty",
    "safety_stock", "lead_time_days", "daily_demand", "opening_stock", "arriving_units", "on_order_units",
    "raw_demand", "order_quantity", "arrival_date", "closing_stock",
]


def _order_quantity(raw: np.ndarray, known: np.ndarray, moq: np.ndarray, moq_known: np.ndarray, pack: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The plan's order rule on arrays: ``(quantity, quantity_known)``; unknown where the rule gives NULL."""
    qty = np.zeros_like(raw)
    ok = known.copy()
    zero = known & (raw == 0)
    below = known & ~zero & moq_known & (raw < moq)
    rest = known & ~zero & ~below
    qty[below] = moq[below]
    good_pack = rest & (pack > 0)
    top = raw[good_pack] + pack[good_pack] - 1
    qty[good_pack] = top - top % pack[good_pack]
    ok[rest & ~(pack > 0)] = False
    return qty, ok


def roll_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk the days of every line in each batch; vectorised over the lines."""
    for b in batches:
        if b.empty:
            continue
        demand = np.stack(b["demand"].map(lambda a: np.asarray(a, dtype=np.int64)).to_numpy())
        n_lines, n_days = demand.shape
        safety = b["safety_stock"].fillna(0).to_numpy(np.int64)
        safety_known = b["safety_stock"].notna().to_numpy()
        moq = b["min_order_qty"].fillna(0).to_numpy(np.int64)
        moq_known = b["min_order_qty"].notna().to_numpy()
        pack = b["pack_size"].fillna(0).to_numpy(np.int64)
        lead = b["lead_time_days"].to_numpy(np.int64)
        on_hand = b["start_stock"].to_numpy(np.int64)

        arrivals = np.zeros((n_lines, n_days + 1), dtype=np.int64)
        on_order = np.zeros(n_lines, dtype=np.int64)
        rows = np.arange(n_lines)
        out = {c: np.zeros((n_lines, n_days), dtype=np.int64) for c in DAILY_ARRAYS}
        for t in range(n_days):
            arriving = arrivals[:, t]
            on_order = on_order - arriving
            out["opening_stock"][:, t] = on_hand
            on_hand = on_hand + arriving
            out["arriving_units"][:, t] = arriving
            need = demand[:, t] + safety - (on_hand + on_order)
            raw = np.maximum(need, 0)
            qty, qty_known = _order_quantity(raw, safety_known, moq, moq_known, pack)
            qty = np.where(qty_known, qty, 0)
            # An order without lead time is there the same day; it is never open.
            at_once = np.where(lead <= 0, qty, 0)
            on_hand = on_hand + at_once
            out["arriving_units"][:, t] += at_once
            due = t + lead
            lands = (lead > 0) & (due < n_days)
            arrivals[rows[lands], due[lands]] += qty[lands]
            on_order = on_order + qty - at_once
            out["on_order_units"][:, t] = on_order
            out["raw_demand"][:, t] = raw
            out["order_quantity"][:, t] = qty
            on_hand = on_hand - demand[:, t]
            out["closing_stock"][:, t] = on_hand

        result = b.copy()
        for c in DAILY_ARRAYS:
            result[c] = list(out[c])
        yield result


def demand_arrays(order_lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``sku_id, demand``: units per day from start to end as a dense array (0 on days without lines)."""
    per_day = (
        order_lines.where(F.col("orders_date").between(F.lit(start), F.lit(end)))
        .groupBy("sku_id", "orders_date")
        .agg(F.coalesce(F.sum("quantity_ordered"), F.lit(0)).cast("long").alias("units"))
    )
    by_sku = per_day.groupBy("sku_id").agg(F.map_from_entries(F.collect_list(F.struct("orders_date", "units"))).alias("m"))
    days = F.sequence(F.lit(start), F.lit(end))
    return by_sku.select("sku_id", F.transform(days, lambda d: F.coalesce(F.col("m")[d], F.lit(0).cast("long"))).alias("demand"))


def multi_day_replenishment(
    order_lines: DataFrame, stock: DataFrame, products: DataFrame, suppliers: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """One row per product line and day from start to end: stock, arrivals, need and order of that day.

    Product lines are the plan's: products with a known supplier, a repeated
    product or supplier row repeating the line.  ``arrival_date`` is when
    that day's order arrives (NULL without an order).
    """
    n_days = (end - start).days + 1
    catalog = products.join(suppliers.select("supplier_id", "supplier_name", "lead_time_days"), "supplier_id", "inner")
    position = stock_position(stock, start)
    zeros = F.array_repeat(F.lit(0).cast("long"), n_days)
    lines = (
        catalog.join(demand_arrays(order_lines, start, end), "sku_id", "left")
        .join(position, "sku_id", "left")
        .select(
            "supplier_id",
            "supplier_name",
            "sku_id",
            "product_name",
            F.col("pack_size").cast("long").alias("pack_size"),
            F.col("min_order_qty").cast("long").alias("min_order_qty"),
            F.col("safety_stock").cast("long").alias("safety_stock"),
            F.coalesce(F.col("lead_time_days"), F.lit(DEFAULT_LEAD_DAYS)).cast("long").alias("lead_time_days"),
            (F.coalesce("total_available", F.lit(0)) - F.coalesce("total_reserved", F.lit(0))).cast("long").alias("start_stock"),
            F.coalesce("demand", zeros).alias("demand"),
        )
    )
    rolled_schema = StructType(lines.schema.fields + [StructField(c, LONGS, True) for c in DAILY_ARRAYS])
    rolled = lines.mapInPandas(roll_batch, rolled_schema)
    days = F.sequence(F.lit(start), F.lit(end))
    zipped = F.arrays_zip(days.alias("run_date"), F.col("demand").alias("daily_demand"), *[F.col(c) for c in DAILY_ARRAYS])
    exploded = rolled.select("*", F.explode(zipped).alias("z"))
    z = {c: F.col(f"z.{c}") for c in ("run_date", "daily_demand", *DAILY_ARRAYS)}
    # The plan rule gives no need without a safety stock, and no quantity when a pack size is missing.
    no_need = F.col("safety_stock").isNull()
    uses_pack = (z["raw_demand"] > 0) & ~(F.col("min_order_qty").isNotNull() & (z["raw_demand"] < F.col("min_order_qty")))
    no_qty = no_need | (uses_pack & ~F.coalesce(F.col("pack_size") > 0, F.lit(False)))
    return exploded.select(
        z["run_date"].alias("run_date"),
        "supplier_id",
        "supplier_name",
        "sku_id",
        "product_name",
        F.col("pack_size").cast("int").alias("pack_size"),
        F.col("min_order_qty").cast("int").alias("min_order_qty"),
        F.col("safety_stock").cast("int").alias("safety_stock"),
        F.col("lead_time_days").cast("int").alias("lead_time_days"),
        z["daily_demand"].alias("daily_demand"),
        z["opening_stock"].alias("opening_stock"),
        z["arriving_units"].alias("arriving_units"),
        z["on_order_units"].alias("on_order_units"),
        F.when(~no_need, z["raw_demand"]).alias("raw_demand"),
        F.when(~no_qty, z["order_quantity"]).alias("order_quantity"),
        F.when(~no_qty & (z["order_quantity"] > 0), F.date_add(z["run_date"], F.col("lead_time_days").cast("int"))).alias("arrival_date"),
        z["closing_stock"].alias("closing_stock"),
    )
