"""Sharing the stock of a day among the stores, and products that sell together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.functions import lenient_int, store_of_order

# Order lines that one task sorts to find the products bought together.
LINES_PER_TASK = 500_000


def store_allocations(order_lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Units that each store needs to replace its sales of a day, and its share of that day's stock.

    ``orders_date, pos_id, sku_id, needed, allocated``.  Where stock is short each
    store gets its share of it in whole units; units left over go to the
    stores with the largest fractions cut off.  Remainders of the same division
    are compared, so fractions are exact.
    """
    store = store_of_order(F.col("order_id"))
    sold = order_lines.where(F.col("sku_id").isNotNull() & (store != "")).groupBy("orders_date", store.alias("pos_id"), "sku_id")
    needs = sold.agg(F.sum("quantity_ordered").cast("long").alias("needed")).where("needed > 0")
    available, reserved = (F.coalesce(F.sum(lenient_int(F.col(c))), F.lit(0)) for c in ("available_quantity", "reserved_quantity"))
    position = stock.groupBy(F.col("stock_date").alias("orders_date"), "sku_id").agg(F.greatest(available - reserved, F.lit(0)).cast("long").alias("stock"))
    # One row per store in each window.
    peers = Window.partitionBy("orders_date", "sku_id")
    wanted = needs.join(position, ["orders_date", "sku_id"], "left").withColumns(
        {"stock": F.coalesce("stock", F.lit(0).cast("long")), "total": F.sum("needed").over(peers)}
    )
    product = F.col("stock").cast("decimal(19,0)") * F.col("needed")
    shares = wanted.withColumns({"share": F.expr("cast(stock as decimal(19,0)) * needed div total"), "cut": product % F.col("total")})
    rest = F.col("stock") - F.sum("share").over(peers)
    place = F.row_number().over(peers.orderBy(F.desc("cut"), "pos_id"))
    allocated = F.when(F.col("stock") >= F.col("total"), F.col("needed")).otherwise(F.col("share") + (place <= rest).cast("long"))
    return shares.select("orders_date", "pos_id", "sku_id", "needed", allocated.cast("long").alias("allocated"))


def bought_together(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products that orders hold together, against what chance would give.

    ``sku_a, sku_b, orders_both, orders_a, orders_b, lift`` with sku_a below sku_b.
    Only lines that sell a known product count, each product once per order.
    """
    # One row per product, as in `alone` below.  Every task gets all of them, so neither lines nor pairs are shuffled to look them up.
    known = F.broadcast(products.select("sku_id").distinct())
    sold = order_lines.where("quantity_ordered > 0 AND sku_id IS NOT NULL").select("order_id", "sku_id").join(known, "sku_id", "left_semi")
    # Sorted lines and their pairs take many times the bytes that a shuffle packs them in, so tasks are cut by lines and not by bytes.
    tasks = max(order_lines.sparkSession.sparkContext.defaultParallelism, math.ceil(order_lines.count() / LINES_PER_TASK))
    sold = sold.repartition(tasks, "order_id")
    # All steps walk through the lines of one order after another, so a task holds its sorted lines and no table of orders.
    basket = Window.partitionBy("order_id").orderBy("sku_id")
    held = sold.withColumn("before", F.lag("sku_id").over(basket)).where("before IS NULL OR before <> sku_id")
    alone = F.broadcast(held.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n")))
    # Counted by the first product of each order.
    orders = held.select(F.count_if(F.col("before").isNull())).scalar()
    # An order holds a handful of products, so its pairs are few.
    smaller = F.collect_list("sku_id").over(basket.rowsBetween(Window.unboundedPreceding, -1))
    pairs = held.select(F.col("sku_id").alias("sku_b"), smaller.alias("smaller")).select(F.explode("smaller").alias("sku_a"), "sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_both"))
    both = pairs.join(alone.select(F.col("sku_id").alias("sku_a"), F.col("n").alias("orders_a")), "sku_a").join(alone.select(F.col("sku_id").alias("sku_b"), F.col("n").alias("orders_b")), "sku_b")
    lift = F.col("orders_both").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.select("sku_a", "sku_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
