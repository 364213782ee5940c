"""Reports that tell which products need tight control, and how much stock guards against what."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions import is_int_text, lenient_int
from restock.schemas import MASTER_DEFAULTS

MONEY = "decimal(38,2)"
# Shares of the total sales value up to which products are of class A and B.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95
# Demand quantile behind the safety stock: 95 % of lead times without a stockout.
SERVICE_Z = 1.645
DEFAULT_LEAD_TIME = MASTER_DEFAULTS["suppliers"]["lead_time_days"]


def running_total_before(rows: DataFrame, value: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows earlier in the global order (0 for the first).

    A window over the whole table would run in one task.  Instead the rows are
    range-partitioned by the order, each partition is summed, and only those sums,
    one row per partition, are added up in one task.  The order must be total.
    """
    placed = rows.withColumn("_place", F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)]))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both uses below read one shuffle: the partition of a row must be the same in both.
    dealt = placed.repartitionByRange(parts, "_place").withColumn("_part", F.spark_partition_id())
    dealt = dealt.checkpoint()
    sums = dealt.groupBy("_part").agg(F.sum(value).alias("_sum"), F.min("_place").alias("_first"))
    earlier = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(value).over(within), F.lit(0)) + F.col("_offset")
    # One row per partition: a short list.
    return dealt.join(F.broadcast(offsets), "_part").withColumn(name, total).drop("_place", "_part", "_offset")


def abc_classes(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Classes A, B and C of products by their share of sales value over the whole order history.

    ``sku_id, units, sales_value, value_before, abc_class``, one row per SKU of
    the products.  Sales value is units times the highest price of the SKU's
    rows, 0 if negative or without a price.  From the best seller down,
    products are A until 80 % of the total value is reached, B until 95 %,
    then C; a product without sales value is always C.
    """
    units = order_lines.groupBy("sku_id").agg(F.sum("quantity_ordered").cast("long").alias("units"))
    prices = products.groupBy("sku_id").agg(F.max("unit_price").alias("price"))
    sold = prices.join(units, "sku_id", "left").withColumn("units", F.coalesce("units", F.lit(0).cast("long")))
    value = F.greatest(F.coalesce((F.col("units").cast("decimal(19,0)") * F.col("price")).cast(MONEY), F.lit(0).cast(MONEY)), F.lit(0).cast(MONEY))
    valued = sold.select("sku_id", "units", value.alias("sales_value"))
    ranked = running_total_before(valued, "sales_value", [-F.col("sales_value"), F.col("sku_id")], "value_before")
    total = ranked.select(F.sum("sales_value")).scalar()
    below = lambda percent: F.col("value_before") * 100 < total * percent
    abc = F.when(F.col("sales_value") == 0, "C").when(below(CLASS_A_PERCENT), "A").when(below(CLASS_B_PERCENT), "B").otherwise("C")
    return ranked.select("sku_id", "units", F.col("sales_value").cast(MONEY).alias("sales_value"), F.col("value_before").cast(MONEY).alias("value_before"), abc.alias("abc_class"))


def supplier_lead_times(suppliers: DataFrame) -> DataFrame:
    """The longest stated lead time of each supplier: ``supplier_id, lead`` (NULL where none is stated)."""
    return suppliers.groupBy("supplier_id").agg(F.max("lead_time_days").alias("lead"))


def lead_days(lead: Column) -> Column:
    """A stated lead time in whole days; the declared default where there is none, never below 0."""
    return F.greatest(F.coalesce(lead, F.lit(DEFAULT_LEAD_TIME)), F.lit(0)).cast("int")


def recommended_safety_stock(order_lines: DataFrame, products: DataFrame, suppliers: DataFrame, z: float = SERVICE_Z) -> DataFrame:
    """Safety stock that each product needs for its demand swings and its supplier's lead time.

    ``sku_id, avg_daily_units, sd_daily_units, lead_time_days,
    current_safety_stock, recommended_safety_stock``.  Days without lines count as
    0 units: mean and deviation come from the sums of units and of their squares
    over the days with lines and the length of the calendar, so no empty day is
    ever filled in.  Of several rows of a product or supplier the highest values count.
    """
    daily = order_lines.groupBy("sku_id", "orders_date").agg(F.sum("quantity_ordered").cast("decimal(19,0)").alias("units"))
    span = daily.select(F.datediff(F.max("orders_date"), F.min("orders_date")) + 1).scalar()
    sums = daily.groupBy("sku_id").agg(F.sum("units").alias("total"), F.sum(F.col("units") * F.col("units")).alias("squares"))
    offered = products.join(supplier_lead_times(suppliers), "supplier_id", "left").groupBy("sku_id").agg(F.max("lead").alias("lead"), F.max("safety_stock").alias("current_safety_stock"))
    days = span.cast("decimal(10,0)")
    total, squares = (F.coalesce(c, F.lit(0)).cast("decimal(28,0)") for c in ("total", "squares"))
    # Whole numbers up to here, so that equal units on every day give a deviation of exactly 0.
    spread = F.greatest((days * squares - total * total).cast("double"), F.lit(0.0))
    found = offered.join(sums, "sku_id", "left").select(
        "sku_id",
        F.coalesce(total.cast("double") / days.cast("double"), F.lit(0.0)).alias("avg_daily_units"),
        F.coalesce(F.sqrt(spread) / days.cast("double"), F.lit(0.0)).alias("sd_daily_units"),
        lead_days(F.col("lead")).alias("lead_time_days"),
        "current_safety_stock",
    )
    return found.withColumn("recommended_safety_stock", F.lit(z) * F.col("sd_daily_units") * F.sqrt(F.col("lead_time_days").cast("double")))


def stock_reconciliation(stock: DataFrame, order_lines: DataFrame) -> DataFrame:
    """End-of-day stock against the day before minus units sold, per SKU and date.

    ``sku_id, stock_date, opening, sold, closing, unexplained``.  Above 0,
    ``unexplained`` points to deliveries, below to losses or miscounts.  Only days
    are compared on which the same warehouses reported the SKU as on the day
    before, with readable quantities throughout.
    """
    available = F.col("available_quantity")
    days = stock.where(F.col("sku_id").isNotNull()).groupBy("sku_id", "stock_date").agg(
        F.sum(lenient_int(available, "int")).cast("long").alias("closing"),
        F.sort_array(F.collect_set("warehouse_id")).alias("warehouses"),
        F.every(F.coalesce(is_int_text(available, "int"), F.lit(False))).alias("readable"),
    )
    days = days.where("readable").drop("readable")
    before = days.select("sku_id", F.date_add("stock_date", 1).alias("stock_date"), F.col("closing").alias("opening"), F.col("warehouses").alias("warehouses_before"))
    both = days.join(before, ["sku_id", "stock_date"]).where(F.col("warehouses") == F.col("warehouses_before"))
    sold = order_lines.groupBy("sku_id", F.col("orders_date").alias("stock_date")).agg(F.sum("quantity_ordered").cast("long").alias("sold"))
    joined = both.join(sold, ["sku_id", "stock_date"], "left").withColumn("sold", F.coalesce("sold", F.lit(0).cast("long")))
    return joined.select("sku_id", "stock_date", "opening", "sold", "closing", (F.col("closing") - F.col("opening") + F.col("sold")).alias("unexplained"))


def delivery_check(orders: DataFrame, suppliers: DataFrame, stock: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Whether the goods of each placed order reached the warehouses when its supplier's lead time was over.

    ``orders`` holds plan rows.  ``order_date, supplier_id, sku_id, ordered, due_date,
    received, status``; ``received`` is what the stock of the due date holds beyond
    the day before and the units sold, NULL where the stock cannot tell.
    """
    placed = orders.groupBy(F.to_date("order_date").alias("order_date"), "supplier_id", "sku_id").agg(F.sum("order_quantity").cast("long").alias("ordered"))
    due = placed.join(supplier_lead_times(suppliers), "supplier_id", "left").withColumn("due_date", F.date_add("order_date", lead_days(F.col("lead"))))
    arrived = stock_reconciliation(stock, order_lines).select("sku_id", F.col("stock_date").alias("due_date"), F.greatest("unexplained", F.lit(0).cast("long")).alias("received"))
    checked = due.join(arrived, ["sku_id", "due_date"], "left")
    received = F.col("received")
    status = F.when(received.isNull(), "unknown").when(received == 0, "missing").when(received < F.col("ordered"), "short").otherwise("complete")
    return checked.select("order_date", "supplier_id", "sku_id", "ordered", "due_date", "received", status.alias("status"))


def unknown_sku_repairs(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Ordered SKU codes that are no product, with the product they mean where exactly one matches.

    ``sku_id, line_count, units, candidates, product_sku_id``.  Codes match when
    they differ only in the case of A to Z and in white space at the ends.
    """
    def folded(sku: Column) -> Column:
        return F.translate(F.trim(sku, F.lit(" \t\r\n")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    ordered = order_lines.where(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.coalesce(F.sum("quantity_ordered"), F.lit(0)).cast("long").alias("units")
    )
    known = products.select("sku_id").distinct()
    meant = known.groupBy(folded(F.col("sku_id")).alias("code")).agg(F.count(F.lit(1)).alias("found"), F.min("sku_id").alias("only"))
    unknown = ordered.join(known, "sku_id", "left_anti").withColumn("code", folded(F.col("sku_id")))
    candidates = F.coalesce("found", F.lit(0).cast("long"))
    return unknown.join(meant, "code", "left").select(
        "sku_id", "line_count", "units", candidates.alias("candidates"), F.when(candidates == 1, F.col("only")).alias("product_sku_id")
    )
