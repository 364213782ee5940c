"""Declared schemas of the inputs and outputs, and the master-data constraints as data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

S, I, L, D = StringType(), IntegerType(), LongType(), DateType()
PRICE = DecimalType(10, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Order lines as they sit in the lake (one row per POS order line).
ORDER_LINES = _schema(
    ("order_id", S), ("sku_id", S), ("quantity_ordered", I),
    ("order_date", S), ("orders_date", D), ("source_file", S),
)
# Fields of one raw JSON Lines record; the SKU field carries a hyphen.
ORDER_JSON = _schema(("order_id", S), ("sku-id", S), ("quantity_ordered", I), ("order_date", S))
# Order lines with the declared columns only (the in-file date is not declared).
ORDER_LINES_DECLARED = _schema(("order_id", S), ("sku_id", S), ("quantity_ordered", I), ("orders_date", D))

# Stock snapshot rows: quantities arrive as text and are cast by the jobs.
STOCK_RAW = _schema(
    ("warehouse_id", S), ("sku_id", S), ("available_quantity", S), ("reserved_quantity", S),
    ("file_stock_date", S), ("stock_date", D), ("source_file", S),
)
# Body of one stock CSV file; the in-file date gets its own name so it cannot
# collide with the partition column of the directory.
STOCK_CSV = _schema(
    ("warehouse_id", S), ("sku_id", S), ("available_quantity", S), ("reserved_quantity", S),
    ("file_stock_date", S),
)
STOCK_TYPED = _schema(
    ("warehouse_id", S), ("sku_id", S), ("available_quantity", I), ("reserved_quantity", I),
    ("stock_date", D),
)

SUPPLIERS = _schema(("supplier_id", S), ("supplier_name", S), ("contact_email", S), ("lead_time_days", I))
PRODUCTS = _schema(
    ("sku_id", S), ("product_name", S), ("category", S), ("supplier_id", S),
    ("pack_size", I), ("min_order_qty", I), ("unit_price", PRICE), ("safety_stock", I),
)
WAREHOUSES = _schema(("warehouse_id", S), ("warehouse_name", S), ("location", S))

MASTER_SCHEMAS = {"suppliers": SUPPLIERS, "products": PRODUCTS, "warehouses": WAREHOUSES}
# Master tables load in this order, so a product's supplier exists first.
MASTER_LOAD_ORDER = ("suppliers", "products", "warehouses")
MASTER_KEYS = {"suppliers": "supplier_id", "products": "sku_id", "warehouses": "warehouse_id"}
# Columns that may not be NULL.
MASTER_REQUIRED = {
    "suppliers": ("supplier_id", "supplier_name", "lead_time_days"),
    "products": ("sku_id", "product_name", "pack_size", "min_order_qty", "safety_stock"),
    "warehouses": ("warehouse_id", "warehouse_name"),
}
# Declared defaults for columns an extract may omit.
MASTER_DEFAULTS = {
    "suppliers": {"lead_time_days": 2},
    "products": {"pack_size": 1, "min_order_qty": 0, "safety_stock": 10},
    "warehouses": {},
}
# Longest text allowed per column, in characters.
MASTER_TEXT_LIMITS = {
    "suppliers": {"supplier_id": 50, "supplier_name": 200, "contact_email": 200},
    "products": {"sku_id": 50, "product_name": 200, "category": 100, "supplier_id": 50},
    "warehouses": {"warehouse_id": 50, "warehouse_name": 200, "location": 200},
}

PLAN = _schema(
    ("supplier_id", S), ("supplier_name", S), ("order_date", S), ("sku_id", S),
    ("product_name", S), ("pack_size", I), ("min_order_qty", I), ("unit_price", PRICE),
    ("daily_demand", L), ("available_stock", L), ("reserved_stock", L),
    ("raw_demand", L), ("order_quantity", L),
)
PLAN_COLUMNS = [f.name for f in PLAN.fields]

EXCEPTIONS = _schema(
    ("exception_type", S), ("severity", S), ("sku_id", S), ("order_count", L), ("message", S),
)
EXCEPTION_COLUMNS = [f.name for f in EXCEPTIONS.fields]

VIOLATIONS = _schema(("table_name", S), ("rule", S), ("column_name", S), ("key", S))

SUMMARY_LINES = StructType([StructField("line_no", I, False), StructField("line", S, True)])
RUN_TOTALS = _schema(
    ("run_date", S), ("total_order_lines", L), ("suppliers_processed", L), ("exceptions_found", L),
)
BOOL = BooleanType()
