"""Reference SQL of the queries, for checking the DataFrame jobs against an independent engine.

Each constant is one standard SQL query (DuckDB dialect) over the input
tables registered as views under their own names, with the default
parameters of the nightly run.  The tests run both and compare bags of rows.
Shared steps are written once as CTE text and composed.
"""

from __future__ import annotations

RUN_DATE = "2026-01-15"


def _checked(col: str) -> str:
    """Strict integer cast of a text quantity: NULL stays NULL, other text fails the query."""
    return (
        f"CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN regexp_full_match({col}, '-?[0-9]+') THEN CAST({col} AS BIGINT) "
        f"ELSE error('invalid {col}') END"
    )


def _lenient(col: str) -> str:
    """Integer value of a valid text quantity, else NULL."""
    return f"CASE WHEN regexp_full_match({col}, '-?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END"


def _invalid(col: str) -> str:
    """1 when a text quantity is neither NULL nor an integer, else 0."""
    return f"CASE WHEN {col} IS NOT NULL AND NOT regexp_full_match({col}, '-?[0-9]+') THEN 1 ELSE 0 END"


def plan_ctes(d: str = RUN_DATE, stock_cte: str | None = None) -> str:
    """CTEs demand, stock, base, need and plan for run date d (without the leading WITH)."""
    stock = stock_cte or f"""
  SELECT sku_id,
    CAST(SUM({_checked('available_quantity')}) AS BIGINT) AS total_available,
    CAST(SUM({_checked('reserved_quantity')}) AS BIGINT) AS total_reserved
  FROM stock_snapshots WHERE stock_date = DATE '{d}' GROUP BY sku_id"""
    return f"""
demand AS (
  SELECT sku_id, CAST(SUM(quantity_ordered) AS BIGINT) AS total_ordered
  FROM pos_order_lines WHERE orders_date = DATE '{d}' GROUP BY sku_id),
stock AS ({stock}),
base AS (
  SELECT p.supplier_id, s.supplier_name, p.sku_id, p.product_name, p.category, p.pack_size, p.min_order_qty,
         CAST(p.unit_price AS DECIMAL(10,2)) AS unit_price, p.safety_stock,
         CAST(COALESCE(d.total_ordered, 0) AS BIGINT) AS daily_demand,
         CAST(COALESCE(k.total_available, 0) AS BIGINT) AS available_stock,
         CAST(COALESCE(k.total_reserved, 0) AS BIGINT) AS reserved_stock
  FROM product_master p
  JOIN supplier_master s ON p.supplier_id = s.supplier_id
  LEFT JOIN demand d ON p.sku_id = d.sku_id
  LEFT JOIN stock k ON p.sku_id = k.sku_id),
need AS (
  SELECT *, CAST(CASE WHEN safety_stock IS NULL THEN NULL
                 ELSE GREATEST(0, daily_demand + safety_stock - (available_stock - reserved_stock)) END AS BIGINT)
            AS raw_demand
  FROM base),
plan AS (
  SELECT *, CAST(CASE WHEN raw_demand = 0 THEN 0
                      WHEN raw_demand < min_order_qty THEN min_order_qty
                      WHEN pack_size > 0 THEN ((raw_demand + pack_size - 1) // pack_size) * pack_size
                 END AS BIGINT) AS order_quantity,
         '{d}' AS order_date
  FROM need WHERE TRUE)
"""


PLAN_COLUMNS = (
    "supplier_id, supplier_name, order_date, sku_id, product_name, pack_size, min_order_qty, unit_price, "
    "daily_demand, available_stock, reserved_stock, raw_demand, order_quantity"
)

SKU_DAILY_DEMAND = f"""
SELECT sku_id, CAST(SUM(quantity_ordered) AS BIGINT) AS total_ordered
FROM pos_order_lines WHERE orders_date = DATE '{RUN_DATE}' GROUP BY sku_id
"""

STOCK_POSITION = f"""
SELECT sku_id,
  CAST(SUM({_checked('available_quantity')}) AS BIGINT) AS total_available,
  CAST(SUM({_checked('reserved_quantity')}) AS BIGINT) AS total_reserved
FROM stock_snapshots WHERE stock_date = DATE '{RUN_DATE}' GROUP BY sku_id
"""

NET_DEMAND = f"""
WITH {plan_ctes()}
SELECT supplier_id, supplier_name, sku_id, product_name, pack_size, min_order_qty, unit_price,
       daily_demand, available_stock, reserved_stock, raw_demand
FROM need
"""

REPLENISHMENT_PLAN = f"""
WITH {plan_ctes()}
SELECT {PLAN_COLUMNS} FROM plan WHERE order_quantity > 0 ORDER BY supplier_id, sku_id
"""

SUPPLIER_BREAKDOWN = f"""
WITH {plan_ctes()}
SELECT supplier_id, CAST(COUNT(*) AS BIGINT) AS line_count FROM plan WHERE order_quantity > 0 GROUP BY supplier_id
"""

SUPPLIER_ORDER_VALUE = f"""
WITH {plan_ctes()}
SELECT supplier_id, MIN(supplier_name) AS supplier_name, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(order_quantity) AS BIGINT) AS units,
       CAST(SUM(order_quantity * unit_price) AS DECIMAL(38,2)) AS value
FROM plan WHERE order_quantity > 0 GROUP BY supplier_id
"""

TOP_SUPPLIERS_BY_UNITS = f"""
WITH {plan_ctes()},
per AS (SELECT supplier_id, CAST(SUM(order_quantity) AS BIGINT) AS units, CAST(COUNT(*) AS BIGINT) AS lines
        FROM plan WHERE order_quantity > 0 GROUP BY supplier_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units DESC, supplier_id) AS INTEGER) AS rank, supplier_id, units, lines
FROM per QUALIFY rank <= 10
"""

CATEGORY_PLAN_SUMMARY = f"""
WITH {plan_ctes()}
SELECT category, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(order_quantity) AS BIGINT) AS units
FROM plan WHERE order_quantity > 0 GROUP BY category
"""

PLAN_CHANGES_BETWEEN_DATES = f"""
WITH b AS (
  WITH {plan_ctes('2026-01-14')}
  SELECT supplier_id, sku_id, CAST(SUM(order_quantity) AS BIGINT) AS q FROM plan WHERE order_quantity > 0
  GROUP BY supplier_id, sku_id),
a AS (
  WITH {plan_ctes()}
  SELECT supplier_id, sku_id, CAST(SUM(order_quantity) AS BIGINT) AS q FROM plan WHERE order_quantity > 0
  GROUP BY supplier_id, sku_id)
SELECT COALESCE(b.supplier_id, a.supplier_id) AS supplier_id, COALESCE(b.sku_id, a.sku_id) AS sku_id,
       b.q AS quantity_before, a.q AS quantity_after,
       CASE WHEN b.q IS NULL THEN 'added' WHEN a.q IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM b FULL OUTER JOIN a ON b.supplier_id = a.supplier_id AND b.sku_id = a.sku_id
WHERE b.q IS DISTINCT FROM a.q
"""

ASOF_STOCK_CTE = f"""
  WITH pair AS (
    SELECT warehouse_id, sku_id, stock_date,
           SUM({_lenient('available_quantity')}) AS a, SUM({_lenient('reserved_quantity')}) AS r
    FROM stock_snapshots WHERE stock_date <= DATE '{RUN_DATE}' GROUP BY warehouse_id, sku_id, stock_date),
  latest AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY warehouse_id, sku_id ORDER BY stock_date DESC) AS rn FROM pair)
  SELECT sku_id, CAST(COALESCE(SUM(a), 0) AS BIGINT) AS total_available,
         CAST(COALESCE(SUM(r), 0) AS BIGINT) AS total_reserved, MIN(stock_date) AS as_of_min
  FROM latest WHERE rn = 1 GROUP BY sku_id"""

ASOF_STOCK_POSITION = ASOF_STOCK_CTE

ASOF_REPLENISHMENT_PLAN = f"""
WITH {plan_ctes(stock_cte=ASOF_STOCK_CTE)}
SELECT {PLAN_COLUMNS} FROM plan WHERE order_quantity > 0 ORDER BY supplier_id, sku_id
"""

NEGATIVE_NET_STOCK = f"""
WITH pos AS ({STOCK_POSITION})
SELECT sku_id, total_available, total_reserved,
       CAST(COALESCE(total_available, 0) - COALESCE(total_reserved, 0) AS BIGINT) AS net_stock
FROM pos WHERE COALESCE(total_reserved, 0) > COALESCE(total_available, 0)
"""

DAYS_OF_COVER = f"""
WITH units AS (
  SELECT sku_id, SUM(quantity_ordered) AS u FROM pos_order_lines
  WHERE orders_date BETWEEN DATE '{RUN_DATE}' - INTERVAL 6 DAY AND DATE '{RUN_DATE}' GROUP BY sku_id),
pos AS ({STOCK_POSITION}),
skus AS (SELECT DISTINCT sku_id FROM product_master),
j AS (
  SELECT s.sku_id, CAST(COALESCE(p.total_available, 0) - COALESCE(p.total_reserved, 0) AS BIGINT) AS net_stock,
         CAST(COALESCE(u.u, 0) AS DOUBLE) / 7.0 AS avg_daily_demand
  FROM skus s LEFT JOIN units u ON s.sku_id = u.sku_id LEFT JOIN pos p ON s.sku_id = p.sku_id)
SELECT sku_id, net_stock, avg_daily_demand,
       CASE WHEN avg_daily_demand > 0 THEN net_stock / avg_daily_demand END AS days_of_cover
FROM j
"""

MISSING_SUPPLIER_MAPPING = f"""
SELECT 'missing_supplier_mapping' AS exception_type, 'high' AS severity, l.sku_id,
       CAST(COUNT(*) AS BIGINT) AS order_count,
       'SKU found in orders but not mapped to any supplier' AS message
FROM pos_order_lines l
WHERE l.orders_date = DATE '{RUN_DATE}'
  AND NOT EXISTS (SELECT 1 FROM product_master p WHERE p.sku_id = l.sku_id)
GROUP BY l.sku_id
"""

MISSING_INVENTORY_DATA = f"""
SELECT 'missing_inventory_data' AS exception_type, 'medium' AS severity, l.sku_id,
       CAST(NULL AS BIGINT) AS order_count, 'No inventory snapshot available for this SKU' AS message
FROM pos_order_lines l
WHERE l.orders_date = DATE '{RUN_DATE}'
  AND NOT EXISTS (SELECT 1 FROM stock_snapshots s WHERE s.stock_date = DATE '{RUN_DATE}' AND s.sku_id = l.sku_id)
"""

ABNORMAL_DEMAND_SPIKE = f"""
SELECT 'abnormal_demand_spike' AS exception_type, 'medium' AS severity, p.sku_id,
       CAST(SUM(l.quantity_ordered) AS BIGINT) AS order_count,
       'Demand (' || CAST(SUM(l.quantity_ordered) AS BIGINT) || ') exceeds 5x safety stock ('
         || p.safety_stock || ')' AS message
FROM pos_order_lines l JOIN product_master p ON l.sku_id = p.sku_id
WHERE l.orders_date = DATE '{RUN_DATE}'
GROUP BY p.sku_id, p.product_name, p.safety_stock
HAVING SUM(l.quantity_ordered) > 5 * p.safety_stock
"""

EXCEPTION_REPORT = f"""
{MISSING_SUPPLIER_MAPPING}
UNION ALL
{MISSING_INVENTORY_DATA}
UNION ALL
{ABNORMAL_DEMAND_SPIKE}
"""

REPROCESS_EXCEPTIONS = """
WITH dates AS (SELECT CAST(range AS DATE) AS run_date
               FROM range(DATE '2026-01-02', DATE '2026-01-16', INTERVAL 1 DAY)),
lines AS (SELECT l.*, l.orders_date AS run_date FROM pos_order_lines l JOIN dates d ON l.orders_date = d.run_date)
SELECT run_date, 'missing_supplier_mapping' AS exception_type, 'high' AS severity, sku_id,
       CAST(COUNT(*) AS BIGINT) AS order_count, 'SKU found in orders but not mapped to any supplier' AS message
FROM lines l WHERE NOT EXISTS (SELECT 1 FROM product_master p WHERE p.sku_id = l.sku_id)
GROUP BY run_date, sku_id
UNION ALL
SELECT run_date, 'missing_inventory_data', 'medium', sku_id, CAST(NULL AS BIGINT),
       'No inventory snapshot available for this SKU'
FROM lines l WHERE NOT EXISTS (
  SELECT 1 FROM stock_snapshots s WHERE s.stock_date = l.run_date AND s.sku_id = l.sku_id)
UNION ALL
SELECT l.run_date, 'abnormal_demand_spike', 'medium', p.sku_id, CAST(SUM(l.quantity_ordered) AS BIGINT),
       'Demand (' || CAST(SUM(l.quantity_ordered) AS BIGINT) || ') exceeds 5x safety stock ('
         || p.safety_stock || ')'
FROM lines l JOIN product_master p ON l.sku_id = p.sku_id
GROUP BY l.run_date, p.sku_id, p.product_name, p.safety_stock
HAVING SUM(l.quantity_ordered) > 5 * p.safety_stock
"""

POS_LINE_COUNTS = f"""
SELECT split_part(order_id, '_', 3) AS pos_id, CAST(COUNT(*) AS BIGINT) AS line_count
FROM pos_order_lines WHERE orders_date = DATE '{RUN_DATE}' GROUP BY 1
"""

SKU_DEMAND_HISTORY = """
SELECT orders_date, sku_id, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(quantity_ordered) AS BIGINT) AS total_ordered
FROM pos_order_lines GROUP BY orders_date, sku_id
"""

CATEGORY_DAILY_DEMAND = """
WITH cats AS (SELECT DISTINCT sku_id, category FROM product_master)
SELECT l.orders_date, c.category, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(l.quantity_ordered), 0) AS BIGINT) AS units
FROM pos_order_lines l JOIN cats c ON l.sku_id = c.sku_id
GROUP BY l.orders_date, c.category
"""

STORE_DAILY_VOLUME = """
SELECT split_part(order_id, '_', 3) AS pos_id, orders_date, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(quantity_ordered), 0) AS BIGINT) AS units
FROM pos_order_lines GROUP BY 1, 2
"""

ROLLING_DEMAND_AVERAGE = """
WITH daily AS (
  SELECT sku_id, orders_date, COALESCE(SUM(quantity_ordered), 0) AS units
  FROM pos_order_lines WHERE sku_id IS NOT NULL GROUP BY sku_id, orders_date),
bounds AS (SELECT MIN(orders_date) AS lo, MAX(orders_date) AS hi FROM pos_order_lines),
firsts AS (SELECT sku_id, MIN(orders_date) AS f FROM daily GROUP BY sku_id),
days AS (
  SELECT f.sku_id, CAST(g.range AS DATE) AS orders_date
  FROM firsts f, bounds b, LATERAL range(f.f, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) g),
dense AS (
  SELECT d.sku_id, d.orders_date, CAST(COALESCE(x.units, 0) AS BIGINT) AS units
  FROM days d LEFT JOIN daily x ON d.sku_id = x.sku_id AND d.orders_date = x.orders_date)
SELECT a.sku_id, a.orders_date, a.units,
       (SELECT SUM(c.units) FROM dense c WHERE c.sku_id = a.sku_id
          AND c.orders_date BETWEEN a.orders_date - INTERVAL 6 DAY AND a.orders_date)
       / CAST(date_diff('day', GREATEST(a.orders_date - INTERVAL 6 DAY, (SELECT lo FROM bounds)), a.orders_date) + 1 AS DOUBLE)
         AS avg_7d
FROM dense a
"""

STOCKOUT_DAYS = f"""
WITH bad AS (
  SELECT stock_date FROM stock_snapshots GROUP BY stock_date
  HAVING SUM({_invalid('available_quantity')} + {_invalid('reserved_quantity')}) > 0),
per AS (
  SELECT sku_id, stock_date, COALESCE(SUM({_lenient('available_quantity')}), 0) AS a
  FROM stock_snapshots WHERE stock_date NOT IN (SELECT stock_date FROM bad) GROUP BY sku_id, stock_date)
SELECT sku_id, CAST(COUNT(*) AS BIGINT) AS days_stocked, CAST(COUNT(*) FILTER (WHERE a <= 0) AS BIGINT) AS stockout_days
FROM per GROUP BY sku_id
"""

WAREHOUSE_STOCK_SUMMARY = f"""
SELECT warehouse_id, stock_date, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT sku_id) AS BIGINT) AS skus,
       CAST(COALESCE(SUM({_lenient('available_quantity')}), 0) AS BIGINT) AS total_available,
       CAST(COALESCE(SUM({_lenient('reserved_quantity')}), 0) AS BIGINT) AS total_reserved,
       CAST(SUM({_invalid('available_quantity')} + {_invalid('reserved_quantity')}) AS BIGINT) AS invalid_values
FROM stock_snapshots GROUP BY warehouse_id, stock_date
"""

UNKNOWN_WAREHOUSE_STOCK = """
SELECT warehouse_id, stock_date, CAST(COUNT(*) AS BIGINT) AS row_count
FROM stock_snapshots s
WHERE NOT EXISTS (SELECT 1 FROM warehouse_master w WHERE w.warehouse_id = s.warehouse_id)
GROUP BY warehouse_id, stock_date
"""

INVALID_STOCK_QUANTITIES = """
SELECT warehouse_id, sku_id, stock_date, source_file, 'available_quantity' AS column_name, available_quantity AS value
FROM stock_snapshots
WHERE available_quantity IS NOT NULL AND NOT (regexp_full_match(available_quantity, '-?[0-9]+')
      AND TRY_CAST(available_quantity AS INTEGER) IS NOT NULL)
UNION ALL
SELECT warehouse_id, sku_id, stock_date, source_file, 'reserved_quantity', reserved_quantity
FROM stock_snapshots
WHERE reserved_quantity IS NOT NULL AND NOT (regexp_full_match(reserved_quantity, '-?[0-9]+')
      AND TRY_CAST(reserved_quantity AS INTEGER) IS NOT NULL)
"""

TOP_SKUS_BY_DEMAND = f"""
WITH per AS (
  SELECT sku_id, CAST(COALESCE(SUM(quantity_ordered), 0) AS BIGINT) AS units, CAST(COUNT(*) AS BIGINT) AS lines
  FROM pos_order_lines WHERE orders_date = DATE '{RUN_DATE}' AND sku_id IS NOT NULL GROUP BY sku_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units DESC, sku_id) AS INTEGER) AS rank, sku_id, units, lines
FROM per QUALIFY rank <= 20
"""

ORDER_BASKET_SIZES = """
WITH sizes AS (SELECT orders_date, order_id, COUNT(*) AS n FROM pos_order_lines GROUP BY orders_date, order_id)
SELECT orders_date, CAST(n AS BIGINT) AS lines_per_order, CAST(COUNT(*) AS BIGINT) AS orders
FROM sizes GROUP BY orders_date, n
"""

RETURNS_BY_SKU = """
SELECT orders_date, sku_id, CAST(COUNT(*) AS BIGINT) AS return_lines, CAST(-SUM(quantity_ordered) AS BIGINT) AS returned_units
FROM pos_order_lines WHERE sku_id IS NOT NULL AND quantity_ordered < 0 GROUP BY orders_date, sku_id
"""

ORDER_LINE_ANOMALIES = """
SELECT orders_date, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(COUNT(*) FILTER (WHERE sku_id IS NULL) AS BIGINT) AS null_sku,
  CAST(COUNT(*) FILTER (WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM product_master)) AS BIGINT)
    AS unknown_sku,
  CAST(COUNT(*) FILTER (WHERE quantity_ordered IS NULL) AS BIGINT) AS null_quantity,
  CAST(COUNT(*) FILTER (WHERE quantity_ordered = 0) AS BIGINT) AS zero_quantity,
  CAST(COUNT(*) FILTER (WHERE quantity_ordered < 0) AS BIGINT) AS negative_quantity
FROM pos_order_lines GROUP BY orders_date
"""

MISDATED_ORDER_LINES = """
SELECT orders_date, order_date, CAST(COUNT(*) AS BIGINT) AS line_count FROM pos_order_lines
WHERE order_date IS DISTINCT FROM strftime(orders_date, '%Y-%m-%d') GROUP BY orders_date, order_date
"""

MISDATED_STOCK_ROWS = """
SELECT stock_date, file_stock_date, CAST(COUNT(*) AS BIGINT) AS row_count FROM stock_snapshots
WHERE file_stock_date IS DISTINCT FROM strftime(stock_date, '%Y-%m-%d') GROUP BY stock_date, file_stock_date
"""

REPEATED_ORDER_LINES = """
SELECT order_id, sku_id, quantity_ordered, order_date, orders_date, source_file, CAST(COUNT(*) AS BIGINT) AS copies
FROM pos_order_lines GROUP BY ALL HAVING COUNT(*) > 1
"""

PRODUCTS_WITHOUT_SUPPLIER = f"""
WITH d AS (SELECT sku_id, SUM(quantity_ordered) AS u FROM pos_order_lines
           WHERE orders_date = DATE '{RUN_DATE}' GROUP BY sku_id)
SELECT p.sku_id, p.product_name, CAST(COALESCE(d.u, 0) AS BIGINT) AS daily_demand
FROM product_master p LEFT JOIN d ON p.sku_id = d.sku_id WHERE p.supplier_id IS NULL
"""

WAREHOUSE_SKU_GRID = f"""
WITH w AS (SELECT DISTINCT warehouse_id FROM warehouse_master),
p AS (SELECT DISTINCT sku_id FROM product_master),
s AS (SELECT DISTINCT warehouse_id, sku_id FROM stock_snapshots WHERE stock_date = DATE '{RUN_DATE}')
SELECT w.warehouse_id, p.sku_id,
       EXISTS (SELECT 1 FROM s WHERE s.warehouse_id = w.warehouse_id AND s.sku_id = p.sku_id) AS has_snapshot
FROM w CROSS JOIN p
"""

TABLE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, COUNT(*) > 0 AS has_data FROM {t}"
    for t in (
        "pos_order_lines", "stock_snapshots", "product_master", "supplier_master",
        "warehouse_master", "pos_landing_text", "file_listing",
    )
)

SCAN_ORDER_LINES = "SELECT order_id, sku_id, quantity_ordered, orders_date FROM pos_order_lines"

LOAD_STOCK_DAY = f"""
SELECT warehouse_id, sku_id,
  CASE WHEN available_quantity IS NULL THEN NULL
       WHEN regexp_full_match(available_quantity, '-?[0-9]+') THEN CAST(available_quantity AS INTEGER)
       ELSE error('invalid available_quantity') END AS available_quantity,
  CASE WHEN reserved_quantity IS NULL THEN NULL
       WHEN regexp_full_match(reserved_quantity, '-?[0-9]+') THEN CAST(reserved_quantity AS INTEGER)
       ELSE error('invalid reserved_quantity') END AS reserved_quantity,
  stock_date
FROM stock_snapshots WHERE stock_date = DATE '{RUN_DATE}'
"""

_KEYS = {"suppliers": ("supplier_master", "supplier_id"), "products": ("product_master", "sku_id"),
         "warehouses": ("warehouse_master", "warehouse_id")}
_REQUIRED = {
    "suppliers": ("supplier_id", "supplier_name", "lead_time_days"),
    "products": ("sku_id", "product_name", "pack_size", "min_order_qty", "safety_stock"),
    "warehouses": ("warehouse_id", "warehouse_name"),
}
_LIMITS = {
    "suppliers": {"supplier_id": 50, "supplier_name": 200, "contact_email": 200},
    "products": {"sku_id": 50, "product_name": 200, "category": 100, "supplier_id": 50},
    "warehouses": {"warehouse_id": 50, "warehouse_name": 200, "location": 200},
}

MASTER_NOT_NULL_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, {_KEYS[t][1]} AS key "
    f"FROM {_KEYS[t][0]} WHERE {c} IS NULL"
    for t, cols in _REQUIRED.items()
    for c in cols
)

MASTER_DUPLICATE_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key, CAST(COUNT(*) AS BIGINT) AS row_count FROM {tab} "
    f"GROUP BY {k} HAVING COUNT(*) > 1"
    for t, (tab, k) in _KEYS.items()
)

PRODUCTS_UNKNOWN_SUPPLIER = """
SELECT sku_id, supplier_id FROM product_master p
WHERE supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM supplier_master s WHERE s.supplier_id = p.supplier_id)
"""

_LENGTH_RULES = [
    f"SELECT '{t}' AS table_name, 'length' AS rule, '{c}' AS column_name, {_KEYS[t][1]} AS key "
    f"FROM {_KEYS[t][0]} WHERE length({c}) > {n}"
    for t, cols in _LIMITS.items()
    for c, n in cols.items()
]
_PACK_RULE = ("SELECT 'products', 'pack_size', 'pack_size', sku_id FROM product_master WHERE pack_size <= 0")

MASTER_BOUND_VIOLATIONS = "\nUNION ALL\n".join(
    _LENGTH_RULES
    + [
        "SELECT 'products', 'decimal', 'unit_price', sku_id FROM product_master "
        "WHERE unit_price IS NOT NULL AND (TRY_CAST(unit_price AS DECIMAL(10,2)) IS NULL "
        "OR TRY_CAST(unit_price AS DECIMAL(10,2)) <> unit_price)",
        _PACK_RULE,
    ]
)

REFRESH_MASTER_DATA = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, {_KEYS[t][1]} AS key "
        f"FROM {_KEYS[t][0]} WHERE {c} IS NULL"
        for t, cols in _REQUIRED.items()
        for c in cols
    ]
    + [
        f"SELECT '{t}', 'primary_key', '{k}', {k} FROM {tab} GROUP BY {k} HAVING COUNT(*) > 1"
        for t, (tab, k) in _KEYS.items()
    ]
    + [
        "SELECT 'products', 'foreign_key', 'supplier_id', sku_id FROM product_master p "
        "WHERE supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM supplier_master s WHERE s.supplier_id = p.supplier_id)"
    ]
    + _LENGTH_RULES
    + [_PACK_RULE]
)

_LAKE = r"^(raw|landing)/([^/]+)/([^/]+)_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$"
_PARSED = f"""
  SELECT path, size_bytes, modified_at,
         regexp_extract(path, '{_LAKE}', 1) AS zone, regexp_extract(path, '{_LAKE}', 2) AS feed,
         TRY_CAST(regexp_extract(path, '{_LAKE}', 4) AS DATE) AS partition_date,
         regexp_extract(path, '{_LAKE}', 5) AS name
  FROM file_listing
  WHERE regexp_matches(path, '{_LAKE}') AND regexp_extract(path, '{_LAKE}', 2) = regexp_extract(path, '{_LAKE}', 3)
    AND regexp_extract(path, '{_LAKE}', 2) IN ('orders', 'stock')"""
_DATA = "((feed = 'orders' AND suffix(name, '.jsonl')) OR (feed = 'stock' AND suffix(name, '.csv')))"

INGESTION_MANIFEST = f"""
WITH f AS ({_PARSED}),
rows AS (
  SELECT feed, partition_date, path AS file, size_bytes,
         CASE WHEN NOT {_DATA} THEN 'ignored' WHEN size_bytes > 0 THEN 'ok' ELSE 'empty' END AS status
  FROM f WHERE zone = 'raw')
SELECT * FROM rows
UNION ALL
SELECT e.feed, CAST(NULL AS DATE), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), 'no data'
FROM (VALUES ('orders'), ('stock')) e(feed)
WHERE NOT EXISTS (SELECT 1 FROM rows r WHERE r.feed = e.feed AND r.status = 'ok')
"""

SYNC_PARTITIONS = f"""
WITH f AS ({_PARSED})
SELECT feed, partition_date, CAST(COUNT(*) AS BIGINT) AS file_count, CAST(SUM(size_bytes) AS BIGINT) AS total_bytes
FROM f WHERE zone = 'raw' GROUP BY feed, partition_date
"""

FEED_COMPLETENESS = f"""
WITH f AS (
  SELECT regexp_extract(name, '^pos_(.+)\\.jsonl$', 1) AS pos_id, partition_date AS orders_date, size_bytes
  FROM ({_PARSED}) x WHERE zone = 'raw' AND feed = 'orders' AND regexp_matches(name, '^pos_[^/]+\\.jsonl$')),
g AS (SELECT s.pos_id, d.orders_date FROM (SELECT DISTINCT pos_id FROM f) s, (SELECT DISTINCT orders_date FROM f) d),
per AS (SELECT pos_id, orders_date, MAX(size_bytes) AS b FROM f GROUP BY 1, 2)
SELECT g.pos_id, g.orders_date, CASE WHEN per.b IS NULL THEN 'missing' ELSE 'empty' END AS status
FROM g LEFT JOIN per ON g.pos_id = per.pos_id AND g.orders_date = per.orders_date
WHERE per.b IS NULL OR per.b <= 0
"""

LATE_FILE_ARRIVALS = f"""
SELECT path, feed, partition_date, modified_at,
       CAST(date_diff('day', partition_date, CAST(modified_at AS DATE)) AS INTEGER) AS days_late
FROM ({_PARSED}) f
WHERE zone = 'raw' AND {_DATA} AND date_diff('day', partition_date, CAST(modified_at AS DATE)) > 0
"""

DATES_NEEDING_RERUN = f"""
SELECT feed, partition_date, CAST(COUNT(*) AS BIGINT) AS late_files, MAX(modified_at) AS last_modified
FROM ({_PARSED}) f
WHERE {_DATA} AND CAST(modified_at AS DATE) > partition_date
GROUP BY feed, partition_date
"""

EXPORT_MASTER_CSV = "SELECT * FROM product_master"
EXPORT_ORDER_FEED = "SELECT order_id, sku_id, quantity_ordered, order_date, orders_date FROM pos_order_lines"
EXPORT_STOCK_FEED = (
    "SELECT warehouse_id, sku_id, available_quantity, reserved_quantity, stock_date FROM stock_snapshots"
)
EXPORT_PLAN_BY_SUPPLIER = REPLENISHMENT_PLAN

READ_ARCHIVED_ORDERS = f"""
WITH {plan_ctes()}
SELECT {PLAN_COLUMNS} FROM plan WHERE order_quantity > 0 AND supplier_id = 'SUP_0000001'
"""

# Query name -> reference SQL.
ABC_CLASSIFICATION = """
WITH sold AS (
  SELECT p.sku_id, CAST(COALESCE(u.units, 0) AS BIGINT) AS units,
         GREATEST(COALESCE(CAST(COALESCE(u.units, 0) * p.price AS DECIMAL(38,2)), 0), 0) AS sales_value
  FROM (SELECT sku_id, MAX(unit_price) AS price FROM product_master GROUP BY sku_id) p
  LEFT JOIN (SELECT sku_id, SUM(quantity_ordered) AS units FROM pos_order_lines GROUP BY sku_id) u ON u.sku_id = p.sku_id),
ranked AS (
  SELECT *, COALESCE(SUM(sales_value) OVER (ORDER BY sales_value DESC, sku_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS value_before,
         SUM(sales_value) OVER () AS total
  FROM sold)
SELECT sku_id, units, CAST(sales_value AS DECIMAL(38,2)) AS sales_value, CAST(value_before AS DECIMAL(38,2)) AS value_before,
       CASE WHEN sales_value = 0 THEN 'C' WHEN value_before * 100 < total * 80 THEN 'A'
            WHEN value_before * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

# Every product gets a row for every day here, so that mean and deviation are the plain aggregates.
RECOMMENDED_SAFETY_STOCK = """
WITH days AS (SELECT CAST(UNNEST(generate_series(MIN(orders_date), MAX(orders_date), INTERVAL 1 DAY)) AS DATE) AS day FROM pos_order_lines),
daily AS (SELECT sku_id, orders_date AS day, SUM(quantity_ordered) AS units FROM pos_order_lines GROUP BY ALL),
filled AS (SELECT p.sku_id, COALESCE(d.units, 0) AS units
           FROM (SELECT DISTINCT sku_id FROM product_master) p CROSS JOIN days LEFT JOIN daily d ON d.sku_id = p.sku_id AND d.day = days.day),
spread AS (SELECT sku_id, AVG(units) AS mean, STDDEV_POP(units) AS sd FROM filled GROUP BY sku_id),
lead AS (SELECT p.sku_id, MAX(p.safety_stock) AS safety, GREATEST(COALESCE(MAX(s.lead_time_days), 2), 0) AS days
         FROM product_master p LEFT JOIN supplier_master s ON s.supplier_id = p.supplier_id GROUP BY p.sku_id)
SELECT sku_id, CAST(mean AS DOUBLE) AS avg_daily_units, sd AS sd_daily_units, CAST(days AS INTEGER) AS lead_time_days,
       safety AS current_safety_stock, 1.645 * sd * SQRT(days) AS recommended_safety_stock
FROM spread JOIN lead USING (sku_id)
"""

STOCK_RECONCILIATION = f"""
WITH days AS (
  SELECT sku_id, stock_date, SUM({_lenient('available_quantity')}) AS units, LIST_SORT(LIST(DISTINCT warehouse_id)) AS warehouses
  FROM stock_snapshots WHERE sku_id IS NOT NULL GROUP BY ALL
  HAVING COUNT(*) = SUM(CASE WHEN TRY_CAST({_lenient('available_quantity')} AS INTEGER) IS NULL THEN 0 ELSE 1 END)),
sold AS (SELECT sku_id, orders_date, SUM(quantity_ordered) AS units FROM pos_order_lines GROUP BY ALL)
SELECT t.sku_id, t.stock_date, CAST(y.units AS BIGINT) AS opening, CAST(COALESCE(s.units, 0) AS BIGINT) AS sold,
       CAST(t.units AS BIGINT) AS closing, CAST(t.units - y.units + COALESCE(s.units, 0) AS BIGINT) AS unexplained
FROM days t JOIN days y ON y.sku_id = t.sku_id AND y.stock_date + INTERVAL 1 DAY = t.stock_date AND y.warehouses = t.warehouses
LEFT JOIN sold s ON s.sku_id = t.sku_id AND s.orders_date = t.stock_date
"""

UNKNOWN_SKU_REPAIRS = r"""
WITH known AS (SELECT DISTINCT sku_id FROM product_master),
unknown AS (SELECT sku_id, COUNT(*) AS line_count, COALESCE(SUM(quantity_ordered), 0) AS units
            FROM pos_order_lines WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM known) GROUP BY sku_id),
codes AS (SELECT sku_id, TRANSLATE(TRIM(sku_id, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS code
          FROM (SELECT sku_id FROM known UNION SELECT sku_id FROM unknown))
SELECT u.sku_id, u.line_count, CAST(u.units AS BIGINT) AS units, COUNT(k.sku_id) AS candidates,
       CASE WHEN COUNT(k.sku_id) = 1 THEN MIN(k.sku_id) END AS product_sku_id
FROM unknown u JOIN codes c ON c.sku_id = u.sku_id
LEFT JOIN (SELECT known.sku_id, code FROM known JOIN codes USING (sku_id)) k ON k.code = c.code
GROUP BY u.sku_id, u.line_count, u.units
"""

REFERENCE_SQL = {
    "sku_daily_demand": SKU_DAILY_DEMAND,
    "stock_position": STOCK_POSITION,
    "net_demand": NET_DEMAND,
    "replenishment_plan": REPLENISHMENT_PLAN,
    "supplier_breakdown": SUPPLIER_BREAKDOWN,
    "supplier_order_value": SUPPLIER_ORDER_VALUE,
    "top_suppliers_by_units": TOP_SUPPLIERS_BY_UNITS,
    "category_plan_summary": CATEGORY_PLAN_SUMMARY,
    "plan_changes_between_dates": PLAN_CHANGES_BETWEEN_DATES,
    "asof_stock_position": ASOF_STOCK_POSITION,
    "asof_replenishment_plan": ASOF_REPLENISHMENT_PLAN,
    "negative_net_stock": NEGATIVE_NET_STOCK,
    "days_of_cover": DAYS_OF_COVER,
    "missing_supplier_mapping": MISSING_SUPPLIER_MAPPING,
    "missing_inventory_data": MISSING_INVENTORY_DATA,
    "abnormal_demand_spike": ABNORMAL_DEMAND_SPIKE,
    "exception_report": EXCEPTION_REPORT,
    "reprocess_exceptions": REPROCESS_EXCEPTIONS,
    "pos_line_counts": POS_LINE_COUNTS,
    "sku_demand_history": SKU_DEMAND_HISTORY,
    "category_daily_demand": CATEGORY_DAILY_DEMAND,
    "store_daily_volume": STORE_DAILY_VOLUME,
    "rolling_demand_average": ROLLING_DEMAND_AVERAGE,
    "stockout_days": STOCKOUT_DAYS,
    "warehouse_stock_summary": WAREHOUSE_STOCK_SUMMARY,
    "unknown_warehouse_stock": UNKNOWN_WAREHOUSE_STOCK,
    "invalid_stock_quantities": INVALID_STOCK_QUANTITIES,
    "top_skus_by_demand": TOP_SKUS_BY_DEMAND,
    "order_basket_sizes": ORDER_BASKET_SIZES,
    "returns_by_sku": RETURNS_BY_SKU,
    "order_line_anomalies": ORDER_LINE_ANOMALIES,
    "misdated_order_lines": MISDATED_ORDER_LINES,
    "misdated_stock_rows": MISDATED_STOCK_ROWS,
    "repeated_order_lines": REPEATED_ORDER_LINES,
    "products_without_supplier": PRODUCTS_WITHOUT_SUPPLIER,
    "warehouse_sku_grid": WAREHOUSE_SKU_GRID,
    "table_row_counts": TABLE_ROW_COUNTS,
    "scan_order_lines": SCAN_ORDER_LINES,
    "load_stock_day": LOAD_STOCK_DAY,
    "master_not_null_violations": MASTER_NOT_NULL_VIOLATIONS,
    "master_duplicate_keys": MASTER_DUPLICATE_KEYS,
    "products_unknown_supplier": PRODUCTS_UNKNOWN_SUPPLIER,
    "master_bound_violations": MASTER_BOUND_VIOLATIONS,
    "refresh_master_data": REFRESH_MASTER_DATA,
    "ingestion_manifest": INGESTION_MANIFEST,
    "sync_partitions": SYNC_PARTITIONS,
    "feed_completeness": FEED_COMPLETENESS,
    "late_file_arrivals": LATE_FILE_ARRIVALS,
    "dates_needing_rerun": DATES_NEEDING_RERUN,
    "export_master_csv": EXPORT_MASTER_CSV,
    "export_order_feed": EXPORT_ORDER_FEED,
    "export_stock_feed": EXPORT_STOCK_FEED,
    "export_plan_by_supplier": EXPORT_PLAN_BY_SUPPLIER,
    "read_archived_orders": READ_ARCHIVED_ORDERS,
    "abc_classification": ABC_CLASSIFICATION,
    "recommended_safety_stock": RECOMMENDED_SAFETY_STOCK,
    "stock_reconciliation": STOCK_RECONCILIATION,
    "unknown_sku_repairs": UNKNOWN_SKU_REPAIRS,
}
