"""Master-data constraints as queries that return the rows breaking them.

A database would refuse such rows on load; here each rule returns them as
``table_name, rule, column_name, key`` so a load can be stopped and the
report kept.  Every rule is one pass over its table (or one anti join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.schemas import (
    MASTER_DEFAULTS,
    MASTER_KEYS,
    MASTER_LOAD_ORDER,
    MASTER_REQUIRED,
    MASTER_SCHEMAS,
    MASTER_TEXT_LIMITS,
    VIOLATIONS,
)

VIOLATION_COLUMNS = [f.name for f in VIOLATIONS.fields]


def apply_master_defaults(dimension: DataFrame, table: str) -> DataFrame:
    """Supply the declared default of every column the extract omits.

    Present columns keep their values, NULLs included; the result carries
    every declared column in its declared type and order.
    """
    schema = MASTER_SCHEMAS[table]
    present = set(dimension.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in MASTER_DEFAULTS[table]:
            cols.append(F.lit(MASTER_DEFAULTS[table][field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return dimension.select(*cols)


def _explode_rules(dimension: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per input row and failing check, in a single pass over the table."""
    key = MASTER_KEYS[table]
    if not checks:
        return dimension.sparkSession.createDataFrame([], VIOLATIONS)
    flags = F.array_compact(
        F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))) for rule, col, cond in checks])
    )
    return (
        dimension.select(F.col(key).cast("string").alias("key"), F.explode(flags).alias("v"))
        .select(F.lit(table).alias("table_name"), "v.rule", "v.column_name", "key")
    )


def not_null_violations(dimension: DataFrame, table: str) -> DataFrame:
    """Rows that leave a required column NULL (empty text is not NULL)."""
    checks = [("not_null", c, F.col(c).isNull()) for c in MASTER_REQUIRED[table]]
    return _explode_rules(dimension, table, checks)


def bound_violations(dimension: DataFrame, table: str, with_decimal: bool = True) -> DataFrame:
    """Text over its length limit, prices outside DECIMAL(10,2) and packs of 0 or below."""
    checks = [
        ("length", c, F.char_length(F.col(c)) > F.lit(limit))
        for c, limit in MASTER_TEXT_LIMITS[table].items()
        if c in dimension.columns
    ]
    if table == "products":
        if with_decimal:
            price = F.col("unit_price")
            fitted = price.try_cast("decimal(10,2)")
            checks.append(("decimal", "unit_price", price.isNotNull() & (fitted.isNull() | (fitted != price))))
        checks.append(("pack_size", "pack_size", F.col("pack_size") <= 0))
    return _explode_rules(dimension, table, checks)


def duplicate_keys(dimension: DataFrame, table: str) -> DataFrame:
    """Key values held by more than one row: ``table_name, key, row_count``."""
    key = MASTER_KEYS[table]
    return (
        dimension.groupBy(F.col(key).alias("key"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table).alias("table_name"), "key", "row_count")
    )


def unknown_supplier_products(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Product rows naming a supplier that does not exist; a NULL supplier is allowed."""
    return (
        products.where(F.col("supplier_id").isNotNull())
        .join(suppliers.select("supplier_id").distinct(), "supplier_id", "left_anti")
        .select("sku_id", "supplier_id")
    )


def master_not_null_violations(dimensions: dict[str, DataFrame]) -> DataFrame:
    return _union([not_null_violations(dimensions[t], t) for t in MASTER_LOAD_ORDER])


def master_bound_violations(dimensions: dict[str, DataFrame]) -> DataFrame:
    return _union([bound_violations(dimensions[t], t) for t in MASTER_LOAD_ORDER])


def master_duplicate_keys(dimensions: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_keys(dimensions[t], t) for t in MASTER_LOAD_ORDER])


def master_violations(dimensions: dict[str, DataFrame]) -> DataFrame:
    """Every constraint violation of the three master tables, as one report.

    Rules: not_null, primary_key (one row per repeated key), foreign_key
    (product suppliers that do not exist), length and pack_size.
    """
    parts = []
    for t in MASTER_LOAD_ORDER:
        dim = dimensions[t]
        parts.append(not_null_violations(dim, t))
        parts.append(
            duplicate_keys(dim, t).select(
                "table_name", F.lit("primary_key").alias("rule"), F.lit(MASTER_KEYS[t]).alias("column_name"), "key"
            )
        )
        if t == "products":
            parts.append(
                unknown_supplier_products(dim, dimensions["suppliers"]).select(
                    F.lit("products").alias("table_name"),
                    F.lit("foreign_key").alias("rule"),
                    F.lit("supplier_id").alias("column_name"),
                    F.col("sku_id").alias("key"),
                )
            )
        parts.append(bound_violations(dim, t, with_decimal=False))
    return _union(parts)


def replace_master_tables(dimensions: dict[str, DataFrame], root: str) -> list[str]:
    """Write the master tables under ``root`` in load order, skipping an empty extract.

    Each table is replaced as a whole; a skipped table keeps what it held.
    Returns the tables written.
    """
    written = []
    for t in MASTER_LOAD_ORDER:
        df = dimensions[t]
        if df.isEmpty():
            continue
        apply_master_defaults(df, t).write.mode("overwrite").parquet(f"{root}/{t}")
        written.append(t)
    return written


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
