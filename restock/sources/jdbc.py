"""Master tables in a relational database, read and refreshed over JDBC.

Reads split on a list of predicates, since the keys are text and a numeric
partition column is not available.  A refresh truncates and inserts inside
Spark's batched JDBC writer, table by table in load order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.schemas import MASTER_KEYS, MASTER_LOAD_ORDER, MASTER_SCHEMAS


def key_range_predicates(table: str, bounds: list[str]) -> list[str]:
    """WHERE clauses splitting a table on its text key at the given bounds (one read task each)."""
    key = MASTER_KEYS[table]
    preds, lower = [], None
    for b in bounds:
        cond = f"{key} < '{b}'" if lower is None else f"{key} >= '{lower}' AND {key} < '{b}'"
        preds.append(cond)
        lower = b
    preds.append(f"{key} IS NULL" if lower is None else f"{key} >= '{lower}' OR {key} IS NULL")
    return preds


def read_master_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None, predicates: list[str] | None = None
) -> DataFrame:
    """Read a master table; with ``predicates`` it is read in parallel, one task per clause."""
    props = dict(properties or {})
    reader = spark.read
    if predicates:
        df = reader.jdbc(url, table, predicates=predicates, properties=props)
    else:
        df = reader.jdbc(url, table, properties=props)
    schema = MASTER_SCHEMAS[table]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_master_jdbc(
    dimensions: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None, cascade: bool = False
) -> list[str]:
    """Replace the master tables in load order, skipping empty inputs; returns the tables written.

    Tables are truncated rather than dropped, so their keys and grants stay.
    """
    written = []
    for table in MASTER_LOAD_ORDER:
        df = dimensions[table]
        if df.isEmpty():
            continue
        (
            df.write.mode("overwrite")
            .option("truncate", "true")
            .option("cascadeTruncate", "true" if cascade else "false")
            .jdbc(url, table, properties=dict(properties or {}))
        )
        written.append(table)
    return written
