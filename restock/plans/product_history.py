"""Product extracts kept as dated versions, so that past dates can be planned with the values of their day.

Each added extract is one run for its day: it writes the versions open on that day and
those that ended with the extract before.  So only the open versions are read and
written again, and adding a day again replaces what it wrote before.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from restock.schemas import PRODUCTS
from restock.sources.published import Run, current_parts, read_current

VERSIONS = StructType([*PRODUCTS.fields, StructField("valid_from", DateType(), True), StructField("valid_to", DateType(), True), StructField("extract_date", DateType(), True)])
OPEN, ENDED = "open", "ended"


def _days(spark: SparkSession, root: str) -> list[dt.date]:
    """The days whose extracts the history holds: one row per calendar date."""
    return sorted(dt.date.fromisoformat(r.part) for r in current_parts(spark, root).select("part").collect())


def add_extract(extract: DataFrame, day: dt.date, root: str) -> None:
    """Add the product extract of ``day``, the latest one or the latest one again, to the history under ``root``."""
    spark = extract.sparkSession
    days = _days(spark, root)
    if days and day < days[-1]:
        raise ValueError(f"extracts are added in date order; the history already holds {days[-1]}")
    before = max((x for x in days if x < day), default=None)
    rows = extract.select(*PRODUCTS.names).distinct()
    versions = read_current(spark, root, OPEN, VERSIONS, "extract_date").where(F.col("extract_date") == F.lit(before)).alias("v")
    same = reduce(lambda a, b: a & b, [F.col(f"v.{c}").eqNullSafe(F.col(f"x.{c}")) for c in PRODUCTS.names])
    run = Run(spark, root)
    started = F.coalesce("v.valid_from", F.lit(day))
    no_end = F.lit(None).cast("date").alias("valid_to")
    current = rows.alias("x").join(versions, same, "left").select("x.*", started.alias("valid_from"), no_end, F.lit(day).alias("extract_date"))
    run.write(OPEN, current)
    ended = versions.join(rows.alias("x"), same, "left_anti").select(*PRODUCTS.names, "valid_from", F.lit(before).cast("date").alias("valid_to"), F.lit(day).alias("extract_date"))
    run.write(ENDED, ended)
    run.record([day])


def product_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a product row with its first and last day; ``valid_to`` is NULL while the latest extract holds it."""
    last = max(_days(spark, root), default=None)
    current = read_current(spark, root, OPEN, VERSIONS, "extract_date").where(F.col("extract_date") == F.lit(last))
    return current.unionByName(read_current(spark, root, ENDED, VERSIONS, "extract_date")).drop("extract_date")


def products_on(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """The distinct product rows that held on ``day``."""
    held = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day)))
    return product_versions(spark, root).where(held).select(*PRODUCTS.names)
