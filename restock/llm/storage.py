"""Tables written between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from restock.settings import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The result no longer depends on the steps before it, so a lost executor
    costs one task and not a recomputation, and Spark knows its true size.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
