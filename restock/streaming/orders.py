"""Order lines as a stream: running units per SKU and day, and the alerts they raise.

The stream reads the raw orders feed (JSON Lines, a directory per date) as
its files arrive.  One stateful aggregation keeps ``lines`` and
``total_ordered`` per ``(orders_date, sku_id)`` in the checkpointed state
store.  There is no watermark: a late line for an earlier day still updates
that day's totals, so state holds one small row per SKU and day of the
retained history (use the RocksDB state store provider on a cluster).

Each micro-batch emits only the totals it changed (``update`` mode).  They
are written under ``out/totals/batch_id=N`` with an overwrite of exactly that
folder, so a batch replayed after a failure rewrites the same files and the
output stays exactly-once.  The alerts the changed totals raise go to
``out/spike_alerts/batch_id=N`` and ``out/unknown_sku_alerts/batch_id=N`` the
same way.  The current value of any key is its row from the latest batch,
which is what the readers below return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from restock.operators.exceptions import UNKNOWN_SKU, demand_spikes
from restock.schemas import ORDER_JSON
from restock.settings import SPIKE_FACTOR, path_exists
from restock.sources.lake import with_date_column

TOTALS = "totals"
SPIKE_ALERTS = "spike_alerts"
UNKNOWN_SKU_ALERTS = "unknown_sku_alerts"
KEY = ["orders_date", "sku_id"]
TOTAL_COLUMNS = ["orders_date", "sku_id", "lines", "total_ordered"]
ALERT_COLUMNS = ["orders_date", "exception_type", "severity", "sku_id", "order_count", "message"]
TOTALS_SCHEMA = StructType(
    [
        StructField("orders_date", DateType(), True),
        StructField("sku_id", StringType(), True),
        StructField("lines", LongType(), True),
        StructField("total_ordered", LongType(), True),
    ]
)
EXCEPTIONS_BY_DAY = StructType(
    [StructField("orders_date", DateType(), True)]
    + [StructField(c, LongType() if c == "order_count" else StringType(), True) for c in ALERT_COLUMNS[1:]]
)


# Older than any file stamp, so that a file counts however old its stamp is.
MAX_FILE_AGE = "100000d"


def order_feed_stream(spark: SparkSession, feed_root: str, files_per_batch: int = 1000) -> DataFrame:
    """The raw orders feed under ``feed_root`` as a stream of order lines.

    Files are taken oldest first, at most ``files_per_batch`` per micro-batch.
    The SKU field ``sku-id`` becomes ``sku_id``, the directory date
    ``orders_date``.  A malformed line stops the stream instead of passing
    as a line with NULL fields.
    """
    schema = with_date_column(ORDER_JSON, "orders_date")
    raw = (
        spark.readStream.schema(schema)
        .option("mode", "FAILFAST")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .json(feed_root)
    )
    return raw.select(
        "order_id",
        F.col("`sku-id`").alias("sku_id"),
        "quantity_ordered",
        "order_date",
        "orders_date",
        F.col("_metadata.file_path").alias("source_file"),
    )


def daily_sku_totals(lines: DataFrame) -> DataFrame:
    """Lines (repeats counted) and units (NULLs skipped) per orders_date and sku_id; NULL is one group.

    On a stream this is a stateful aggregation; Spark combines each batch's
    lines per key before the shuffle, so a hot SKU costs one row per task.
    """
    return lines.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity_ordered").cast("long").alias("total_ordered"),
    )


def spike_alerts(totals: DataFrame, products: DataFrame, factor: int = SPIKE_FACTOR) -> DataFrame:
    """Spike alerts of the given day totals: known SKUs above ``factor`` times their safety stock."""
    demand = totals.where(F.col("sku_id").isNotNull()).select(*KEY, "total_ordered")
    return demand_spikes(demand, products, factor, keys=("orders_date",)).select(*ALERT_COLUMNS)


def unknown_sku_alerts(totals: DataFrame, products: DataFrame) -> DataFrame:
    """One alert per day and ordered SKU value (NULL included) that is no product, with its lines."""
    unknown = totals.join(products.select("sku_id").distinct(), "sku_id", "left_anti")
    return unknown.select(
        "orders_date",
        F.lit(UNKNOWN_SKU[0]).alias("exception_type"),
        F.lit(UNKNOWN_SKU[1]).alias("severity"),
        "sku_id",
        F.col("lines").cast("long").alias("order_count"),
        F.lit(UNKNOWN_SKU[2]).alias("message"),
    )


def _batch_writer(out: str, products: DataFrame | None, factor: int):
    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            changed.write.mode("overwrite").parquet(f"{out}/{TOTALS}/batch_id={batch_id}")
            if products is not None:
                spikes = spike_alerts(changed, products, factor)
                spikes.write.mode("overwrite").parquet(f"{out}/{SPIKE_ALERTS}/batch_id={batch_id}")
                unknown = unknown_sku_alerts(changed, products)
                unknown.write.mode("overwrite").parquet(f"{out}/{UNKNOWN_SKU_ALERTS}/batch_id={batch_id}")
        finally:
            changed.unpersist()

    return write_batch


def start_sku_day_stream(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    products: DataFrame | None = None,
    factor: int = SPIKE_FACTOR,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the running totals (and, given the product table, the alerts) of a line stream.

    With ``available_now`` the query processes every file present and then
    stops, as a scheduled run does; otherwise it runs on ``processing_time``.
    Restarting with the same ``checkpoint`` and ``out`` resumes after the
    last committed batch.
    """
    writer = (
        daily_sku_totals(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(out.rstrip("/"), products, factor))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest(spark: SparkSession, path: str, key: list[str], columns: list[str], schema: StructType) -> DataFrame:
    """Rows of the latest batch per key among the batches written under ``path``.

    ``max_by`` is an aggregate, so each task keeps one row per key before
    the shuffle; a key updated by many batches moves one row, not many.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*columns)
    rows = spark.read.parquet(path)
    values = [c for c in columns if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*key, *[F.col(f"v.{c}").alias(c) for c in values]).select(*columns)


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current lines and units per orders_date and sku_id."""
    return _latest(spark, f"{out.rstrip('/')}/{TOTALS}", KEY, TOTAL_COLUMNS, TOTALS_SCHEMA)


def current_spike_alerts(spark: SparkSession, out: str, products: DataFrame, factor: int = SPIKE_FACTOR) -> DataFrame:
    """Spike alerts as they stand: each SKU group counted once per day, with its current units.

    A group raised by an early batch is dropped again when returns later
    bring its units back under the bar, so the alerts are derived from the
    current totals rather than from the alert log.
    """
    return spike_alerts(current_totals(spark, out), products, factor)


def current_unknown_sku_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Unknown-SKU alerts with their current line counts, one per day and SKU value."""
    path = f"{out.rstrip('/')}/{UNKNOWN_SKU_ALERTS}"
    return _latest(spark, path, KEY, ALERT_COLUMNS, EXCEPTIONS_BY_DAY)
