"""Landing order files as they arrive: a restartable stream of arrivals.

The landing zone holds ``landing/orders/orders_date=D/<name>.jsonl`` files, and a
corrected file comes under the name of the one it corrects.  A stream of files
would take each name once.  So the stream reads a log of arrivals instead: every
look at the landing zone appends the files whose path and modification time
are not in the log yet, oldest first, a few to each log file.  Each micro-batch takes
log files, reads the landing files they name and lands them exactly as the batch
landing does.  The checkpoint records which arrivals were taken; one taken twice,
after a failure, leaves the lake the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from restock.operators import landing
from restock.settings import path_exists
from restock.sources import landed_lake
from restock.sources.published import current_parts

ARRIVALS = "arrivals"
ARRIVAL = StructType([StructField("path", StringType(), True), StructField("modified_at", TimestampType(), True)])
# Older than any file stamp, so that a log file counts however old its stamp is.
MAX_FILE_AGE = "100000d"
# The landing path of a file: its last folders below the zone root.
LANDING_PATH = r"(landing/orders/[^/]+/[^/]+)$"


def log_arrivals(spark: SparkSession, orders_root: str, out: str, files_per_batch: int = 100) -> None:
    """Append the landing files that are new or changed since the last look to the log under ``out``.

    Only names and times are read here, not the files.
    """
    log = f"{out.rstrip('/')}/{ARRIVALS}"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.jsonl").option("recursiveFileLookup", "true").load(orders_root)
    present = files.select("path", F.col("modificationTime").alias("modified_at"))
    known = spark.read.schema(ARRIVAL).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], ARRIVAL)
    new = present.join(known, ["path", "modified_at"], "left_anti").orderBy("modified_at", "path")
    new.write.mode("append").option("maxRecordsPerFile", files_per_batch).parquet(log)


def arrival_stream(spark: SparkSession, out: str) -> DataFrame:
    """The log of arrivals under ``out`` as a stream, one log file in each micro-batch."""
    reader = spark.readStream.schema(ARRIVAL).option("maxFilesPerTrigger", 1).option("maxFileAge", MAX_FILE_AGE)
    return reader.parquet(f"{out.rstrip('/')}/{ARRIVALS}")


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of text files: ``source_file, line_no, line`` (from 1), also where a file is read in several parts."""
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.regexp_extract("_metadata.file_path", LANDING_PATH, 1).alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    order = Window.partitionBy("source_file").orderBy("block", "place")
    return lines.select("source_file", F.row_number().over(order).alias("line_no"), "line")


def land_arrivals(arrivals: DataFrame, out: str) -> None:
    """Land the files that ``arrivals`` names, as they are now; files removed meanwhile are left out."""
    spark = arrivals.sparkSession
    # At most as many names as one log file holds.
    paths = [r.path for r in arrivals.select("path").distinct().collect() if path_exists(spark, r.path)]
    if paths:
        checked = landing.checked_order_lines(numbered_lines(spark, paths))
        landed_lake.land_checked_lines(checked, *landing.split_checked(checked), out, "orders_date")


def start_order_landing_stream(
    arrivals: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Land each micro-batch of arrivals into the lake under ``out``.

    Restarting with the same ``checkpoint`` and ``out`` resumes after the
    last committed batch.
    """
    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: land_arrivals(batch, out))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_landed_lines(order_lines: DataFrame, out: str) -> DataFrame:
    """Lake order lines of every date that received a file: kept lake files plus landed ones."""
    days = landed_lake.part_dates(current_parts(order_lines.sparkSession, out))
    return landed_lake.lake_after_landing(order_lines, out, landed_lake.ORDER_LAKE, days).select(*landed_lake.LAKE_COLUMNS)
