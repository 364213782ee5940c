"""Defaults shared by the jobs, and the location of the shared work folder."""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# The run date used when a job is not given one.
DEFAULT_RUN_DATE = dt.date(2026, 1, 15)
# First and last day of the order history that reprocessing covers by default.
HISTORY_START = dt.date(2026, 1, 2)
HISTORY_END = dt.date(2026, 1, 15)
# A day's demand above this many times the safety stock is a spike.
SPIKE_FACTOR = 5
# Shuffle partitions of a stream for each core.
STREAM_PARTITIONS_PER_CORE = 2


def as_date(value: dt.date | str | None, default: dt.date = DEFAULT_RUN_DATE) -> dt.date:
    """Parse a run date given as ``YYYY-MM-DD`` text or a date; reject anything else."""
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every day from start to end, both included."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def history_dates() -> list[dt.date]:
    return date_range(HISTORY_START, HISTORY_END)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    It is the checkpoint folder the session names (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``).  Only when none is set, a folder under
    the session's warehouse, which executors share too, is registered.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/work"
    log.warning("spark.checkpoint.dir is unset; using %s", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return shared_dir(spark)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job's outputs."""
    base = shared_dir(spark)
    stamp = dt.datetime.now().strftime("%Y%m%d%H%M%S%f")
    return f"{base}/{name}-{stamp}-{os.getpid()}"


def _on_file_system(spark: SparkSession, path: str):
    """The file system that holds ``path`` (local, HDFS or object store), and the path on it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _on_file_system(spark, path)
    return bool(fs.exists(hpath))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Within it, the session has another value of one setting."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark looks up many named files in a task per core, not in one per file.

    A stream of files looks them up for each micro-batch, so it has to end within it.
    """
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism)):
        yield


@contextmanager
def few_stream_partitions(spark: SparkSession) -> Iterator[None]:
    """Within it, streams start with ``STREAM_PARTITIONS_PER_CORE`` shuffle partitions per core, where the session has more.

    Every micro-batch writes state and output files for each partition, however few rows
    it has.  A stream that resumes keeps the partitions of its checkpoint.
    """
    key = "spark.sql.shuffle.partitions"
    wanted = STREAM_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    with setting(spark, key, str(min(int(spark.conf.get(key)), wanted))):
        yield


def file_count(spark: SparkSession, path: str) -> int:
    """The number of files in all folders under ``path``; 0 where there is none."""
    fs, hpath = _on_file_system(spark, path)
    return int(fs.getContentSummary(hpath).getFileCount()) if fs.exists(hpath) else 0
