"""Streams write state and output files for a few partitions per core, whatever the session's shuffle setting."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from restock.plans import streams
from restock.settings import STREAM_PARTITIONS_PER_CORE
from restock.streaming import landing as landing_stream

DAY = dt.date(2026, 1, 16)
SHUFFLE = "spark.sql.shuffle.partitions"


@pytest.fixture
def many_partitions(spark):
    """Spark's own default for shuffles; gives the number of partitions that a stream should have instead."""
    before = spark.conf.get(SHUFFLE)
    spark.conf.set(SHUFFLE, "200")
    yield STREAM_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    assert spark.conf.get(SHUFFLE) == "200"
    spark.conf.set(SHUFFLE, before)


def test_landing_stream_shuffles_into_few_partitions(spark, data_root, tmp_path, many_partitions, monkeypatch):
    folder = tmp_path / "landing" / "orders" / f"orders_date={DAY}"
    folder.mkdir(parents=True)
    (folder / "pos_001.jsonl").write_text('{"order_id": "O1", "sku-id": "SKU_1", "quantity_ordered": 5}\n')
    seen = []
    land = landing_stream.land_arrivals

    def noted(arrivals, out):
        seen.append(int(arrivals.sparkSession.conf.get(SHUFFLE)))
        land(arrivals, out)

    monkeypatch.setattr(landing_stream, "land_arrivals", noted)
    landed = streams.incremental_order_ingest(spark, f"{data_root}/sf0.001", str(tmp_path / "landing" / "orders"), out=str(tmp_path / "out"))
    assert landed.where(f"orders_date = DATE'{DAY}' AND order_id = 'O1'").count() == 1
    assert seen == [many_partitions]
