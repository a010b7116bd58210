"""What a refresh moves and stores, on invented orders with random ids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from replenish.functions.ids import pack_ids, unpack_ids
from replenish.plans import marts
from replenish.sources import marts as store
from replenish.sources.order_history import write_order_history
from replenish.sources.scratch import scratch_dir


def test_packed_ids_are_half_as_long_and_come_back_as_they_were(spark):
    ids = ["ed6f15707e69ddcd1ca1b8cb4f26b388", "ED6F", "ed6", "007", "0007", "", " ab", "zz", "é", "01", "\x01", None]
    rows = spark.createDataFrame([(i, i) for i in ids], "order_id string, name string")
    packed = pack_ids(rows)
    assert packed.select("order_id").distinct().count() == len(ids)
    assert packed.agg(F.max(F.length("order_id"))).first()[0] == 17
    assert unpack_ids(packed).where(~F.col("order_id").eqNullSafe(F.col("name"))).count() == 0


@pytest.fixture
def sales(spark):
    orders = spark.createDataFrame(
        [("0a", "delivered", "2023-01-05 10:00:00", 1), ("0b", "delivered", "sem data", 1), ("0c", "delivered", "", 1), ("0c", "delivered", "2023-02-05 10:00:00", 2), ("0d", "canceled", None, 1)],
        "order_id string, order_status string, order_purchase_timestamp string, day int",
    ).withColumn("ingested_at", F.timestamp_seconds(F.col("day") * 86_400)).drop("day")
    lines = orders.select("order_id").distinct().select(
        "order_id", F.lit(1).alias("order_item_id"), F.lit("p").alias("product_id"), F.lit(2).cast("decimal(18,2)").alias("price"),
        F.lit(1).cast("decimal(18,2)").alias("freight_value"), F.timestamp_seconds(F.lit(0)).alias("ingested_at"),
    )
    return orders, lines


def test_refresh_stores_no_copy_of_the_orders_or_of_replaced_rows(spark, sales, monkeypatch):
    stored = []

    def stage(df, label, write=marts.stage):
        out = write(df, label)
        stored.append((label, out.count()))
        return out

    monkeypatch.setattr(marts, "stage", stage)
    monkeypatch.setattr(store, "stage", stage)
    folder = scratch_dir(spark, "marts")
    for _ in range(2):
        marts.refresh_marts(spark, *sales, folder, run_ts="2023-03-01 00:00:00")
    layout = store.mart_layout(folder)
    assert store.read(spark, layout["fact_sales_daily"]).count() == 2
    assert [row.order_id for row in store.read(spark, layout["quarantined_lines"]).collect()] == ["0b"]
    assert "order_states" not in dict(stored) and dict(stored)["fact_sales_daily"] == 0


def test_order_history_can_be_limited_to_the_days_that_are_read(spark, sales):
    path = scratch_dir(spark, "history")
    write_order_history(*sales, path, dt.date(2023, 2, 1), dt.date(2023, 2, 28))
    assert [(row.order_id, row.purchase_day) for row in spark.read.parquet(path).select("order_id", "purchase_day").collect()] == [("0c", dt.date(2023, 2, 5))]
