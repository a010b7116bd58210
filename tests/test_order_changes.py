"""Marts that follow both streams: any cut, order of arrival, stop or replay ends the same."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from replenish.jobs import core_sql, marts_sql
from replenish.jobs.core import REPORT_RUN_TS
from replenish.operators.lines import valid_sales_lines
from replenish.policy import DEFAULT_POLICY
from replenish.schemas import ORDER_LINES, SHOP_ORDERS
from replenish.sources import marts as store
from replenish.sources.tables import read_lines, read_orders
from replenish.streaming import order_changes
from replenish.streaming.lines import file_stream
from tests.compare import assert_same


class Feed:
    """Two folders of arriving files, and the marts that follow them."""

    def __init__(self, spark):
        self.spark, self.root = spark, tempfile.mkdtemp(prefix="changes-test-")
        self.tables, self.layout = order_changes.change_tables(f"{self.root}/state"), store.mart_layout(f"{self.root}/marts")
        for name in ("orders", "lines"):
            os.makedirs(f"{self.root}/{name}")

    def land(self, name: str, rows) -> None:
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def follow(self, run_ts=REPORT_RUN_TS) -> None:
        streams = [file_stream(self.spark, f"{self.root}/{name}", schema) for name, schema in (("orders", SHOP_ORDERS), ("lines", ORDER_LINES))]
        order_changes.follow_orders(*streams, f"{self.root}/state", f"{self.root}/marts", run_ts=run_ts)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_cut_with_stops_equals_the_batch_result(spark, sf001, monkeypatch, seed):
    feed, chance = Feed(spark), random.Random(seed)
    parts = [("orders", part) for part in read_orders(spark, sf001).randomSplit([1.0, 2.0, 1.0], seed)]
    parts += [("lines", part) for part in read_lines(spark, sf001).randomSplit([2.0, 1.0], seed)]
    chance.shuffle(parts)
    for number, (name, part) in enumerate(parts):
        feed.land(name, part)
        if number % 2:
            continue  # the next run takes two files at once
        step = ("refresh_changed_days", "_refresh_stock")[number // 2 % 2]
        with monkeypatch.context() as stopped, pytest.raises(StreamingQueryException):
            stopped.setattr(order_changes, step, lambda *_: 1 / 0)
            feed.follow()
        feed.follow()
    feed.follow()
    assert assert_same(store.read(spark, feed.layout["fact_sales_daily"]), sf001, core_sql.DATED_SALES_SQL) > 0
    assert assert_same(store.read(spark, feed.layout["restock_recommendation"]), sf001, marts_sql.HOURLY_MART_REFRESH_SQL) > 0
    assert store.read(spark, feed.layout["inventory_snapshot"]).select("run_date").distinct().count() == 1
    sold = valid_sales_lines(read_orders(spark, sf001), read_lines(spark, sf001), DEFAULT_POLICY.valid_statuses)
    unit = ["order_id", "order_item_id", "order_status"]
    undated = sold.where(F.col("sale_date").isNull()).select(*unit)
    kept = order_changes.undated_sales(spark, feed.tables).select(*unit)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, undated.collect()))


def test_cancelled_moved_and_waiting_orders(spark):
    """Made-up orders: one has its purchase day corrected, one is cancelled, one comes after its line."""
    feed = Feed(spark)

    def orders(*rows):
        made = [(order, status, f"2018-01-{day:02d} 10:00:00" if day else "soon", None, None, datetime(2018, 1, seen)) for order, status, day, seen in rows]
        feed.land("orders", spark.createDataFrame(made, SHOP_ORDERS))

    def lines(*rows):
        made = [(order, item, product, "s", None, price, None, None) for order, item, product, price in rows]
        feed.land("lines", spark.createDataFrame(made, ORDER_LINES))

    def sold():
        feed.follow("2018-02-01 00:00:00")
        return sorted((row["date"].day, row["product_id"], row["qty_sold"], row["revenue"]) for row in store.read(spark, feed.layout["fact_sales_daily"]).collect())

    five = Decimal("5.00")
    orders(("a", "delivered", 1, 1), ("b", "shipped", 3, 3))
    lines(("a", 1, "p", five), ("a", 2, "p", None), ("b", 1, "q", None), ("c", 1, "p", five))
    assert sold() == [(1, "p", 2, five), (3, "q", 1, None)]
    orders(("a", "delivered", 2, 5), ("b", "canceled", 3, 5), ("c", "delivered", 0, 5))
    lines(("a", 1, "p", five))  # a repeat
    assert sold() == [(2, "p", 2, five)]
    assert [row["order_id"] for row in order_changes.undated_sales(spark, feed.tables).collect()] == ["c"]
    orders(("c", "delivered", 4, 6), ("a", "shipped", 1, 2))  # the second is older than what is known
    assert sold() == [(2, "p", 2, five), (4, "p", 1, five)]
    assert order_changes.undated_sales(spark, feed.tables).isEmpty()
    orders(("a", "canceled", 2, 9), ("c", "canceled", 4, 9))
    assert sold() == []
    assert store.read(spark, feed.layout["inventory_snapshot"]).isEmpty()
    assert store.read(spark, feed.layout["restock_recommendation"]).isEmpty()
