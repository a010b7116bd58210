"""Recorded changes of the daily fact: against whole rebuilds, and recorded in several runs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from replenish.jobs import marts, marts_sql
from replenish.jobs.core import build_sales_daily_fact
from replenish.plans.fact_changes import read_changes, record_changes
from replenish.plans.sales import dated
from replenish.schemas import ORDER_LINES, SHOP_ORDERS
from replenish.sources.scratch import scratch_dir
from replenish.sources.tables import read_lines, read_orders
from tests.compare import assert_same, normalise


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_whole_rebuilds(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert assert_same(marts.sales_fact_changes(spark, tables_dir), tables_dir, marts_sql.SALES_FACT_CHANGES_SQL) > 0


def test_several_runs_record_the_same_and_replay_to_the_fact(spark, sf001):
    orders, lines = read_orders(spark, sf001), read_lines(spark, sf001)
    path = scratch_dir(spark, "changes-in-runs")
    for through in (dt.date(2021, 12, 31), dt.date(2022, 6, 30), dt.date(2022, 3, 1), None, None):
        recorded = record_changes(orders, lines, path, through)
    once = record_changes(orders, lines, scratch_dir(spark, "changes-at-once"))
    assert normalise(recorded.drop("recorded_through").collect()) == normalise(once.drop("recorded_through").collect())
    assert recorded.select("recorded_through").distinct().count() == 3

    measures = F.max_by(F.struct("qty_sold", "revenue", "freight_total"), "arrived_on").alias("last")
    held = recorded.groupBy("date", "product_id").agg(measures, F.sum("qty_change").alias("units"))
    assert held.where(F.coalesce("last.qty_sold", F.lit(0)) != F.col("units")).count() == 0
    replayed = held.where("last.qty_sold IS NOT NULL").select("date", "product_id", "last.*")
    assert normalise(replayed.collect()) == normalise(dated(build_sales_daily_fact(spark, sf001)).collect())


def test_cancellation_correction_and_missing_price(spark):
    # Orders and lines made up for this test.
    def at(day):
        return dt.datetime(2022, 1, day, 12, tzinfo=dt.timezone.utc)

    def order(key, status, bought, day):
        return {"order_id": key, "order_status": status, "order_purchase_timestamp": bought, "ingested_at": at(day)}

    def line(key, product, price, day):
        return {"order_id": key, "order_item_id": 1, "product_id": product, "price": price, "freight_value": None, "ingested_at": at(day)}

    orders = spark.createDataFrame(
        [
            order("a", "shipped", "2022-01-01 10:00:00", 1),
            order("a", "canceled", "2022-01-01 10:00:00", 4),
            order("b", "shipped", "2022-01-01 10:00:00", 2),
            order("b", "shipped", "2022-01-02 10:00:00", 5),
            order("c", "shipped", "no time", 1),
        ],
        SHOP_ORDERS,
    )
    free = Decimal(0)
    lines = spark.createDataFrame([line("a", "p", None, 3), line("b", "p", free, 2), line("b", "p", free, 6), line("c", "p", free, 1)], ORDER_LINES)
    path = scratch_dir(spark, "changes-by-hand")
    for day in range(1, 7):
        record_changes(orders, lines, path, dt.date(2022, 1, day))
    rows = read_changes(spark, path).orderBy("arrived_on", "date").select("arrived_on", "date", "change", "qty_change", "qty_sold", "revenue").collect()
    assert [(row[0].day, row[1].day, row[2], row[3], row[4], None if row[5] is None else int(row[5])) for row in rows] == [
        (2, 1, "insert", 1, 1, 0),
        (3, 1, "update", 1, 2, 0),
        (4, 1, "update", -1, 1, 0),
        (5, 1, "delete", -1, None, None),
        (5, 2, "insert", 1, 1, 0),
    ]


def test_no_rows(spark):
    empty = record_changes(spark.createDataFrame([], SHOP_ORDERS), spark.createDataFrame([], ORDER_LINES), scratch_dir(spark, "no-changes"))
    assert empty.count() == 0
