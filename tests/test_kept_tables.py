"""Tables that runs keep and add to: watermarks, landed events, lines and order versions."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from replenish.plans import sales
from replenish.plans.incremental import refresh_next_slice, watermark_of
from replenish.schemas import RAW_LINES
from replenish.sources import marts as store
from replenish.sources.scratch import scratch_dir
from replenish.streaming.lines import UNREADABLE_EVENTS, lines_ingest_handler, parse_events, raw_events_handler, stream_tables

LINES = "order_id string, order_item_id int, product_id string, seller_id string, price decimal(18,2), freight_value decimal(18,2), ingested_at timestamp"


def _lines(spark, *rows):
    """Made-up lines of (order, item, product)."""
    at = dt.datetime(2023, 1, 1)
    return spark.createDataFrame([(o, i, p, "s", Decimal("2.00"), Decimal("1.00"), at) for o, i, p in rows], LINES)


def test_two_slices_continue_from_each_other(spark):
    marts_dir = scratch_dir(spark, "slices")
    layout = store.create_marts(spark, marts_dir)
    days = [dt.datetime(2023, 1, day, 12) for day in (2, 5, 9)]
    orders = spark.createDataFrame(
        [(f"o{n}", "delivered", str(day), dt.datetime(2023, 1, 1)) for n, day in enumerate(days)],
        "order_id string, order_status string, order_purchase_timestamp string, ingested_at timestamp",
    )
    lines = _lines(spark, ("o0", 1, "p"), ("o1", 1, "p"), ("o2", 1, "q"))
    with pytest.raises(ValueError, match="no watermark"):
        refresh_next_slice(spark, orders, lines, marts_dir, "weekly")
    mark = dt.datetime(2023, 1, 1)
    store.record(spark, layout["etl_metadata"], spark.createDataFrame([("weekly", mark, mark)], layout["etl_metadata"].contract.schema))
    refresh_next_slice(spark, orders, lines, marts_dir, "weekly")
    assert sorted(r["date"].day for r in store.read(spark, layout["fact_sales_daily"]).collect()) == [2, 5]

    broken = lines.withColumn("order_item_id", F.raise_error(F.lit("lost file")).cast("int"))
    with pytest.raises(Exception, match="lost file"):
        refresh_next_slice(spark, orders, broken, marts_dir, "weekly")
    assert watermark_of(store.read(spark, layout["etl_metadata"]), "weekly").day == 8

    refresh_next_slice(spark, orders, lines, marts_dir, "weekly")
    got = sorted(map(tuple, store.read(spark, layout["fact_sales_daily"]).collect()))
    assert got == sorted(map(tuple, sales.sales_daily_fact(orders, lines).collect()))
    assert watermark_of(store.read(spark, layout["etl_metadata"]), "weekly").day == 15
    assert sorted(r["status"] for r in store.read(spark, layout["run_audit"]).collect()) == ["FAILED", "FAILED", "SUCCESS", "SUCCESS"]


def test_unreadable_events_are_kept_apart_once(spark):
    root = scratch_dir(spark, "events")
    lines, unreadable = store.KeyedTable(RAW_LINES, f"{root}/lines", "batch"), store.KeyedTable(UNREADABLE_EVENTS, f"{root}/unreadable", "batch")
    good = json.dumps({"order_id": "a", "order_item_id": 1, "product_id": "p", "price": 2.5, "ingested_at": "2023-01-01T00:00:00.000001Z"})
    events = parse_events(spark.createDataFrame([(good,), (good,), ('{"order_id": "a"',), (None,)], "value string"), RAW_LINES.schema)
    handler = raw_events_handler(lines, unreadable)
    for batch_id in (0, 0, 1):  # a replay, then the same events again in a later micro-batch
        handler(events, batch_id)
    assert [(r["order_id"], r["price"], r["ingested_at"].microsecond) for r in store.read(spark, lines).collect()] == [("a", Decimal("2.50"), 1)]
    first = store.read_batches(spark, unreadable, 1).collect()
    assert sorted((r["value"] or "") for r in first) == ["", '{"order_id": "a"']


def test_line_ingest_over_several_batches(spark):
    """An order that becomes known later lets later lines through; repeats stay dropped."""
    tables = stream_tables(scratch_dir(spark, "ingest"))
    known = ["a"]
    handler = lines_ingest_handler(
        tables,
        lambda: spark.createDataFrame([(o,) for o in known], "order_id string"),
        lambda: spark.createDataFrame([("p",)], "product_id string"),
    )
    handler(_lines(spark, ("a", 1, "p"), ("a", 1, "p"), ("a", 2, "x"), ("b", 1, "p")), 0)
    known.append("b")
    for _ in range(2):
        handler(_lines(spark, ("a", 1, "p"), ("b", 1, "p"), ("b", 2, "p")), 1)
    clean, apart = (store.read(spark, tables[name]).collect() for name in ("clean", "quarantine"))
    assert sorted((r["order_id"], r["order_item_id"]) for r in clean) == [("a", 1), ("b", 2)]
    assert sorted((r["order_id"], r["order_item_id"], r["problem"]) for r in apart) == [("a", 2, "product_missing"), ("b", 1, "order_missing")]
