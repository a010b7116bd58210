"""Streams over several arriving files, with a stop and restart in between,
end equal to the batch results; replaying a micro-batch changes nothing."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from replenish.jobs import core_sql, ingest_sql
from replenish.operators.orders import orders_current_state
from replenish.plans import sales
from replenish.policy import DEFAULT_POLICY
from replenish.schemas import ORDER_LINES, SHOP_ORDERS
from replenish.sources import marts as store
from replenish.sources.tables import read_lines, read_orders
from replenish.streaming.lines import current_orders_handler, file_stream, mart_refresh_handler, run_to_end, sales_fact_handler, stream_tables
from tests.compare import assert_same, normalise


def _split(df, parts: int, folder: str, reverse: bool = False) -> list[str]:
    """Write ``df`` as ``parts`` files cut by arrival time; returns the file folders in arrival order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("ingested_at")))
    names = []
    for i in range(1, parts + 1):
        sub = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(sub)
        names.append(sub)
    return list(reversed(names)) if reverse else names


def _land(src: str, landing: str, n: int) -> None:
    """Move the n-th prepared file into the watched folder."""
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(landing, f"batch{n:03d}-{f}"))


def test_fact_stream_with_restart_equals_batch(spark, sf01):
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split(read_lines(spark, sf01), 3, os.path.join(work, "prepared"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    tables = stream_tables(os.path.join(work, "tables"))
    handler = sales_fact_handler(tables, lambda: read_orders(spark, sf01))
    checkpoint = os.path.join(work, "checkpoint")

    def stream():
        return file_stream(spark, landing, ORDER_LINES, max_files=1)

    _land(parts[0], landing, 0)
    _land(parts[1], landing, 1)
    run_to_end(stream(), handler, checkpoint)
    _land(parts[2], landing, 2)
    run_to_end(stream(), handler, checkpoint)
    assert_same(store.read(spark, tables["fact"]), sf01, core_sql.SALES_DAILY_FACT_SQL)


def test_replayed_micro_batch_changes_nothing(spark, sf01):
    work = tempfile.mkdtemp(prefix="stream-test-")
    tables = stream_tables(os.path.join(work, "tables"))
    handler = sales_fact_handler(tables, lambda: read_orders(spark, sf01))
    lines = read_lines(spark, sf01)
    handler(lines, 0)
    first = normalise(store.read(spark, tables["fact"]).collect())
    handler(lines, 0)
    assert normalise(store.read(spark, tables["fact"]).collect()) == first
    batch = sales.sales_daily_fact(read_orders(spark, sf01), lines)
    assert first == normalise(batch.collect())


def test_late_older_order_versions_never_win(spark, sf01):
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split(read_orders(spark, sf01), 2, os.path.join(work, "prepared"), reverse=True)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    tables = stream_tables(os.path.join(work, "tables"))
    checkpoint = os.path.join(work, "checkpoint")
    for n, part in enumerate(parts):
        _land(part, landing, n)
        run_to_end(file_stream(spark, landing, SHOP_ORDERS, max_files=1), current_orders_handler(tables), checkpoint)
    assert_same(store.read(spark, tables["current"]), sf01, ingest_sql.ORDERS_CURRENT_STATE_SQL)
    batch = orders_current_state(read_orders(spark, sf01))
    assert normalise(batch.collect()) == normalise(store.read(spark, tables["current"]).collect())


def test_long_running_mart_stream(spark, sf01):
    from replenish.jobs import marts_sql
    from replenish.streaming.jobs import start_mart_stream
    from tests.compare import duckdb_rows

    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split(read_lines(spark, sf01), 2, os.path.join(work, "prepared"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _land(parts[0], landing, 0)
    marts_dir = os.path.join(work, "marts")
    query = start_mart_stream(spark, landing, lambda: read_orders(spark, sf01), os.path.join(work, "state"), marts_dir, every="1 second")
    try:
        query.processAllAvailable()
        _land(parts[1], landing, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    got = store.read(spark, store.mart_layout(marts_dir)["restock_recommendation"])
    assert got.select("run_date").distinct().count() == 1
    cols, rows = duckdb_rows(sf01, marts_sql.HOURLY_MART_REFRESH_SQL)
    keep = [cols.index(c) for c in ("product_id", "current_stock", "recommended_order_qty", "status")]
    want = sorted(tuple(r[i] for i in keep) for r in rows)
    assert sorted(tuple(r) for r in got.select("product_id", "current_stock", "recommended_order_qty", "status").collect()) == want


def test_stream_follows_new_cancelled_and_corrected_orders(spark):
    """Made-up orders: one arrives after its line, one is cancelled, one gets another purchase day."""
    work = tempfile.mkdtemp(prefix="stream-test-")
    tables = stream_tables(os.path.join(work, "tables"))
    layout = store.create_marts(spark, os.path.join(work, "marts"))
    known = []

    def orders():
        schema = "order_id string, order_status string, order_purchase_timestamp string, ingested_at timestamp"
        return spark.createDataFrame(known, schema)

    def lines(*rows):
        made = [(order, 1, product, Decimal("5.00"), Decimal("1.00")) for order, product in rows]
        return spark.createDataFrame(made, "order_id string, order_item_id int, product_id string, price decimal(18,2), freight_value decimal(18,2)")

    def sold(table):
        return sorted((row["date"].day, row["product_id"], row["qty_sold"]) for row in store.read(spark, table).collect())

    handler = mart_refresh_handler(tables, layout, orders, DEFAULT_POLICY, "2018-02-01 00:00:00")
    known += [("a", "delivered", "2018-01-01 10:00:00", datetime(2018, 1, 1)), ("b", "delivered", "2018-01-03 10:00:00", datetime(2018, 1, 3))]
    first = lines(("a", "p"), ("b", "q"), ("c", "p"))
    handler(first, 0)
    assert sold(tables["fact"]) == [(1, "p", 1), (3, "q", 1)]

    known += [
        ("a", "delivered", "2018-01-02 10:00:00", datetime(2018, 1, 5)),
        ("b", "canceled", "2018-01-03 10:00:00", datetime(2018, 1, 5)),
        ("c", "delivered", "2018-01-04 10:00:00", datetime(2018, 1, 5)),
        ("d", "delivered", "2018-01-04 11:00:00", datetime(2018, 1, 5)),
    ]
    for _ in range(2):  # the second time is a replay
        handler(lines(("d", "p")), 1)
        assert sold(tables["fact"]) == sold(layout["fact_sales_daily"]) == [(2, "p", 1), (4, "p", 2)]
        stamps = store.read(spark, layout["inventory_snapshot"]).select("run_date", "product_id").collect()
        assert [(row[0].day, row[1]) for row in stamps] == [(4, "p")]
        assert [row["product_id"] for row in store.read(spark, layout["restock_recommendation"]).collect()] == ["p"]
