"""Streaming jobs over the tables directory.

Each job streams one raw table out of ``tables_dir`` (selected by file name)
with a declared schema, processes everything available, and then starts the
same query again from its checkpoint to show that a restart resumes without
repeating work.  Results are read back from the tables the stream maintains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from replenish.jobs.core import REPORT_RUN_TS
from replenish.policy import DEFAULT_POLICY, Policy, parse_run_ts
from replenish.schemas import ORDER_LINES, RAW_LINES, RAW_ORDERS, SHOP_ORDERS
from replenish.sources import marts as store
from replenish.sources.scratch import scratch_dir
from replenish.sources.tables import read_orders, read_products
from replenish.streaming.order_changes import follow_orders
from replenish.streaming.lines import (
    current_orders_handler,
    start_every,
    file_stream,
    lines_ingest_handler,
    mart_refresh_handler,
    raw_events_handler,
    run_to_end,
    sales_fact_handler,
    stream_tables,
)


def _lines_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    return file_stream(spark, tables_dir, ORDER_LINES, glob="order_lines.parquet", max_files=max_files)


def _run_twice(stream_factory, handler, checkpoint: str) -> None:
    for _ in range(2):
        run_to_end(stream_factory(), handler, checkpoint)


def streaming_sales_daily(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The daily fact kept current as order lines stream in."""
    root = scratch_dir(spark, "stream")
    tables = stream_tables(root)
    handler = sales_fact_handler(tables, lambda: read_orders(spark, tables_dir), policy)
    _run_twice(lambda: _lines_stream(spark, tables_dir), handler, f"{root}/_checkpoints/fact")
    return store.read(spark, tables["fact"])


def streaming_mart_refresh(spark: SparkSession, tables_dir: str, run_ts=REPORT_RUN_TS, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fact, snapshot and recommendation marts kept current as lines stream in."""
    root = scratch_dir(spark, "stream")
    tables = stream_tables(root)
    layout = store.create_marts(spark, f"{root}/marts")
    handler = mart_refresh_handler(tables, layout, lambda: read_orders(spark, tables_dir), policy, parse_run_ts(run_ts))
    _run_twice(lambda: _lines_stream(spark, tables_dir), handler, f"{root}/_checkpoints/marts")
    return store.read(spark, layout["restock_recommendation"])


def streaming_order_changes_refresh(spark: SparkSession, tables_dir: str, run_ts=REPORT_RUN_TS, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The fact mart after orders and lines have both streamed in; new, cancelled and corrected
    orders reach sales that were counted before."""
    root = scratch_dir(spark, "stream")
    orders = file_stream(spark, tables_dir, SHOP_ORDERS, glob="shop_orders.parquet")
    follow_orders(orders, _lines_stream(spark, tables_dir), f"{root}/state", f"{root}/marts", policy, run_ts)
    return store.read(spark, store.mart_layout(f"{root}/marts")["fact_sales_daily"])


def streaming_lines_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed line ingest: repeats dropped, unknown orders and products quarantined."""
    root = scratch_dir(spark, "stream")
    tables = stream_tables(root)
    handler = lines_ingest_handler(tables, lambda: read_orders(spark, tables_dir), lambda: read_products(spark, tables_dir))
    _run_twice(lambda: _lines_stream(spark, tables_dir), handler, f"{root}/_checkpoints/ingest")
    return store.read(spark, tables["clean"]).unionByName(store.read(spark, tables["quarantine"]))


def streaming_orders_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order exports streamed into the current-orders table; newer versions win."""
    root = scratch_dir(spark, "stream")
    tables = stream_tables(root)
    def stream() -> DataFrame:
        return file_stream(spark, tables_dir, SHOP_ORDERS, glob="shop_orders.parquet")

    _run_twice(stream, current_orders_handler(tables), f"{root}/_checkpoints/orders")
    return store.read(spark, tables["current"])


def start_mart_stream(
    spark: SparkSession,
    landing_dir: str,
    orders: Callable[[], DataFrame],
    state_dir: str,
    marts_dir: str,
    every: str = "1 hour",
    policy: Policy = DEFAULT_POLICY,
):
    """Keep the three marts current from order-line files arriving in ``landing_dir``.

    Processes new files every ``every`` (each micro-batch at its own run
    time) and keeps stream state and its checkpoint under ``state_dir``; the two belong
    together.  ``orders`` reads the order table anew for every micro-batch.
    Returns the running query; stop it with ``query.stop()``.
    """
    tables = stream_tables(state_dir)
    layout = store.create_marts(spark, marts_dir)
    handler = mart_refresh_handler(tables, layout, orders, policy)
    stream = file_stream(spark, landing_dir, ORDER_LINES)
    return start_every(stream, handler, f"{state_dir.rstrip('/')}/_checkpoint", every)


def message_bus_sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land order and line events into keyed raw tables, as the bus consumer does.

    With a broker, the streams come from :func:`bus_stream`; here the exported
    order and line files of ``tables_dir`` are replayed as the event streams.
    Both raw tables hold each key once, however often its event comes; the
    landed order lines are returned.
    """
    root = scratch_dir(spark, "bus")
    raw_orders = store.KeyedTable(RAW_ORDERS, f"{root}/shop_orders", "batch")
    raw_lines = store.KeyedTable(RAW_LINES, f"{root}/order_lines", "batch")

    def orders() -> DataFrame:
        return file_stream(spark, tables_dir, SHOP_ORDERS, glob="shop_orders.parquet")

    _run_twice(orders, raw_events_handler(raw_orders), f"{root}/_checkpoints/orders")
    _run_twice(lambda: _lines_stream(spark, tables_dir), raw_events_handler(raw_lines), f"{root}/_checkpoints/lines")
    return store.read(spark, raw_lines)
