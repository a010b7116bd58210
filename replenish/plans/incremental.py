"""Watermark-driven incremental refresh of the daily fact.

A slice is the set of valid sales whose purchase time lies in
``(start - lookback, end]``.  Upserting a slice's partial day totals would
overwrite a day with a partial count (and adding them would double count on
retry), so each *date* a slice touches is recomputed in full from the data
visible at ``end`` and replaced as a whole.  Dates the slice does not touch
keep their rows, which is why late arrivals for older dates need a lookback
or a full refresh.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.functions.time import ntz_as_utc, utc_instant
from replenish.operators.lines import lines_of_valid_orders, valid_order_states
from replenish.operators.orders import distinct_order_rows, orders_with_purchase_time, visible_at
from replenish.plans import sales
from replenish.plans.marts import RefreshOutcome, build_batches, record_run, record_success, write_batches
from replenish.policy import DEFAULT_POLICY, Policy, as_utc, parse_run_ts
from replenish.sources import marts as store
from replenish.sources.order_history import sales_known_at
from replenish.sources.scratch import stage


def watermark_slice(orders: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Distinct order rows with ``start < purchase_ts <= end`` (any status, any version)."""
    rows = orders_with_purchase_time(
        distinct_order_rows(orders.select("order_id", "order_status", "order_purchase_timestamp", "ingested_at"))
    )
    return rows.where((F.col("purchase_ts") > utc_instant(start)) & (F.col("purchase_ts") <= utc_instant(end))).select(
        "order_id", "order_status", "purchase_ts", "ingested_at"
    )


def slice_update(
    orders: DataFrame,
    lines: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    lookback_days: int = 0,
    policy: Policy = DEFAULT_POLICY,
) -> tuple[DataFrame, DataFrame]:
    """``(dates, rows)``: the dates a slice touches and their recomputed fact rows.

    Orders and lines are taken as visible at ``end`` (arrived by then).  Only lines of
    orders purchased on the slice's days are joined at all: the orders are found first, and
    the lines of others leave before any are shuffled.  What remains is stored, so that
    dates and rows come from one pass.
    """
    lower, cutoff = as_utc(start) - dt.timedelta(days=lookback_days), utc_instant(end)
    states = orders_with_purchase_time(valid_order_states(visible_at(orders, cutoff), policy.valid_statuses))
    near = states.where((F.col("purchase_ts") <= cutoff) & (F.col("purchase_ts") >= utc_instant(lower.replace(hour=0, minute=0, second=0, microsecond=0))))
    near = stage(near.drop("purchase_ts"), "slice_orders")
    own = visible_at(lines, cutoff).join(near.select("order_id"), "order_id", "left_semi")
    sold = stage(lines_of_valid_orders(own, near), "slice_lines")
    dates = sold.where(F.col("purchase_ts") > utc_instant(lower)).select(F.col("sale_date").alias("date")).distinct()
    return dates, sales.fact_sales_daily(sold).join(dates, "date", "left_semi")


def stored_slice_update(
    spark: SparkSession, history: str, start: dt.datetime, end: dt.datetime, lookback_days: int = 0, policy: Policy = DEFAULT_POLICY
) -> tuple[DataFrame, DataFrame]:
    """As :func:`slice_update`, from an order history stored by purchase day: only the slice's
    own days are opened."""
    lower, end = as_utc(start) - dt.timedelta(days=lookback_days), as_utc(end)
    known = sales_known_at(spark, history, end, lower.date(), end.date(), policy)
    sold = stage(known.where(F.col("purchase_ts") <= utc_instant(end)), "slice_lines")
    dates = sold.where(F.col("purchase_ts") > utc_instant(lower)).select(F.col("sale_date").alias("date")).distinct()
    return dates, sales.fact_sales_daily(sold).join(dates, "date", "left_semi")


def watermark_of(watermarks: DataFrame, pipeline: str) -> dt.datetime:
    """A pipeline's stored watermark, read as UTC."""
    row = watermarks.where(F.col("pipeline_name") == pipeline).select("last_watermark_ts").first()
    if row is None:
        raise ValueError(f"no watermark for pipeline {pipeline!r}")
    return as_utc(row["last_watermark_ts"])


def refresh_next_slice(
    spark: SparkSession,
    orders: DataFrame,
    lines: DataFrame,
    marts_dir: str,
    pipeline: str,
    days: int = 7,
    lookback_days: int = 0,
    policy: Policy = DEFAULT_POLICY,
) -> RefreshOutcome:
    """Bring existing marts forward by one slice of purchase time, found in the raw tables."""
    return refresh_slice(spark, lambda start, end: slice_update(orders, lines, start, end, lookback_days, policy), marts_dir, pipeline, days, policy)


def catch_up(
    spark: SparkSession,
    history: str,
    marts_dir: str,
    pipeline: str,
    until: dt.datetime,
    days: int = 7,
    lookback_days: int = 0,
    policy: Policy = DEFAULT_POLICY,
) -> list[RefreshOutcome]:
    """Bring existing marts forward, slice after slice, while a whole one ends by ``until``.

    Each run starts at the watermark that the last successful one stored. So after a stop,
    calling this again continues with the slice that was not finished, and once the marts have
    caught up it does nothing. ``history`` is an order history stored by purchase day."""
    watermarks, outcomes = store.mart_layout(marts_dir)["etl_metadata"], []
    while watermark_of(store.read(spark, watermarks), pipeline) + dt.timedelta(days=days) <= as_utc(until):
        outcomes.append(
            refresh_slice(spark, lambda start, end: stored_slice_update(spark, history, start, end, lookback_days, policy), marts_dir, pipeline, days, policy)
        )
    return outcomes


def refresh_slice(
    spark: SparkSession,
    update: Callable[[dt.datetime, dt.datetime], tuple[DataFrame, DataFrame]],
    marts_dir: str,
    pipeline: str,
    days: int = 7,
    policy: Policy = DEFAULT_POLICY,
) -> RefreshOutcome:
    """Bring existing marts forward by one slice of purchase time, from their own watermark.

    ``update`` gives the dates that a slice touches and their fact rows. These are replaced,
    snapshot and recommendation rebuilt from the fact as of the slice's end, and only then does
    the watermark move, so a run that failed is simply run again.  Every run leaves an audit
    row, a failed one before the error is raised.
    """
    layout = store.create_marts(spark, marts_dir)
    run = parse_run_ts()
    try:
        start = watermark_of(store.read(spark, layout["etl_metadata"]), pipeline)
        run = start + dt.timedelta(days=days)
        dates, rows = update(start, run)
        store.replace_dates(spark, layout["fact_sales_daily"], rows, dates)
        fact, written = store.read(spark, layout["fact_sales_daily"]), 0
        if not fact.isEmpty():
            batches = build_batches(fact, policy, run)
            del batches["fact_sales_daily"]
            written = write_batches(spark, layout, batches)
        record_success(spark, layout, pipeline, run, run)
        outcome = RefreshOutcome(pipeline, run, "SUCCESS", written, f"slice {start.isoformat()} to {run.isoformat()}")
    except Exception as exc:
        record_run(spark, layout, RefreshOutcome(pipeline, run, "FAILED", None, str(exc)))
        raise
    record_run(spark, layout, outcome)
    return outcome


def pending_since_watermark(valid_lines: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Per watermark row: valid orders and units purchased after it, and the oldest such purchase.

    Lines are first reduced to one row per order (an order has one purchase
    time), then matched to the watermarks below their purchase time.
    """
    per_order = (
        valid_lines.where(F.col("purchase_ts").isNotNull())
        .groupBy("order_id")
        .agg(F.min("purchase_ts").alias("_ts"), F.count(F.lit(1)).alias("_units"))
    )
    marks = watermarks.select("pipeline_name", "last_watermark_ts").withColumn("_w", ntz_as_utc("last_watermark_ts"))
    matched = per_order.join(marks, per_order["_ts"] > marks["_w"], "inner")
    pending = matched.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("pending_orders"),
        F.sum("_units").alias("pending_units"),
        F.min("_ts").alias("oldest_pending_purchase"),
    )
    return marks.join(pending, "pipeline_name", "left").select(
        "pipeline_name",
        "last_watermark_ts",
        F.coalesce("pending_orders", F.lit(0)).cast("bigint").alias("pending_orders"),
        F.coalesce("pending_units", F.lit(0)).cast("bigint").alias("pending_units"),
        "oldest_pending_purchase",
    )
