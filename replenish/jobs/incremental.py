"""Watermark jobs: slices, incremental fact and mart refreshes, pending work,
and seeding the watermark table.

The watermark table is a small control table (one row per pipeline); jobs
read one pipeline's watermark to the driver as their slice start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.functions.time import ntz_literal
from replenish.jobs.core import valid_sales_lines, visibility_cutoff
from replenish.operators.merge import advance_watermarks, insert_if_absent
from replenish.plans import incremental as inc
from replenish.plans import recommend as rec
from replenish.plans.marts import record_success, seed_watermarks
from replenish.plans.sales import dated, sales_daily_fact
from replenish.policy import DEFAULT_POLICY, INITIAL_WATERMARK, Policy
from replenish.schemas import ETL_WATERMARKS
from replenish.sources import marts as store
from replenish.sources.order_history import write_order_history
from replenish.sources.scratch import scratch_dir
from replenish.sources.tables import read_lines, read_orders, read_watermarks

INCREMENTAL_PIPELINE = "sales_daily_incremental"
SLICE_DAYS = 7


def orders_watermark_slice(spark: SparkSession, tables_dir: str, pipeline: str = INCREMENTAL_PIPELINE, days: int = SLICE_DAYS) -> DataFrame:
    """Order rows purchased within the pipeline's next slice ``(watermark, watermark + days]``."""
    start = inc.watermark_of(read_watermarks(spark, tables_dir), pipeline)
    return inc.watermark_slice(read_orders(spark, tables_dir), start, start + dt.timedelta(days=days))


def _marts_at_watermark(spark: SparkSession, tables_dir: str, pipeline: str) -> tuple[str, dt.datetime]:
    """New marts whose fact holds what was known at the pipeline's watermark; their folder and that time."""
    marts_dir = scratch_dir(spark, "marts")
    layout = store.create_marts(spark, marts_dir)
    watermarks = read_watermarks(spark, tables_dir)
    seed_watermarks(spark, layout, watermarks)
    start = inc.watermark_of(watermarks, pipeline)
    orders, lines = read_orders(spark, tables_dir), read_lines(spark, tables_dir)
    initial = dated(sales_daily_fact(orders, lines, visible=visibility_cutoff(start)))
    store.merge(spark, layout["fact_sales_daily"], initial.where(F.col("date") <= F.lit(start.date())))
    return marts_dir, start


def incremental_sales_daily(
    spark: SparkSession,
    tables_dir: str,
    pipeline: str = INCREMENTAL_PIPELINE,
    days: int = SLICE_DAYS,
    lookback_days: int = 0,
    attempts: int = 1,
) -> DataFrame:
    """The fact mart after one watermark slice refreshed the dates it touches (``attempts``
    times: a retried slice changes nothing)."""
    marts_dir, start = _marts_at_watermark(spark, tables_dir, pipeline)
    layout, end = store.mart_layout(marts_dir), start + dt.timedelta(days=days)
    for _ in range(attempts):
        dates, rows = inc.slice_update(read_orders(spark, tables_dir), read_lines(spark, tables_dir), start, end, lookback_days)
        store.replace_dates(spark, layout["fact_sales_daily"], rows, dates)
    record_success(spark, layout, pipeline, end, end)
    return store.read(spark, layout["fact_sales_daily"])


def incremental_sales_daily_lookback(spark: SparkSession, tables_dir: str, lookback_days: int = 30) -> DataFrame:
    """As the incremental refresh, re-reading a trailing lookback to catch late arrivals."""
    return incremental_sales_daily(spark, tables_dir, lookback_days=lookback_days)


def incremental_mart_refresh(
    spark: SparkSession, tables_dir: str, pipeline: str = INCREMENTAL_PIPELINE, days: int = SLICE_DAYS, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Refresh marts by their next slice and return the recommendation run of its end.

    The marts are first loaded as of the watermark; on marts that exist already, call
    ``plans.incremental.refresh_next_slice`` itself, run after run."""
    marts_dir, _ = _marts_at_watermark(spark, tables_dir, pipeline)
    outcome = inc.refresh_next_slice(spark, read_orders(spark, tables_dir), read_lines(spark, tables_dir), marts_dir, pipeline, days, policy=policy)
    return rec.recommendation_from_fact(store.read(spark, store.mart_layout(marts_dir)["fact_sales_daily"]), policy, outcome.run_ts)


def incremental_refresh_catch_up(
    spark: SparkSession, tables_dir: str, pipeline: str = INCREMENTAL_PIPELINE, days: int = SLICE_DAYS, runs: int = 13, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The recommendation mart after marts that lie some weeks behind have caught up, each run
    going on where the last one ended."""
    marts_dir, start = _marts_at_watermark(spark, tables_dir, pipeline)
    history, until = scratch_dir(spark, "order-history"), start + runs * dt.timedelta(days=days)
    write_order_history(read_orders(spark, tables_dir), read_lines(spark, tables_dir), history, start.date(), until.date())
    inc.catch_up(spark, history, marts_dir, pipeline, until, days, policy=policy)
    return store.read(spark, store.mart_layout(marts_dir)["restock_recommendation"])


def pending_since_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pipeline: valid orders and units purchased after its watermark."""
    return inc.pending_since_watermark(valid_sales_lines(spark, tables_dir), read_watermarks(spark, tables_dir))


# The product's pipelines and the watermark a new one starts from.
PIPELINES = ("restock_hourly", "sales_daily_incremental", "category_sales_daily")


def watermark_seed(
    spark: SparkSession,
    tables_dir: str,
    pipelines=PIPELINES,
    initial: dt.datetime = INITIAL_WATERMARK,
    now: dt.datetime = dt.datetime(2026, 1, 17, 3, 10, 0),
) -> DataFrame:
    """Add a starting watermark for every pipeline that has none (twice: a rerun changes nothing)."""
    table = store.mart_layout(scratch_dir(spark, "marts"))["etl_metadata"]
    store.record(spark, table, read_watermarks(spark, tables_dir))
    seeds = spark.createDataFrame([(p, initial, now) for p in pipelines], ETL_WATERMARKS)
    for _ in range(2):
        store.record(spark, table, insert_if_absent(store.read(spark, table), seeds, ["pipeline_name"]))
    return store.read(spark, table)


def apply_run_outcomes(spark: SparkSession, table: store.KeyedTable, outcomes: DataFrame, now: dt.datetime) -> None:
    """Advance the watermark table from run outcomes (``pipeline_name, succeeded,
    slice_end``): failed runs are ignored, no watermark moves backwards, unknown
    pipelines are added, and ``updated_at`` moves only where the watermark did."""
    store.record(spark, table, advance_watermarks(store.read(spark, table), outcomes, ntz_literal(now)))
