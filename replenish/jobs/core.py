"""Core jobs: from the raw order tables to the recommendation.

Every job takes a session and the directory holding the raw tables
(``<dir>/<table>.parquet``) and returns a DataFrame.  Keyword arguments carry
the documented defaults of the hourly job; pass others to change them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from replenish.functions.time import utc_instant
from replenish.plans import inventory as inv
from replenish.plans import recommend as rec
from replenish.plans import sales
from replenish.policy import DEFAULT_POLICY, Policy, as_utc
from replenish.sources.scratch import stage, write_table
from replenish.sources.tables import read_lines, read_orders

# Run time of the standard report, in UTC.
REPORT_RUN_TS = "2026-01-17 03:10:00"


def visibility_cutoff(visible):
    """A literal for 'data visible at' (UTC), or None for all data."""
    return None if visible is None else utc_instant(as_utc(visible))


def valid_sales_lines(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY, visible=None) -> DataFrame:
    """Order lines of currently valid orders, de-duplicated, with parsed purchase time."""
    return sales.sales_lines(read_orders(spark, tables_dir), read_lines(spark, tables_dir), policy, visibility_cutoff(visible))


def build_sales_daily_fact(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY, visible=None) -> DataFrame:
    """The plan of the daily fact (NULL-date rows included), not yet written."""
    return sales.sales_daily_fact(read_orders(spark, tables_dir), read_lines(spark, tables_dir), policy, visibility_cutoff(visible))


def sales_daily_fact(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Daily units, revenue and freight per product, written as a table and read back."""
    return write_table(build_sales_daily_fact(spark, tables_dir), "fact_sales_daily", out_path)


def staged_fact(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY, visible=None) -> DataFrame:
    """The daily fact, written once to scratch so later steps reuse it."""
    return stage(build_sales_daily_fact(spark, tables_dir, policy, visible), "fact")


def inventory_snapshot(spark: SparkSession, tables_dir: str, starting_stock: int = 100, out_path: str | None = None) -> DataFrame:
    """Estimated stock per product from all sales, stamped with the latest sale date,
    written as a table and read back."""
    policy = Policy(starting_stock=starting_stock)
    return write_table(inv.inventory_snapshot(staged_fact(spark, tables_dir, policy), policy), "inventory_snapshot", out_path)


def recommend_from_fact(fact: DataFrame, policy: Policy, run_ts, daily_safety: bool = False, keep_internal: bool = False):
    """Recommendation over one (already staged) fact, its snapshot taken from the same fact."""
    return rec.recommendation_from_fact(fact, policy, run_ts, daily_safety=daily_safety, keep_internal=keep_internal)


def restock_recommendation(
    spark: SparkSession,
    tables_dir: str,
    run_ts=REPORT_RUN_TS,
    policy: Policy = DEFAULT_POLICY,
    visible=None,
) -> DataFrame:
    """Per product: 30-day demand, safety stock, reorder point, cover, order quantity, status;
    written as a table and read back."""
    fact = staged_fact(spark, tables_dir, policy, visible)
    return write_table(recommend_from_fact(fact, policy, run_ts), "restock_recommendation")


def restock_recommendation_backdated(spark: SparkSession, tables_dir: str, run_ts="2023-03-31 12:00:00") -> DataFrame:
    """A past run time: the demand window moves back, stock still reflects every sale."""
    return restock_recommendation(spark, tables_dir, run_ts=run_ts)


def restock_recommendation_as_of(
    spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2023, 3, 31), policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """True as-of recommendation: stock and demand from sales dated up to ``as_of`` only."""
    fact = staged_fact(spark, tables_dir, policy)
    upto = sales.dated(fact).where(fact["date"] <= as_of)
    run_ts = dt.datetime.combine(as_of, dt.time(23, 0), tzinfo=dt.timezone.utc)
    return recommend_from_fact(upto, policy, run_ts)


def restock_recommendation_daily_safety(spark: SparkSession, tables_dir: str, run_ts=REPORT_RUN_TS) -> DataFrame:
    """The documented alternative safety stock: a share of one day's demand."""
    fact = staged_fact(spark, tables_dir)
    recs = recommend_from_fact(fact, DEFAULT_POLICY, run_ts, daily_safety=True)
    return recs.select(
        "product_id",
        "avg_daily_sales_30d",
        "safety_stock",
        "reorder_point",
        "current_stock",
        "stock_days_left",
        "recommended_order_qty",
        "status",
    )


def stock_status_by_cover(spark: SparkSession, tables_dir: str, run_ts=REPORT_RUN_TS) -> DataFrame:
    """The documented three-status rule (cover against lead time) beside the coded status."""
    fact = staged_fact(spark, tables_dir)
    recs = recommend_from_fact(fact, DEFAULT_POLICY, run_ts, keep_internal=True)
    return rec.with_cover_status(recs).select("product_id", "stock_days_left", "status", "cover_status")
