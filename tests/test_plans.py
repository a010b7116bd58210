"""Physical-plan checks: filters reach the scan, no Python UDFs, bounded top-k."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from replenish.jobs import core, reports
from replenish.operators.aggregates import window_units
from replenish.plans.reports import priority_order
from replenish.operators.ranking import top_k_per_group


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_demand_window_reaches_the_scan(spark, sf01, capsys):
    fact = core.staged_fact(spark, sf01)
    plan = _plan(window_units(fact, dt.date(2023, 6, 1), dt.date(2023, 6, 30)), capsys)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date,2023-06-01)" in plan


def test_raw_scans_read_only_needed_columns(spark, sf01, capsys):
    plan = _plan(core.sales_daily_fact(spark, sf01), capsys)
    assert "seller_id" not in plan and "shipping_limit_date" not in plan
    assert "order_delivered_customer_date" not in plan


def test_no_python_udfs_in_core_plans(spark, sf01, capsys):
    for df in (core.restock_recommendation(spark, sf01), reports.policy_scenarios_recommendation(spark, sf01)):
        plan = _plan(df, capsys)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, capsys):
    df = spark.range(10_000).select(
        (F.col("id") % 3).alias("run_date"),
        F.col("id").cast("string").alias("product_id"),
        (F.col("id") % 17).alias("recommended_order_qty"),
        (F.col("id") % 5).cast("double").alias("avg_daily_sales_30d"),
    )
    plan = _plan(top_k_per_group(df, ["run_date"], priority_order(), 10), capsys)
    assert "WindowGroupLimit" in plan
