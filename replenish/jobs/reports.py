"""Report jobs: KPIs, rankings, categories, scenarios and histories.

Each job reads the raw tables from ``tables_dir`` and runs the core
recommendation at the documented defaults (run time 2026-01-17 03:10:00 UTC)
unless told otherwise.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from replenish.jobs.core import REPORT_RUN_TS, build_sales_daily_fact, recommend_from_fact, staged_fact, valid_sales_lines
from replenish.operators.aggregates import latest_sale_date
from replenish.plans import history, purchasing, reports
from replenish.plans.forecast import demand_forecast
from replenish.plans.recommend import category_policy_recommendation, demand_window, safety_factor_sensitivity, scenario_recommendations
from replenish.plans.simulation import simulate_scenarios, tune_categories
from replenish.policy import DEFAULT_POLICY
from replenish.sources.scratch import stage, write_table
from replenish.sources.tables import read_category_policies, read_lines, read_orders, read_products, read_scenarios, read_translation

# Safety factors from 0 to 1.
TENTHS = [Decimal(step) / 10 for step in range(11)]


def _recs(spark: SparkSession, tables_dir: str, run_ts=REPORT_RUN_TS, visible=None) -> DataFrame:
    return recommend_from_fact(staged_fact(spark, tables_dir, visible=visible), DEFAULT_POLICY, run_ts)


def _categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.english_category(read_products(spark, tables_dir), read_translation(spark, tables_dir))


def restock_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of one run: low-stock products, units to order, restock share."""
    return reports.restock_kpis(_recs(spark, tables_dir)).select(
        "run_date", "products", "low_stock_products", "total_order_qty", "restock_share_pct"
    )


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and share per stock status of one run."""
    return reports.status_distribution(_recs(spark, tables_dir)).select("run_date", "status", "products", "share_pct")


def restock_priority_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All products ranked by order quantity, then demand, then id."""
    return reports.restock_priority_list(_recs(spark, tables_dir))


def top_restock_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest recommended order quantities."""
    return reports.top_restock_products(_recs(spark, tables_dir), k)


def products_english_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue product with its English category where a translation exists."""
    return _categories(spark, tables_dir)


def category_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units, revenue and freight per English category."""
    return reports.category_daily_sales(build_sales_daily_fact(spark, tables_dir), _categories(spark, tables_dir))


def restock_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and units to order per English category and status."""
    return reports.restock_by_category(_recs(spark, tables_dir), _categories(spark, tables_dir)).select(
        "category_english", "status", "products", "total_order_qty", "low_stock_share_pct"
    )


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products without any valid sale."""
    return reports.unsold_products(read_products(spark, tables_dir), valid_sales_lines(spark, tables_dir))


def demand_percentiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate spread of positive 30-day demand per category."""
    return reports.demand_percentiles_by_category(_recs(spark, tables_dir), _categories(spark, tables_dir))


def policy_scenarios_recommendation(spark: SparkSession, tables_dir: str, run_ts=REPORT_RUN_TS) -> DataFrame:
    """Every product under every stored policy scenario."""
    recs = scenario_recommendations(staged_fact(spark, tables_dir), read_scenarios(spark, tables_dir), run_ts)
    return recs.select(
        "scenario_id",
        "scenario_name",
        "product_id",
        "avg_daily_sales_30d",
        "current_stock",
        "safety_stock",
        "reorder_point",
        "stock_days_left",
        "recommended_order_qty",
        "status",
    )


def policy_scenario_kpis(spark: SparkSession, tables_dir: str, run_ts=REPORT_RUN_TS) -> DataFrame:
    """Status counts, units to order and restock share per policy scenario."""
    recs = policy_scenarios_recommendation(spark, tables_dir, run_ts)
    return reports.kpis_with_status_counts(recs, ["scenario_id", "scenario_name"]).select(
        "scenario_id", "scenario_name", "no_sales", "low_stock", "ok", "overstock", "total_order_qty", "restock_share_pct"
    )


def recommendation_run_diff(
    spark: SparkSession, tables_dir: str, before_visible="2023-06-20 00:00:00", run_ts=REPORT_RUN_TS
) -> DataFrame:
    """What changed between a run over data visible at ``before_visible`` and one over all data."""
    before = _recs(spark, tables_dir, run_ts, visible=before_visible)
    after = _recs(spark, tables_dir, run_ts)
    return reports.run_diff(before, after)


def daily_rolling_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 30-day demand per product as of each day it sold."""
    return history.daily_rolling_demand(build_sales_daily_fact(spark, tables_dir))


def daily_stock_trajectory(spark: SparkSession, tables_dir: str, starting_stock: int = 100) -> DataFrame:
    """Estimated stock after each day a product sold."""
    return history.daily_stock_trajectory(build_sales_daily_fact(spark, tables_dir), starting_stock)


def stockout_dates(spark: SparkSession, tables_dir: str, starting_stock: int = 100) -> DataFrame:
    """First stock-out day per product and how long it took."""
    return history.stockout_dates(daily_stock_trajectory(spark, tables_dir, starting_stock))


def recommendation_backtest_monthly(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2021, 1, 31), last: dt.date = dt.date(2023, 6, 30)
) -> DataFrame:
    """The policy replayed at every month end, beside the units sold in the next 30 days."""
    return history.recommendation_backtest(staged_fact(spark, tables_dir), first, last, DEFAULT_POLICY)


def restock_budget(spark: SparkSession, tables_dir: str, run_ts=REPORT_RUN_TS) -> DataFrame:
    """What the recommended orders cost at each product's trailing 30-day unit price."""
    fact = staged_fact(spark, tables_dir)
    _, _, start, anchor = demand_window(fact, run_ts, DEFAULT_POLICY.window_days)
    return reports.restock_budget(fact, recommend_from_fact(fact, DEFAULT_POLICY, run_ts), start, anchor)


def category_stock_cover(spark: SparkSession, tables_dir: str, run_ts=REPORT_RUN_TS) -> DataFrame:
    """Estimated stock, 30-day demand and days of cover per English category."""
    fact = staged_fact(spark, tables_dir)
    recs = recommend_from_fact(fact, DEFAULT_POLICY, run_ts, keep_internal=True)
    return reports.category_stock_cover(recs, _categories(spark, tables_dir), DEFAULT_POLICY.window_days)


def demand_forecast_30d(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2023, 5, 31)) -> DataFrame:
    """Each product's units forecast for the 30 days after ``cutoff``, beside what was sold."""
    return demand_forecast(staged_fact(spark, tables_dir), cutoff)


def restock_recommendation_per_category_policy(spark: SparkSession, tables_dir: str, run_ts=REPORT_RUN_TS) -> DataFrame:
    """Recommendations with the lead time and safety factor of each product's category."""
    products, policies = read_products(spark, tables_dir), read_category_policies(spark, tables_dir)
    return category_policy_recommendation(staged_fact(spark, tables_dir), products, policies, DEFAULT_POLICY, run_ts)


def reorder_point_sensitivity(spark: SparkSession, tables_dir: str, run_ts=REPORT_RUN_TS) -> DataFrame:
    """Thresholds and orders of every product for safety factors from 0 to 1 in tenths."""
    return safety_factor_sensitivity(staged_fact(spark, tables_dir), TENTHS, DEFAULT_POLICY, run_ts)


def product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products classed by their share of the past year's revenue."""
    fact = staged_fact(spark, tables_dir)
    return reports.abc_classes(fact, latest_sale_date(fact))


def purchase_orders_by_seller(spark: SparkSession, tables_dir: str, run_ts=REPORT_RUN_TS) -> DataFrame:
    """The recommended orders, as one purchase order per seller."""
    sales = stage(purchasing.seller_daily_sales(read_orders(spark, tables_dir), read_lines(spark, tables_dir)), "seller-sales")
    return purchasing.purchase_orders(recommend_from_fact(sales, DEFAULT_POLICY, run_ts), purchasing.main_sellers(sales))


def replenishment_simulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost sales, orders and stock of every product, had each stored policy been followed."""
    return simulate_scenarios(staged_fact(spark, tables_dir), read_scenarios(spark, tables_dir))


def category_policy_tuning(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Each category's safety factor chosen from simulated history, written as a table of category policies."""
    products, policies = read_products(spark, tables_dir), read_category_policies(spark, tables_dir)
    tuned = write_table(tune_categories(staged_fact(spark, tables_dir), products, policies, TENTHS), "category_policies", out_path)
    return tuned.select(
        "product_category_name", "products", "demand_units", "safety_factor", "lost_units", "target_met"
    )
