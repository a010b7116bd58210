"""Report jobs against their DuckDB statements, and laws of the approximate ones."""

from __future__ import annotations

import math

import pytest

from replenish.jobs import reports, reports_sql
from tests.compare import assert_same, duckdb_rows

CASES = [
    ("restock_kpis", reports.restock_kpis, reports_sql.RESTOCK_KPIS_SQL),
    ("status_distribution", reports.status_distribution, reports_sql.STATUS_DISTRIBUTION_SQL),
    ("restock_priority_list", reports.restock_priority_list, reports_sql.RESTOCK_PRIORITY_LIST_SQL),
    ("top_restock_products", reports.top_restock_products, reports_sql.TOP_RESTOCK_PRODUCTS_SQL),
    ("products_english_category", reports.products_english_category, reports_sql.PRODUCTS_ENGLISH_CATEGORY_SQL),
    ("category_daily_sales", reports.category_daily_sales, reports_sql.CATEGORY_DAILY_SALES_SQL),
    ("restock_by_category", reports.restock_by_category, reports_sql.RESTOCK_BY_CATEGORY_SQL),
    ("unsold_products", reports.unsold_products, reports_sql.UNSOLD_PRODUCTS_SQL),
    ("policy_scenarios_recommendation", reports.policy_scenarios_recommendation, reports_sql.POLICY_SCENARIOS_RECOMMENDATION_SQL),
    ("policy_scenario_kpis", reports.policy_scenario_kpis, reports_sql.POLICY_SCENARIO_KPIS_SQL),
    ("recommendation_run_diff", reports.recommendation_run_diff, reports_sql.RECOMMENDATION_RUN_DIFF_SQL),
    ("daily_rolling_demand", reports.daily_rolling_demand, reports_sql.DAILY_ROLLING_DEMAND_SQL),
    ("daily_stock_trajectory", reports.daily_stock_trajectory, reports_sql.DAILY_STOCK_TRAJECTORY_SQL),
    ("stockout_dates", reports.stockout_dates, reports_sql.STOCKOUT_DATES_SQL),
    ("restock_budget", reports.restock_budget, reports_sql.RESTOCK_BUDGET_SQL),
    ("category_stock_cover", reports.category_stock_cover, reports_sql.CATEGORY_STOCK_COVER_SQL),
    (
        "restock_recommendation_per_category_policy",
        reports.restock_recommendation_per_category_policy,
        reports_sql.RESTOCK_RECOMMENDATION_PER_CATEGORY_POLICY_SQL,
    ),
    ("product_abc_classes", reports.product_abc_classes, reports_sql.PRODUCT_ABC_CLASSES_SQL),
    ("purchase_orders_by_seller", reports.purchase_orders_by_seller, reports_sql.PURCHASE_ORDERS_BY_SELLER_SQL),
    ("reorder_point_sensitivity", reports.reorder_point_sensitivity, reports_sql.REORDER_POINT_SENSITIVITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_duckdb(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables_dir), tables_dir, sql) >= 0


def test_priority_list_is_a_permutation(spark, sf01):
    rows = reports.restock_priority_list(spark, sf01).select("priority").collect()
    assert sorted(r[0] for r in rows) == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_demand_percentiles_within_rank_tolerance(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r["category_english"]: r for r in reports.demand_percentiles_by_category(spark, tables_dir).collect()}
    sql = f"""
        SELECT c.category_english, list(r.avg_daily_sales_30d ORDER BY r.avg_daily_sales_30d) AS v
        FROM ({reports_sql.RECS}) r LEFT JOIN ({reports_sql.CATEGORIES}) c USING (product_id)
        WHERE r.avg_daily_sales_30d > 0 GROUP BY c.category_english
    """
    _, rows = duckdb_rows(tables_dir, sql)
    assert len(rows) == len(got)
    for cat, values in rows:
        row = got[cat]
        n = len(values)
        assert row["products"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        tol = max(1.0, 0.01 * n)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            positions = [i + 1 for i, v in enumerate(values) if math.isclose(v, row[name])]
            assert positions, (cat, name)
            assert min(abs(p - q * n) for p in positions) <= tol, (cat, name, positions, q * n)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_backtest_matches_duckdb(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = reports.recommendation_backtest_monthly(spark, tables_dir)
    assert assert_same(got, tables_dir, reports_sql.RECOMMENDATION_BACKTEST_MONTHLY_SQL) > 0
