"""Core jobs against their DuckDB statements on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from replenish.jobs import core, core_sql
from tests.compare import assert_same

CASES = [
    ("valid_sales_lines", core.valid_sales_lines, core_sql.VALID_SALES_LINES_SQL),
    ("sales_daily_fact", core.sales_daily_fact, core_sql.SALES_DAILY_FACT_SQL),
    ("inventory_snapshot", core.inventory_snapshot, core_sql.INVENTORY_SNAPSHOT_SQL),
    ("restock_recommendation", core.restock_recommendation, core_sql.RESTOCK_RECOMMENDATION_SQL),
    ("restock_recommendation_backdated", core.restock_recommendation_backdated, core_sql.RESTOCK_RECOMMENDATION_BACKDATED_SQL),
    ("restock_recommendation_as_of", core.restock_recommendation_as_of, core_sql.RESTOCK_RECOMMENDATION_AS_OF_SQL),
    ("restock_recommendation_daily_safety", core.restock_recommendation_daily_safety, core_sql.RESTOCK_RECOMMENDATION_DAILY_SAFETY_SQL),
    ("stock_status_by_cover", core.stock_status_by_cover, core_sql.STOCK_STATUS_BY_COVER_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_duckdb(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables_dir), tables_dir, sql) > 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_joined_and_fused_recommendations_agree(spark, request, folder):
    from replenish.plans import inventory as inv
    from replenish.plans import recommend as rec
    from tests.compare import normalise

    fact = core.staged_fact(spark, request.getfixturevalue(folder))
    for run_ts in ("2026-01-17 03:10:00", "2023-03-31 12:00:00"):
        joined = rec.restock_recommendation(fact, inv.inventory_snapshot(fact), run_ts=run_ts)
        fused = rec.recommendation_from_fact(fact, run_ts=run_ts)
        assert normalise(joined.collect()) == normalise(fused.collect())
