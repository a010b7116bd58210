"""Mart jobs against their DuckDB statements, plus audit and replay behaviour."""

from __future__ import annotations

import pytest

from replenish.jobs import marts, marts_sql
from tests.compare import assert_same

CASES = [
    ("hourly_mart_refresh", marts.hourly_mart_refresh, marts_sql.HOURLY_MART_REFRESH_SQL),
    ("recommendation_mart_conform", marts.recommendation_mart_conform, marts_sql.RECOMMENDATION_MART_CONFORM_SQL),
    ("mart_constraint_check", marts.mart_constraint_check, marts_sql.MART_CONSTRAINT_CHECK_SQL),
    ("sales_daily_upsert", marts.sales_daily_upsert, marts_sql.SALES_DAILY_UPSERT_SQL),
    ("inventory_snapshot_upsert", marts.inventory_snapshot_upsert, marts_sql.INVENTORY_SNAPSHOT_UPSERT_SQL),
    ("recommendation_upsert", marts.recommendation_upsert, marts_sql.RECOMMENDATION_UPSERT_SQL),
    ("restock_kpis_by_run_date", marts.restock_kpis_by_run_date, marts_sql.RESTOCK_KPIS_BY_RUN_DATE_SQL),
    ("top_restock_by_run_date", marts.top_restock_by_run_date, marts_sql.TOP_RESTOCK_BY_RUN_DATE_SQL),
    ("stale_sales_keys", marts.stale_sales_keys, marts_sql.STALE_SALES_KEYS_SQL),
    ("sales_daily_csv_export", marts.sales_daily_csv_export, marts_sql.SALES_DAILY_CSV_EXPORT_SQL),
    ("units_conservation_check", marts.units_conservation_check, marts_sql.UNITS_CONSERVATION_CHECK_SQL),
    ("mart_versioned_refresh", marts.mart_versioned_refresh, marts_sql.MART_VERSIONED_REFRESH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_duckdb(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables_dir), tables_dir, sql) >= 0


def test_run_audit_log_records_every_run(spark, sf01):
    rows = sorted(marts.run_audit_log(spark, sf01).collect(), key=lambda r: r["run_ts"])
    assert [r["status"] for r in rows] == ["SUCCESS", "SUCCESS", "SUCCESS", "FAILED"]
    assert {r["pipeline_name"] for r in rows} == {"restock_hourly"}
    assert rows[-1]["row_count"] is None
    assert all(r["row_count"] and r["row_count"] > 0 for r in rows[:3])


def test_rerun_of_the_refresh_changes_nothing(spark, sf01):
    once = marts.hourly_mart_refresh(spark, sf01, runs=1)
    twice = marts.hourly_mart_refresh(spark, sf01, runs=2)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_failed_run_writes_no_mart_rows_but_is_audited(spark, sf01):
    from replenish.sources import marts as store
    from replenish.sources.scratch import scratch_dir

    marts_dir = scratch_dir(spark, "test-marts")
    with pytest.raises(ValueError, match="no dated sales"):
        marts._run(spark, sf01, marts_dir, "2026-01-18 04:10:00", "2020-12-31 00:00:00")
    layout = store.mart_layout(marts_dir)
    for name in ("fact_sales_daily", "inventory_snapshot", "restock_recommendation", "quarantined_lines"):
        assert store.read(spark, layout[name]).count() == 0, name
    audit = store.read(spark, layout["run_audit"]).collect()
    assert [(r["status"], r["row_count"]) for r in audit] == [("FAILED", None)]
    marks = {r["pipeline_name"]: r["last_watermark_ts"] for r in store.read(spark, layout["etl_metadata"]).collect()}
    assert marks["restock_hourly"].year == 2016
