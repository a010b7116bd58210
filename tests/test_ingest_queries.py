"""Ingest and monitoring jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from replenish.jobs import ingest, ingest_sql
from tests.compare import assert_same

CASES = [
    ("orders_ingest", ingest.orders_ingest, ingest_sql.ORDERS_INGEST_SQL),
    ("order_lines_ingest", ingest.order_lines_ingest, ingest_sql.ORDER_LINES_INGEST_SQL),
    ("orders_current_state", ingest.orders_current_state, ingest_sql.ORDERS_CURRENT_STATE_SQL),
    ("raw_quality_report", ingest.raw_quality_report, ingest_sql.RAW_QUALITY_REPORT_SQL),
    ("order_status_daily", ingest.order_status_daily, ingest_sql.ORDER_STATUS_DAILY_SQL),
    ("late_arrivals_report", ingest.late_arrivals_report, ingest_sql.LATE_ARRIVALS_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_duckdb(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables_dir), tables_dir, sql) > 0
