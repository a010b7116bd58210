"""Streaming jobs equal their batch counterparts."""

from __future__ import annotations

import pytest

from replenish.jobs import core_sql, ingest_sql, marts_sql
from replenish.streaming import jobs as streams
from tests.compare import assert_same

CASES = [
    ("streaming_sales_daily", streams.streaming_sales_daily, core_sql.SALES_DAILY_FACT_SQL),
    ("streaming_lines_ingest", streams.streaming_lines_ingest, ingest_sql.ORDER_LINES_INGEST_SQL),
    ("streaming_orders_current_state", streams.streaming_orders_current_state, ingest_sql.ORDERS_CURRENT_STATE_SQL),
    ("streaming_mart_refresh", streams.streaming_mart_refresh, marts_sql.HOURLY_MART_REFRESH_SQL),
    ("message_bus_sales_ingest", streams.message_bus_sales_ingest, ingest_sql.MESSAGE_BUS_SALES_INGEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_duckdb(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables_dir), tables_dir, sql) > 0
