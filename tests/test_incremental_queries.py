"""Watermark jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from replenish.jobs import incremental, incremental_sql
from tests.compare import assert_same

CASES = [
    ("incremental_sales_daily", incremental.incremental_sales_daily, incremental_sql.INCREMENTAL_SALES_DAILY_SQL),
    ("incremental_sales_daily_lookback", incremental.incremental_sales_daily_lookback, incremental_sql.INCREMENTAL_SALES_DAILY_LOOKBACK_SQL),
    ("incremental_mart_refresh", incremental.incremental_mart_refresh, incremental_sql.INCREMENTAL_MART_REFRESH_SQL),
    ("orders_watermark_slice", incremental.orders_watermark_slice, incremental_sql.ORDERS_WATERMARK_SLICE_SQL),
    ("pending_since_watermark", incremental.pending_since_watermark, incremental_sql.PENDING_SINCE_WATERMARK_SQL),
    ("watermark_seed", incremental.watermark_seed, incremental_sql.WATERMARK_SEED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_duckdb(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables_dir), tables_dir, sql) > 0


def test_retried_slice_changes_nothing(spark, sf01):
    once = incremental.incremental_sales_daily(spark, sf01, attempts=1)
    twice = incremental.incremental_sales_daily(spark, sf01, attempts=2)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
