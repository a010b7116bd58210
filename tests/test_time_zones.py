"""Results do not depend on the session time zone: purchase text is UTC and
watermarks are zoneless UTC values."""

from __future__ import annotations

import pytest

from replenish.jobs import core, core_sql, incremental, incremental_sql, ingest, ingest_sql
from tests.compare import assert_same

CASES = [
    (core.valid_sales_lines, core_sql.VALID_SALES_LINES_SQL),
    (core.restock_recommendation, core_sql.RESTOCK_RECOMMENDATION_SQL),
    (incremental.pending_since_watermark, incremental_sql.PENDING_SINCE_WATERMARK_SQL),
    (incremental.orders_watermark_slice, incremental_sql.ORDERS_WATERMARK_SLICE_SQL),
    (ingest.late_arrivals_report, ingest_sql.LATE_ARRIVALS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_far_from_utc_session(spark, sf01, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert assert_same(job(spark, sf01), sf01, sql) > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
