"""DuckDB statements of what the watermark jobs compute, used to test them.

Watermarks are zoneless UTC values; raw arrival times are compared as UTC
wall-clock time.
"""

from __future__ import annotations

from replenish.jobs.core_sql import RECOMMENDATION_COLS, fact_sql, policy_rows_sql, purchase_ts_sql, valid_lines_sql

PIPELINE = "sales_daily_incremental"
BOUNDS = (
    f"SELECT last_watermark_ts AS s, last_watermark_ts + INTERVAL 7 DAY AS e "
    f"FROM etl_watermarks WHERE pipeline_name = '{PIPELINE}'"
)


def _at(table: str, bound: str) -> str:
    return f"(SELECT * FROM {table} WHERE timezone('UTC', ingested_at) <= (SELECT {bound} FROM ({BOUNDS})))"


def incremental_fact_sql(lookback_days: int) -> str:
    at_start = valid_lines_sql(_at("shop_orders", "s"), _at("order_lines", "s"))
    at_end = valid_lines_sql(_at("shop_orders", "e"), _at("order_lines", "e"))
    return f"""
    WITH b AS ({BOUNDS}),
    target AS (SELECT * FROM ({fact_sql(at_start)}) WHERE date IS NOT NULL AND date <= CAST((SELECT s FROM b) AS DATE)),
    vl AS ({at_end}),
    touched AS (
        SELECT DISTINCT sale_date AS date FROM vl
        WHERE purchase_ts > (SELECT s FROM b) - INTERVAL {lookback_days} DAY AND purchase_ts <= (SELECT e FROM b)),
    fresh AS ({fact_sql("SELECT * FROM vl WHERE purchase_ts <= (SELECT e FROM b) AND sale_date IN (SELECT date FROM touched)")})
    SELECT * FROM target WHERE date NOT IN (SELECT date FROM touched)
    UNION ALL SELECT * FROM fresh
    """


INCREMENTAL_SALES_DAILY_SQL = incremental_fact_sql(0)
INCREMENTAL_SALES_DAILY_LOOKBACK_SQL = incremental_fact_sql(30)

INCREMENTAL_MART_REFRESH_SQL = f"""
SELECT {RECOMMENDATION_COLS} FROM (
    {policy_rows_sql(INCREMENTAL_SALES_DAILY_SQL, "", run_ts_expr=f"(SELECT e FROM ({BOUNDS}))")})
"""

ORDERS_WATERMARK_SLICE_SQL = f"""
SELECT order_id, order_status, {purchase_ts_sql('order_purchase_timestamp')} AS purchase_ts,
       timezone('UTC', ingested_at) AS ingested_at
FROM (SELECT DISTINCT order_id, order_status, order_purchase_timestamp, ingested_at FROM shop_orders)
WHERE {purchase_ts_sql('order_purchase_timestamp')} > (SELECT s FROM ({BOUNDS}))
  AND {purchase_ts_sql('order_purchase_timestamp')} <= (SELECT e FROM ({BOUNDS}))
"""

PENDING_SINCE_WATERMARK_SQL = f"""
WITH po AS (
    SELECT order_id, min(purchase_ts) AS ts, count(*) AS units FROM ({valid_lines_sql()})
    WHERE purchase_ts IS NOT NULL GROUP BY order_id)
SELECT w.pipeline_name, w.last_watermark_ts, count(po.order_id) AS pending_orders,
       CAST(coalesce(sum(po.units), 0) AS BIGINT) AS pending_units, min(po.ts) AS oldest_pending_purchase
FROM etl_watermarks w LEFT JOIN po ON po.ts > w.last_watermark_ts
GROUP BY w.pipeline_name, w.last_watermark_ts
"""

WATERMARK_SEED_SQL = """
SELECT pipeline_name, last_watermark_ts, updated_at FROM etl_watermarks
UNION ALL
SELECT p, TIMESTAMP '2016-01-01 00:00:00', TIMESTAMP '2026-01-17 03:10:00'
FROM (VALUES ('restock_hourly'), ('sales_daily_incremental'), ('category_sales_daily')) v(p)
WHERE p NOT IN (SELECT pipeline_name FROM etl_watermarks)
"""
