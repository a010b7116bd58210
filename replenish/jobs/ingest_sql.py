"""DuckDB statements of what the ingest and monitoring jobs compute, used to test them."""

from __future__ import annotations

from replenish.jobs.core_sql import VALID, purchase_ts_sql

PTS = purchase_ts_sql("order_purchase_timestamp")

DISTINCT_ORDERS = "SELECT DISTINCT order_id, order_status, order_purchase_timestamp, ingested_at FROM shop_orders"

CURRENT_STATE = f"""
SELECT order_id, order_status, order_purchase_timestamp, ingested_at, first_ingested_at, versions FROM (
    SELECT order_id, order_status, order_purchase_timestamp, timezone('UTC', ingested_at) AS ingested_at,
           timezone('UTC', min(ingested_at) OVER (PARTITION BY order_id)) AS first_ingested_at,
           count(*) OVER (PARTITION BY order_id) AS versions,
           row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM ({DISTINCT_ORDERS})) WHERE rn = 1
"""

ORDERS_INGEST_SQL = f"""
SELECT order_id, order_status, order_purchase_timestamp, {PTS} AS purchase_ts, timezone('UTC', ingested_at) AS ingested_at,
       CASE WHEN order_purchase_timestamp IS NULL THEN 'purchase_time_missing'
            WHEN {PTS} IS NULL THEN 'purchase_time_invalid'
            WHEN order_status IS NULL THEN 'status_missing' END AS problem
FROM ({DISTINCT_ORDERS})
"""

ORDER_LINES_INGEST_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, timezone('UTC', ingested_at) AS ingested_at,
       CASE WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'order_missing'
            WHEN product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'product_missing' END AS problem
FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value, ingested_at FROM order_lines)
"""

ORDERS_CURRENT_STATE_SQL = CURRENT_STATE

RAW_QUALITY_REPORT_SQL = f"""
WITH o AS ({DISTINCT_ORDERS}),
l AS (SELECT DISTINCT order_id, order_item_id, product_id, price, freight_value FROM order_lines),
per_order AS (SELECT order_id, count(*) AS n FROM o GROUP BY order_id)
SELECT 'shop_orders' AS table_name, 'rows' AS check_name, (SELECT count(*) FROM shop_orders) AS row_count
UNION ALL SELECT 'shop_orders', 'repeated_rows', (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM o)
UNION ALL SELECT 'shop_orders', 'orders', (SELECT count(DISTINCT order_id) FROM shop_orders)
UNION ALL SELECT 'shop_orders', 'multi_version_orders', (SELECT count(*) FROM per_order WHERE n > 1)
UNION ALL SELECT 'shop_orders', 'null_status', (SELECT count(*) FROM o WHERE order_status IS NULL)
UNION ALL SELECT 'shop_orders', 'invalid_purchase_time', (SELECT count(*) FROM o WHERE order_purchase_timestamp IS NOT NULL AND {PTS} IS NULL)
UNION ALL SELECT 'shop_orders', 'null_purchase_time', (SELECT count(*) FROM o WHERE order_purchase_timestamp IS NULL)
UNION ALL SELECT 'order_lines', 'rows', (SELECT count(*) FROM order_lines)
UNION ALL SELECT 'order_lines', 'repeated_rows', (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM l)
UNION ALL SELECT 'order_lines', 'orphan_lines', (SELECT count(*) FROM l WHERE order_id NOT IN (SELECT order_id FROM shop_orders))
UNION ALL SELECT 'order_lines', 'unknown_product_lines', (SELECT count(*) FROM l WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
UNION ALL SELECT 'order_lines', 'null_price', (SELECT count(*) FROM l WHERE price IS NULL)
UNION ALL SELECT 'order_lines', 'null_freight', (SELECT count(*) FROM l WHERE freight_value IS NULL)
UNION ALL SELECT 'products', 'rows', (SELECT count(*) FROM products)
UNION ALL SELECT 'products', 'null_category', (SELECT count(*) FROM products WHERE product_category_name IS NULL)
UNION ALL SELECT 'products', 'untranslated_category', (SELECT count(*) FROM products WHERE product_category_name IS NOT NULL
    AND product_category_name NOT IN (SELECT product_category_name FROM category_translation))
"""

ORDER_STATUS_DAILY_SQL = f"""
SELECT CAST({PTS} AS DATE) AS purchase_date, order_status, count(*) AS orders,
       coalesce(order_status IN {VALID}, false) AS is_valid
FROM ({CURRENT_STATE}) WHERE {PTS} IS NOT NULL
GROUP BY ALL
"""

LATE_ARRIVALS_REPORT_SQL = f"""
WITH c AS (
    SELECT CAST({PTS} AS DATE) AS purchase_date,
           CAST(epoch_us(first_ingested_at) - epoch_us({PTS}) AS DOUBLE) / 3600000000.0 AS lag
    FROM ({CURRENT_STATE}) WHERE {PTS} IS NOT NULL)
SELECT purchase_date, count(*) AS orders, count(*) FILTER (WHERE lag > 24.0) AS late_orders, max(lag) AS max_lag_hours,
       CAST(CASE WHEN max(lag) > 0 THEN ceil(max(lag) / 24.0) ELSE 0 END AS BIGINT) AS lookback_days
FROM c GROUP BY purchase_date
"""

MESSAGE_BUS_SALES_INGEST_SQL = """
SELECT DISTINCT order_id, order_item_id, product_id, seller_id, timezone('UTC', shipping_limit_date) AS shipping_limit_date,
       price, freight_value, timezone('UTC', ingested_at) AS ingested_at
FROM order_lines
"""
