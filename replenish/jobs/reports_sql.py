"""DuckDB statements of what the report jobs compute, used to test them."""

from __future__ import annotations

from replenish.jobs.core_sql import FACT, RECOMMENDATION_COLS, REPORT_RUN_TS, VALID_LINES, fact_sql, policy_rows_sql, valid_lines_sql

RECS = f"SELECT {RECOMMENDATION_COLS} FROM ({policy_rows_sql(FACT, REPORT_RUN_TS)})"

CATEGORIES = """
SELECT p.product_id, p.product_category_name,
       coalesce(t.product_category_name_english, p.product_category_name) AS category_english
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

PRIORITY_ORDER = "recommended_order_qty DESC, avg_daily_sales_30d DESC, product_id ASC"

RESTOCK_KPIS_SQL = f"""
SELECT run_date, count(*) AS products,
       count(*) FILTER (WHERE status = 'LOW_STOCK') AS low_stock_products,
       CAST(coalesce(sum(recommended_order_qty), 0) AS BIGINT) AS total_order_qty,
       round(100.0 * count(*) FILTER (WHERE recommended_order_qty > 0) / count(*), 2) AS restock_share_pct
FROM ({RECS}) GROUP BY run_date
"""

STATUS_DISTRIBUTION_SQL = f"""
SELECT run_date, status, count(*) AS products,
       round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY run_date), 2) AS share_pct
FROM ({RECS}) GROUP BY run_date, status
"""

RESTOCK_PRIORITY_LIST_SQL = f"""
SELECT row_number() OVER (ORDER BY {PRIORITY_ORDER}) AS priority, product_id, recommended_order_qty,
       avg_daily_sales_30d, current_stock, reorder_point, status
FROM ({RECS})
"""

TOP_RESTOCK_PRODUCTS_SQL = f"SELECT * FROM ({RESTOCK_PRIORITY_LIST_SQL}) WHERE priority <= 10"

PRODUCTS_ENGLISH_CATEGORY_SQL = CATEGORIES

CATEGORY_DAILY_SALES_SQL = f"""
SELECT f.date AS sale_date, c.category_english, CAST(sum(f.qty_sold) AS BIGINT) AS units,
       CAST(sum(f.revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(f.freight_total) AS DECIMAL(18,2)) AS freight_total
FROM ({FACT}) f LEFT JOIN ({CATEGORIES}) c USING (product_id)
WHERE f.date IS NOT NULL
GROUP BY f.date, c.category_english
"""

RESTOCK_BY_CATEGORY_SQL = f"""
WITH r AS (SELECT r.*, c.category_english FROM ({RECS}) r LEFT JOIN ({CATEGORIES}) c USING (product_id)),
g AS (SELECT category_english, status, count(*) AS products, CAST(sum(recommended_order_qty) AS BIGINT) AS total_order_qty
      FROM r GROUP BY category_english, status)
SELECT category_english, status, products, total_order_qty,
       round(100.0 * sum(CASE WHEN status = 'LOW_STOCK' THEN products ELSE 0 END) OVER (PARTITION BY category_english)
             / sum(products) OVER (PARTITION BY category_english), 2) AS low_stock_share_pct
FROM g
"""

UNSOLD_PRODUCTS_SQL = f"""
SELECT product_id, product_category_name FROM products
WHERE product_id NOT IN (SELECT DISTINCT product_id FROM ({VALID_LINES}))
"""

POLICY_SCENARIOS_RECOMMENDATION_SQL = f"""
WITH fact AS ({FACT}),
anchor AS (SELECT least(DATE '2026-01-17', max(date)) AS a FROM fact),
per AS (
    SELECT product_id, CAST(sum(qty_sold) AS BIGINT) AS cum,
           CAST(coalesce(sum(qty_sold) FILTER (WHERE date BETWEEN (SELECT a FROM anchor) - 29 AND (SELECT a FROM anchor)), 0) AS DOUBLE) / 30.0 AS d
    FROM fact GROUP BY product_id),
g AS (
    SELECT s.scenario_id, s.scenario_name, p.product_id, p.d,
           CAST(greatest(s.starting_stock - p.cum, 0) AS BIGINT) AS stock,
           s.lead_time_days AS lead, CAST(s.safety_factor AS DOUBLE) AS f, s.overstock_days AS od
    FROM per p, policy_scenarios s),
p1 AS (SELECT *, CAST(ceil(d * lead * f) AS BIGINT) AS ss, CASE WHEN d > 0 THEN CAST(stock AS DOUBLE) / d END AS dl FROM g),
p2 AS (SELECT *, CAST(ceil(d * lead + ss) AS BIGINT) AS rop FROM p1)
SELECT scenario_id, scenario_name, product_id, round(d, 4) AS avg_daily_sales_30d, stock AS current_stock,
       ss AS safety_stock, rop AS reorder_point, round(dl, 2) AS stock_days_left,
       CAST(greatest(rop - stock, 0) AS BIGINT) AS recommended_order_qty,
       CASE WHEN d <= 0 THEN 'NO_SALES' WHEN stock <= rop THEN 'LOW_STOCK' WHEN dl > od THEN 'OVERSTOCK' ELSE 'OK' END AS status
FROM p2
"""

POLICY_SCENARIO_KPIS_SQL = f"""
SELECT scenario_id, scenario_name,
       count(*) FILTER (WHERE status = 'NO_SALES') AS no_sales,
       count(*) FILTER (WHERE status = 'LOW_STOCK') AS low_stock,
       count(*) FILTER (WHERE status = 'OK') AS ok,
       count(*) FILTER (WHERE status = 'OVERSTOCK') AS overstock,
       CAST(sum(recommended_order_qty) AS BIGINT) AS total_order_qty,
       round(100.0 * count(*) FILTER (WHERE recommended_order_qty > 0) / count(*), 2) AS restock_share_pct
FROM ({POLICY_SCENARIOS_RECOMMENDATION_SQL}) GROUP BY scenario_id, scenario_name
"""

_BEFORE_FACT = fact_sql(
    valid_lines_sql(
        "(SELECT * FROM shop_orders WHERE ingested_at <= TIMESTAMPTZ '2023-06-20 00:00:00+00')",
        "(SELECT * FROM order_lines WHERE ingested_at <= TIMESTAMPTZ '2023-06-20 00:00:00+00')",
    )
)

RECOMMENDATION_RUN_DIFF_SQL = f"""
WITH b AS (SELECT product_id, status, recommended_order_qty FROM ({policy_rows_sql(_BEFORE_FACT, REPORT_RUN_TS)})),
a AS (SELECT product_id, status, recommended_order_qty FROM ({RECS}))
SELECT coalesce(b.product_id, a.product_id) AS product_id, b.status AS status_before, a.status AS status_after,
       b.recommended_order_qty AS qty_before, a.recommended_order_qty AS qty_after
FROM b FULL OUTER JOIN a ON a.product_id = b.product_id
WHERE b.product_id IS NULL OR a.product_id IS NULL
   OR b.status IS DISTINCT FROM a.status OR b.recommended_order_qty IS DISTINCT FROM a.recommended_order_qty
"""

DAILY_ROLLING_DEMAND_SQL = f"""
SELECT date, product_id, units_30d, round(CAST(units_30d AS DOUBLE) / 30.0, 4) AS avg_daily_sales_30d, days_with_sales
FROM (
    SELECT date, product_id,
           CAST(sum(qty_sold) OVER w AS BIGINT) AS units_30d,
           CAST(count(*) OVER w AS BIGINT) AS days_with_sales
    FROM ({FACT}) WHERE date IS NOT NULL
    WINDOW w AS (PARTITION BY product_id ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW))
"""

DAILY_STOCK_TRAJECTORY_SQL = f"""
SELECT date, product_id, qty_sold, cum AS cumulative_qty_sold, CAST(greatest(100 - cum, 0) AS BIGINT) AS current_stock
FROM (
    SELECT date, product_id, qty_sold,
           CAST(sum(qty_sold) OVER (PARTITION BY product_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum
    FROM ({FACT}) WHERE date IS NOT NULL)
"""

STOCKOUT_DATES_SQL = f"""
SELECT product_id, min(date) AS first_sale_date, min(date) FILTER (WHERE current_stock = 0) AS stockout_date,
       CAST(date_diff('day', min(date), min(date) FILTER (WHERE current_stock = 0)) AS INTEGER) AS days_to_stockout,
       max(cumulative_qty_sold) AS total_units
FROM ({DAILY_STOCK_TRAJECTORY_SQL}) GROUP BY product_id
"""

RECOMMENDATION_BACKTEST_MONTHLY_SQL = f"""
WITH fact AS (SELECT * FROM ({FACT}) WHERE date IS NOT NULL),
months AS (SELECT CAST(last_day(m) AS DATE) AS m FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2023-06-01', INTERVAL 1 MONTH) t(m)),
lat AS (SELECT m, (SELECT max(date) FROM fact WHERE date <= months.m) AS a FROM months),
per AS (
    SELECT l.m, f.product_id, CAST(sum(f.qty_sold) AS BIGINT) AS cum,
           CAST(coalesce(sum(f.qty_sold) FILTER (WHERE f.date BETWEEN l.a - 29 AND l.a), 0) AS DOUBLE) / 30.0 AS d
    FROM lat l JOIN fact f ON f.date <= l.m GROUP BY l.m, f.product_id),
nxt AS (
    SELECT m.m, f.product_id, CAST(sum(f.qty_sold) AS BIGINT) AS n
    FROM months m JOIN fact f ON f.date BETWEEN m.m + 1 AND m.m + 30 GROUP BY m.m, f.product_id),
base AS (SELECT p.m, p.product_id, p.d, CAST(greatest(100 - p.cum, 0) AS BIGINT) AS stock, coalesce(nxt.n, 0) AS n
         FROM per p LEFT JOIN nxt ON nxt.m = p.m AND nxt.product_id = p.product_id),
p1 AS (SELECT *, CAST(ceil(d * 7 * 0.3::DOUBLE) AS BIGINT) AS ss, CASE WHEN d > 0 THEN CAST(stock AS DOUBLE) / d END AS dl FROM base),
p2 AS (SELECT *, CAST(ceil(d * 7 + ss) AS BIGINT) AS rop FROM p1)
SELECT m AS as_of_date, product_id, round(d, 4) AS avg_daily_sales_30d, stock AS current_stock, rop AS reorder_point,
       CAST(greatest(rop - stock, 0) AS BIGINT) AS recommended_order_qty,
       CASE WHEN d <= 0 THEN 'NO_SALES' WHEN stock <= rop THEN 'LOW_STOCK' WHEN dl > 60 THEN 'OVERSTOCK' ELSE 'OK' END AS status,
       CAST(n AS BIGINT) AS next_30d_units, n > stock AS would_run_out
FROM p2
"""

RESTOCK_BUDGET_SQL = f"""
WITH fact AS ({FACT}),
anchor AS (SELECT least(DATE '2026-01-17', max(date)) AS a FROM fact),
w AS (
    SELECT product_id, sum(qty_sold) AS u, CAST(sum(revenue) * 100 AS HUGEINT) AS cents
    FROM fact, anchor WHERE fact.date BETWEEN anchor.a - 29 AND anchor.a GROUP BY product_id),
p AS (
    SELECT r.product_id, r.recommended_order_qty, r.status,
           CASE WHEN w.u > 0 AND w.cents IS NOT NULL
                THEN CAST((2 * w.cents + w.u) // (2 * w.u) AS DECIMAL(18,0)) / 100 END AS price_exact
    FROM ({RECS}) r LEFT JOIN w USING (product_id))
SELECT product_id, recommended_order_qty, status, CAST(price_exact AS DECIMAL(18,2)) AS avg_unit_price_30d,
       CAST(recommended_order_qty * CAST(price_exact AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS order_value
FROM p
"""

CATEGORY_STOCK_COVER_SQL = f"""
WITH r AS (SELECT product_id, current_stock, d FROM ({policy_rows_sql(FACT, REPORT_RUN_TS)})),
g AS (
    SELECT c.category_english, count(*) AS products, CAST(sum(r.current_stock) AS BIGINT) AS current_stock,
           CAST(round(sum(r.d * 30)) AS BIGINT) AS units_30d
    FROM r LEFT JOIN ({CATEGORIES}) c USING (product_id) GROUP BY c.category_english)
SELECT category_english, products, current_stock, units_30d,
       round(CAST(units_30d AS DOUBLE) / 30.0, 4) AS avg_daily_sales_30d,
       round(CASE WHEN units_30d > 0 THEN CAST(current_stock AS DOUBLE) / (CAST(units_30d AS DOUBLE) / 30.0) END, 2) AS cover_days
FROM g
"""

# Units sold and estimated stock of each product, with its demand a day.
_PRODUCT_DEMAND = f"SELECT product_id, d, current_stock AS stock FROM ({policy_rows_sql(FACT, REPORT_RUN_TS)})"

RESTOCK_RECOMMENDATION_PER_CATEGORY_POLICY_SQL = f"""
WITH own AS (
    SELECT r.product_id, r.d, r.stock, p.product_category_name, coalesce(c.lead_time_days, 7) AS l,
           coalesce(CAST(c.safety_factor AS DOUBLE), 0.3::DOUBLE) AS f
    FROM ({_PRODUCT_DEMAND}) r LEFT JOIN products p USING (product_id)
    LEFT JOIN category_policies c ON c.product_category_name = p.product_category_name),
s AS (SELECT *, CAST(ceil(d * l * f) AS BIGINT) AS ss FROM own),
t AS (SELECT *, CAST(ceil(d * l + ss) AS BIGINT) AS rop, CASE WHEN d > 0 THEN CAST(stock AS DOUBLE) / d END AS dl FROM s)
SELECT product_id, product_category_name, round(d, 4) AS avg_daily_sales_30d, l AS lead_time_days, f AS safety_factor,
       ss AS safety_stock, rop AS reorder_point, stock AS current_stock, round(dl, 2) AS stock_days_left,
       greatest(rop - stock, 0) AS recommended_order_qty,
       CASE WHEN d <= 0 THEN 'NO_SALES' WHEN stock <= rop THEN 'LOW_STOCK' WHEN dl > 60 THEN 'OVERSTOCK' ELSE 'OK' END AS status
FROM t
"""

REORDER_POINT_SENSITIVITY_SQL = f"""
WITH g AS (SELECT CAST(i / 10.0 AS DECIMAL(5,2)) AS safety_factor FROM range(11) r(i)),
s AS (SELECT *, CAST(ceil(d * 7 * CAST(safety_factor AS DOUBLE)) AS BIGINT) AS ss FROM ({_PRODUCT_DEMAND}), g),
t AS (SELECT *, CAST(ceil(d * 7 + ss) AS BIGINT) AS rop, greatest(CAST(ceil(d * 7 + ss) AS BIGINT) - stock, 0) AS qty FROM s)
SELECT product_id, safety_factor, ss AS safety_stock, rop AS reorder_point, qty AS recommended_order_qty,
       qty - max(qty) FILTER (WHERE safety_factor = 0.30) OVER (PARTITION BY product_id) AS qty_change,
       CASE WHEN d <= 0 THEN 'NO_SALES' WHEN stock <= rop THEN 'LOW_STOCK'
            WHEN CAST(stock AS DOUBLE) / d > 60 THEN 'OVERSTOCK' ELSE 'OK' END AS status
FROM t
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH fact AS ({FACT}),
earned AS (
    SELECT product_id, coalesce(sum(revenue), 0) AS revenue FROM fact
    WHERE date > (SELECT max(date) FROM fact) - 365 GROUP BY product_id),
cents AS (
    SELECT product_id, revenue, row_number() OVER w AS revenue_rank, CAST(sum(revenue) OVER w * 100 AS HUGEINT) AS upto,
           CAST(revenue * 100 AS HUGEINT) AS own, CAST(sum(revenue) OVER () * 100 AS HUGEINT) AS total
    FROM earned WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, CAST(revenue AS DECIMAL(18,2)) AS revenue, revenue_rank,
       CASE WHEN total > 0 THEN CAST(((upto * 20000 + total) // (2 * total)) / 100.0 AS DECIMAL(5,2)) END AS cumulative_share_pct,
       CASE WHEN (upto - own) * 100 < total * 80 THEN 'A' WHEN (upto - own) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM cents
"""

PURCHASE_ORDERS_BY_SELLER_SQL = f"""
WITH sold AS (
    SELECT v.product_id, u.seller_id, count(*) AS units, max(v.purchase_ts) AS last_sold_at
    FROM ({VALID_LINES}) v JOIN (SELECT DISTINCT order_id, order_item_id, seller_id FROM order_lines) u USING (order_id, order_item_id)
    GROUP BY ALL),
main AS (
    SELECT product_id, seller_id FROM sold
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY units DESC, last_sold_at DESC NULLS LAST, seller_id) = 1)
SELECT seller_id, row_number() OVER (PARTITION BY seller_id ORDER BY recommended_order_qty DESC, product_id) AS line_no, product_id,
       recommended_order_qty AS order_qty, count(*) OVER s AS order_products, CAST(sum(recommended_order_qty) OVER s AS BIGINT) AS order_units
FROM ({RECS}) JOIN main USING (product_id) WHERE recommended_order_qty > 0 WINDOW s AS (PARTITION BY seller_id)
"""
