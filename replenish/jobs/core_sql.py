"""DuckDB statements of what the core jobs compute, used to test them.

Each constant is a complete query over views named after the raw tables
(``shop_orders``, ``order_lines``, ...).  Arithmetic follows the jobs: doubles
evaluated left to right, decimals for money.  Timestamps are returned as
zoneless UTC values.
"""

from __future__ import annotations

VALID = "('delivered', 'shipped', 'invoiced', 'processing', 'approved')"

PURCHASE_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)


def purchase_ts_sql(column: str) -> str:
    return PURCHASE_TS.format(c=column)


def valid_lines_sql(orders: str = "shop_orders", lines: str = "order_lines") -> str:
    return f"""
    SELECT u.order_id, u.order_item_id, u.product_id, u.price, u.freight_value, c.order_status,
           {purchase_ts_sql('c.order_purchase_timestamp')} AS purchase_ts,
           CAST({purchase_ts_sql('c.order_purchase_timestamp')} AS DATE) AS sale_date
    FROM (SELECT DISTINCT order_id, order_item_id, product_id, price, freight_value FROM {lines}) u
    JOIN (
        SELECT order_id, order_status, order_purchase_timestamp FROM (
            SELECT order_id, order_status, order_purchase_timestamp,
                   row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
            FROM {orders}) WHERE rn = 1 AND order_status IN {VALID}
    ) c USING (order_id)
    """


def fact_sql(valid_lines: str) -> str:
    return f"""
    SELECT sale_date AS date, product_id, CAST(count(*) AS BIGINT) AS qty_sold,
           CAST(sum(price) AS DECIMAL(18,2)) AS revenue,
           CAST(sum(freight_value) AS DECIMAL(18,2)) AS freight_total
    FROM ({valid_lines}) GROUP BY sale_date, product_id
    """


def snapshot_sql(fact: str, starting_stock: int = 100) -> str:
    return f"""
    SELECT (SELECT max(date) FROM ({fact})) AS run_date, product_id,
           CAST({starting_stock} AS BIGINT) AS starting_stock,
           CAST(sum(qty_sold) AS BIGINT) AS cumulative_qty_sold,
           CAST(greatest({starting_stock} - sum(qty_sold), 0) AS BIGINT) AS current_stock
    FROM ({fact}) GROUP BY product_id
    """


def policy_rows_sql(
    fact: str,
    run_ts: str,
    starting_stock: int = 100,
    lead: int = 7,
    factor: float = 0.3,
    overstock: int = 60,
    window: int = 30,
    daily_safety: bool = False,
    run_ts_expr: str | None = None,
) -> str:
    """Recommendation rows with unrounded ``d`` and ``dl`` kept for further use.

    ``run_ts_expr`` replaces the literal run time with any SQL expression.
    """
    ts = run_ts_expr if run_ts_expr is not None else f"TIMESTAMP '{run_ts}'"
    safety = f"ceil(d * {factor}::DOUBLE)" if daily_safety else f"ceil(d * {lead} * {factor}::DOUBLE)"
    return f"""
    WITH fact AS ({fact}),
    anchor AS (SELECT least(CAST({ts} AS DATE), max(date)) AS a FROM fact),
    snap AS (SELECT product_id, CAST(sum(qty_sold) AS BIGINT) AS cum FROM fact GROUP BY product_id),
    dem AS (
        SELECT product_id, CAST(sum(qty_sold) AS BIGINT) AS units
        FROM fact, anchor WHERE fact.date BETWEEN anchor.a - {window - 1} AND anchor.a GROUP BY product_id),
    base AS (
        SELECT s.product_id, s.cum, CAST(greatest({starting_stock} - s.cum, 0) AS BIGINT) AS stock,
               CAST(coalesce(dem.units, 0) AS DOUBLE) / {window}.0 AS d
        FROM snap s LEFT JOIN dem USING (product_id)),
    p1 AS (SELECT *, CAST({safety} AS BIGINT) AS ss,
                  CASE WHEN d > 0 THEN CAST(stock AS DOUBLE) / d END AS dl FROM base),
    p2 AS (SELECT *, CAST(ceil(d * {lead} + ss) AS BIGINT) AS rop FROM p1)
    SELECT {ts} AS run_ts, CAST({ts} AS DATE) AS run_date, product_id,
           round(d, 4) AS avg_daily_sales_30d, CAST({lead} AS INTEGER) AS lead_time_days,
           CAST({factor} AS DOUBLE) AS safety_factor, ss AS safety_stock, rop AS reorder_point,
           stock AS current_stock, round(dl, 2) AS stock_days_left,
           CAST(greatest(rop - stock, 0) AS BIGINT) AS recommended_order_qty,
           CASE WHEN d <= 0 THEN 'NO_SALES' WHEN stock <= rop THEN 'LOW_STOCK'
                WHEN dl > {overstock} THEN 'OVERSTOCK' ELSE 'OK' END AS status,
           CAST({starting_stock} AS BIGINT) AS starting_stock, cum AS cumulative_qty_sold,
           d, dl
    FROM p2
    """


RECOMMENDATION_COLS = (
    "run_ts, run_date, product_id, avg_daily_sales_30d, lead_time_days, safety_factor, safety_stock, "
    "reorder_point, current_stock, stock_days_left, recommended_order_qty, status, starting_stock, "
    "cumulative_qty_sold"
)


def recommendation_sql(fact: str, run_ts: str, **params) -> str:
    return f"SELECT {RECOMMENDATION_COLS} FROM ({policy_rows_sql(fact, run_ts, **params)})"


VALID_LINES = valid_lines_sql()
FACT = fact_sql(VALID_LINES)
REPORT_RUN_TS = "2026-01-17 03:10:00"

VALID_SALES_LINES_SQL = VALID_LINES
SALES_DAILY_FACT_SQL = FACT
INVENTORY_SNAPSHOT_SQL = snapshot_sql(FACT)
RESTOCK_RECOMMENDATION_SQL = recommendation_sql(FACT, REPORT_RUN_TS)
RESTOCK_RECOMMENDATION_BACKDATED_SQL = recommendation_sql(FACT, "2023-03-31 12:00:00")
RESTOCK_RECOMMENDATION_AS_OF_SQL = recommendation_sql(
    f"SELECT * FROM ({FACT}) WHERE date IS NOT NULL AND date <= DATE '2023-03-31'", "2023-03-31 23:00:00"
)
RESTOCK_RECOMMENDATION_DAILY_SAFETY_SQL = f"""
SELECT product_id, avg_daily_sales_30d, safety_stock, reorder_point, current_stock, stock_days_left,
       recommended_order_qty, status
FROM ({policy_rows_sql(FACT, REPORT_RUN_TS, daily_safety=True)})
"""
STOCK_STATUS_BY_COVER_SQL = f"""
SELECT product_id, stock_days_left, status,
       CASE WHEN dl IS NOT NULL AND dl < 7 THEN 'LOW_STOCK'
            WHEN dl IS NOT NULL AND dl > 60 THEN 'OVERSTOCK' ELSE 'OK' END AS cover_status
FROM ({policy_rows_sql(FACT, REPORT_RUN_TS)})
"""

# The daily fact without sales of unknown date, as a mart holds it.
DATED_SALES_SQL = f"SELECT * FROM ({SALES_DAILY_FACT_SQL}) WHERE date IS NOT NULL"
