"""DuckDB statements of what the mart jobs compute, used to test them."""

from __future__ import annotations

from replenish.jobs.core_sql import FACT, REPORT_RUN_TS, VALID, fact_sql, purchase_ts_sql, recommendation_sql, snapshot_sql, valid_lines_sql


def _visible(t: str | None) -> tuple[str, str]:
    if t is None:
        return "shop_orders", "order_lines"
    cond = f"ingested_at <= TIMESTAMPTZ '{t}+00'"
    return f"(SELECT * FROM shop_orders WHERE {cond})", f"(SELECT * FROM order_lines WHERE {cond})"


def fact_visible(t: str | None) -> str:
    return fact_sql(valid_lines_sql(*_visible(t)))


def conform_sql(recs: str) -> str:
    return f"""
    SELECT CAST(run_ts AS DATE) AS run_date, product_id, CAST(avg_daily_sales_30d AS DECIMAL(18,4)) AS avg_daily_sales_30d,
           lead_time_days, CAST(safety_factor AS DECIMAL(5,2)) AS safety_factor, safety_stock, reorder_point,
           current_stock, CAST(stock_days_left AS DECIMAL(18,2)) AS stock_days_left, recommended_order_qty, status,
           starting_stock, cumulative_qty_sold
    FROM ({recs})
    """


DATED_FACT = f"SELECT * FROM ({FACT}) WHERE date IS NOT NULL"

HOURLY_MART_REFRESH_SQL = conform_sql(recommendation_sql(DATED_FACT, REPORT_RUN_TS))
RECOMMENDATION_MART_CONFORM_SQL = conform_sql(recommendation_sql(FACT, REPORT_RUN_TS))


def _rules(table: str, source: str, not_null: list[str], key: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM ({source})" for c in not_null]
    keys = ", ".join(key)
    parts.append(
        f"SELECT '{table}', 'primary_key', (SELECT count(*) FROM ({source})) - (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM ({source})))"
    )
    return " UNION ALL ".join(parts)


MART_CONSTRAINT_CHECK_SQL = f"""
WITH r AS (
    {_rules('fact_sales_daily', FACT, ['date', 'product_id', 'qty_sold'], ['date', 'product_id'])}
    UNION ALL
    {_rules('inventory_snapshot', snapshot_sql(FACT), ['run_date', 'product_id', 'starting_stock', 'cumulative_qty_sold', 'current_stock'], ['run_date', 'product_id'])}
    UNION ALL
    {_rules('restock_recommendation', RECOMMENDATION_MART_CONFORM_SQL, ['run_date', 'product_id', 'avg_daily_sales_30d', 'lead_time_days', 'safety_factor', 'safety_stock', 'reorder_point', 'current_stock', 'recommended_order_qty', 'status', 'starting_stock', 'cumulative_qty_sold'], ['run_date', 'product_id'])}
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations, max(violations > 0) OVER () AS blocks_load FROM r
"""

_TARGET_FACT = f"SELECT * FROM ({fact_visible('2023-06-01 00:00:00')}) WHERE date IS NOT NULL"
_BATCH_FACT = f"SELECT * FROM ({FACT}) WHERE date >= DATE '2023-05-01'"

SALES_DAILY_UPSERT_SQL = f"""
SELECT * FROM ({_TARGET_FACT}) t WHERE NOT EXISTS (
    SELECT 1 FROM ({_BATCH_FACT}) b WHERE b.date = t.date AND b.product_id = t.product_id)
UNION ALL
SELECT * FROM ({_BATCH_FACT})
"""

_SNAP_BEFORE = snapshot_sql(fact_visible("2023-06-01 00:00:00"))
_SNAP_ALL = snapshot_sql(FACT)

INVENTORY_SNAPSHOT_UPSERT_SQL = f"""
SELECT * FROM ({_SNAP_BEFORE}) t WHERE NOT EXISTS (
    SELECT 1 FROM ({_SNAP_ALL}) b WHERE b.run_date = t.run_date AND b.product_id = t.product_id)
UNION ALL
SELECT * FROM ({_SNAP_ALL})
"""

_RUN_A = conform_sql(recommendation_sql(fact_visible("2023-06-20 00:00:00"), "2026-01-17 03:10:00"))
_RUN_B = conform_sql(recommendation_sql(FACT, "2026-01-17 04:10:00"))
_RUN_C = conform_sql(recommendation_sql(fact_visible("2023-06-25 00:00:00"), "2026-01-18 03:10:00"))

RECOMMENDATION_UPSERT_SQL = f"""
WITH a AS ({_RUN_A}), b AS ({_RUN_B}), c AS ({_RUN_C}),
ab AS (
    SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.run_date = a.run_date AND b.product_id = a.product_id)
    UNION ALL SELECT * FROM b)
SELECT * FROM ab WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.run_date = ab.run_date AND c.product_id = ab.product_id)
UNION ALL SELECT * FROM c
"""

RESTOCK_KPIS_BY_RUN_DATE_SQL = f"""
SELECT run_date, count(*) AS products,
       count(*) FILTER (WHERE status = 'NO_SALES') AS no_sales,
       count(*) FILTER (WHERE status = 'LOW_STOCK') AS low_stock,
       count(*) FILTER (WHERE status = 'OK') AS ok,
       count(*) FILTER (WHERE status = 'OVERSTOCK') AS overstock,
       CAST(sum(recommended_order_qty) AS BIGINT) AS total_order_qty,
       round(100.0 * count(*) FILTER (WHERE recommended_order_qty > 0) / count(*), 2) AS restock_share_pct
FROM ({RECOMMENDATION_UPSERT_SQL}) GROUP BY run_date
"""

TOP_RESTOCK_BY_RUN_DATE_SQL = f"""
SELECT run_date, priority, product_id, recommended_order_qty, avg_daily_sales_30d, status FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date
        ORDER BY recommended_order_qty DESC, avg_daily_sales_30d DESC, product_id ASC) AS priority
    FROM ({RECOMMENDATION_UPSERT_SQL})) WHERE priority <= 10
"""

STALE_SALES_KEYS_SQL = f"""
WITH m AS ({SALES_DAILY_UPSERT_SQL}), t AS ({DATED_FACT})
SELECT coalesce(m.date, t.date) AS date, coalesce(m.product_id, t.product_id) AS product_id,
       CASE WHEN m.product_id IS NULL THEN 'missing' WHEN t.product_id IS NULL THEN 'stale' ELSE 'changed' END AS kind,
       m.qty_sold AS mart_qty, t.qty_sold AS true_qty
FROM m FULL OUTER JOIN t ON m.date = t.date AND m.product_id = t.product_id
WHERE m.product_id IS NULL OR t.product_id IS NULL
   OR m.qty_sold IS DISTINCT FROM t.qty_sold OR m.revenue IS DISTINCT FROM t.revenue
   OR m.freight_total IS DISTINCT FROM t.freight_total
"""

SALES_DAILY_CSV_EXPORT_SQL = FACT

UNITS_CONSERVATION_CHECK_SQL = f"""
WITH l AS (SELECT count(*) AS n FROM ({valid_lines_sql()})),
f AS (SELECT CAST(sum(qty_sold) AS BIGINT) AS u, count(DISTINCT product_id) AS p FROM ({FACT})),
s AS (SELECT CAST(sum(cumulative_qty_sold) AS BIGINT) AS u, count(*) AS p FROM ({snapshot_sql(FACT)}))
SELECT l.n AS valid_lines, f.u AS fact_units, s.u AS snapshot_units, f.p AS products_in_fact,
       s.p AS products_in_snapshot, (l.n = f.u AND f.u = s.u AND f.p = s.p) AS balanced
FROM l, f, s
"""


def _after_both(first: str, second: str, key: str) -> str:
    return f"SELECT * FROM ({first}) WHERE ({key}) NOT IN (SELECT ({key}) FROM ({second})) UNION ALL SELECT * FROM ({second})"


def _totals(run_ts: str, is_current: bool, marts: dict[str, tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT TIMESTAMP '{run_ts}' AS version_run_ts, '{name}' AS mart_name, count(*) AS row_count, "
        f"CAST(coalesce(sum({units}), 0) AS BIGINT) AS units, {is_current} AS is_current FROM ({rows})"
        for name, (units, rows) in marts.items()
    )


_FIRST_FACT = f"SELECT * FROM ({fact_visible('2023-06-20 00:00:00')}) WHERE date IS NOT NULL"
_FIRST_RECS = conform_sql(recommendation_sql(_FIRST_FACT, "2026-01-17 03:10:00"))
_SECOND_RECS = conform_sql(recommendation_sql(DATED_FACT, "2026-01-17 04:10:00"))
_FIRST_MARTS = {
    "fact_sales_daily": ("qty_sold", _FIRST_FACT),
    "inventory_snapshot": ("cumulative_qty_sold", snapshot_sql(_FIRST_FACT)),
    "restock_recommendation": ("recommended_order_qty", _FIRST_RECS),
}
_SECOND_MARTS = {
    "fact_sales_daily": ("qty_sold", _after_both(_FIRST_FACT, DATED_FACT, "date, product_id")),
    "inventory_snapshot": ("cumulative_qty_sold", _after_both(snapshot_sql(_FIRST_FACT), snapshot_sql(DATED_FACT), "run_date, product_id")),
    "restock_recommendation": ("recommended_order_qty", _after_both(_FIRST_RECS, _SECOND_RECS, "run_date, product_id")),
}
MART_VERSIONED_REFRESH_SQL = _totals("2026-01-17 03:10:00", False, _FIRST_MARTS) + " UNION ALL " + _totals("2026-01-17 04:10:00", True, _SECOND_MARTS)

# The whole fact is built anew for every arrival day and compared with the day before.
SALES_FACT_CHANGES_SQL = f"""
WITH days AS (
    SELECT day, lead(day) OVER (ORDER BY day) AS next_day
    FROM (SELECT CAST(ingested_at AS DATE) AS day FROM shop_orders UNION SELECT CAST(ingested_at AS DATE) FROM order_lines)),
states AS (
    SELECT day, next_day, order_id, arg_max({{'status': order_status, 'bought': order_purchase_timestamp}}, ingested_at) AS state
    FROM days JOIN shop_orders o ON CAST(o.ingested_at AS DATE) <= day GROUP BY day, next_day, order_id),
dated AS (
    SELECT day, next_day, order_id, CAST({purchase_ts_sql('state.bought')} AS DATE) AS date FROM states WHERE state.status IN {VALID}),
units AS (
    SELECT order_id, order_item_id, product_id, price, freight_value, CAST(min(ingested_at) AS DATE) AS arrived
    FROM order_lines GROUP BY ALL),
facts AS (
    SELECT day, next_day, date, product_id, count(*) AS qty, CAST(sum(price) AS DECIMAL(18,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(18,2)) AS freight
    FROM dated JOIN units USING (order_id) WHERE date IS NOT NULL AND arrived <= day GROUP BY day, next_day, date, product_id),
earlier AS (SELECT next_day AS day, date, product_id, qty, revenue, freight FROM facts WHERE next_day IS NOT NULL)
SELECT day AS arrived_on, date, product_id,
       CASE WHEN o.qty IS NULL THEN 'insert' WHEN n.qty IS NULL THEN 'delete' ELSE 'update' END AS change,
       coalesce(n.qty, 0) - coalesce(o.qty, 0) AS qty_change, n.qty AS qty_sold, n.revenue, n.freight AS freight_total
FROM facts n FULL JOIN earlier o USING (day, date, product_id)
WHERE (n.qty, n.revenue, n.freight) IS DISTINCT FROM (o.qty, o.revenue, o.freight)
"""
