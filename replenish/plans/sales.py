"""Daily sales fact (the first mart of the refresh)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.functions.ids import pack_ids, unpack_ids
from replenish.operators.aggregates import daily_sales
from replenish.operators.lines import lines_by_sale_day, valid_sales_lines
from replenish.operators.orders import filter_valid_orders, visible_at
from replenish.policy import DEFAULT_POLICY, Policy

FACT_COLUMNS = ["date", "product_id", "qty_sold", "revenue", "freight_total"]


def sales_lines(orders: DataFrame, lines: DataFrame, policy: Policy = DEFAULT_POLICY, visible=None) -> DataFrame:
    """Valid sales lines over the rows visible at ``visible`` (all rows when None)."""
    return valid_sales_lines(visible_at(orders, visible), visible_at(lines, visible), policy.valid_statuses)


def fact_sales_daily(valid_lines: DataFrame) -> DataFrame:
    """One row per ``(date, product_id)`` with units (one per line), revenue and freight."""
    return unpack_ids(daily_sales(pack_ids(valid_lines))).select(*FACT_COLUMNS)


def sales_daily_fact(orders: DataFrame, lines: DataFrame, policy: Policy = DEFAULT_POLICY, visible=None) -> DataFrame:
    """Raw orders and lines to the daily fact, in one plan.

    All that the fact needs of an order is its day, so no more of it is shuffled."""
    sold = lines_by_sale_day(pack_ids(visible_at(lines, visible)), pack_ids(visible_at(orders, visible)), policy.valid_statuses)
    return unpack_ids(daily_sales(sold)).select(*FACT_COLUMNS)


def sales_daily_by_quantity(orders: DataFrame, lines: DataFrame, statuses) -> DataFrame:
    """Daily sales counting units as the sum of a ``quantity`` column.

    ``orders``: ``order_id, order_status, purchase_ts``; ``lines``: ``order_id,
    product_id, quantity, price, freight_value``.  Every line of a valid order
    counts (no de-duplication); orphans drop; the date is taken from the
    zoneless purchase time as is.
    """
    valid = filter_valid_orders(orders, statuses).select("order_id", F.to_date("purchase_ts").alias("sale_date"))
    joined = lines.join(valid, "order_id", "inner")
    return daily_sales(joined, units=F.col("quantity")).select(*FACT_COLUMNS)


def dated(fact: DataFrame) -> DataFrame:
    """Fact rows with a non-null date (the rows a mart can hold)."""
    return fact.where(F.col("date").isNotNull())
