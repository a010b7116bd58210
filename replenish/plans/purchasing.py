"""Purchase orders: which seller supplies each product to reorder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.functions.time import purchase_date, purchase_ts
from replenish.operators.lines import distinct_lines, join_lines_orders, valid_order_states
from replenish.operators.ranking import global_positions, top_k_per_group
from replenish.policy import DEFAULT_POLICY, Policy


def seller_daily_sales(orders: DataFrame, lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Units per date, product and seller, with the time of the last sale.

    Summed over sellers, these are the units of the daily fact, so one pass over the lines
    serves both the recommendation and the choice of sellers."""
    units = distinct_lines(lines.select("order_id", "order_item_id", "product_id", "seller_id"))
    sold = join_lines_orders(units, valid_order_states(orders, policy.valid_statuses))
    return sold.groupBy(purchase_date("order_purchase_timestamp").alias("date"), "product_id", "seller_id").agg(
        F.count(F.lit(1)).alias("qty_sold"), F.max(purchase_ts("order_purchase_timestamp")).alias("last_sold_at")
    )


def main_sellers(sales: DataFrame) -> DataFrame:
    """Per product, the seller of most units; of equals the one that sold last, then the smaller id."""
    totals = sales.groupBy("product_id", "seller_id").agg(F.sum("qty_sold").alias("units"), F.max("last_sold_at").alias("last_sold_at"))
    order = [F.desc("units"), F.desc_nulls_last("last_sold_at"), F.asc("seller_id")]
    return top_k_per_group(totals, ["product_id"], order, 1, "place").select("product_id", "seller_id")


def purchase_orders(recs: DataFrame, sellers: DataFrame) -> DataFrame:
    """One line per product to reorder, numbered within its seller's purchase order.

    Lines are numbered over all sellers at once and then counted from each seller's first, so
    that a seller of very many products is not sorted in a single task."""
    needed = recs.where(F.col("recommended_order_qty") > 0).select("product_id", F.col("recommended_order_qty").alias("order_qty"))
    placed = global_positions(needed.join(sellers, "product_id"), [F.asc("seller_id"), F.desc("order_qty"), F.asc("product_id")], "place")
    per_seller = placed.groupBy("seller_id").agg(
        F.min("place").alias("first_place"), F.count(F.lit(1)).alias("order_products"), F.sum("order_qty").alias("order_units")
    )
    return placed.join(per_seller, "seller_id").select(
        "seller_id", (F.col("place") - F.col("first_place") + 1).alias("line_no"), "product_id", "order_qty", "order_products", "order_units"
    )
