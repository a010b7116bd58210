"""Per-product histories over the daily fact.

Windows here are partitioned by product over the *daily* fact, which holds at
most one row per product and day: a product's window partition is bounded by
the number of calendar days, however many lines the product sold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenish.functions import policy_math as pm
from replenish.operators.policy import apply_policy, attach_parameters
from replenish.policy import DEFAULT_POLICY, Policy


def daily_rolling_demand(fact: DataFrame, window_days: int = 30) -> DataFrame:
    """Trailing ``window_days`` units per product as of each day it sold (gaps count as zero)."""
    dated = fact.where(F.col("date").isNotNull()).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy("product_id").orderBy("_day").rangeBetween(-(window_days - 1), 0)
    return dated.select(
        "date",
        "product_id",
        F.sum("qty_sold").over(w).cast("bigint").alias("units_30d"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("days_with_sales"),
    ).select(
        "date",
        "product_id",
        "units_30d",
        pm.round_half_up(F.col("units_30d").cast("double") / F.lit(float(window_days)), 4).alias("avg_daily_sales_30d"),
        "days_with_sales",
    )


def daily_stock_trajectory(fact: DataFrame, starting_stock: int = 100) -> DataFrame:
    """Estimated stock of each product after each day it sold."""
    dated = fact.where(F.col("date").isNotNull())
    w = Window.partitionBy("product_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum("qty_sold").over(w).cast("bigint")
    return dated.select("date", "product_id", "qty_sold", cum.alias("cumulative_qty_sold")).withColumn(
        "current_stock", pm.current_stock(F.lit(starting_stock), F.col("cumulative_qty_sold"))
    )


def stockout_dates(trajectory: DataFrame) -> DataFrame:
    """First day each product's estimated stock reached zero, and the days it took."""
    per_product = trajectory.groupBy("product_id").agg(
        F.min("date").alias("first_sale_date"),
        F.min(F.when(F.col("current_stock") == 0, F.col("date"))).alias("stockout_date"),
        F.max("cumulative_qty_sold").cast("bigint").alias("total_units"),
    )
    return per_product.select(
        "product_id",
        "first_sale_date",
        "stockout_date",
        F.datediff("stockout_date", "first_sale_date").cast("int").alias("days_to_stockout"),
        "total_units",
    )


def month_ends(spark, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month-end date from ``first``'s month to ``last``'s month."""
    start, stop = first.replace(day=1), last.replace(day=1)
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(stop), F.expr("INTERVAL 1 MONTH"))).alias("_m")
    )
    return months.select(F.last_day("_m").alias("as_of_date"))


def recommendation_backtest(
    fact: DataFrame, first: dt.date, last: dt.date, policy: Policy = DEFAULT_POLICY, horizon_days: int = 30
) -> DataFrame:
    """Replay the policy as of every month end and compare with the next ``horizon_days`` of sales.

    Equivalent to an as-of recommendation (stock and demand from sales dated
    up to the month end only) per month end, computed in one distributed pass:

    * per month end, the demand-window anchor is the latest sale date up to
      it, from a running maximum over a calendar-sized table;
    * window and look-ahead units come from joining the fact to a small
      calendar of (month end, day) pairs -- bounded by the number of month
      ends times the window and horizon lengths, so it is broadcast;
    * all-time units up to each month end are a running sum over each
      product's monthly totals (a window bounded by the number of months).
    """
    spark = fact.sparkSession
    dated = fact.where(F.col("date").isNotNull()).select("date", "product_id", "qty_sold")
    ends = month_ends(spark, first, last)

    last_sale = dated.groupBy(F.last_day("date").alias("as_of_date")).agg(F.max("date").alias("_last"))
    calendar = ends.withColumn("_grid", F.lit(True)).unionByName(last_sale.withColumn("_grid", F.lit(False)), allowMissingColumns=True)
    running = Window.orderBy("as_of_date", "_grid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    anchors = (
        calendar.withColumn("_anchor", F.max("_last").over(running))
        .where(F.col("_grid") & F.col("_anchor").isNotNull())
        .select("as_of_date", "_anchor")
    )
    days = anchors.select(
        "as_of_date",
        F.explode(F.sequence(F.date_sub("_anchor", policy.window_days - 1), F.col("_anchor"))).alias("date"),
        F.lit(True).alias("_in_window"),
    ).unionByName(
        ends.select(
            "as_of_date",
            F.explode(F.sequence(F.date_add("as_of_date", 1), F.date_add("as_of_date", horizon_days))).alias("date"),
            F.lit(False).alias("_in_window"),
        )
    )
    flows = dated.join(F.broadcast(days), "date").groupBy("as_of_date", "product_id").agg(
        F.sum(F.when(F.col("_in_window"), F.col("qty_sold"))).cast("bigint").alias("units_in_window"),
        F.sum(F.when(~F.col("_in_window"), F.col("qty_sold"))).cast("bigint").alias("_next"),
    )

    monthly = dated.groupBy("product_id", F.last_day("date").alias("as_of_date")).agg(F.sum("qty_sold").alias("_month_units"))
    first_sale = dated.groupBy("product_id").agg(F.min("date").alias("_first"))
    grid = first_sale.where(F.col("_first") <= F.lit(last)).select(
        "product_id",
        F.explode(
            F.sequence(F.trunc("_first", "month"), F.lit(last.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
        ).alias("_m"),
    ).select("product_id", F.last_day("_m").alias("as_of_date"))
    per_product = Window.partitionBy("product_id").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stock = (
        grid.join(monthly, ["product_id", "as_of_date"], "left")
        .withColumn("cumulative_qty_sold", F.sum(F.coalesce("_month_units", F.lit(0))).over(per_product).cast("bigint"))
        .where(F.col("as_of_date") >= F.last_day(F.lit(first)))
    )
    joined = stock.join(flows, ["as_of_date", "product_id"], "left").withColumn(
        "current_stock", pm.current_stock(F.lit(policy.starting_stock), F.col("cumulative_qty_sold"))
    )
    recs = apply_policy(attach_parameters(joined, policy), policy.window_days)
    next_units = F.coalesce(F.col("_next"), F.lit(0)).cast("bigint")
    return recs.select(
        "as_of_date",
        "product_id",
        "avg_daily_sales_30d",
        "current_stock",
        "reorder_point",
        "recommended_order_qty",
        "status",
        next_units.alias("next_30d_units"),
        (next_units > F.col("current_stock")).alias("would_run_out"),
    )
