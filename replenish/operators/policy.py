"""Policy operators: attach parameters and derive the decision columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.functions import policy_math as pm
from replenish.policy import Policy


def attach_parameters(df: DataFrame, policy: Policy) -> DataFrame:
    """Add lead time, safety factor and overstock limit as literal columns."""
    return df.withColumns(
        {
            "lead_time_days": F.lit(policy.lead_time_days).cast("int"),
            "safety_factor": F.lit(float(policy.safety_factor)).cast("double"),
            "overstock_days": F.lit(policy.overstock_days).cast("int"),
        }
    )


def apply_policy(
    df: DataFrame,
    window_days: int,
    units_col: str = "units_in_window",
    stock_col: str = "current_stock",
    lead_col: str = "lead_time_days",
    factor_col: str = "safety_factor",
    overstock_col: str = "overstock_days",
    daily_safety: bool = False,
) -> DataFrame:
    """Demand, safety stock, reorder point, cover, order quantity and status.

    Parameters are read from columns, so one pass serves a single policy
    (literal columns) or many scenarios side by side.  Decisions use the
    unrounded demand and cover; the two are rounded at the very end.
    """
    d = F.col("_d")
    stock = F.col(stock_col)
    lead = F.col(lead_col)
    factor = F.col(factor_col).cast("double")
    safety: Column = pm.safety_stock_daily(d, factor) if daily_safety else pm.safety_stock(d, lead, factor)
    staged = (
        df.withColumn("_d", pm.average_daily_demand(units_col, window_days))
        .withColumn("safety_stock", safety)
        .withColumn("_days_left", pm.stock_days_left(stock, d))
    )
    staged = staged.withColumn("reorder_point", pm.reorder_point(d, lead, F.col("safety_stock")))
    staged = staged.withColumns(
        {
            "recommended_order_qty": pm.order_quantity(F.col("reorder_point"), stock),
            "status": pm.stock_status(d, stock, F.col("reorder_point"), F.col("_days_left"), F.col(overstock_col)),
            "avg_daily_sales_30d": pm.round_half_up(d, 4),
            "stock_days_left": pm.round_half_up(F.col("_days_left"), 2),
        }
    )
    return staged


def cover_status(df: DataFrame, lead_col: str = "lead_time_days", overstock_col: str = "overstock_days") -> DataFrame:
    """Add the documented cover-based status from the unrounded cover ``_days_left``."""
    return df.withColumn("cover_status", pm.stock_status_by_cover(F.col("_days_left"), F.col(lead_col), F.col(overstock_col)))
