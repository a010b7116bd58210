"""Estimated stock per product: opening stock less all units ever sold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.functions import policy_math as pm
from replenish.operators.aggregates import cumulative_units, latest_sale_date
from replenish.policy import DEFAULT_POLICY, Policy

SNAPSHOT_COLUMNS = ["run_date", "product_id", "starting_stock", "cumulative_qty_sold", "current_stock"]


def inventory_snapshot(fact: DataFrame, policy: Policy = DEFAULT_POLICY, run_date: dt.date | None = None) -> DataFrame:
    """One row per product with any fact row, stamped with the latest sale date.

    Stock only falls (there are no receipts), and never below zero.  Fails
    with a clear error when no sale has a date.
    """
    stamp = run_date if run_date is not None else latest_sale_date(fact)
    return (
        cumulative_units(fact)
        .withColumns(
            {
                "run_date": F.lit(stamp).cast("date"),
                "starting_stock": F.lit(policy.starting_stock).cast("bigint"),
            }
        )
        .withColumn("current_stock", pm.current_stock(F.col("starting_stock"), F.col("cumulative_qty_sold")))
        .select(*SNAPSHOT_COLUMNS)
    )
