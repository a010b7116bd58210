"""Replay of the sales history with orders placed and received under a policy.

Each day's stock depends on the day before, which joins and windows can't express.  Spark
gathers one short record per product, its units by day; the days are then stepped through for
a thousand products at once in an Arrow function.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replenish.policy import DEFAULT_POLICY, Policy

OUTCOME = ["demand_units", "lost_units", "stockout_days", "orders_placed", "ordered_units", "on_order_units", "closing_stock"]
PRODUCTS_AT_ONCE = 1_000


def replay(demand: np.ndarray, stock: np.ndarray, lead: np.ndarray, factor: np.ndarray, window_days: int = 30) -> dict[str, np.ndarray]:
    """Step through ``demand`` (days x products); the other arguments hold one value per product.

    On each day due orders arrive, demand is served or lost, and what stock and open orders lack
    of the reorder point is ordered.  An order arrives after the lead time, at the earliest next day.
    """
    days, products = demand.shape
    column, wait = np.arange(products), np.maximum(lead, 1)
    placed = np.zeros_like(demand)
    stock = stock.astype(np.int64)
    recent, open_units, lost, empty_days = (np.zeros(products, np.int64) for _ in range(4))
    for day in range(days):
        sent = day - wait
        arrived = np.where(sent >= 0, placed[np.maximum(sent, 0), column], 0)
        stock, open_units = stock + arrived, open_units - arrived
        served = np.minimum(stock, demand[day])
        stock, lost = stock - served, lost + demand[day] - served
        recent += demand[day]
        if day >= window_days:
            recent -= demand[day - window_days]
        mean = recent / float(window_days)
        point = np.ceil(mean * lead + np.ceil(mean * lead * factor)).astype(np.int64)
        placed[day] = np.maximum(point - stock - open_units, 0)
        open_units = open_units + placed[day]
        empty_days += stock == 0
    return {
        "demand_units": demand.sum(axis=0),
        "lost_units": lost,
        "stockout_days": empty_days,
        "orders_placed": (placed > 0).sum(axis=0),
        "ordered_units": placed.sum(axis=0),
        "on_order_units": open_units,
        "closing_stock": stock,
    }


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in OUTCOME]))
def _outcome(sales: pd.Series, days: pd.Series, window: pd.Series, stock: pd.Series, lead: pd.Series, factor: pd.Series) -> pd.DataFrame:
    parts = [pd.DataFrame(columns=OUTCOME, dtype="int64")]
    for start in range(0, len(sales), PRODUCTS_AT_ONCE):
        rows = slice(start, start + PRODUCTS_AT_ONCE)
        chunk = sales.iloc[rows]
        demand = np.zeros((int(days.iloc[0]), len(chunk)), np.int64)
        for product, sold in enumerate(chunk):
            # Every other number is a day, followed by the units sold on it.
            demand[sold[::2], product] = sold[1::2]
        parts.append(pd.DataFrame(replay(demand, *[values.iloc[rows].to_numpy() for values in (stock, lead, factor)], int(window.iloc[0]))))
    return pd.concat(parts, ignore_index=True)


def product_histories(fact: DataFrame) -> DataFrame:
    """Per product with a dated sale: ``sales`` (day number and units in turn) and the calendar's length ``days``."""
    first, last = fact.agg(F.min("date"), F.max("date")).first()
    length = (last - first).days + 1 if first else 0
    day_and_units = F.array(F.datediff("date", F.lit(first).cast("date")).cast("bigint"), F.col("qty_sold"))
    dated = fact.where(F.col("date").isNotNull())
    return dated.groupBy("product_id").agg(F.flatten(F.collect_list(day_and_units)).alias("sales")).withColumn("days", F.lit(length))


def simulate(histories: DataFrame, window_days: int = DEFAULT_POLICY.window_days) -> DataFrame:
    """Replace each history by its outcome under the row's ``starting_stock``, ``lead_time_days`` and ``safety_factor``."""
    outcome = _outcome(
        "sales", "days", F.lit(window_days), F.col("starting_stock").cast("bigint"), F.col("lead_time_days").cast("bigint"), F.col("safety_factor").cast("double")
    )
    return histories.withColumn("outcome", outcome).select(*[name for name in histories.columns if name not in ("sales", "days")], "outcome.*")


def simulate_scenarios(fact: DataFrame, scenarios: DataFrame) -> DataFrame:
    """The outcome of every product under every stored scenario."""
    policies = scenarios.select("scenario_id", "scenario_name", F.col("starting_stock").cast("bigint").alias("starting_stock"), "lead_time_days", "safety_factor")
    # One row for each product and scenario is the result itself, so the two are paired in full.
    outcomes = simulate(policies.crossJoin(product_histories(fact)))
    return outcomes.select(
        "scenario_id", "scenario_name", "product_id", "starting_stock", "demand_units", "lost_units", "stockout_days",
        "orders_placed", "ordered_units", "on_order_units", "closing_stock",
    )


def tune_categories(
    fact: DataFrame, products: DataFrame, policies: DataFrame, factors: Sequence[Decimal], lost_percent: int = 2, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Per category, the smallest safety factor that keeps lost units within ``lost_percent`` of demand.

    Where none does, it is the one that loses least.  Products without a category form one of
    their own.  With ``lead_time_days``, the result serves as a table of category policies.
    """
    leads = policies.select("product_category_name", F.col("lead_time_days").alias("own_lead"))
    catalogue = products.select("product_id", "product_category_name").join(leads, "product_category_name", "left")
    tried = product_histories(fact).join(catalogue, "product_id", "left").select(
        "product_id",
        "product_category_name",
        "sales",
        "days",
        F.lit(policy.starting_stock).alias("starting_stock"),
        F.coalesce("own_lead", F.lit(policy.lead_time_days)).alias("lead_time_days"),
        F.explode(F.array(*[F.lit(factor).cast("decimal(5,2)") for factor in factors])).alias("safety_factor"),
    )
    totals = simulate(tried, policy.window_days).groupBy("product_category_name", "lead_time_days", "safety_factor").agg(
        F.count(F.lit(1)).alias("products"), F.sum("demand_units").alias("demand_units"), F.sum("lost_units").alias("lost_units")
    )
    missed = F.col("lost_units") * 100 > F.col("demand_units") * lost_percent
    # The least of these is the smallest factor that meets the target, else the one with the fewest lost units.
    rank = F.struct(missed.alias("missed"), F.when(missed, F.col("lost_units")).alias("loss"), "safety_factor", "lost_units")
    best = totals.groupBy("product_category_name", "lead_time_days", "products", "demand_units").agg(F.min(rank).alias("best"))
    return best.select(
        "product_category_name", "lead_time_days", "products", "demand_units", "best.safety_factor", "best.lost_units", (~F.col("best.missed")).alias("target_met")
    )
