"""Restock recommendation: trailing demand, reorder policy and stock status."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.functions import policy_math as pm
from replenish.operators.aggregates import latest_sale_date, product_totals, window_bounds, window_units
from replenish.operators.policy import apply_policy, attach_parameters, cover_status
from replenish.policy import DEFAULT_POLICY, Policy, parse_run_ts, utc_date

RECOMMENDATION_COLUMNS = [
    "run_ts",
    "run_date",
    "product_id",
    "avg_daily_sales_30d",
    "lead_time_days",
    "safety_factor",
    "safety_stock",
    "reorder_point",
    "current_stock",
    "stock_days_left",
    "recommended_order_qty",
    "status",
    "starting_stock",
    "cumulative_qty_sold",
]

SCENARIO_COLUMNS = [
    "scenario_id",
    "scenario_name",
    "product_id",
    "avg_daily_sales_30d",
    "current_stock",
    "safety_stock",
    "reorder_point",
    "stock_days_left",
    "recommended_order_qty",
    "status",
]


def demand_window(fact: DataFrame, run_ts, window_days: int, latest: dt.date | None = None):
    """Resolve the run time and the trailing window it implies.

    Returns ``(run_ts, run_day, start, anchor)``.  The anchor is the earlier
    of the run day and the latest sale date, so a run after the data ends
    still sees a full window; the run day itself is never capped.
    """
    ts = parse_run_ts(run_ts)
    run_day = utc_date(ts)
    last = latest if latest is not None else latest_sale_date(fact)
    start, anchor = window_bounds(run_day, last, window_days)
    return ts, run_day, start, anchor


def restock_recommendation(
    fact: DataFrame,
    snapshot: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    run_ts=None,
    latest: dt.date | None = None,
    daily_safety: bool = False,
    keep_internal: bool = False,
) -> DataFrame:
    """One row per snapshot product: demand, safety stock, reorder point, cover,
    order quantity and status at ``run_ts``.

    Demand is aggregated before the join and joined left to the snapshot, so
    products without recent sales are kept (as ``NO_SALES``).  Both sides are
    hash-partitioned on ``product_id`` by their aggregations, so the join adds
    no shuffle of its own.  When the snapshot comes from the same fact, use
    :func:`recommendation_from_fact`, which needs no join at all.  Stock comes from the snapshot as given: a backdated
    run moves the demand window but not the stock.
    """
    ts, run_day, start, anchor = demand_window(fact, run_ts, policy.window_days, latest)
    demand = window_units(fact, start, anchor)
    joined = snapshot.drop("run_date").join(demand, "product_id", "left")
    recs = apply_policy(attach_parameters(joined, policy), policy.window_days, daily_safety=daily_safety)
    recs = recs.withColumns({"run_ts": F.lit(ts), "run_date": F.lit(run_day).cast("date")})
    if keep_internal:
        return recs
    return recs.select(*RECOMMENDATION_COLUMNS)


def _stocked_products(fact: DataFrame, start: dt.date, anchor: dt.date, policy: Policy) -> DataFrame:
    """Each product's units, all-time and in the window, and its estimated stock."""
    stocked = product_totals(fact, start, anchor).withColumn("starting_stock", F.lit(policy.starting_stock).cast("bigint"))
    return stocked.withColumn("current_stock", pm.current_stock(F.col("starting_stock"), F.col("cumulative_qty_sold")))


def recommendation_from_fact(
    fact: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    run_ts=None,
    latest: dt.date | None = None,
    daily_safety: bool = False,
    keep_internal: bool = False,
) -> DataFrame:
    """The recommendation when the snapshot comes from the same fact.

    Equal to :func:`restock_recommendation` over ``inventory_snapshot(fact)``,
    but all-time units and window units come from one aggregation with a
    conditional sum: one scan and one shuffle of the fact, and no join.  A
    NULL product id is one group like any other.
    """
    ts, run_day, start, anchor = demand_window(fact, run_ts, policy.window_days, latest)
    stocked = _stocked_products(fact, start, anchor, policy)
    recs = apply_policy(attach_parameters(stocked, policy), policy.window_days, daily_safety=daily_safety)
    recs = recs.withColumns({"run_ts": F.lit(ts), "run_date": F.lit(run_day).cast("date")})
    if keep_internal:
        return recs
    return recs.select(*RECOMMENDATION_COLUMNS)


def with_cover_status(recs_internal: DataFrame) -> DataFrame:
    """Recommendation rows (kept with internals) plus the documented cover-based status."""
    return cover_status(recs_internal)


def scenario_recommendations(
    fact: DataFrame, scenarios: DataFrame, run_ts=None, window_days: int = 30, latest: dt.date | None = None
) -> DataFrame:
    """Recommendations for every product under every policy scenario.

    Demand and all-time units are computed once per product in a single
    aggregation; each scenario then only changes the opening stock and the
    thresholds.  The result has a row for every product and scenario, so the two
    are combined without a condition; Spark picks the side to send around by size.
    """
    ts, run_day, start, anchor = demand_window(fact, run_ts, window_days, latest)
    per_product = product_totals(fact, start, anchor)
    params = scenarios.select(
        F.col("scenario_id").cast("bigint").alias("scenario_id"),
        F.col("scenario_name").cast("string").alias("scenario_name"),
        F.col("starting_stock").cast("bigint").alias("starting_stock"),
        F.col("lead_time_days").cast("int").alias("lead_time_days"),
        F.col("safety_factor").cast("double").alias("safety_factor"),
        F.col("overstock_days").cast("int").alias("overstock_days"),
    )
    grid = per_product.select("product_id", "cumulative_qty_sold", "units_in_window").crossJoin(params)
    grid = grid.withColumn("current_stock", pm.current_stock(F.col("starting_stock"), F.col("cumulative_qty_sold")))
    recs = apply_policy(grid, window_days)
    return recs.withColumns({"run_ts": F.lit(ts), "run_date": F.lit(run_day).cast("date")})


def category_policy_recommendation(
    fact: DataFrame, products: DataFrame, policies: DataFrame, policy: Policy = DEFAULT_POLICY, run_ts=None
) -> DataFrame:
    """The recommendation with lead time and safety factor from each product's category.

    A category is looked up exactly as stored (case and blanks matter).  ``policy`` supplies
    what is missing, each value for itself.  Only per-product totals are joined to the
    catalogue, never sales.
    """
    _, _, start, anchor = demand_window(fact, run_ts, policy.window_days)
    own = products.select("product_id", "product_category_name").join(
        policies.select("product_category_name", F.col("lead_time_days").alias("own_lead"), F.col("safety_factor").cast("double").alias("own_factor")),
        "product_category_name",
        "left",
    )
    stocked = attach_parameters(_stocked_products(fact, start, anchor, policy).join(own, "product_id", "left"), policy)
    chosen = stocked.withColumns(
        {"lead_time_days": F.coalesce("own_lead", "lead_time_days"), "safety_factor": F.coalesce("own_factor", "safety_factor")}
    )
    return apply_policy(chosen, policy.window_days).select("product_id", "product_category_name", *RECOMMENDATION_COLUMNS[3:12])


def safety_factor_sensitivity(fact: DataFrame, factors: Sequence[Decimal], policy: Policy = DEFAULT_POLICY, run_ts=None) -> DataFrame:
    """Each product's thresholds and order under every safety factor in ``factors``.

    ``qty_change`` compares the order with that under the policy's own factor.  Products are
    aggregated once and multiplied afterwards, so the grid adds no shuffle.
    """
    _, _, start, anchor = demand_window(fact, run_ts, policy.window_days)
    usual = apply_policy(attach_parameters(_stocked_products(fact, start, anchor, policy), policy), policy.window_days)
    kept = usual.select(
        "product_id", "units_in_window", "current_stock", "lead_time_days", "overstock_days", F.col("recommended_order_qty").alias("usual_qty")
    )
    grid = F.explode(F.array(*[F.lit(factor).cast("decimal(5,2)") for factor in factors]))
    return apply_policy(kept.withColumn("safety_factor", grid), policy.window_days).select(
        "product_id",
        "safety_factor",
        "safety_stock",
        "reorder_point",
        "recommended_order_qty",
        (F.col("recommended_order_qty") - F.col("usual_qty")).alias("qty_change"),
        "status",
    )
