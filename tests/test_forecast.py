"""The demand forecast beats the trailing units and learns from past sales only."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from replenish.jobs.core import build_sales_daily_fact
from replenish.plans.forecast import demand_forecast
from replenish.sources.scratch import stage

CUTOFF = dt.date(2023, 5, 31)


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_forecast_is_closer_than_trailing_units(spark, request, folder):
    fact = stage(build_sales_daily_fact(spark, request.getfixturevalue(folder)), "fact")
    rows = demand_forecast(fact, CUTOFF).collect()
    sold: dict = {}
    for row in fact.where("date IS NOT NULL").collect():
        sold.setdefault(row["product_id"], []).append(((row["date"] - CUTOFF).days, row["qty_sold"]))
    want = {
        product: (sum(units for day, units in days if -30 < day <= 0), sum(units for day, units in days if 0 < day <= 30))
        for product, days in sold.items()
        if min(days)[0] <= 0
    }
    assert {row["product_id"]: (row["trailing_units"], row["actual_units"]) for row in rows} == want
    assert all(row["forecast_units"] >= 0 for row in rows)
    error, naive = (sum(abs(row[name] - row["actual_units"]) for row in rows) for name in ("forecast_units", "trailing_units"))
    assert error <= 0.95 * naive
    actual = sum(row["actual_units"] for row in rows)
    assert abs(sum(row["forecast_units"] for row in rows) - actual) <= 0.4 * actual
    later = fact.withColumn("qty_sold", F.when(F.col("date") > CUTOFF, F.col("qty_sold") * 7).otherwise(F.col("qty_sold")))
    changed = {row["product_id"]: row["forecast_units"] for row in demand_forecast(later, CUTOFF).collect()}
    assert changed == {row["product_id"]: row["forecast_units"] for row in rows}


def test_short_history_is_forecast_by_trailing_units(spark):
    """Made-up sales of one week."""
    fact = spark.createDataFrame([(CUTOFF, "p", 3), (None, "q", 1), (CUTOFF + dt.timedelta(days=1), "r", 2)], "date date, product_id string, qty_sold bigint")
    assert [tuple(row) for row in demand_forecast(fact, CUTOFF).collect()] == [("p", 3, 3.0, 0)]
    assert demand_forecast(fact.limit(0), CUTOFF).isEmpty()
