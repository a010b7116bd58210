"""Replayed histories against a day-by-day account in plain Python, and the choice of safety factors."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from replenish.jobs import reports
from replenish.jobs.core import staged_fact
from replenish.plans.simulation import simulate_scenarios
from replenish.schemas import FACT_SALES_DAILY, POLICY_SCENARIOS
from replenish.sources.tables import read_category_policies, read_products, read_scenarios


def _account(sales: dict[dt.date, int], first: dt.date, last: dt.date, start: int, lead: int, factor: float) -> tuple:
    stock, due, lost, empty, orders = start, defaultdict(int), 0, 0, []
    day = first
    while day <= last:
        stock += due.pop(day, 0)
        wanted = sales.get(day, 0)
        lost += max(wanted - stock, 0)
        stock = max(stock - wanted, 0)
        mean = sum(sales.get(day - dt.timedelta(back), 0) for back in range(30)) / 30.0
        missing = math.ceil(mean * lead + math.ceil(mean * lead * factor)) - stock - sum(due.values())
        if missing > 0:
            orders.append(missing)
            due[day + dt.timedelta(max(lead, 1))] += missing
        empty += stock == 0
        day += dt.timedelta(1)
    return sum(sales.values()), lost, empty, len(orders), sum(orders), sum(due.values()), stock


def _histories(fact):
    sales = defaultdict(dict)
    for row in fact.where("date IS NOT NULL").collect():
        sales[row["product_id"]][row["date"]] = row["qty_sold"]
    days = [day for sold in sales.values() for day in sold]
    return sales, min(days), max(days)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scenarios_match_the_account(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    sales, first, last = _histories(staged_fact(spark, tables_dir))
    scenarios = {row["scenario_id"]: row for row in read_scenarios(spark, tables_dir).collect()}
    rows = reports.replenishment_simulation(spark, tables_dir).collect()
    assert len(rows) == len(scenarios) * len(sales)
    checked = rows if folder == "sf001" else sorted(rows)[::17]
    for row in checked:
        policy = scenarios[row["scenario_id"]]
        expected = _account(sales[row["product_id"]], first, last, policy["starting_stock"], policy["lead_time_days"], float(policy["safety_factor"]))
        assert tuple(row)[4:] == expected, row
    for row in rows:
        assert row["starting_stock"] + row["ordered_units"] == row["demand_units"] - row["lost_units"] + row["closing_stock"] + row["on_order_units"]


def test_no_sales(spark):
    scenarios = spark.createDataFrame([(1, "only", 5, 7, Decimal("0.30"), 60)], POLICY_SCENARIOS)
    undated = spark.createDataFrame([(None, "p", 1, None, None)], "date date, product_id string, qty_sold bigint, revenue decimal(18,2), freight_total decimal(18,2)")
    assert simulate_scenarios(undated, scenarios).count() == 0
    assert simulate_scenarios(spark.createDataFrame([], FACT_SALES_DAILY.schema), scenarios).count() == 0


def test_chosen_factors(spark, sf001):
    sales, first, last = _histories(staged_fact(spark, sf001))
    category = {row["product_id"]: row["product_category_name"] for row in read_products(spark, sf001).collect()}
    leads = {row["product_category_name"]: row["lead_time_days"] for row in read_category_policies(spark, sf001).collect()}
    totals = defaultdict(lambda: [0, 0, 0])
    for product, sold in sales.items():
        name = category.get(product)
        lead = leads.get(name) if name is not None and leads.get(name) is not None else 7
        for step in range(11):
            demand, lost = _account(sold, first, last, 100, lead, step / 10)[:2]
            total = totals[name, step]
            total[0], total[1], total[2] = total[0] + 1, total[1] + demand, total[2] + lost
    expected = set()
    for name in {key[0] for key in totals}:
        good = [step for step in range(11) if totals[name, step][2] * 100 <= 2 * totals[name, step][1]]
        step = good[0] if good else min(range(11), key=lambda step: (totals[name, step][2], step))
        products, demand, lost = totals[name, step]
        expected.add((name, products, demand, Decimal(step) / 10, lost, bool(good)))
    tuned = reports.category_policy_tuning(spark, sf001)
    assert set(map(tuple, tuned.collect())) == expected
    assert tuned.agg(F.sum("demand_units")).first()[0] == sum(sum(sold.values()) for sold in sales.values())
