"""The policy columns against plain Python arithmetic on many random cases,
plus laws: stock and quantities never negative, daily safety never above the
lead-time safety."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from replenish.operators.policy import apply_policy, attach_parameters
from replenish.policy import DEFAULT_POLICY


def _expected(units: int, stock: int):
    d = units / 30.0
    safety = math.ceil(d * 7 * 0.3)
    point = math.ceil(d * 7 + safety)
    days = stock / d if d > 0 else None
    qty = max(point - stock, 0)
    if d <= 0:
        status = "NO_SALES"
    elif stock <= point:
        status = "LOW_STOCK"
    elif days is not None and days > 60:
        status = "OVERSTOCK"
    else:
        status = "OK"
    return safety, point, qty, status, d, days


def test_policy_matches_plain_arithmetic(spark):
    rng = random.Random(7)
    cases = [(u, s) for u in (0, 1, 11, 29, 30, 31, 100, 300) for s in (0, 1, 2, 10, 22, 32, 60, 100)]
    cases += [(rng.randint(0, 5_000), rng.randint(0, 1_000)) for _ in range(600)]
    df = spark.createDataFrame([(i, u, s) for i, (u, s) in enumerate(cases)], "i int, units_in_window bigint, current_stock bigint")
    recs = apply_policy(attach_parameters(df, DEFAULT_POLICY), 30)
    daily = apply_policy(attach_parameters(df, DEFAULT_POLICY), 30, daily_safety=True).select("i", F.col("safety_stock").alias("daily"))
    rows = recs.join(daily, "i").orderBy("i").collect()
    assert len(rows) == len(cases)
    for r, (u, s) in zip(rows, cases):
        safety, point, qty, status, d, days = _expected(u, s)
        assert (r["safety_stock"], r["reorder_point"], r["recommended_order_qty"], r["status"]) == (safety, point, qty, status), (u, s)
        assert abs(r["avg_daily_sales_30d"] - d) <= 0.00005 + 1e-12
        if days is None:
            assert r["stock_days_left"] is None
        else:
            assert abs(r["stock_days_left"] - days) <= 0.005 + 1e-9
        assert r["recommended_order_qty"] >= 0 and r["daily"] <= r["safety_stock"]
