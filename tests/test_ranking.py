"""Distributed ranking and top-k against a sort in plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from replenish.operators.ranking import global_positions, sum_before, top_k, top_k_per_group
from replenish.plans.reports import priority_order


def _rows(n: int, seed: int):
    rng = random.Random(seed)
    # Made-up product ids and quantities with many ties on the first two keys.
    return [(f"p{rng.randint(0, 10**9):09d}-{i}", rng.randint(0, 5), round(rng.random() * 3, 1), rng.randint(0, 2)) for i in range(n)]


def _sorted(rows):
    return sorted(rows, key=lambda r: (-r[1], -r[2], r[0]))


def test_global_positions_match_a_python_sort(spark):
    rows = _rows(3_000, 1)
    df = spark.createDataFrame(rows, "product_id string, recommended_order_qty bigint, avg_daily_sales_30d double, run_date int")
    got = global_positions(df.repartition(7), priority_order()).select("priority", "product_id").collect()
    assert sorted((r[0], r[1]) for r in got) == [(i + 1, r[0]) for i, r in enumerate(_sorted(rows))]


def test_top_k_and_per_group_match_a_python_sort(spark):
    rows = _rows(2_000, 2)
    df = spark.createDataFrame(rows, "product_id string, recommended_order_qty bigint, avg_daily_sales_30d double, run_date int")
    best = [r[0] for r in top_k(df.repartition(5), priority_order(), 10).orderBy("priority").collect()]
    assert best == [r[0] for r in _sorted(rows)[:10]]
    per = top_k_per_group(df.repartition(5), ["run_date"], priority_order(), 10).select("run_date", "priority", "product_id")
    got = sorted(tuple(r) for r in per.collect())
    want = sorted(
        (g, i + 1, r[0]) for g in (0, 1, 2) for i, r in enumerate(_sorted([x for x in rows if x[3] == g])[:10])
    )
    assert got == want
    assert per.where(F.col("priority") > 10).count() == 0


def test_sum_before_spans_blocks(spark):
    values = [5, 0, None, 7, 1, 1, 4, 2]
    rows = spark.createDataFrame(list(enumerate(values, start=1)), "place bigint, value bigint")
    found = sum_before(rows, "value", "place", "earlier", block=3).orderBy("place").collect()
    assert [row.earlier for row in found] == [sum(value or 0 for value in values[:place]) for place in range(len(values))]
