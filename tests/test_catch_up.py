"""Marts that catch up slice by slice, with stops, against slices worked out from the raw tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from replenish.jobs import incremental as jobs
from replenish.operators.orders import visible_at
from replenish.functions.time import utc_instant
from replenish.plans import incremental as inc
from replenish.plans.marts import conform_recommendation
from replenish.plans.recommend import recommendation_from_fact
from replenish.plans.sales import FACT_COLUMNS, fact_sales_daily, sales_lines
from replenish.schemas import FACT_SALES_DAILY
from replenish.sources import marts as store
from replenish.sources.order_history import write_order_history
from replenish.sources.scratch import scratch_dir
from replenish.sources.tables import read_lines, read_orders
from tests.compare import normalise

PIPELINE, RUNS = jobs.INCREMENTAL_PIPELINE, 3


def _expected(spark, tables_dir, fact: dict, start: dt.datetime) -> list[tuple]:
    """Every slice from all data visible at its end, the fact as a plain dictionary by date."""
    found = []
    for run in range(1, RUNS + 1):
        begin, end = start + (run - 1) * dt.timedelta(days=7), start + run * dt.timedelta(days=7)
        seen = [visible_at(rows, utc_instant(end)) for rows in (read_orders(spark, tables_dir), read_lines(spark, tables_dir))]
        sold = sales_lines(*seen).where(F.col("purchase_ts") <= utc_instant(end)).persist()
        touched = {row[0] for row in sold.where(F.col("purchase_ts") > utc_instant(begin)).select("sale_date").distinct().collect()}
        rows = [tuple(row) for row in fact_sales_daily(sold).where(F.col("date").isin(list(touched))).collect()]
        fact = {**fact, **{day: [row for row in rows if row[0] == day] for day in touched}}
        whole = spark.createDataFrame([row for day in fact.values() for row in day], FACT_SALES_DAILY.schema)
        found += map(tuple, conform_recommendation(recommendation_from_fact(whole, run_ts=end)).collect())
        sold.unpersist()
    return normalise(found)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stops_between_writes_change_nothing(spark, request, folder, monkeypatch):
    tables_dir = request.getfixturevalue(folder)
    marts_dir, start = jobs._marts_at_watermark(spark, tables_dir, PIPELINE)
    layout, history = store.mart_layout(marts_dir), scratch_dir(spark, "history")
    before: dict = {}
    for row in store.read(spark, layout["fact_sales_daily"]).select(*FACT_COLUMNS).collect():
        before.setdefault(row["date"], []).append(tuple(row))
    want = _expected(spark, tables_dir, before, start)
    write_order_history(read_orders(spark, tables_dir), read_lines(spark, tables_dir), history)

    def advance():
        return inc.catch_up(spark, history, marts_dir, PIPELINE, start + RUNS * dt.timedelta(days=7))

    merge, replace = store.merge, store.replace_dates
    stops = [("replace_dates", replace, "fact_sales_daily"), ("merge", merge, "inventory_snapshot"), ("merge", merge, "restock_recommendation")]
    for name, write, mart in stops:

        def write_and_stop(spark, table, *rest, write=write, mart=mart, **options):
            write(spark, table, *rest, **options)
            if table.contract.name == mart:
                raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(store, name, write_and_stop)
            advance()
    assert len(advance()) == RUNS and advance() == []
    assert normalise(map(tuple, store.read(spark, layout["restock_recommendation"]).collect())) == want
    statuses = [row["status"] for row in store.read(spark, layout["run_audit"]).collect()]
    assert sorted(statuses) == ["FAILED"] * 3 + ["SUCCESS"] * RUNS
    assert inc.watermark_of(store.read(spark, layout["etl_metadata"]), PIPELINE) == start + RUNS * dt.timedelta(days=7)


def test_a_slice_opens_only_its_days(spark, sf001):
    history = scratch_dir(spark, "history")
    write_order_history(read_orders(spark, sf001), read_lines(spark, sf001), history)
    first, last = dt.date(2023, 5, 1), dt.date(2023, 5, 7)
    known = inc.sales_known_at(spark, history, dt.datetime(2023, 8, 1), first, last)
    opened = {file.split("purchase_day=")[1][:10] for file in known.inputFiles()}
    assert opened and all(str(first) <= day <= str(last) for day in opened)
    assert "Exchange" not in known._jdf.queryExecution().executedPlan().toString()
    want = sales_lines(read_orders(spark, sf001), read_lines(spark, sf001)).where(F.col("sale_date").between(first, last))
    columns = ["order_id", "order_item_id", "price", "purchase_ts"]
    assert normalise(known.select(*columns).collect()) == normalise(want.select(*columns).collect())
    assert inc.sales_known_at(spark, history, dt.datetime(2023, 8, 1), dt.date(1999, 1, 1), dt.date(1999, 1, 2)).isEmpty()
