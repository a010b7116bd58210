"""Marts published as versions: all three change together, stops publish nothing, and undoing restores."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from replenish.operators.constraints import ConstraintViolation
from replenish.plans.marts import build_batches
from replenish.policy import DEFAULT_POLICY
from replenish.schemas import FACT_SALES_DAILY, MARTS
from replenish.sources import versions
from replenish.sources.scratch import scratch_dir

FIRST, SECOND = (dt.datetime(2026, 1, 17, hour, 10, tzinfo=dt.timezone.utc) for hour in (3, 4))


def batches(spark, sales, run_ts):
    rows = [(dt.date.fromisoformat(day), product, units, None, None) for day, product, units in sales]
    return build_batches(spark.createDataFrame(rows, FACT_SALES_DAILY.schema), DEFAULT_POLICY, run_ts)


def contents(spark, root, publication):
    return {name: sorted(map(str, versions.read_mart(spark, root, name, publication).collect())) for name in MARTS}


def units(spark, root):
    fact = versions.read_mart(spark, root, "fact_sales_daily", versions.current(spark, root))
    return {(str(row["date"]), row["product_id"]): row["qty_sold"] for row in fact.collect()}


@pytest.fixture
def root(spark):
    """Two months of sales, then a refresh that brings only the second month's."""
    folder = scratch_dir(spark, "test-versions")
    versions.publish(spark, folder, batches(spark, [("2023-04-03", "a", 2), ("2023-05-04", "a", 3), ("2023-05-04", "b", 1)], FIRST), FIRST)
    return folder


def test_untouched_months_are_taken_over_and_keys_merged(spark, root):
    before = versions.current(spark, root)
    held = contents(spark, root, before)
    versions.publish(spark, root, batches(spark, [("2023-05-04", "a", 5)], SECOND), SECOND)
    now = versions.current(spark, root)
    assert units(spark, root) == {("2023-04-03", "a"): 2, ("2023-05-04", "a"): 5, ("2023-05-04", "b"): 1}
    april = "2023-04-01"
    assert now["marts"]["fact_sales_daily"][april] == before["marts"]["fact_sales_daily"][april]
    assert contents(spark, root, before) == held


def test_undoing_restores_the_version_before(spark, root):
    first = versions.current(spark, root)
    held = contents(spark, root, first)
    versions.publish(spark, root, batches(spark, [("2023-05-04", "a", 5)], SECOND), SECOND)
    assert versions.undo(spark, root) == first["version"]
    assert contents(spark, root, versions.current(spark, root)) == held
    with pytest.raises(ValueError, match="no earlier version"):
        versions.undo(spark, root)


@pytest.mark.parametrize("column", ["product_id", "status"])
def test_a_broken_mart_blocks_all_three(spark, root, column):
    held = contents(spark, root, versions.current(spark, root))
    broken = batches(spark, [("2023-05-04", "a", 5)], SECOND)
    broken["restock_recommendation"] = broken["restock_recommendation"].withColumn(column, F.lit(None).cast("string"))
    with pytest.raises(ConstraintViolation):
        versions.publish(spark, root, broken, SECOND)
    assert contents(spark, root, versions.current(spark, root)) == held


@pytest.mark.parametrize("stop_at", ["fact_sales_daily", "restock_recommendation"])
def test_a_stopped_refresh_publishes_nothing_and_can_be_repeated(spark, root, monkeypatch, stop_at):
    held = contents(spark, root, versions.current(spark, root))
    write = versions._write_touched

    def stopping(session, folder, table, *rest):
        written = write(session, folder, table, *rest)
        if table.contract.name == stop_at:
            raise InterruptedError
        return written

    monkeypatch.setattr(versions, "_write_touched", stopping)
    new = batches(spark, [("2023-05-04", "b", 7)], SECOND)
    with pytest.raises(InterruptedError):
        versions.publish(spark, root, new, SECOND)
    assert contents(spark, root, versions.current(spark, root)) == held
    monkeypatch.undo()
    versions.publish(spark, root, new, SECOND)
    assert units(spark, root)[("2023-05-04", "b")] == 7


def test_a_second_writer_is_told(spark, root, monkeypatch):
    write = versions._write_touched
    late = batches(spark, [("2023-05-04", "b", 7)], SECOND)

    def overtaken(session, folder, table, *rest):
        if table.contract.name == "inventory_snapshot":
            monkeypatch.undo()
            versions.publish(spark, root, batches(spark, [("2023-05-04", "a", 5)], SECOND), SECOND)
        return write(session, folder, table, *rest)

    monkeypatch.setattr(versions, "_write_touched", overtaken)
    with pytest.raises(RuntimeError, match="meanwhile"):
        versions.publish(spark, root, late, SECOND)
    assert units(spark, root)[("2023-05-04", "b")] == 1
