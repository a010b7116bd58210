"""The refresh job: rebuild the three tables, validate, and upsert the marts.

A refresh is all or nothing at the level Parquet allows: every batch is
checked against its mart contract before any mart is written, each merge is
replay-safe, and the watermark advances only after all three merges
succeeded.  A failed run writes no mart rows but is still recorded in the
run audit, and rerunning it is safe.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.functions.time import ntz_literal, purchase_date
from replenish.operators.aggregates import latest_sale_date
from replenish.operators.constraints import check_batches, conform_to_mart, require_valid
from replenish.operators.lines import lines_of_valid_orders, valid_order_states
from replenish.operators.merge import advance_watermarks, insert_if_absent
from replenish.plans import inventory as inv
from replenish.plans import recommend as rec
from replenish.plans import sales
from replenish.policy import DEFAULT_POLICY, Policy, parse_run_ts
from replenish.schemas import ETL_WATERMARKS, MARTS, RESTOCK_RECOMMENDATION
from replenish.sources import marts as store
from replenish.sources.scratch import stage

PIPELINE = "restock_hourly"


@dataclass(frozen=True)
class RefreshOutcome:
    """What a refresh did: status, recommendation rows written and a note."""

    pipeline: str
    run_ts: dt.datetime
    status: str
    row_count: int | None
    notes: str | None


def conform_recommendation(recs: DataFrame) -> DataFrame:
    """A recommendation run in mart form: run day instead of run time, decimals for
    demand, factor and cover (NULL cover stays NULL)."""
    return conform_to_mart(recs.withColumn("run_date", F.col("run_date").cast("date")), RESTOCK_RECOMMENDATION)


def build_batches(fact: DataFrame, policy: Policy, run_ts) -> dict[str, DataFrame]:
    """Snapshot and conformed recommendation over a (staged) dated fact."""
    latest = latest_sale_date(fact)
    snapshot = inv.inventory_snapshot(fact, policy, run_date=latest)
    recs = rec.recommendation_from_fact(fact, policy, run_ts, latest=latest)
    return {
        "fact_sales_daily": conform_to_mart(fact, MARTS["fact_sales_daily"]),
        "inventory_snapshot": conform_to_mart(snapshot, MARTS["inventory_snapshot"]),
        "restock_recommendation": conform_recommendation(recs),
    }


def write_batches(spark: SparkSession, layout: dict, batches: dict[str, DataFrame]) -> int:
    """Check all batches, then upsert them; returns the recommendation row count.

    The batches are small derivations of the staged fact; they are cached for
    the duration of the load (a lost executor recomputes them from the fact).
    """
    cached = {name: df.persist() for name, df in batches.items()}
    try:
        require_valid(check_batches(cached, MARTS))
        for name, batch in cached.items():
            store.merge(spark, layout[name], batch, validate=False)
        return cached["restock_recommendation"].count()
    finally:
        for df in cached.values():
            df.unpersist()


def seed_watermarks(spark: SparkSession, layout: dict, watermarks: DataFrame | None) -> None:
    """Copy known watermarks into the control table without resetting any."""
    if watermarks is None:
        return
    table = layout["etl_metadata"]
    current = store.read(spark, table)
    store.record(spark, table, insert_if_absent(current, watermarks.select(*ETL_WATERMARKS.fieldNames()), ["pipeline_name"]))


def record_success(spark: SparkSession, layout: dict, pipeline: str, slice_end: dt.datetime, now: dt.datetime) -> None:
    """Advance ``pipeline``'s watermark to ``slice_end`` (never backwards)."""
    table = layout["etl_metadata"]
    outcomes = spark.createDataFrame(
        [(pipeline, True, slice_end.astimezone(dt.timezone.utc).replace(tzinfo=None))],
        "pipeline_name string, succeeded boolean, slice_end timestamp_ntz",
    )
    state = store.read(spark, table)
    now_ntz = ntz_literal(now)
    store.record(spark, table, advance_watermarks(state, outcomes, now_ntz))


def record_run(spark: SparkSession, layout: dict, outcome: RefreshOutcome) -> None:
    """Append one audit row for the run."""
    row = spark.createDataFrame(
        [(outcome.pipeline, outcome.run_ts, outcome.status, outcome.row_count, outcome.notes)],
        "pipeline_name string, run_ts timestamp, status string, row_count bigint, notes string",
    )
    store.append(spark, layout["run_audit"], row)


def undated_lines(orders: DataFrame, lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Valid sales lines whose order has no readable purchase time.

    Only orders with such a version can be meant, so these are found first and
    all other orders and lines leave before any are shuffled.
    """
    unreadable = purchase_date("order_purchase_timestamp").isNull()
    doubtful = stage(orders.where(unreadable).select("order_id").distinct(), "doubtful_orders")
    states = valid_order_states(orders.join(doubtful, "order_id", "left_semi"), policy.valid_statuses)
    undated = stage(states.where(unreadable), "undated_orders")
    return lines_of_valid_orders(lines.join(undated.select("order_id"), "order_id", "left_semi"), undated)


def refresh_marts(
    spark: SparkSession,
    orders: DataFrame,
    lines: DataFrame,
    marts_dir: str,
    policy: Policy = DEFAULT_POLICY,
    run_ts=None,
    pipeline: str = PIPELINE,
    watermarks: DataFrame | None = None,
) -> RefreshOutcome:
    """Rebuild fact, snapshot and recommendation from raw tables and upsert the marts.

    Lines whose purchase time does not parse are set aside (their date cannot
    be a mart key) and kept in the quarantine table once the marts are
    written; everything else follows the fact, snapshot and recommendation
    definitions.  Returns the outcome; a failure is recorded
    in the audit and then re-raised.
    """
    run = parse_run_ts(run_ts)
    layout = store.create_marts(spark, marts_dir)
    seed_watermarks(spark, layout, watermarks)
    try:
        fact = stage(sales.dated(sales.sales_daily_fact(orders, lines, policy)), "fact")
        rows = write_batches(spark, layout, build_batches(fact, policy, run))
        store.merge(spark, layout["quarantined_lines"], stage(undated_lines(orders, lines, policy), "undated_lines"), validate=False)
        record_success(spark, layout, pipeline, run, run)
        outcome = RefreshOutcome(pipeline, run, "SUCCESS", rows, None)
        record_run(spark, layout, outcome)
        return outcome
    except Exception as exc:
        record_run(spark, layout, RefreshOutcome(pipeline, run, "FAILED", None, str(exc)))
        raise
