"""Mart jobs: the hourly refresh, conform and constraint checks, keyed upserts,
mart reports and the CSV hand-off.

Jobs that maintain marts write them under a fresh folder inside the
session's checkpoint directory and return the stored table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.jobs.core import (
    REPORT_RUN_TS,
    recommend_from_fact,
    build_sales_daily_fact,
    staged_fact,
    valid_sales_lines,
    visibility_cutoff,
)
from replenish.operators.constraints import check_batches
from replenish.plans import inventory as inv
from replenish.plans import reports
from replenish.plans.fact_changes import record_changes
from replenish.plans.marts import conform_recommendation, refresh_marts
from replenish.operators.orders import visible_at
from replenish.plans.sales import dated, fact_sales_daily
from replenish.plans.versioned import refresh_version, version_totals
from replenish.policy import DEFAULT_POLICY, Policy
from replenish.schemas import MARTS
from replenish.sources import marts as store
from replenish.sources.csv import export_single_csv
from replenish.sources.scratch import scratch_dir, stage
from replenish.sources.tables import read_lines, read_orders, read_watermarks


def _run(spark: SparkSession, tables_dir: str, marts_dir: str, run_ts, visible=None, policy: Policy = DEFAULT_POLICY):
    cutoff = visibility_cutoff(visible)
    orders = read_orders(spark, tables_dir)
    lines = read_lines(spark, tables_dir)
    if cutoff is not None:
        orders = orders.where(F.col("ingested_at") <= cutoff)
        lines = lines.where(F.col("ingested_at") <= cutoff)
    return refresh_marts(spark, orders, lines, marts_dir, policy, run_ts, watermarks=read_watermarks(spark, tables_dir))


def hourly_mart_refresh(spark: SparkSession, tables_dir: str, run_ts=REPORT_RUN_TS, runs: int = 1) -> DataFrame:
    """Run the refresh ``runs`` times into new marts (a rerun changes nothing) and
    return the stored recommendation mart."""
    marts_dir = scratch_dir(spark, "marts")
    for _ in range(runs):
        _run(spark, tables_dir, marts_dir, run_ts)
    return store.read(spark, store.mart_layout(marts_dir)["restock_recommendation"])


def recommendation_mart_conform(spark: SparkSession, tables_dir: str, run_ts=REPORT_RUN_TS) -> DataFrame:
    """A recommendation run cast to the mart's columns and types."""
    return conform_recommendation(recommend_from_fact(staged_fact(spark, tables_dir), DEFAULT_POLICY, run_ts))


def mart_constraint_check(spark: SparkSession, tables_dir: str, run_ts=REPORT_RUN_TS) -> DataFrame:
    """NOT NULL and key violations of a refresh's three batches (NULL fact dates kept)."""
    fact = staged_fact(spark, tables_dir)
    snapshot = inv.inventory_snapshot(fact, DEFAULT_POLICY)
    recs = conform_recommendation(recommend_from_fact(fact, DEFAULT_POLICY, run_ts))
    batches = {"fact_sales_daily": fact, "inventory_snapshot": snapshot, "restock_recommendation": recs}
    return check_batches(batches, MARTS)


def sales_daily_upsert(
    spark: SparkSession, tables_dir: str, target_visible="2023-06-01 00:00:00", batch_from: dt.date = dt.date(2023, 5, 1)
) -> DataFrame:
    """Merge a batch of recent daily sales into a fact mart loaded earlier, twice (replay)."""
    table = store.mart_layout(scratch_dir(spark, "marts"))["fact_sales_daily"]
    target = dated(build_sales_daily_fact(spark, tables_dir, visible=target_visible))
    batch = build_sales_daily_fact(spark, tables_dir).where(F.col("date") >= F.lit(batch_from))
    store.merge(spark, table, target)
    store.merge(spark, table, batch)
    store.merge(spark, table, batch)
    return store.read(spark, table)


def inventory_snapshot_upsert(spark: SparkSession, tables_dir: str, target_visible="2023-06-01 00:00:00") -> DataFrame:
    """Merge today's snapshot into a snapshot mart holding an earlier one, twice (replay)."""
    table = store.mart_layout(scratch_dir(spark, "marts"))["inventory_snapshot"]
    target = inv.inventory_snapshot(staged_fact(spark, tables_dir, visible=target_visible))
    batch = inv.inventory_snapshot(staged_fact(spark, tables_dir))
    store.merge(spark, table, target)
    store.merge(spark, table, batch)
    store.merge(spark, table, batch)
    return store.read(spark, table)


# Three recommendation runs merged in order: (run time, data visible at), UTC.
RECOMMENDATION_RUNS = (
    ("2026-01-17 03:10:00", "2023-06-20 00:00:00"),
    ("2026-01-17 04:10:00", None),
    ("2026-01-18 03:10:00", "2023-06-25 00:00:00"),
)


def recommendation_upsert(spark: SparkSession, tables_dir: str, runs=RECOMMENDATION_RUNS) -> DataFrame:
    """Merge recommendation runs into a mart keyed by run day and product; a day's last run wins."""
    table = store.mart_layout(scratch_dir(spark, "marts"))["restock_recommendation"]
    for run_ts, visible in runs:
        recs = conform_recommendation(recommend_from_fact(staged_fact(spark, tables_dir, visible=visible), DEFAULT_POLICY, run_ts))
        store.merge(spark, table, recs)
    store.merge(spark, table, recs)
    return store.read(spark, table)


def restock_kpis_by_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures for every run date held in the recommendation mart."""
    mart = recommendation_upsert(spark, tables_dir)
    return reports.kpis_with_status_counts(mart, ["run_date"]).select(
        "run_date", "products", "no_sales", "low_stock", "ok", "overstock", "total_order_qty", "restock_share_pct"
    )


def top_restock_by_run_date(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products to reorder first on each run date held in the mart."""
    return reports.top_restock_by_run_date(recommendation_upsert(spark, tables_dir), k)


def stale_sales_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact mart rows an upsert-only load left wrong, against a full recompute."""
    mart = sales_daily_upsert(spark, tables_dir)
    truth = dated(build_sales_daily_fact(spark, tables_dir))
    return reports_stale(mart, truth)


def reports_stale(mart: DataFrame, truth: DataFrame) -> DataFrame:
    """``missing`` (only in truth), ``stale`` (only in the mart) or ``changed`` measures, per key."""
    m = mart.select("date", "product_id", F.col("qty_sold").alias("mart_qty"), F.col("revenue").alias("_mr"), F.col("freight_total").alias("_mf"), F.lit(True).alias("_m"))
    t = truth.select("date", "product_id", F.col("qty_sold").alias("true_qty"), F.col("revenue").alias("_tr"), F.col("freight_total").alias("_tf"), F.lit(True).alias("_t"))
    j = m.join(t, ["date", "product_id"], "full_outer")
    kind = (
        F.when(F.col("_m").isNull(), F.lit("missing"))
        .when(F.col("_t").isNull(), F.lit("stale"))
        .when(
            ~F.col("mart_qty").eqNullSafe(F.col("true_qty"))
            | ~F.col("_mr").eqNullSafe(F.col("_tr"))
            | ~F.col("_mf").eqNullSafe(F.col("_tf")),
            F.lit("changed"),
        )
    )
    return j.withColumn("kind", kind).where(F.col("kind").isNotNull()).select("date", "product_id", "kind", "mart_qty", "true_qty")


def sales_daily_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the daily fact as one sorted, headered CSV file and read it back typed."""
    folder = scratch_dir(spark, "export") + "/fact_sales_daily"
    return export_single_csv(build_sales_daily_fact(spark, tables_dir), folder, MARTS["fact_sales_daily"].schema, ["date", "product_id"])


# Four refresh runs: (run time, data visible at); the last sees no valid sale and fails.
AUDITED_RUNS = (
    ("2026-01-17 03:10:00", None),
    ("2026-01-17 04:10:00", None),
    ("2026-01-18 03:10:00", "2023-06-25 00:00:00"),
    ("2026-01-18 04:10:00", "2020-12-31 00:00:00"),
)


def run_audit_log(spark: SparkSession, tables_dir: str, runs=AUDITED_RUNS) -> DataFrame:
    """Run the refresh several times into one set of marts and return the audit log."""
    marts_dir = scratch_dir(spark, "marts")
    for run_ts, visible in runs:
        try:
            _run(spark, tables_dir, marts_dir, run_ts, visible)
        except ValueError:
            pass
    return store.read(spark, store.mart_layout(marts_dir)["run_audit"])


def units_conservation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units conserved from valid lines to the fact to the snapshot; raises if not."""
    lines = stage(valid_sales_lines(spark, tables_dir), "valid_lines")
    fact = stage(fact_sales_daily(lines), "fact")
    snapshot = inv.inventory_snapshot(fact, DEFAULT_POLICY)
    valid_lines = lines.count()
    f = fact.agg(F.sum("qty_sold").alias("u"), F.count_distinct("product_id").alias("p")).first()
    s = snapshot.agg(F.sum("cumulative_qty_sold").alias("u"), F.count(F.lit(1)).alias("p")).first()
    balanced = valid_lines == f["u"] == s["u"] and f["p"] == s["p"]
    if not balanced:
        raise AssertionError(f"units not conserved: lines {valid_lines}, fact {f['u']}, snapshot {s['u']}")
    return spark.createDataFrame(
        [(valid_lines, f["u"], s["u"], f["p"], s["p"], balanced)],
        "valid_lines bigint, fact_units bigint, snapshot_units bigint, products_in_fact bigint, "
        "products_in_snapshot bigint, balanced boolean",
    )


def mart_versioned_refresh(spark: SparkSession, tables_dir: str, runs=RECOMMENDATION_RUNS[:2]) -> DataFrame:
    """Refresh the marts once per run, each as one version, and total every version read back."""
    root = scratch_dir(spark, "versioned-marts")
    for run_ts, visible in runs:
        cutoff = visibility_cutoff(visible)
        orders, lines = visible_at(read_orders(spark, tables_dir), cutoff), visible_at(read_lines(spark, tables_dir), cutoff)
        refresh_version(spark, orders, lines, root, run_ts=run_ts)
    return version_totals(spark, root)


def sales_fact_changes(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """What each arrival day changed in the daily fact; a later run on the same ``path`` adds only newer days."""
    changes = record_changes(read_orders(spark, tables_dir), read_lines(spark, tables_dir), path or scratch_dir(spark, "fact-changes"))
    return changes.select("arrived_on", "date", "product_id", "change", "qty_change", "qty_sold", "revenue", "freight_total")
