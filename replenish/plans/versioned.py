"""The refresh in versions: fact, snapshot and recommendation change together or not at all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.plans import sales
from replenish.plans.marts import build_batches
from replenish.policy import DEFAULT_POLICY, Policy, parse_run_ts
from replenish.sources import versions
from replenish.sources.scratch import stage

#: What counts as the units of each mart.
UNITS = {"fact_sales_daily": "qty_sold", "inventory_snapshot": "cumulative_qty_sold", "restock_recommendation": "recommended_order_qty"}


def refresh_version(
    spark: SparkSession, orders: DataFrame, lines: DataFrame, root: str, policy: Policy = DEFAULT_POLICY, run_ts=None
) -> str:
    """Rebuild the three marts from raw tables, upsert them and publish them as one version.

    Sales whose purchase time does not parse stay out, as no mart key can hold them."""
    run = parse_run_ts(run_ts)
    fact = stage(sales.dated(sales.sales_daily_fact(orders, lines, policy)), "fact")
    batches = build_batches(fact, policy, run)
    derived = {name: stage(batch, name) for name, batch in batches.items() if name != "fact_sales_daily"}
    return versions.publish(spark, root, batches | derived, run)


def version_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and units of every mart in every version, read back in full, and which version is current."""
    latest = versions.current(spark, root)
    published = {row["version"]: row for row in versions.publications(spark, root).collect()}
    parts = [
        versions.read_mart(spark, root, name, row).agg(F.count(F.lit(1)).alias("row_count"), F.sum(units).cast("bigint").alias("units"))
        .select(F.lit(version).alias("version"), F.lit(name).alias("mart_name"), "row_count", F.coalesce("units", F.lit(0)).alias("units"))
        for version, row in published.items()
        for name, units in UNITS.items()
    ]
    times = versions.publications(spark, root).select("version", F.col("run_ts").alias("version_run_ts")).distinct()
    return reduce(DataFrame.unionByName, parts).join(times, "version").select(
        "version_run_ts", "mart_name", "row_count", "units", (F.col("version") == latest["version"]).alias("is_current")
    )
