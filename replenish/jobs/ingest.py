"""Ingest and monitoring jobs over the raw exports.

The ingest jobs read with declared schemas, remove exact repeats, flag rows
that cannot be used, and write clean rows and problem rows to separate
tables; they return both together, read back, with the problem code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.operators.lines import flag_line_problems
from replenish.operators.orders import distinct_order_rows, flag_order_problems, orders_current_state as current_state
from replenish.plans import quality
from replenish.policy import VALID_STATUSES
from replenish.schemas import CURRENT_ORDERS
from replenish.sources import marts as store
from replenish.sources.scratch import scratch_dir
from replenish.sources.tables import read_lines, read_orders, read_products, read_translation



def split_by_problem(df: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write rows without a problem to ``clean_path`` and the rest to
    ``quarantine_path``; return both read back as one table."""
    df.where(F.col("problem").isNull()).write.mode("overwrite").parquet(clean_path)
    df.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(clean_path).unionByName(
        spark.read.schema(df.schema).parquet(quarantine_path)
    )


def orders_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order rows with parsed purchase time and a quarantine code."""
    rows = distinct_order_rows(read_orders(spark, tables_dir)).select(
        "order_id", "order_status", "order_purchase_timestamp", "ingested_at"
    )
    flagged = flag_order_problems(rows).select(
        "order_id", "order_status", "order_purchase_timestamp", "purchase_ts", "ingested_at", "problem"
    )
    root = scratch_dir(spark, "ingest")
    return split_by_problem(flagged, f"{root}/orders_clean", f"{root}/orders_quarantine")


def order_lines_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order lines with a quarantine code for unknown orders or products."""
    flagged = flag_line_problems(
        read_lines(spark, tables_dir), read_orders(spark, tables_dir), read_products(spark, tables_dir)
    ).select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "ingested_at", "problem")
    root = scratch_dir(spark, "ingest")
    return split_by_problem(flagged, f"{root}/lines_clean", f"{root}/lines_quarantine")


def orders_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row per order merged into a keyed current-orders table (twice: replay is a no-op)."""
    table = store.KeyedTable(CURRENT_ORDERS, scratch_dir(spark, "marts") + "/current_orders")
    state = current_state(read_orders(spark, tables_dir))
    store.merge(spark, table, state)
    store.merge(spark, table, state)
    return store.read(spark, table)


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the known defects of the raw tables."""
    return quality.raw_quality_report(
        read_orders(spark, tables_dir),
        read_lines(spark, tables_dir),
        read_products(spark, tables_dir),
        read_translation(spark, tables_dir),
    )


def order_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per purchase day and raw status text, with validity."""
    return quality.order_status_daily(current_state(read_orders(spark, tables_dir)), VALID_STATUSES)


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchase day: late-arriving orders and the lookback needed to catch them."""
    return quality.late_arrivals_report(current_state(read_orders(spark, tables_dir)))
