"""Order-level operators: current state, versions, validity.

The order export is append-only: an order can appear several times (exact
repeats, and an interim status followed days later by a final one).  The row
with the greatest ``ingested_at`` is the current state.  Both reductions below
are plain aggregations, so Spark combines map-side before the shuffle on
``order_id`` and a hot order never reaches one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.functions.time import purchase_ts


def project_columns(df: DataFrame, mapping: dict[str, str] | list[str]) -> DataFrame:
    """Select, order and rename columns: a list keeps names, a dict maps source to target."""
    if isinstance(mapping, dict):
        return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
    return df.select(*mapping)


def visible_at(df: DataFrame, cutoff: Column | None) -> DataFrame:
    """Rows that had arrived by ``cutoff`` (``ingested_at <= cutoff``); all rows when None."""
    if cutoff is None:
        return df
    return df.where(F.col("ingested_at") <= cutoff)


def is_valid_status(status: str | Column, statuses: Iterable[str]) -> Column:
    """Exact, case- and blank-sensitive allow-list test; NULL is never valid."""
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(c.isin(list(statuses)), F.lit(False))


def filter_valid_orders(orders: DataFrame, statuses: Iterable[str], status_col: str = "order_status") -> DataFrame:
    """Keep orders whose status is on the allow-list."""
    return orders.where(is_valid_status(status_col, statuses))


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: status and purchase text of its latest version."""
    latest = F.max_by(
        F.struct("order_status", "order_purchase_timestamp", "ingested_at"), F.col("ingested_at")
    )
    return orders.groupBy("order_id").agg(latest.alias("_s")).select(
        "order_id",
        F.col("_s.order_status").alias("order_status"),
        F.col("_s.order_purchase_timestamp").alias("order_purchase_timestamp"),
        F.col("_s.ingested_at").alias("ingested_at"),
    )


def distinct_order_rows(orders: DataFrame) -> DataFrame:
    """Drop exact repeats of the selected columns (rows equal in ``order_id`` and
    ``ingested_at`` are identical), as a hash aggregate on the columns."""
    return orders.distinct()


def orders_current_state(orders: DataFrame) -> DataFrame:
    """Current row per order, with its version count and first arrival time."""
    versions = distinct_order_rows(orders.select("order_id", "order_status", "order_purchase_timestamp", "ingested_at"))
    latest = F.max_by(F.struct("order_status", "order_purchase_timestamp", "ingested_at"), F.col("ingested_at"))
    return versions.groupBy("order_id").agg(
        latest.alias("_s"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.count(F.lit(1)).alias("versions"),
    ).select(
        "order_id",
        F.col("_s.order_status").alias("order_status"),
        F.col("_s.order_purchase_timestamp").alias("order_purchase_timestamp"),
        F.col("_s.ingested_at").alias("ingested_at"),
        "first_ingested_at",
        "versions",
    )


def orders_with_purchase_time(orders: DataFrame) -> DataFrame:
    """Add ``purchase_ts`` parsed from the purchase text."""
    return orders.withColumn("purchase_ts", purchase_ts("order_purchase_timestamp"))


def flag_order_problems(orders: DataFrame) -> DataFrame:
    """Add ``purchase_ts`` and a ``problem`` code for rows unusable downstream.

    First match wins: missing purchase text, unparseable purchase text (empty
    text included), missing status; otherwise NULL.
    """
    with_ts = orders_with_purchase_time(orders)
    problem = (
        F.when(F.col("order_purchase_timestamp").isNull(), F.lit("purchase_time_missing"))
        .when(F.col("purchase_ts").isNull(), F.lit("purchase_time_invalid"))
        .when(F.col("order_status").isNull(), F.lit("status_missing"))
    )
    return with_ts.withColumn("problem", problem)
