"""Aggregations over the sales grain and the daily fact.

Every aggregate here is decomposable (count, sum, max), so Spark computes a
partial aggregate in each task before the shuffle: a product holding a large
share of all lines costs one partial row per task, not one row per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _money_sum(column: str) -> Column:
    """Exact decimal sum in cents; NULLs are skipped and an all-NULL group gives NULL."""
    return F.sum(F.col(column).cast(MONEY)).cast(MONEY)


def daily_sales(lines: DataFrame, date_col: str = "sale_date", units: Column | None = None) -> DataFrame:
    """Units, revenue and freight per ``(date, product_id)``.

    ``units`` defaults to one unit per line (a row count); pass a column to
    count units as the sum of a quantity instead.  A NULL date forms its own
    group.  No gaps are filled: a product without sales on a day has no row.
    """
    qty = F.count(F.lit(1)) if units is None else F.coalesce(F.sum(units), F.lit(0))
    return lines.groupBy(F.col(date_col).alias("date"), F.col("product_id")).agg(
        qty.cast("bigint").alias("qty_sold"),
        _money_sum("price").alias("revenue"),
        _money_sum("freight_value").alias("freight_total"),
    )


def latest_sale_date(fact: DataFrame, date_col: str = "date") -> dt.date:
    """Latest non-NULL sale date over the whole fact (one scalar to the driver).

    Raises when no sale has a date, since then there is nothing to anchor the
    snapshot or the demand window on.
    """
    row = fact.agg(F.max(date_col).alias("latest")).first()
    latest = row["latest"] if row is not None else None
    if latest is None:
        raise ValueError("no dated sales: the daily fact has no row with a non-null date")
    return latest


def cumulative_units(fact: DataFrame) -> DataFrame:
    """All-time units per product (one total, not a running sum); NULL dates count."""
    return fact.groupBy("product_id").agg(F.sum("qty_sold").cast("bigint").alias("cumulative_qty_sold"))


def window_bounds(run_day: dt.date, latest: dt.date, days: int) -> tuple[dt.date, dt.date]:
    """The trailing window ``[anchor - (days-1), anchor]``, anchored at the earlier
    of the run day and the latest sale date (the anchor is global, not per product)."""
    anchor = min(run_day, latest)
    return anchor - dt.timedelta(days=days - 1), anchor


def filter_trailing_window(fact: DataFrame, start: dt.date, end: dt.date, date_col: str = "date") -> DataFrame:
    """Rows dated within ``[start, end]``; literal bounds reach the Parquet scan."""
    return fact.where(F.col(date_col).between(F.lit(start), F.lit(end)))


def window_units(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Units per product within the trailing window."""
    return (
        filter_trailing_window(fact, start, end)
        .groupBy("product_id")
        .agg(F.sum("qty_sold").cast("bigint").alias("units_in_window"))
    )


def product_totals(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per product, in one aggregation: all-time units (NULL dates included) and
    units within ``[start, end]`` (NULL when none), by a conditional sum."""
    in_window = F.col("date").between(F.lit(start), F.lit(end))
    return fact.groupBy("product_id").agg(
        F.sum("qty_sold").cast("bigint").alias("cumulative_qty_sold"),
        F.sum(F.when(in_window, F.col("qty_sold"))).cast("bigint").alias("units_in_window"),
    )
