"""Distributed ranking and top-k.

A global ``row_number()`` window without a partition moves every row into a
single task.  :func:`global_positions` instead sorts with a range-partitioned
shuffle, numbers rows inside each partition with
``monotonically_increasing_id`` (partition index in the upper bits, row index
in the lower 33 bits), and adds each partition's offset from a prefix sum over
one count per partition -- a table bounded by the number of partitions, not
by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.sources.scratch import stage

_ROW_BITS = 33


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "priority") -> DataFrame:
    """Add the 1-based position of each row in a total ``order`` (ties must be broken by the caller)."""
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    numbered = stage(numbered, "ranked")
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_offset")
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )


def sum_before(positioned: DataFrame, value: str, position: str, name: str, block: int = 100_000) -> DataFrame:
    """Add the sum of ``value`` over all rows at earlier positions (see :func:`global_positions`).

    Rows are summed within blocks of positions, and blocks among each other, so the only
    window in one task has a row per ``block`` rows.
    """
    blocked = positioned.withColumn("_block", F.floor(F.col(position) / block))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = blocked.groupBy("_block").agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_block").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return local.join(offsets, "_block").withColumn(name, F.col("_offset") + F.col("_local")).drop("_block", "_offset", "_local")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "priority") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own
    best ``k`` and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "priority") -> DataFrame:
    """The first ``k`` rows of each group with their 1-based position.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint")).where(F.col(name) <= k)
