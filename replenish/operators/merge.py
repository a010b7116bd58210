"""Keyed merges expressed as joins, the Parquet form of ``INSERT ... ON CONFLICT``.

All merges are replay-safe: applying the same batch twice gives the same
table as applying it once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.functions.ids import pack_ids, unpack_ids


def untouched(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """The target rows whose key the batch does not hold."""
    keys = list(key)
    return unpack_ids(pack_ids(target).join(pack_ids(batch.select(*keys)), keys, "left_anti")).select(*target.columns)


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert new keys, overwrite every value column of existing keys (NULLs
    included), keep target rows whose key the batch does not touch."""
    return untouched(target, batch, key).unionByName(batch.select(*target.columns))


def insert_if_absent(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add only rows whose key is not in the target; existing rows keep every value."""
    keys = list(key)
    new = rows.select(*target.columns).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new)


def replace_groups(target: DataFrame, batch: DataFrame, group: Sequence[str], touched: DataFrame | None = None) -> DataFrame:
    """Replace every target row of each touched group (e.g. a date) with the batch's rows.

    ``touched`` lists the groups to replace (defaults to the batch's groups);
    a touched group absent from the batch ends up empty.  Groups compare
    NULL-safely, so a NULL date is a group like any other.
    """
    cols = list(group)
    groups = (touched if touched is not None else batch.select(*cols)).select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(cols)]
    ).distinct()
    same = reduce(lambda a, b: a & b, [target[c].eqNullSafe(groups[f"_g{i}"]) for i, c in enumerate(cols)])
    kept = target.join(groups, same, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def advance_watermarks(state: DataFrame, outcomes: DataFrame, now: Column) -> DataFrame:
    """Move each pipeline's watermark to the greatest successful slice end.

    ``outcomes``: ``pipeline_name, succeeded, slice_end``.  Failed runs are
    ignored, a watermark never moves backwards, an unknown pipeline is
    inserted, and ``updated_at`` changes only where the watermark did.
    """
    best = (
        outcomes.where(F.col("succeeded"))
        .groupBy("pipeline_name")
        .agg(F.max("slice_end").alias("_end"))
    )
    joined = state.join(best, "pipeline_name", "full_outer")
    new_mark = F.greatest(F.col("last_watermark_ts"), F.col("_end"))
    moved = F.col("last_watermark_ts").isNull() | (F.col("_end") > F.col("last_watermark_ts"))
    return joined.select(
        "pipeline_name",
        F.coalesce(new_mark, F.col("last_watermark_ts"), F.col("_end")).alias("last_watermark_ts"),
        F.when(F.col("_end").isNotNull() & moved, now.cast("timestamp_ntz")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
