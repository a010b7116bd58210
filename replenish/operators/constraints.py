"""Table contracts: conform a batch to a mart and count rule violations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenish.functions.ids import pack_ids
from replenish.schemas import TableContract


class ConstraintViolation(ValueError):
    """A batch breaks a NOT NULL or key rule; nothing may be written."""


def conform_to_mart(df: DataFrame, contract: TableContract) -> DataFrame:
    """Select the mart's columns in order and cast them to the mart's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.schema.fields])


def constraint_counts(df: DataFrame, contract: TableContract) -> DataFrame:
    """One row per rule: ``not_null:COLUMN`` for each NOT NULL column, and ``primary_key``.

    One pass: rows are first grouped by key (partially aggregated, so a
    repeated key collapses before the shuffle), then the groups are summed.
    The key rule counts rows minus distinct key tuples, NULLs comparing equal.
    """
    not_null = contract.not_null
    per_key = pack_ids(df).groupBy(*contract.key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_nn{i}") for i, c in enumerate(not_null)],
    )
    totals = per_key.agg(
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).alias("_dup"),
        *[F.coalesce(F.sum(f"_nn{i}"), F.lit(0)).alias(f"_nn{i}") for i in range(len(not_null))],
    )
    pairs = ", ".join([f"'not_null:{c}', _nn{i}" for i, c in enumerate(not_null)] + ["'primary_key', _dup"])
    rules = totals.selectExpr(f"stack({len(not_null) + 1}, {pairs}) AS (rule, violations)")
    return rules.select(
        F.lit(contract.name).alias("table_name"), "rule", F.col("violations").cast("bigint").alias("violations")
    )


def check_batches(batches: dict[str, DataFrame], contracts: dict[str, TableContract]) -> DataFrame:
    """Violations of every rule of every batch, with ``blocks_load`` on all rows
    when any count is above zero (the load is all or nothing).

    The rule table has a fixed, small number of rows, so the flag is a window
    over all of it.
    """
    parts = [constraint_counts(batches[name], contracts[name]) for name in batches]
    rules = reduce(DataFrame.unionByName, parts)
    return rules.withColumn("blocks_load", F.max(F.col("violations") > 0).over(Window.partitionBy()))


def require_valid(report: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` listing the broken rules, if any."""
    broken = report.where(F.col("violations") > 0).collect()
    if broken:
        detail = ", ".join(f"{r['table_name']}.{r['rule']}={r['violations']}" for r in broken)
        raise ConstraintViolation(f"load blocked by constraint violations: {detail}")


def require_batch_keys(batch: DataFrame, key: list[str], name: str = "batch") -> None:
    """Reject a batch with a NULL or repeated key before anything is written.

    One pass: rows are grouped by key (partially aggregated) and the groups
    summed, giving rows, distinct keys and rows with a NULL key part.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    row = (
        pack_ids(batch).groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
            F.count(F.lit(1)).alias("keys"),
            F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).alias("null_keys"),
        )
        .first()
    )
    if row["null_keys"]:
        raise ConstraintViolation(f"{name}: {row['null_keys']} rows with a NULL key {key}")
    if row["rows"] != row["keys"]:
        raise ConstraintViolation(f"{name}: {row['rows'] - row['keys']} rows repeat a key {key}")


def require_non_empty(df: DataFrame, what: str) -> DataFrame:
    """Fail the run when ``df`` has no rows; returns ``df`` otherwise."""
    if df.isEmpty():
        raise ValueError(f"nothing to do: {what} is empty")
    return df
