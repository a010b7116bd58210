"""Keyed Parquet tables: the marts, the watermark table and the run audit.

A keyed table is a Parquet folder with a declared schema and key, optionally
partitioned so that a merge rewrites only the partitions a batch touches
(snapshots by ``run_date``, the daily fact by month).  A merge is computed,
its surviving rows written to scratch under the checkpoint directory (so the plan
no longer reads the folder it is about to replace), and then written back with
dynamic partition overwrite.  Replaying a merge is a no-op.

Tables without such a partition are logs: writes only add files, so one that
stops midway leaves every earlier row readable, and reading picks each key's
latest row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replenish.functions.ids import pack_ids, unpack_ids
from replenish.operators.constraints import require_batch_keys
from replenish.operators.merge import replace_groups, untouched
from replenish.schemas import (
    ETL_METADATA,
    FACT_SALES_DAILY,
    INVENTORY_SNAPSHOT,
    QUARANTINED_LINES,
    RESTOCK_RECOMMENDATION,
    RUN_AUDIT,
    TableContract,
)
from replenish.sources.scratch import stage


@dataclass(frozen=True)
class KeyedTable:
    """Where a keyed table lives and how it is laid out.

    With ``latest``, the table is a log: of the rows with one key, that with the greatest
    value in this column counts.  A partition column ``batch`` numbers the micro-batches."""

    contract: TableContract
    path: str
    partition_column: str | None = None
    partition_of: str | None = None
    latest: str | None = None

    @property
    def key(self) -> list[str]:
        return list(self.contract.key)

    def partition_expr(self) -> Column | None:
        if self.partition_column is None:
            return None
        if self.partition_of is None:
            return F.col(self.partition_column)
        return F.trunc(F.col(self.partition_of), "month")

    def storage_schema(self) -> T.StructType:
        fields = list(self.contract.schema.fields)
        if self.partition_column and self.partition_column not in self.contract.columns:
            fields.append(T.StructField(self.partition_column, T.DateType() if self.partition_of else T.LongType(), True))
        return T.StructType(fields)


def mart_layout(marts_dir: str) -> dict[str, KeyedTable]:
    """The standard layout of the marts and control tables under ``marts_dir``."""
    root = marts_dir.rstrip("/")
    return {
        "fact_sales_daily": KeyedTable(FACT_SALES_DAILY, f"{root}/fact_sales_daily", "month", "date"),
        "inventory_snapshot": KeyedTable(INVENTORY_SNAPSHOT, f"{root}/inventory_snapshot", "run_date"),
        "restock_recommendation": KeyedTable(RESTOCK_RECOMMENDATION, f"{root}/restock_recommendation", "run_date"),
        "etl_metadata": KeyedTable(ETL_METADATA, f"{root}/etl_metadata", latest="last_watermark_ts"),
        "run_audit": KeyedTable(RUN_AUDIT, f"{root}/run_audit"),
        "quarantined_lines": KeyedTable(QUARANTINED_LINES, f"{root}/quarantined_lines"),
    }


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _require_absent(error: AnalysisException) -> None:
    """Only a missing folder means an absent table; any other fault must not lead to a fresh write."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def exists(spark: SparkSession, table: KeyedTable) -> bool:
    """Whether the table's folder exists (resolving the relation lists it; no job runs)."""
    try:
        spark.read.schema(table.storage_schema()).parquet(table.path)
        return True
    except AnalysisException as error:
        _require_absent(error)
        return False


def create_if_absent(spark: SparkSession, table: KeyedTable) -> None:
    """Create an empty table with its schema if the folder does not exist; never touch data."""
    if exists(spark, table):
        return
    writer = _empty(spark, table.storage_schema()).write.mode("ignore")
    if table.partition_column:
        writer = writer.partitionBy(table.partition_column)
    writer.parquet(table.path)


MART_NAMES = ("fact_sales_daily", "inventory_snapshot", "restock_recommendation")


def create_marts(spark: SparkSession, marts_dir: str) -> dict[str, KeyedTable]:
    """Create the three marts if absent (existing ones are left alone) and return
    the whole layout; control tables are created by their first write."""
    layout = mart_layout(marts_dir)
    for name in MART_NAMES:
        create_if_absent(spark, layout[name])
    return layout


def is_empty(spark: SparkSession, table: KeyedTable) -> bool:
    """Whether the table is absent or holds no rows."""
    return not exists(spark, table) or read(spark, table).isEmpty()


def read(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The table's rows in contract column order (empty when the folder is absent)."""
    try:
        df = spark.read.schema(table.storage_schema()).parquet(table.path)
    except AnalysisException as error:
        _require_absent(error)
        return _empty(spark, table.contract.schema)
    if table.latest:
        row = F.max_by(F.struct(*table.contract.columns), table.latest).alias("_row")
        df = df.groupBy(*table.key).agg(row).select("_row.*")
    return df.select(*table.contract.columns)


def record(spark: SparkSession, table: KeyedTable, rows: DataFrame) -> None:
    """Add the rows that a log doesn't hold yet; no file of it is ever rewritten."""
    new = stage(rows.select(*table.contract.columns).subtract(read(spark, table)), table.contract.name)
    if not new.isEmpty():
        append(spark, table, new)


def read_batches(spark: SparkSession, table: KeyedTable, before: int) -> DataFrame:
    """The rows that micro-batches before this one wrote."""
    try:
        df = spark.read.schema(table.storage_schema()).parquet(table.path)
    except AnalysisException as error:
        _require_absent(error)
        return _empty(spark, table.contract.schema)
    return df.where(F.col("batch") < before).select(*table.contract.columns)


def write_batch(table: KeyedTable, rows: DataFrame, batch_id: int, mode: str = "overwrite") -> None:
    """Write a micro-batch's own folder of ``table``; what other micro-batches wrote stays."""
    columns = [name for name in table.contract.columns if name != "batch"]
    rows.select(*columns).write.mode(mode).parquet(f"{table.path}/batch={batch_id}")


def partition_values(df: DataFrame, table: KeyedTable) -> list:
    """Distinct partition values a batch touches (months or run dates: a calendar-sized list)."""
    expr = table.partition_expr()
    return [r[0] for r in df.select(expr.alias("_p")).distinct().collect()]


def read_partitions(spark: SparkSession, table: KeyedTable, values: list) -> DataFrame:
    """The rows of the given partitions only; the filter on the partition column
    prunes every other partition folder before any file is opened."""
    try:
        df = spark.read.schema(table.storage_schema()).parquet(table.path)
    except AnalysisException as error:
        _require_absent(error)
        return _empty(spark, table.contract.schema)
    present = [v for v in values if v is not None]
    cond = F.col(table.partition_column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(table.partition_column).isNull()
    return df.where(cond).select(*table.contract.columns)


def _write(df: DataFrame, table: KeyedTable, dynamic: bool) -> None:
    out = df
    writer_cols = table.contract.columns
    if table.partition_column and table.partition_of:
        out = out.withColumn(table.partition_column, table.partition_expr())
        writer_cols = writer_cols + [table.partition_column]
    out = out.select(*writer_cols)
    if table.partition_column:
        out = unpack_ids(pack_ids(out).hint("rebalance", table.partition_column))
    writer = out.write.mode("overwrite")
    if table.partition_column:
        writer = writer.partitionBy(table.partition_column)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(table.path)


def merge(spark: SparkSession, table: KeyedTable, batch: DataFrame, validate: bool = True) -> None:
    """Upsert ``batch`` by key, rewriting only the partitions it touches.

    A batch to validate is staged first, so checking its keys and writing it
    compute it once.  The first load into an absent or empty table is a plain
    write.  Later ones stage only the stored rows that stay, so a batch that is
    not validated must not read the table itself.  Partitioned writes are rebalanced on the partition column, so each
    partition gets a few well-sized files rather than one per task.
    """
    rows = batch.select(*table.contract.columns)
    if validate:
        rows = stage(rows, f"{table.contract.name}_batch")
        require_batch_keys(rows, table.key, table.contract.name)
    if is_empty(spark, table):
        _write(rows, table, dynamic=False)
        return
    if table.partition_column:
        target = read_partitions(spark, table, partition_values(rows, table))
        if target.isEmpty():
            _write(rows, table, dynamic=True)
            return
    else:
        target = read(spark, table)
    kept = stage(untouched(target, rows, table.key), table.contract.name)
    _write(kept.unionByName(rows), table, dynamic=table.partition_column is not None)


def target_part(target: DataFrame, table: KeyedTable) -> Column:
    if table.partition_of is None:
        return target[table.partition_column]
    return F.trunc(target[table.partition_of], "month")


def replace(spark: SparkSession, table: KeyedTable, rows: DataFrame) -> None:
    """Replace the whole table with ``rows``; staged first when the table exists,
    so ``rows`` may read the table it replaces."""
    out = rows.select(*table.contract.columns)
    _write(stage(out, table.contract.name) if exists(spark, table) else out, table, dynamic=False)


def append(spark: SparkSession, table: KeyedTable, rows: DataFrame) -> None:
    """Append rows (the run audit); earlier rows are never rewritten."""
    create_if_absent(spark, table)
    rows.select(*table.contract.columns).write.mode("append").parquet(table.path)


def _clear_partition(spark: SparkSession, table: KeyedTable, value: dt.date | None) -> None:
    """Overwrite one partition with no rows."""
    name = "__HIVE_DEFAULT_PARTITION__" if value is None else value.isoformat()
    columns = [field for field in table.storage_schema().fields if field.name != table.partition_column]
    _empty(spark, T.StructType(columns)).write.mode("overwrite").parquet(f"{table.path}/{table.partition_column}={name}")


def replace_dates(spark: SparkSession, table: KeyedTable, rows: DataFrame, dates: DataFrame, date_col: str = "date") -> None:
    """Replace every row dated on one of ``dates`` with ``rows``; other rows stay.

    The touched dates are a calendar-sized list, read once.  Only the
    partitions holding them are read and rewritten, one that ends up without
    rows by an empty file.
    """
    if is_empty(spark, table):
        _write(rows.select(*table.contract.columns), table, dynamic=False)
        return
    values = [r[0] for r in dates.select(date_col).distinct().collect()]
    touched = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(date_col, T.DateType())]))
    batch = rows.select(*table.contract.columns)
    if table.partition_column is None:
        replace(spark, table, replace_groups(read(spark, table), batch, [date_col], touched))
        return

    def to_part(v):
        return v.replace(day=1) if (v is not None and table.partition_of) else v

    parts = sorted({to_part(v) for v in values}, key=lambda v: (v is not None, v))
    merged = stage(replace_groups(read_partitions(spark, table, parts), batch, [date_col], touched), table.contract.name)
    present = {r[0] for r in merged.select(target_part(merged, table).alias("_q")).distinct().collect()}
    for part in set(parts) - present:
        _clear_partition(spark, table, part)
    if present:
        _write(merged, table, dynamic=True)
