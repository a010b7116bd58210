"""Marts that follow orders and order lines, both arriving as streams.

One streaming query reads both, so a single checkpoint holds the progress of both. Spark's
state store keeps each order's versions and lines as they have arrived. From these a
micro-batch works out which sales it adds and which it takes back: a line counts once
its order is valid, a cancellation takes all lines of the order back, and a corrected purchase
time moves them. A line whose order is still to come waits in the state, and an order that
nothing names costs nothing, however many there are.

Added and taken-back sales are written to a log, one folder for each micro-batch, and their sums
per day and product to a second one. The fact's rows of a day are the sums over that day's part
of the log. A replayed micro-batch starts from the same state, writes the same folders anew and
derives the same rows, so it cannot count twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.functions.time import purchase_date
from replenish.operators.aggregates import MONEY
from replenish.operators.constraints import check_batches, conform_to_mart, require_valid
from replenish.operators.orders import is_valid_status
from replenish.plans.marts import build_batches
from replenish.policy import DEFAULT_POLICY, Policy, parse_run_ts
from replenish.schemas import FACT_SALES_DAILY, MARTS, QUARANTINED_LINES, TableContract, schema_of
from replenish.sources import marts as store

UNIT = ["order_item_id", "product_id", "price", "freight_value"]

# Sales that a micro-batch added (units 1) or took back (units -1).
SALES_CHANGES = TableContract(
    "sales_changes",
    schema_of(
        "order_id STRING, order_item_id INT, product_id STRING, price DECIMAL(18,2), freight_value DECIMAL(18,2), "
        "order_status STRING, sale_date DATE, units INT, batch BIGINT, dated BOOLEAN"
    ),
    key=("batch", "order_id", "order_item_id", "units", "sale_date"),
    nullable=("price", "freight_value", "sale_date"),
)

# What a micro-batch changed in the fact. Amounts are counted too: a sum without any is NULL, not 0.
FACT_CHANGES = TableContract(
    "fact_changes",
    schema_of(
        "date DATE, product_id STRING, qty_sold BIGINT, revenue DECIMAL(18,2), prices BIGINT, "
        "freight_total DECIMAL(18,2), freights BIGINT, batch BIGINT, month DATE"
    ),
    key=("batch", "date", "product_id"),
    nullable=("revenue", "freight_total"),
)

SNAPSHOT_DATES = TableContract("snapshot_dates", schema_of("date DATE, batch BIGINT"), key=("batch", "date"))

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def change_tables(state_dir: str) -> dict[str, store.KeyedTable]:
    root = state_dir.rstrip("/")
    return {
        "sales": store.KeyedTable(SALES_CHANGES, f"{root}/sales_changes", "batch"),
        "fact": store.KeyedTable(FACT_CHANGES, f"{root}/fact_changes", "batch"),
        "snapshots": store.KeyedTable(SNAPSHOT_DATES, f"{root}/snapshot_dates", "batch"),
    }


def order_records(orders: DataFrame, lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Order versions and order lines as records of one kind: ``order_id, version, line, arrived``.

    A version that is not a valid sale has no status. ``arrived`` is the time of the micro-batch,
    which a replay repeats."""
    version = F.struct(
        "ingested_at",
        F.when(is_valid_status("order_status", policy.valid_statuses), F.col("order_status")).alias("order_status"),
        purchase_date("order_purchase_timestamp").alias("sale_date"),
    )
    units = lines.select("order_id", F.struct(*UNIT).alias("line"))
    return orders.select("order_id", version.alias("version")).unionByName(units, allowMissingColumns=True).withColumn("arrived", F.current_timestamp())


def _seen(records: str, earlier: bool) -> Column:
    """The distinct records of an order, all or those of earlier micro-batches only."""
    kept = F.filter(records, lambda r: r["arrived"] != F.col("batch_time")) if earlier else F.col(records)
    return F.array_distinct(F.transform(kept, lambda r: r["record"]))


def sales_changes(records: DataFrame) -> DataFrame:
    """The stream of sales that order records add (``units`` 1) and take back (-1).

    Every record is kept with the time of its micro-batch, so an order's earlier sales follow
    from its records of other times."""

    def kept(name: str) -> Column:
        return F.collect_set(F.when(F.col(name).isNotNull(), F.struct(F.col(name).alias("record"), "arrived"))).alias(f"{name}s")

    def sale(lines: Column, version: Column, units: int) -> Column:
        return F.transform(
            lines,
            lambda line: F.struct(*[line[name].alias(name) for name in UNIT], version["order_status"].alias("order_status"), version["sale_date"].alias("sale_date"), F.lit(units).alias("units")),
        )

    known = records.groupBy("order_id").agg(kept("version"), kept("line")).withColumn("batch_time", F.current_timestamp())
    orders = known.select(
        "order_id",
        F.array_max(_seen("versions", True)).alias("before"),
        F.array_max(_seen("versions", False)).alias("now"),
        _seen("lines", True).alias("old"),
        _seen("lines", False).alias("all"),
    )
    before, now, none = F.col("before"), F.col("now"), F.expr("slice(all, 1, 0)")
    moved = ~(before["order_status"].eqNullSafe(now["order_status"]) & before["sale_date"].eqNullSafe(now["sale_date"]))
    taken_back = F.when(moved & before["order_status"].isNotNull(), F.col("old")).otherwise(none)
    added = F.when(now["order_status"].isNull(), none).when(moved, F.col("all")).otherwise(F.array_except("all", "old"))
    return orders.select("order_id", F.inline(F.concat(sale(taken_back, before, -1), sale(added, now, 1))))


def fact_changes(changes: DataFrame) -> DataFrame:
    """Changed units and amounts per day and product."""

    def amount(name: str):
        return F.sum(F.col(name) * F.col("units")).cast(MONEY)

    def count(name: str):
        return F.coalesce(F.sum(F.when(F.col(name).isNotNull(), F.col("units"))), F.lit(0)).cast("bigint")

    return changes.groupBy(F.col("sale_date").alias("date"), "product_id").agg(
        F.sum("units").cast("bigint").alias("qty_sold"),
        amount("price").alias("revenue"),
        count("price").alias("prices"),
        amount("freight_value").alias("freight_total"),
        count("freight_value").alias("freights"),
    )


def fact_of_changes(changes: DataFrame) -> DataFrame:
    """The fact's rows that logged changes add up to; a day and product without units left has none."""
    sums = changes.groupBy("date", "product_id").agg(*[F.sum(name).alias(name) for name in ("qty_sold", "revenue", "prices", "freight_total", "freights")])
    return sums.where(F.col("qty_sold") > 0).select(
        "date",
        "product_id",
        "qty_sold",
        F.when(F.col("prices") > 0, F.col("revenue")).cast(MONEY).alias("revenue"),
        F.when(F.col("freights") > 0, F.col("freight_total")).cast(MONEY).alias("freight_total"),
    )


def _read_log(spark: SparkSession, table: store.KeyedTable) -> DataFrame:
    return spark.read.schema(table.contract.schema).parquet(table.path)


def undated_sales(spark: SparkSession, tables: dict) -> DataFrame:
    """The quarantine: valid lines whose order's current purchase time can't be read."""
    logged = _read_log(spark, tables["sales"]).where(~F.col("dated"))
    unit = ["order_id", "order_item_id", "product_id", "price", "freight_value"]
    open_lines = logged.groupBy(*unit).agg(F.sum("units").alias("units"), F.max_by("order_status", F.struct("batch", "units")).alias("order_status"))
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("purchase_ts", "timestamp"), ("sale_date", "date"))]
    return open_lines.where(F.col("units") > 0).select(*unit, "order_status", *nothing).select(*QUARANTINED_LINES.columns)


def _write_log(table: store.KeyedTable, rows: DataFrame, batch_id: int, part: str) -> None:
    rows.write.mode("overwrite").partitionBy(part).parquet(f"{table.path}/batch={batch_id}")


def refresh_changed_days(spark: SparkSession, tables: dict, fact: store.KeyedTable, batch_id: int) -> None:
    """Bring the fact up to date on the days that a logged micro-batch changed."""
    sold = _read_log(spark, tables["sales"]).where((F.col("batch") == batch_id) & F.col("dated"))
    changed = fact_changes(sold).withColumn("month", F.trunc("date", "month"))
    _write_log(tables["fact"], changed.hint("rebalance", "month"), batch_id, "month")
    log = _read_log(spark, tables["fact"])
    days = [row["date"] for row in log.where(F.col("batch") == batch_id).select("date").distinct().collect()]
    if days:
        months = sorted({day.replace(day=1) for day in days})
        rows = fact_of_changes(log.where(F.col("month").isin(months) & F.col("date").isin(days)))
        store.replace_dates(spark, fact, conform_to_mart(rows, FACT_SALES_DAILY), spark.createDataFrame([(day,) for day in days], "date date"))


def _refresh_stock(spark: SparkSession, tables: dict, layout: dict, batch_id: int, policy: Policy, run_ts) -> None:
    """Rebuild snapshot and recommendation from the fact. The stream keeps one snapshot, which
    moves with the latest sale date; its dates are noted before they are written."""
    fact = store.read(spark, layout["fact_sales_daily"])
    batches = {} if fact.isEmpty() else build_batches(fact, policy, run_ts)
    batches.pop("fact_sales_daily", None)
    require_valid(check_batches(batches, MARTS)) if batches else None
    empty = {name: store.read(spark, layout[name]).limit(0) for name in ("inventory_snapshot", "restock_recommendation")}
    snapshot, recommendation = (batches.get(name, rows) for name, rows in empty.items())
    store.write_batch(tables["snapshots"], snapshot.select(F.col("run_date").alias("date")).distinct(), batch_id, "append")
    stamps = store.read(spark, tables["snapshots"]).select(F.col("date").alias("run_date")).distinct()
    held = store.read(spark, layout["inventory_snapshot"]).select("run_date").distinct().join(stamps, "run_date", "left_semi")
    store.replace_dates(spark, layout["inventory_snapshot"], snapshot, held.unionByName(snapshot.select("run_date")), "run_date")
    today = spark.createDataFrame([(run_ts.date(),)], "run_date date")
    store.replace_dates(spark, layout["restock_recommendation"], recommendation, today, "run_date")


def change_handler(tables: dict, layout: dict, policy: Policy = DEFAULT_POLICY, run_ts=None):
    """``foreachBatch`` handler that logs sales changes and brings all three marts up to date.

    Without ``run_ts`` each micro-batch runs at its own wall-clock time."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_log(tables["sales"], batch.withColumn("dated", F.col("sale_date").isNotNull()), batch_id, "dated")
        refresh_changed_days(spark, tables, layout["fact_sales_daily"], batch_id)
        _refresh_stock(spark, tables, layout, batch_id, policy, parse_run_ts(run_ts))

    return handle


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started here keep their state in RocksDB, beyond the executors' memory."""
    before = spark.conf.get(_STATE_PROVIDER)
    spark.conf.set(_STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_PROVIDER, before)


def follow_orders(
    orders: DataFrame,
    lines: DataFrame,
    state_dir: str,
    marts_dir: str,
    policy: Policy = DEFAULT_POLICY,
    run_ts=None,
    every: str | None = None,
):
    """Keep the three marts under ``marts_dir`` current from streams of order versions and lines.

    Processes what has arrived and stops, or with ``every`` keeps running at that interval;
    returns the query. ``state_dir`` holds the checkpoint and the logs, which belong together.
    The number of shuffle partitions at the first start is the state's for good, so choose it
    for the orders to come."""
    spark = orders.sparkSession
    handler = change_handler(change_tables(state_dir), store.create_marts(spark, marts_dir), policy, run_ts)
    writer = sales_changes(order_records(orders, lines, policy)).writeStream.outputMode("update").foreachBatch(handler)
    writer = writer.option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
    with _state_on_disk(spark):
        query = (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
    if not every:
        query.awaitTermination()
    return query
