"""Structured Streaming over the order exports and order lines.

Every stream is written with ``foreachBatch`` into Parquet tables whose
updates are idempotent, and progress is kept in a checkpoint, so a restart
resumes where it stopped and a replayed micro-batch changes nothing:

* landed rows are kept in a folder of their micro-batch, which a replay writes
  anew and no other micro-batch touches;
* derived tables are *recomputed* for the groups a micro-batch touches, from
  the landed rows, never incremented -- so replaying a batch, or crashing
  between two writes, cannot double count.

State lives in tables rather than in the streaming state store because stock
needs all history. A micro-batch scans the landed lines for orders of the dates
it touches, and rewrites only the months that hold them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replenish.functions.time import purchase_date
from replenish.operators.constraints import check_batches, require_valid
from replenish.operators.lines import LINE_KEY, flag_line_problems, lines_of_valid_orders, valid_order_states
from replenish.operators.orders import distinct_order_rows, orders_current_state
from replenish.plans import sales
from replenish.plans.marts import build_batches
from replenish.policy import DEFAULT_POLICY, Policy, parse_run_ts
from replenish.schemas import CURRENT_ORDERS, FACT_SALES_DAILY, MARTS, QUARANTINED_LINES, TableContract, schema_of
from replenish.sources import marts as store
from replenish.sources.scratch import stage

# Lines as they arrived, one folder per micro-batch, so that a replay replaces its own.
LANDED_LINES = TableContract(
    "landed_lines",
    schema_of(
        "order_id STRING, order_item_id INT, product_id STRING, price DECIMAL(18,2), freight_value DECIMAL(18,2), batch BIGINT"
    ),
    key=tuple(LINE_KEY),
    nullable=("price", "freight_value"),
)

# Orders whose state differs from the one that earlier micro-batches used; no status: no longer valid.
ORDER_CHANGES = TableContract(
    "order_changes",
    schema_of("order_id STRING, order_status STRING, order_purchase_timestamp STRING, batch BIGINT"),
    key=("batch", "order_id"),
    nullable=("order_status", "order_purchase_timestamp"),
)

# Dates that a micro-batch rewrites, noted before it does.
BATCH_DATES = TableContract("batch_dates", schema_of("date DATE, batch BIGINT"), key=("batch", "date"), nullable=("date",))

# The daily fact as kept by the stream: NULL-date rows are kept as their own group.
STREAM_FACT = TableContract(
    "stream_fact", FACT_SALES_DAILY.schema, key=("date", "product_id"), nullable=("date", "revenue", "freight_total")
)

LINE_ROWS = TableContract(
    "lines",
    schema_of(
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, price DECIMAL(18,2), "
        "freight_value DECIMAL(18,2), ingested_at TIMESTAMP, problem STRING"
    ),
    key=tuple(LINE_KEY),
    nullable=("price", "freight_value", "problem"),
)

ORDER_VERSIONS = TableContract(
    "order_versions",
    schema_of("order_id STRING, order_status STRING, order_purchase_timestamp STRING, ingested_at TIMESTAMP"),
    key=("order_id", "ingested_at"),
    nullable=("order_status", "order_purchase_timestamp"),
)

# Events that can't be told apart by key, as they came.
UNREADABLE_EVENTS = TableContract("unreadable_events", schema_of("value STRING"), key=(), nullable=("value",))


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files arriving in ``folder`` (declared schema)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, one micro-batch at a time, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def start_every(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, every: str = "1 hour"):
    """Start a long-running query that processes new data every ``every``; returns it."""
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )


def stream_tables(root: str) -> dict[str, store.KeyedTable]:
    r = root.rstrip("/")
    return {
        "landed": store.KeyedTable(LANDED_LINES, f"{r}/landed_lines", "batch"),
        "changes": store.KeyedTable(ORDER_CHANGES, f"{r}/order_changes", "batch"),
        "dates": store.KeyedTable(BATCH_DATES, f"{r}/batch_dates", "batch"),
        "stamps": store.KeyedTable(BATCH_DATES, f"{r}/snapshot_stamps", "batch"),
        "fact": store.KeyedTable(STREAM_FACT, f"{r}/stream_fact", "month", "date"),
        "clean": store.KeyedTable(LINE_ROWS, f"{r}/lines_clean", "batch"),
        "quarantine": store.KeyedTable(LINE_ROWS, f"{r}/lines_quarantine", "batch"),
        "versions": store.KeyedTable(ORDER_VERSIONS, f"{r}/order_versions", "batch"),
        "current": store.KeyedTable(CURRENT_ORDERS, f"{r}/current_orders", "batch", latest="batch"),
        "quarantined": store.KeyedTable(QUARANTINED_LINES, f"{r}/quarantined_lines"),
    }


def _note_dates(spark: SparkSession, table: store.KeyedTable, dates: list, batch_id: int) -> None:
    """Note dates before they are rewritten. Notes are only added to, so that a replay also
    mends the dates that an interrupted attempt had reached."""
    store.write_batch(table, _dates(spark, dates, "date"), batch_id, "append")


def changed_orders(states: DataFrame, earlier: DataFrame) -> DataFrame:
    """Orders whose valid state is new, gone or different, with the purchase time used before.

    ``earlier`` holds the changes noted by earlier micro-batches; the last one of an order counts."""
    last = earlier.groupBy("order_id").agg(F.max_by(F.struct("order_status", "order_purchase_timestamp"), "batch").alias("before"))
    now = states.select("order_id", F.struct("order_status", "order_purchase_timestamp").alias("now"))
    same = F.col("now.order_status").eqNullSafe(F.col("before.order_status")) & F.col("now.order_purchase_timestamp").eqNullSafe(
        F.col("before.order_purchase_timestamp")
    )
    return now.join(last, "order_id", "full_outer").where(~same).select(
        "order_id", "now.*", F.col("before.order_status").alias("status_before"), F.col("before.order_purchase_timestamp").alias("time_before")
    )


def refresh_fact(spark: SparkSession, tables: dict, batch: DataFrame, batch_id: int, orders: DataFrame, policy: Policy) -> list:
    """Land a micro-batch's lines and bring the stream's fact up to date with ``orders``.

    Every date is recomputed in full that has a line of this micro-batch, or an order that
    appeared, was cancelled or was moved to or from it since the last one. Lines whose order
    is not known yet wait among the landed ones. Returns the dates (a calendar-sized list,
    NULL included)."""
    store.write_batch(tables["landed"], batch, batch_id)
    landed = store.read(spark, tables["landed"])
    states = stage(valid_order_states(orders, policy.valid_statuses), "order_states")
    earlier = store.read(spark, tables["changes"]).where(F.col("batch") < batch_id)
    changes = stage(changed_orders(states, earlier), "order_changes")
    arrived = states.join(landed.where(F.col("batch") == batch_id).select("order_id"), "order_id", "left_semi")
    times = (
        arrived.select("order_purchase_timestamp")
        .unionByName(changes.where("order_status IS NOT NULL").select("order_purchase_timestamp"))
        .unionByName(changes.where("status_before IS NOT NULL").select(F.col("time_before").alias("order_purchase_timestamp")))
    )
    touched = times.select(purchase_date("order_purchase_timestamp").alias("date")).distinct()
    _note_dates(spark, tables["dates"], [row[0] for row in touched.collect()], batch_id)
    noted = store.read(spark, tables["dates"]).where(F.col("batch") == batch_id).select("date").distinct()
    dates = [row[0] for row in noted.collect()]
    if dates:
        affected = states.where(_among(purchase_date("order_purchase_timestamp"), dates))
        lines = stage(lines_of_valid_orders(landed.join(affected, "order_id", "left_semi"), affected), "affected_lines")
        store.replace_dates(spark, tables["fact"], sales.fact_sales_daily(lines), noted)
        if None in dates:
            store.replace(spark, tables["quarantined"], lines.where(F.col("sale_date").isNull()))
    store.write_batch(tables["changes"], changes, batch_id)
    return dates


def _among(date: Column, dates: list) -> Column:
    found = F.coalesce(date.isin([d for d in dates if d is not None]), F.lit(False))
    return found | date.isNull() if None in dates else found


def sales_fact_handler(tables: dict, orders: Callable[[], DataFrame], policy: Policy = DEFAULT_POLICY):
    """``foreachBatch`` handler keeping the daily fact current, replay-safe.

    ``orders`` reads the order table; it is called for every micro-batch, so that new,
    cancelled and corrected orders take effect with the next lines that arrive."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh_fact(batch.sparkSession, tables, batch, batch_id, orders(), policy)

    return handle


def mart_refresh_handler(tables: dict, layout: dict, orders: Callable[[], DataFrame], policy: Policy, run_ts=None):
    """``foreachBatch`` handler keeping all three marts current.

    ``run_ts`` fixes the run time; without it each micro-batch runs at its own
    wall-clock time.  Only the touched dates of the fact mart are rewritten.  Snapshot and
    recommendation are rebuilt from the dated fact (stock needs all history).  The stream
    keeps one snapshot: when the latest sale date moves, the snapshot moves with it, and
    those that other jobs wrote for other dates stay.  Lines with an unparseable purchase
    time are quarantined and stay out of the marts, as in the hourly refresh.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dates = [d for d in refresh_fact(spark, tables, batch, batch_id, orders(), policy) if d is not None]
        fact = sales.dated(store.read(spark, tables["fact"]))
        batches = {} if fact.isEmpty() else build_batches(fact, policy, parse_run_ts(run_ts))
        if batches:
            batches["fact_sales_daily"] = batches["fact_sales_daily"].where(_among(F.col("date"), dates))
            batches = {name: stage(rows, name) for name, rows in batches.items()}
            require_valid(check_batches(batches, MARTS))
        changed = batches.get("fact_sales_daily", store.read(spark, layout["fact_sales_daily"]).limit(0))
        if dates:
            store.replace_dates(spark, layout["fact_sales_daily"], changed, _dates(spark, dates, "date"))
        if batches:
            snapshot, recommendation = batches["inventory_snapshot"], batches["restock_recommendation"]
            _note_dates(spark, tables["stamps"], [row[0] for row in snapshot.select("run_date").distinct().collect()], batch_id)
            noted = store.read(spark, tables["stamps"]).where(F.col("batch") <= batch_id)
            before = noted.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
            stamps = noted.where(F.col("batch") >= (batch_id if before is None else before)).select(F.col("date").alias("run_date"))
            store.replace_dates(spark, layout["inventory_snapshot"], snapshot, stamps, "run_date")
            store.replace_dates(spark, layout["restock_recommendation"], recommendation, recommendation.select("run_date"), "run_date")

    return handle


def _dates(spark: SparkSession, dates: list, name: str) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dates], f"{name} date")


def lines_ingest_handler(tables: dict, orders: Callable[[], DataFrame], products: Callable[[], DataFrame]):
    """``foreachBatch`` handler splitting lines into clean and quarantine tables.

    ``orders`` and ``products`` are read anew for every micro-batch. A line that an earlier
    micro-batch landed, in either table, is a repeat and dropped."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = [store.read_batches(spark, tables[name], batch_id).select(*LINE_KEY) for name in ("clean", "quarantine")]
        new = batch.join(landed[0].unionByName(landed[1]), LINE_KEY, "left_anti")
        flagged = stage(flag_line_problems(new, orders(), products()).select(*LINE_ROWS.columns), "lines_batch")
        store.write_batch(tables["clean"], flagged.where(F.col("problem").isNull()), batch_id)
        store.write_batch(tables["quarantine"], flagged.where(F.col("problem").isNotNull()), batch_id)

    return handle


def _land_new(table: store.KeyedTable, rows: DataFrame, batch_id: int) -> None:
    """Write the rows whose key no earlier micro-batch landed."""
    landed = store.read_batches(rows.sparkSession, table, batch_id).select(*table.key)
    store.write_batch(table, rows.join(landed, table.key, "left_anti"), batch_id)


def current_orders_handler(tables: dict):
    """``foreachBatch`` handler landing order versions and their current state.

    A version is known by ``(order_id, ingested_at)``; the current row of every order that a
    micro-batch names is recomputed from all its landed versions, so an older version
    arriving late never overwrites a newer one."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = stage(distinct_order_rows(batch.select(*ORDER_VERSIONS.columns)), "versions_batch")
        _land_new(tables["versions"], versions, batch_id)
        stored = store.read_batches(spark, tables["versions"], batch_id + 1).join(versions, "order_id", "left_semi")
        store.write_batch(tables["current"], orders_current_state(stored), batch_id)

    return handle


def parse_events(values: DataFrame, schema: T.StructType) -> DataFrame:
    """The fields of JSON events with a declared schema, and the event's text as ``value``.

    Fields that are missing or can't be read are NULL."""
    return values.select(F.from_json(F.col("value").cast("string"), schema).alias("_e"), F.col("value").cast("string").alias("value")).select("_e.*", "value")


def bus_stream(spark: SparkSession, servers: str, topic: str, schema: T.StructType) -> DataFrame:
    """Events of one topic of a Kafka-compatible bus, from its earliest one on
    (needs Spark's Kafka connector on the classpath)."""
    raw = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    return parse_events(raw.option("startingOffsets", "earliest").load(), schema)


def raw_events_handler(table: store.KeyedTable, unreadable: store.KeyedTable | None = None):
    """``foreachBatch`` handler landing events in a raw table, once for each key, however
    often and in however many micro-batches they repeat.

    Events without a whole key go to ``unreadable`` with their text; a table is needed there
    if the stream has such texts, as one from a bus does."""
    keyed = reduce(and_, [F.col(name).isNotNull() for name in table.key])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if unreadable is not None:
            store.write_batch(unreadable, batch.where(~keyed), batch_id)
        _land_new(table, batch.where(keyed).select(*table.contract.columns).dropDuplicates(table.key), batch_id)

    return handle
