"""Orders with all their versions and lines, stored by purchase day.

An order is one row: what was exported of it, with the times of arrival. It is filed under each
day that a version names as its purchase day, so a corrected one is found under both. A job on a
period opens that period's days only, and can tell what was known at any time without a join or
a shuffle: versions and lines that arrived later are left out, row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.functions.ids import pack_ids, unpack_ids
from replenish.functions.time import purchase_date, purchase_ts, utc_instant
from replenish.operators.orders import is_valid_status
from replenish.policy import DEFAULT_POLICY, Policy

UNIT = ["order_item_id", "product_id", "price", "freight_value"]

ORDER_HISTORY = (
    "order_id STRING, "
    "versions ARRAY<STRUCT<ingested_at: TIMESTAMP, order_status: STRING, purchase_ts: TIMESTAMP, sale_date: DATE>>, "
    "lines ARRAY<STRUCT<order_item_id: INT, product_id: STRING, price: DECIMAL(18,2), freight_value: DECIMAL(18,2), ingested_at: TIMESTAMP>>, "
    "purchase_day DATE"
)


def write_order_history(orders: DataFrame, lines: DataFrame, path: str, first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Store the orders by purchase day in a new folder: of all days, or of those from ``first``
    to ``last`` when no other will be read. Lines without an order are left out."""
    version = F.struct("ingested_at", "order_status", purchase_ts("order_purchase_timestamp").alias("purchase_ts"), purchase_date("order_purchase_timestamp").alias("sale_date"))
    records = orders.select("order_id", version.alias("version")).unionByName(
        lines.select("order_id", F.struct(*UNIT, "ingested_at").alias("line")), allowMissingColumns=True
    )
    known = pack_ids(records).groupBy("order_id").agg(F.collect_set("version").alias("versions"), F.collect_set("line").alias("lines"))
    days = F.array_distinct(F.transform("versions", lambda version: version["sale_date"]))
    filed = known.where(F.size("versions") > 0).withColumn("purchase_day", F.explode(days))
    if first is not None:
        filed = filed.where(F.col("purchase_day") >= F.lit(first))
    if last is not None:
        filed = filed.where(F.col("purchase_day") <= F.lit(last))
    unpack_ids(filed).hint("rebalance", "purchase_day").write.partitionBy("purchase_day").parquet(path)


def read_days(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """The stored orders of the days from ``first`` to ``last``; no other day's folder is even listed."""
    days = ",".join(str(first + dt.timedelta(days=number)) for number in range((last - first).days + 1))
    try:
        return spark.read.schema(ORDER_HISTORY).option("basePath", path).parquet(f"{path}/purchase_day={{{days}}}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ORDER_HISTORY)


def sales_known_at(spark: SparkSession, path: str, known_at: dt.datetime, first: dt.date, last: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Valid sales lines purchased on the days from ``first`` to ``last``, as known at a time:
    ``order_id``, the line's columns, ``purchase_ts`` and ``sale_date``."""
    cutoff = utc_instant(known_at)

    def arrived(records: str):
        return F.filter(records, lambda record: record["ingested_at"] <= cutoff)

    states = read_days(spark, path, first, last).withColumn("state", F.array_max(arrived("versions"))).where(
        (F.col("state.sale_date") == F.col("purchase_day")) & is_valid_status("state.order_status", policy.valid_statuses)
    )
    units = F.array_distinct(F.transform(arrived("lines"), lambda line: F.struct(*[line[name].alias(name) for name in UNIT])))
    return states.select("order_id", F.inline(units), "state.purchase_ts", "state.sale_date")
