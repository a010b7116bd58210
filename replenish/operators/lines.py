"""Line-level operators: de-duplication, validation and the join to orders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.functions.ids import pack_ids, unpack_ids
from replenish.functions.time import purchase_date, purchase_ts
from replenish.operators.orders import current_orders, is_valid_status

LINE_KEY = ["order_id", "order_item_id"]

_UNDATED = -(2**31)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop exact repeats of the selected line columns.

    Rows equal in ``order_id, order_item_id`` are identical, so this keeps one
    row per unit.  The rows are dealt out by order, which the join to the orders
    that follows can use as it is, so lines are shuffled once for both.
    """
    return lines.repartition("order_id").distinct()


def join_lines_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner equi-join on ``order_id``: drops orphan lines and orders without lines."""
    return lines.join(orders, "order_id", "inner")


def valid_order_states(orders: DataFrame, statuses: Iterable[str]) -> DataFrame:
    """Orders whose current state is valid: ``order_id, order_status, order_purchase_timestamp``."""
    state = current_orders(orders.select("order_id", "order_status", "order_purchase_timestamp", "ingested_at"))
    return state.where(is_valid_status("order_status", statuses)).select(
        "order_id", "order_status", "order_purchase_timestamp"
    )


def lines_of_valid_orders(lines: DataFrame, states: DataFrame) -> DataFrame:
    """De-duplicated lines joined to their order's valid current state, purchase time parsed."""
    units = distinct_lines(lines.select("order_id", "order_item_id", "product_id", "price", "freight_value"))
    return join_lines_orders(units, states).select(
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "freight_value",
        "order_status",
        purchase_ts("order_purchase_timestamp").alias("purchase_ts"),
        purchase_date("order_purchase_timestamp").alias("sale_date"),
    )


def lines_by_sale_day(lines: DataFrame, orders: DataFrame, statuses: Iterable[str]) -> DataFrame:
    """As :func:`valid_sales_lines`, with ``sale_date`` as the only column of the order.

    An order's state is one number, its purchase day (``_UNDATED`` if that does not
    parse), or NULL when it is not valid.
    """
    day = F.coalesce(F.unix_date(purchase_date("order_purchase_timestamp")), F.lit(_UNDATED))
    state = orders.select("order_id", "ingested_at", F.when(is_valid_status("order_status", statuses), day).alias("_day"))
    days = state.groupBy("order_id").agg(F.max_by("_day", "ingested_at").alias("_day")).where(F.col("_day").isNotNull())
    units = distinct_lines(lines.select("order_id", "order_item_id", "product_id", "price", "freight_value"))
    dated = F.date_from_unix_date(F.nullif(F.col("_day"), F.lit(_UNDATED)))
    return join_lines_orders(units, days).withColumn("sale_date", dated).drop("_day")


def valid_sales_lines(orders: DataFrame, lines: DataFrame, statuses: Iterable[str]) -> DataFrame:
    """The cleaned sales grain: one row per sold unit of an order that is currently valid.

    Each order is resolved to its latest version first (so a later cancellation
    removes its lines), lines are de-duplicated on their key, and the purchase
    text is parsed.  Lines with an unparseable purchase time are kept with a
    NULL ``purchase_ts`` and ``sale_date``.
    """
    return unpack_ids(lines_of_valid_orders(pack_ids(lines), valid_order_states(pack_ids(orders), statuses)))


def flag_line_problems(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """De-duplicate lines and add a ``problem`` code: unknown order, else unknown product.

    Both lookups are left joins to a one-column key set, so that each line keeps
    its row; ids are compared exactly. The catalogue holds each product once, and
    joining it without an aggregate lets Spark split a very common product.
    """
    order_ids = orders.select("order_id").distinct().withColumn("_order_known", F.lit(True))
    product_ids = products.select("product_id").withColumn("_product_known", F.lit(True))
    flagged = (
        distinct_lines(lines)
        .join(order_ids, "order_id", "left")
        .join(product_ids, "product_id", "left")
    )
    problem = (
        F.when(F.col("_order_known").isNull(), F.lit("order_missing"))
        .when(F.col("_product_known").isNull(), F.lit("product_missing"))
    )
    return flagged.withColumn("problem", problem).drop("_order_known", "_product_known")
