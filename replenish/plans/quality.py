"""Raw-data quality: defect counts and arrival-lag monitoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.functions.time import purchase_date, purchase_ts
from replenish.operators.lines import distinct_lines
from replenish.operators.orders import distinct_order_rows, is_valid_status


def _as_check_rows(table: str, agg_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row aggregate into ``(table_name, check_name, row_count)`` rows."""
    pairs = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
    return agg_row.selectExpr(f"stack({len(names)}, {pairs}) AS (check_name, row_count)").select(
        F.lit(table).alias("table_name"), "check_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def _known(df: DataFrame, column: str, flag: str) -> DataFrame:
    return df.select(column).distinct().withColumn(flag, F.lit(True))


def order_checks(orders: DataFrame) -> DataFrame:
    rows = orders.agg(F.count(F.lit(1)).alias("rows"))
    text = F.col("order_purchase_timestamp")
    per_order = distinct_order_rows(orders.select("order_id", "ingested_at", "order_status", "order_purchase_timestamp")).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("order_status").isNull()).alias("null_status"),
        F.count_if(text.isNotNull() & purchase_ts(text).isNull()).alias("invalid_purchase_time"),
        F.count_if(text.isNull()).alias("null_purchase_time"),
    )
    totals = per_order.agg(
        F.sum("n").alias("distinct_rows"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("n") > 1).alias("multi_version_orders"),
        F.sum("null_status").alias("null_status"),
        F.sum("invalid_purchase_time").alias("invalid_purchase_time"),
        F.sum("null_purchase_time").alias("null_purchase_time"),
    )
    return reduce(
        DataFrame.unionByName,
        [
            _as_check_rows("shop_orders", rows, ["rows"]),
            _as_check_rows(
                "shop_orders",
                totals,
                ["orders", "multi_version_orders", "null_status", "invalid_purchase_time", "null_purchase_time"],
            ),
            _repeated("shop_orders", rows, totals),
        ],
    )


def _repeated(table: str, rows: DataFrame, totals: DataFrame) -> DataFrame:
    """``rows - distinct rows`` from two one-row aggregates, as a union then a sum."""
    both = rows.select(F.col("rows").alias("v")).unionByName(totals.select((-F.col("distinct_rows")).alias("v")))
    return _as_check_rows(table, both.agg(F.sum("v").alias("repeated_rows")), ["repeated_rows"])


def line_checks(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    rows = lines.agg(F.count(F.lit(1)).alias("rows"))
    units = (
        distinct_lines(lines.select("order_id", "order_item_id", "product_id", "price", "freight_value"))
        .join(_known(orders, "order_id", "_o"), "order_id", "left")
        .join(products.select("product_id", F.lit(True).alias("_p")), "product_id", "left")
    )
    totals = units.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_o").isNull()).alias("orphan_lines"),
        F.count_if(F.col("_p").isNull()).alias("unknown_product_lines"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("freight_value").isNull()).alias("null_freight"),
    )
    return reduce(
        DataFrame.unionByName,
        [
            _as_check_rows("order_lines", rows, ["rows"]),
            _repeated("order_lines", rows, totals),
            _as_check_rows("order_lines", totals, ["orphan_lines", "unknown_product_lines", "null_price", "null_freight"]),
        ],
    )


def product_checks(products: DataFrame, translation: DataFrame) -> DataFrame:
    keys = _known(translation, "product_category_name", "_t")
    joined = products.select("product_id", "product_category_name").join(keys, "product_category_name", "left")
    totals = joined.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("product_category_name").isNull()).alias("null_category"),
        F.count_if(F.col("product_category_name").isNotNull() & F.col("_t").isNull()).alias("untranslated_category"),
    )
    return _as_check_rows("products", totals, ["rows", "null_category", "untranslated_category"])


def raw_quality_report(orders: DataFrame, lines: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Counts of the known raw defects, one row per table and check (0 allowed)."""
    return reduce(
        DataFrame.unionByName,
        [order_checks(orders), line_checks(lines, orders, products), product_checks(products, translation)],
    )


def _lag_hours(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3_600_000_000.0)


def order_status_daily(current: DataFrame, statuses) -> DataFrame:
    """Orders per UTC purchase day and exact status text, with the status's validity."""
    parsed = current.where(purchase_ts("order_purchase_timestamp").isNotNull())
    return parsed.groupBy(
        purchase_date("order_purchase_timestamp").alias("purchase_date"), F.col("order_status")
    ).agg(F.count(F.lit(1)).alias("orders")).withColumn("is_valid", is_valid_status("order_status", statuses))


def late_arrivals_report(current: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per purchase day: orders, late arrivals and the lookback that would catch them all."""
    ts = purchase_ts("order_purchase_timestamp")
    parsed = current.withColumn("_ts", ts).where(F.col("_ts").isNotNull())
    lagged = parsed.withColumn("_lag", _lag_hours(F.col("first_ingested_at"), F.col("_ts")))
    per_day = lagged.groupBy(purchase_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_lag") > late_hours).alias("late_orders"),
        F.max("_lag").alias("max_lag_hours"),
    )
    lookback = F.when(F.col("max_lag_hours") > 0, F.ceil(F.col("max_lag_hours") / F.lit(24.0))).otherwise(F.lit(0))
    return per_day.withColumn("lookback_days", lookback.cast("bigint"))
