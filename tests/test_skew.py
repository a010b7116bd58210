"""Skewed input: one product with a third of all lines, one order with a large
share of them, and many exact copies of one line; results still equal the
DuckDB statements.

The tables are made up for the test with Spark, written as Parquet under a
fresh temporary folder named like the raw tables.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from replenish.jobs import core, core_sql, ingest, ingest_sql, reports, reports_sql
from tests.compare import assert_same


@pytest.fixture(scope="module")
def skewed_dir(spark):
    root = tempfile.mkdtemp(prefix="skewed-tables-")
    n_orders = 400
    orders = spark.range(n_orders).select(
        F.format_string("o%05d", "id").alias("order_id"),
        F.when(F.col("id") % 11 == 0, F.lit("canceled"))
        .when(F.col("id") % 13 == 0, F.lit(" delivered"))
        .otherwise(F.lit("delivered"))
        .alias("order_status"),
        F.when(F.col("id") % 17 == 0, F.lit("31/12/2022 10:00"))
        .otherwise(F.date_format(F.timestamp_seconds(F.lit(1_672_531_200) + F.col("id") * 7_200), "yyyy-MM-dd HH:mm:ss"))
        .alias("order_purchase_timestamp"),
        F.lit(None).cast("timestamp").alias("order_delivered_customer_date"),
        F.timestamp_seconds(F.lit(1_680_000_000)).alias("order_estimated_delivery_date"),
        F.timestamp_seconds(F.lit(1_672_531_200) + F.col("id") * 7_200 + 60).alias("ingested_at"),
    )
    # A later version of every 7th order cancels it.
    later = orders.where(F.col("order_id").substr(2, 5).cast("int") % 7 == 0).withColumn(
        "order_status", F.lit("canceled")
    ).withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 3 DAYS"))
    orders.unionByName(later).write.parquet(os.path.join(root, "shop_orders.parquet"))

    n_lines = 6_000
    line = F.col("id")
    lines = spark.range(n_lines).select(
        # Order o00001 holds a third of all lines; the rest spread over all orders.
        F.when(line % 3 == 0, F.lit("o00001")).otherwise(F.format_string("o%05d", line % n_orders)).alias("order_id"),
        (line + 1).cast("int").alias("order_item_id"),
        # Product HOT holds a third of all lines.
        F.when(line % 3 == 1, F.lit("HOT")).otherwise(F.format_string("p%03d", line % 97)).alias("product_id"),
        F.lit("s1").alias("seller_id"),
        F.timestamp_seconds(F.lit(1_680_000_000)).alias("shipping_limit_date"),
        F.when(line % 29 == 0, F.lit(None)).otherwise((line % 500 + 1).cast("decimal(18,2)")).alias("price"),
        (line % 7).cast("decimal(18,2)").alias("freight_value"),
        F.timestamp_seconds(F.lit(1_672_531_200) + line).alias("ingested_at"),
    )
    # Two thousand exact copies of one line.
    copies = lines.where(F.col("order_item_id") == 2).withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(2_000)))).drop("_n")
    lines.unionByName(copies).repartition(8).write.parquet(os.path.join(root, "order_lines.parquet"))
    spark.createDataFrame([("HOT", "bebes")], "product_id string, product_category_name string").write.parquet(
        os.path.join(root, "products.parquet")
    )
    spark.createDataFrame([("bebes", "baby")], "product_category_name string, product_category_name_english string").write.parquet(
        os.path.join(root, "category_translation.parquet")
    )
    return root


CASES = [
    (core.valid_sales_lines, core_sql.VALID_SALES_LINES_SQL),
    (core.sales_daily_fact, core_sql.SALES_DAILY_FACT_SQL),
    (core.restock_recommendation, core_sql.RESTOCK_RECOMMENDATION_SQL),
    (ingest.order_lines_ingest, ingest_sql.ORDER_LINES_INGEST_SQL),
    (ingest.orders_current_state, ingest_sql.ORDERS_CURRENT_STATE_SQL),
    (reports.daily_rolling_demand, reports_sql.DAILY_ROLLING_DEMAND_SQL),
    (reports.restock_priority_list, reports_sql.RESTOCK_PRIORITY_LIST_SQL),
    (reports.category_daily_sales, reports_sql.CATEGORY_DAILY_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_skewed_tables_match_duckdb(spark, skewed_dir, job, sql):
    assert assert_same(job(spark, skewed_dir), skewed_dir, sql) > 0
