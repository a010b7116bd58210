"""Declared schemas of the raw tables and the keyed marts.

Raw tables are always read with these schemas (never inferred), so ids keep
their text form and money stays in exact decimals.  Mart contracts carry the
column order, types, key and NOT NULL rules used by conform, constraint checks
and upserts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}
_DECIMAL = re.compile(r"DECIMAL\((\d+),\s*(\d+)\)")
_FIELD_SPLIT = re.compile(r",\s*(?![^()]*\))")


def _type(name: str) -> T.DataType:
    m = _DECIMAL.fullmatch(name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]


def schema_of(columns: str) -> T.StructType:
    """Build a schema from ``name TYPE, ...`` text without needing a session."""
    fields = []
    for part in _FIELD_SPLIT.split(columns.strip()):
        name, type_name = part.split(None, 1)
        fields.append(T.StructField(name, _type(type_name.strip().upper()), True))
    return T.StructType(fields)


SHOP_ORDERS = schema_of(
    "order_id STRING, order_status STRING, order_purchase_timestamp STRING, "
    "order_delivered_customer_date TIMESTAMP, order_estimated_delivery_date TIMESTAMP, "
    "ingested_at TIMESTAMP"
)

ORDER_LINES = schema_of(
    "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
    "shipping_limit_date TIMESTAMP, price DECIMAL(18,2), freight_value DECIMAL(18,2), "
    "ingested_at TIMESTAMP"
)

PRODUCTS = schema_of(
    "product_id STRING, product_category_name STRING, product_name_length INT, "
    "product_description_length INT, product_photos_qty INT, product_weight_g INT, "
    "product_length_cm INT, product_height_cm INT, product_width_cm INT"
)

CATEGORY_TRANSLATION = schema_of(
    "product_category_name STRING, product_category_name_english STRING"
)

POLICY_SCENARIOS = schema_of(
    "scenario_id BIGINT, scenario_name STRING, starting_stock BIGINT, lead_time_days INT, "
    "safety_factor DECIMAL(5,2), overstock_days INT"
)

CATEGORY_POLICIES = schema_of("product_category_name STRING, lead_time_days INT, safety_factor DECIMAL(5,2)")

ETL_WATERMARKS = schema_of(
    "pipeline_name STRING, last_watermark_ts TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

RAW_TABLES: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "category_translation": CATEGORY_TRANSLATION,
    "policy_scenarios": POLICY_SCENARIOS,
    "category_policies": CATEGORY_POLICIES,
    "etl_watermarks": ETL_WATERMARKS,
}


@dataclass(frozen=True)
class TableContract:
    """Column order and types, key and NOT NULL rules of a keyed table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.key]

    @property
    def not_null(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]


FACT_SALES_DAILY = TableContract(
    "fact_sales_daily",
    schema_of(
        "date DATE, product_id STRING, qty_sold BIGINT, revenue DECIMAL(18,2), "
        "freight_total DECIMAL(18,2)"
    ),
    key=("date", "product_id"),
    nullable=("revenue", "freight_total"),
)

INVENTORY_SNAPSHOT = TableContract(
    "inventory_snapshot",
    schema_of(
        "run_date DATE, product_id STRING, starting_stock BIGINT, "
        "cumulative_qty_sold BIGINT, current_stock BIGINT"
    ),
    key=("run_date", "product_id"),
)

RESTOCK_RECOMMENDATION = TableContract(
    "restock_recommendation",
    schema_of(
        "run_date DATE, product_id STRING, avg_daily_sales_30d DECIMAL(18,4), "
        "lead_time_days INT, safety_factor DECIMAL(5,2), safety_stock BIGINT, "
        "reorder_point BIGINT, current_stock BIGINT, stock_days_left DECIMAL(18,2), "
        "recommended_order_qty BIGINT, status STRING, starting_stock BIGINT, "
        "cumulative_qty_sold BIGINT"
    ),
    key=("run_date", "product_id"),
    nullable=("stock_days_left",),
)

ETL_METADATA = TableContract(
    "etl_metadata",
    ETL_WATERMARKS,
    key=("pipeline_name",),
)

RUN_AUDIT = TableContract(
    "run_audit",
    schema_of("pipeline_name STRING, run_ts TIMESTAMP, status STRING, row_count BIGINT, notes STRING"),
    key=("pipeline_name", "run_ts"),
    nullable=("row_count", "notes"),
)

MARTS: dict[str, TableContract] = {
    c.name: c for c in (FACT_SALES_DAILY, INVENTORY_SNAPSHOT, RESTOCK_RECOMMENDATION)
}

# Raw tables as landed from the event bus, keyed so that repeats land once.
RAW_ORDERS = TableContract(
    "shop_orders",
    SHOP_ORDERS,
    key=("order_id", "ingested_at"),
    nullable=("order_status", "order_purchase_timestamp", "order_delivered_customer_date"),
)
RAW_LINES = TableContract(
    "order_lines",
    ORDER_LINES,
    key=("order_id", "order_item_id"),
    nullable=("price", "freight_value"),
)

# Valid sales lines set aside by a refresh because their purchase time does not parse.
QUARANTINED_LINES = TableContract(
    "quarantined_lines",
    schema_of(
        "order_id STRING, order_item_id INT, product_id STRING, price DECIMAL(18,2), freight_value DECIMAL(18,2), "
        "order_status STRING, purchase_ts TIMESTAMP, sale_date DATE"
    ),
    key=("order_id", "order_item_id"),
    nullable=("price", "freight_value", "purchase_ts", "sale_date"),
)

# One current row per order, as kept by the current-orders table.
CURRENT_ORDERS = TableContract(
    "current_orders",
    schema_of(
        "order_id STRING, order_status STRING, order_purchase_timestamp STRING, ingested_at TIMESTAMP, "
        "first_ingested_at TIMESTAMP, versions BIGINT"
    ),
    key=("order_id",),
    nullable=("order_status", "order_purchase_timestamp"),
)
