"""What each day's arrivals change in the daily fact, kept as a table of changes.

An order counts from the day its current version arrives until the day the next one does.  A
line therefore adds its unit on one day and takes it back on another, and the sum of these
effects per day, date and product is the change.  No day's fact is ever built as a whole, and a
later run looks only at orders of which something has arrived since.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replenish.functions.time import purchase_date, utc_date_of
from replenish.operators.aggregates import MONEY
from replenish.operators.orders import is_valid_status
from replenish.policy import DEFAULT_POLICY, Policy
from replenish.sources.scratch import stage

KEY = ["date", "product_id"]

#: Beside each change: how many of the units have a price and a freight value, since a sum of none is NULL.
#: ``recorded_through`` is the last arrival day of the run that wrote the row.
FACT_CHANGES = (
    "arrived_on DATE, date DATE, product_id STRING, change STRING, qty_change BIGINT, qty_sold BIGINT, "
    "revenue DECIMAL(18,2), freight_total DECIMAL(18,2), priced_units BIGINT, freight_units BIGINT, recorded_through DATE"
)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """All changes recorded so far; empty before the first run."""
    try:
        return spark.read.schema(FACT_CHANGES).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FACT_CHANGES)


def line_effects(orders: DataFrame, lines: DataFrame, statuses: Iterable[str]) -> DataFrame:
    """Each unit once per day on which it starts (``sign`` 1) or stops (-1) to count as a dated sale.

    Both tables carry their arrival day as ``arrived_on``."""
    versions = orders.select("order_id", "ingested_at", "arrived_on", "order_status", "order_purchase_timestamp").distinct()
    following = F.lead("arrived_on").over(Window.partitionBy("order_id").orderBy("ingested_at"))
    periods = versions.withColumns({"until": following, "date": purchase_date("order_purchase_timestamp")}).where(
        is_valid_status("order_status", statuses) & F.col("date").isNotNull()
    )
    units = lines.groupBy("order_id", "order_item_id", "product_id", "price", "freight_value").agg(F.min("arrived_on").alias("line_arrived_on"))
    since = F.greatest("arrived_on", "line_arrived_on")
    counted = units.join(periods.select("order_id", "date", "arrived_on", "until"), "order_id").where(F.col("until").isNull() | (since < F.col("until")))
    effects = F.array(F.struct(since.alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))
    return counted.select(*KEY, "price", "freight_value", F.inline(effects)).where(F.col("day").isNotNull())


def _daily_effects(effects: DataFrame) -> DataFrame:
    def signed(column: str) -> Column:
        return F.sum(F.when(F.col("sign") > 0, F.col(column)).otherwise(-F.col(column)))

    return effects.groupBy(F.col("day").alias("arrived_on"), *KEY).agg(
        F.sum("sign").alias("units"),
        F.coalesce(signed("price"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(signed("freight_value"), F.lit(0)).cast(MONEY).alias("freight"),
        F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("sign"))), F.lit(0)).alias("priced"),
        F.coalesce(F.sum(F.when(F.col("freight_value").isNotNull(), F.col("sign"))), F.lit(0)).alias("freighted"),
    )


def _changes(steps: DataFrame) -> DataFrame:
    """Running totals per date and product, kept where an arrival day alters them."""
    so_far = Window.partitionBy(*KEY).orderBy("arrived_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = ["units", "revenue", "freight", "priced", "freighted"]
    totals = steps.withColumns({f"new_{name}": F.sum(name).over(so_far) for name in names})
    before = {name: F.col(f"new_{name}") - F.col(name) for name in names}

    def shown(amount: Column, count: Column) -> Column:
        return F.when(count > 0, amount).cast(MONEY)

    revenue, freight = shown(F.col("new_revenue"), F.col("new_priced")), shown(F.col("new_freight"), F.col("new_freighted"))
    same = (
        (F.col("units") == 0)
        & revenue.eqNullSafe(shown(before["revenue"], before["priced"]))
        & freight.eqNullSafe(shown(before["freight"], before["freighted"]))
    )
    change = F.when(before["units"] == 0, "insert").when(F.col("new_units") == 0, "delete").otherwise("update")
    return totals.where(~same).select(
        "arrived_on",
        *KEY,
        change.alias("change"),
        F.col("units").cast("bigint").alias("qty_change"),
        F.when(F.col("new_units") > 0, F.col("new_units")).cast("bigint").alias("qty_sold"),
        revenue.alias("revenue"),
        freight.alias("freight_total"),
        F.col("new_priced").cast("bigint").alias("priced_units"),
        F.col("new_freighted").cast("bigint").alias("freight_units"),
    )


def record_changes(orders: DataFrame, lines: DataFrame, path: str, through: dt.date | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the arrival days after the last recorded one to the table at ``path``; returns the table.

    ``through`` is the last day (UTC) to record.  Pass the last one that has arrived in full, as a
    recorded day is not looked at again; by default it is the latest in the data.  Each run writes
    one partition, which appears as a whole or not at all, so a stopped run is simply repeated.
    """
    spark = orders.sparkSession
    orders, lines = [table.withColumn("arrived_on", utc_date_of("ingested_at")) for table in (orders, lines)]
    recorded = read_changes(spark, path)
    after = recorded.agg(F.max("recorded_through")).first()[0]
    if through is None:
        through = orders.select("arrived_on").unionByName(lines.select("arrived_on")).agg(F.max("arrived_on")).first()[0]
    if through is None or (after is not None and through <= after):
        return recorded
    orders, lines = [table.where(F.col("arrived_on") <= F.lit(through)) for table in (orders, lines)]
    if after is None:
        steps = _daily_effects(line_effects(orders, lines, policy.valid_statuses))
    else:
        touched = [table.where(F.col("arrived_on") > F.lit(after)).select("order_id") for table in (orders, lines)]
        ids = touched[0].unionByName(touched[1]).distinct()
        effects = line_effects(orders.join(ids, "order_id", "left_semi"), lines.join(ids, "order_id", "left_semi"), policy.valid_statuses)
        new = stage(_daily_effects(effects.where(F.col("day") > F.lit(after))), "fact-effects")
        held = recorded.join(new.select(*KEY).distinct(), KEY, "left_semi").groupBy(*KEY).agg(
            F.max_by(F.struct("qty_sold", "revenue", "freight_total", "priced_units", "freight_units"), "arrived_on").alias("held")
        )
        amounts = {"units": "qty_sold", "revenue": "revenue", "freight": "freight_total", "priced": "priced_units", "freighted": "freight_units"}
        opening = held.select(F.lit(after).alias("arrived_on"), *KEY, *[F.coalesce(f"held.{column}", F.lit(0)).alias(name) for name, column in amounts.items()])
        steps = new.unionByName(opening)
    changes = _changes(steps)
    if after is not None:
        changes = changes.where(F.col("arrived_on") > F.lit(after))
    written = changes.withColumn("recorded_through", F.lit(through)).write.partitionBy("recorded_through")
    written.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return read_changes(spark, path)
