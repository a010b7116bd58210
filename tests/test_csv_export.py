"""The export as one CSV file, on invented rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from replenish.schemas import FACT_SALES_DAILY
from replenish.sources import csv
from replenish.sources.scratch import scratch_dir


def test_exporting_task_reads_stored_rows_that_take_little_space(spark, monkeypatch):
    rows = spark.range(60_000).select(
        F.date_add(F.lit(dt.date(2023, 1, 1)), (F.col("id") % 60).cast("int")).alias("date"),
        F.md5(F.floor(F.col("id") / 60).cast("string")).alias("product_id"),
        F.lit(1).cast("bigint").alias("qty_sold"),
        F.lit(None).cast("decimal(18,2)").alias("revenue"),
        F.lit(None).cast("decimal(18,2)").alias("freight_total"),
    )
    written = []
    monkeypatch.setattr(csv, "write_csv", lambda df, path, write=csv.write_csv: (written.append(df), write(df, path)))
    back = csv.export_single_csv(rows, scratch_dir(spark, "export"), FACT_SALES_DAILY.schema, ["date", "product_id"])
    files = [name.removeprefix("file://") for name in written[0].inputFiles()]
    assert files and sum(map(os.path.getsize, files)) < 5 * 60_000
    assert "Exchange" not in written[0]._jdf.queryExecution().executedPlan().toString()
    assert [tuple(row) for row in back.collect()] == [tuple(row) for row in rows.orderBy("date", "product_id").collect()]
