"""CSV scans and exports for hand-off between stages.

CSV is the exchange format of the original stage-to-stage hand-off.  Reads
bind a declared schema by header name (``enforceSchema`` off, so a header
that does not match fails instead of silently shifting columns); inference
stays optional because it merges ids such as ``007`` and ``7``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replenish.sources.scratch import stage


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headered CSV; with a schema, columns are checked against the header."""
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", False).csv(path)


def load_csv(spark: SparkSession, path: str, schema: T.StructType, table_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Load headered CSV files that hold broken records; returns the table and the quarantine read back.

    A record with exactly the declared fields, each fitting its type, goes to ``table_path``;
    any other goes to ``quarantine_path`` with its text as ``bad_record``.  Every text line is
    read by itself, so a broken one never affects its neighbours, and lines that repeat load
    once.  A header that names other columns fails the load.  Neither path may exist yet."""
    header = spark.read.option("header", True).csv(path).columns
    if header != schema.fieldNames():
        raise ValueError(f"{path}: the header names {header}, not {schema.fieldNames()}")
    unquoted = F.translate("value", '"', "")
    lines = spark.read.text(path).where(unquoted != ",".join(header)).select("value").distinct()
    declared = T.StructType([*schema.fields, T.StructField("_broken", T.StringType(), True)])
    fields = F.from_csv("value", declared.simpleString()[len("struct<") : -1].replace(":", " "), {"columnNameOfCorruptRecord": "_broken", "mode": "PERMISSIVE"})
    records = stage(lines.select("value", fields.alias("record")), "csv-records")
    broken = F.col("record").isNull() | F.col("record._broken").isNotNull() | (F.col("value") == "")
    records.where(~broken).select(*[F.col(f"record.{name}") for name in header]).write.mode("errorifexists").parquet(table_path)
    records.where(broken).select(F.col("value").alias("bad_record")).write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.schema(schema).parquet(table_path), spark.read.schema("bad_record string").parquet(quarantine_path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with headered CSV; one part file when ``single_file``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def export_single_csv(df: DataFrame, path: str, schema: T.StructType, order: Sequence[str]) -> DataFrame:
    """Write ``df`` as one headered CSV file sorted by ``order`` (NULLs first) and
    return it read back with ``schema``.

    One task sorts and writes all rows, because a single file in order is the
    point of the export; joining sorted parts afterwards wouldn't keep their order.
    So that this task reads little, many tasks first store the rows sorted from the
    last key to the first: long keys such as ids then stand together and take hardly
    any space.
    """
    grouped = stage(df.select(*schema.fieldNames()).orderBy(*reversed(order)), "export")
    write_csv(grouped.coalesce(1).sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in order]), path)
    return scan_csv(df.sparkSession, path, schema)


def scan_stage(spark: SparkSession, folder: str, schema: T.StructType, date_col: str) -> DataFrame:
    """Read every CSV part of a stage's output folder and restore its date column.

    All parts are read (not just the first), with the declared schema bound by
    header name; the date column is parsed strictly as ``yyyy-MM-dd``.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name == date_col else f.dataType, True) for f in schema.fields])
    df = scan_csv(spark, folder, as_text)
    return df.withColumn(date_col, F.try_to_date(F.col(date_col), "yyyy-MM-dd"))


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort by ``keys`` with NULLs first, for exports (a distributed range sort)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
