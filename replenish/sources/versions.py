"""Marts published together, one version per refresh.

A version names, for each mart, the partition folders that make it up.  A refresh writes the
partitions it touches to new folders, takes over the others from the version before, and
checks what it wrote.  Only then does it add the version's one row to ``versions``, as a single
file, which switches all marts at once.  No file is ever rewritten: earlier versions stay
readable, a refresh that stops midway publishes nothing, and undoing one adds a row too.

One refresh at a time may write to a folder; readers need no care.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from replenish.operators.constraints import check_batches, require_valid
from replenish.operators.merge import upsert
from replenish.schemas import MARTS
from replenish.sources.marts import KeyedTable, mart_layout, partition_values

#: ``place`` numbers the publications; the last one is current. ``before`` is the version that this one built on.
PUBLICATIONS = "place bigint, version string, run_ts timestamp, before string, marts map<string, map<string, string>>"


def publications(spark: SparkSession, root: str) -> DataFrame:
    """All publications, undone ones included; empty before the first."""
    try:
        return spark.read.schema(PUBLICATIONS).parquet(f"{root}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PUBLICATIONS)


def current(spark: SparkSession, root: str) -> Row | None:
    """The publication that counts, or None before the first."""
    return publications(spark, root).orderBy(F.desc("place")).first()


def _publish(spark: SparkSession, root: str, publication: DataFrame, seen: Row | None) -> None:
    """Add one publication after the one that was ``seen`` last."""
    latest = current(spark, root)
    if latest != seen:
        raise RuntimeError(f"{root}: another refresh published {latest['version']} meanwhile; repeat this one")
    place = F.lit(seen["place"] + 1 if seen else 0).cast("bigint")
    publication.withColumn("place", place).coalesce(1).write.mode("append").parquet(f"{root}/versions")


def read_mart(spark: SparkSession, root: str, name: str, publication: Row | None) -> DataFrame:
    """A mart as of one publication. Pass the same publication for every mart that is read together."""
    schema = MARTS[name].schema
    folders = sorted(publication["marts"][name].values()) if publication else []
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{folder}" for folder in folders])


def _write_touched(spark: SparkSession, root: str, table: KeyedTable, batch: DataFrame, held: dict[str, str], version: str) -> dict[str, str]:
    """Upsert ``batch`` into copies of the partitions it touches; returns their folders."""
    touched = [str(value) for value in partition_values(batch, table)]
    earlier = [f"{root}/{held[part]}" for part in touched if part in held]
    rows = batch.select(*table.contract.columns)
    if earlier:
        rows = upsert(spark.read.schema(table.contract.schema).parquet(*earlier), rows, table.key)
    folder = f"data/{table.contract.name}/{version}"
    parts = rows.withColumn("part", table.partition_expr().cast("string")).hint("rebalance", "part")
    parts.write.partitionBy("part").parquet(f"{root}/{folder}")
    return {part: f"{folder}/part={part}" for part in touched}


def publish(spark: SparkSession, root: str, batches: dict[str, DataFrame], run_ts: dt.datetime) -> str:
    """Upsert a batch into every mart and publish the result as one version; returns its name.

    Batches are read more than once, so pass stored ones.  A NULL or repeated key, or a NULL
    in a column that forbids it, raises and publishes nothing."""
    seen = current(spark, root)
    version = uuid.uuid4().hex
    layout = mart_layout(root)
    marts, written = {}, {}
    for name in MARTS:
        held = dict(seen["marts"][name]) if seen else {}
        marts[name] = held | _write_touched(spark, root, layout[name], batches[name], held, version)
        written[name] = spark.read.schema(MARTS[name].schema).parquet(f"{root}/data/{name}/{version}")
    require_valid(check_batches(written, MARTS))
    row = (0, version, run_ts, seen["version"] if seen else None, marts)
    _publish(spark, root, spark.createDataFrame([row], PUBLICATIONS), seen)
    return version


def undo(spark: SparkSession, root: str) -> str:
    """Make the version before the current one current again, unchanged; returns its name."""
    seen = current(spark, root)
    if seen is None or seen["before"] is None:
        raise ValueError(f"{root}: no earlier version to return to")
    earlier = publications(spark, root).where(F.col("version") == seen["before"]).limit(1)
    _publish(spark, root, earlier, seen)
    return seen["before"]
