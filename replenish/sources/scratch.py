"""Shared scratch space for intermediate tables.

Intermediate tables are written under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names a shared, fault-tolerant
file system.  Writing a stage as Parquet and reading it back cuts the lineage
(a lost executor does not force recomputation from the raw files) and keeps
column pruning and filter pushdown for the next step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir (a shared folder on a cluster) "
            "or call spark.sparkContext.setCheckpointDir(...)"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint directory for this run."""
    return f"{checkpoint_root(spark)}/replenish/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh scratch folder as Parquet and read it back."""
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_table(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return it read back.

    ``path`` must not exist yet (nothing is ever overwritten); without one the
    table goes to a fresh folder under the checkpoint directory.
    """
    spark = df.sparkSession
    target = path if path is not None else scratch_dir(spark, label)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
