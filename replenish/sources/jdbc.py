"""Publish the marts to a relational database by key, all or nothing.

Data moves with Spark's JDBC writer: every mart is written, in parallel from
the executors and in batches of ``batch_size`` rows, to a staging table named
for this run.  The keyed merge of all staging tables into their targets is a
list of SQL statements that the caller runs in **one transaction** on its own
connection (a failure rolls every table back); the list ends by dropping the
run's staging tables.  Spark itself has no multi-table transaction, so the
transaction boundary belongs to the database.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from replenish.schemas import TableContract


def staging_name(target: str, run_id: str) -> str:
    return f"{target}__stage_{run_id}"


def merge_statement(contract: TableContract, target: str, staging: str, dialect: str = "postgresql") -> str:
    """One keyed merge: insert new keys, overwrite every value column (NULLs
    included) of existing keys, delete nothing."""
    cols = contract.columns
    keys = list(contract.key)
    values = contract.value_columns
    col_list = ", ".join(cols)
    if dialect == "postgresql":
        updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in values)
        return (
            f"INSERT INTO {target} ({col_list}) SELECT {col_list} FROM {staging} "
            f"ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {updates}"
        )
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in values)
    inserts = ", ".join(f"s.{c}" for c in cols)
    return (
        f"MERGE INTO {target} t USING {staging} s ON ({on}) "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({col_list}) VALUES ({inserts})"
    )


def publish_statements(
    contracts: Mapping[str, TableContract], run_id: str, dialect: str = "postgresql"
) -> list[str]:
    """The statements of one publish: every merge, then dropping the staging tables."""
    merges = [merge_statement(c, name, staging_name(name, run_id), dialect) for name, c in contracts.items()]
    drops = [f"DROP TABLE {staging_name(name, run_id)}" for name in contracts]
    return merges + drops


def publish_jdbc(
    tables: Mapping[str, DataFrame],
    contracts: Mapping[str, TableContract],
    url: str,
    properties: Mapping[str, str],
    execute_in_transaction: Callable[[Sequence[str]], None],
    batch_size: int = 5000,
    dialect: str = "postgresql",
    column_types: Mapping[str, str] | None = None,
) -> str:
    """Stage every mart over JDBC, then merge them all in one transaction.

    ``execute_in_transaction`` receives the statement list and must run it
    atomically (commit all or roll back all).  ``column_types`` is passed to
    the writer as ``createTableColumnTypes`` (for example ``VARCHAR`` ids on
    databases that cannot compare large text types).  Returns the run id.
    """
    run_id = uuid.uuid4().hex[:12]
    opts = {**properties, "batchsize": str(batch_size)}
    for name, df in tables.items():
        writer = df.select(*contracts[name].columns).write.format("jdbc").options(
            url=url, dbtable=staging_name(name, run_id), **opts
        )
        if column_types and name in column_types:
            writer = writer.option("createTableColumnTypes", column_types[name])
        writer.mode("errorifexists").save()
    execute_in_transaction(publish_statements(contracts, run_id, dialect))
    return run_id
