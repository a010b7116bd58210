"""Reproducible shuffling into shards by a Feistel permutation of global row numbers.

Rows are numbered from 0 in an order that depends on their content alone. A keyed Feistel
permutation sends each number to a new place, from which shard and slot follow by division,
so anyone can compute where a row number went, and back, without a table.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.sources.scratch import stage

ROUNDS = 6
#: Rows that one task numbers, on average.
ROWS_PER_BUCKET = 50_000


def _once(place: Column, left: int, right: int, seed: int) -> Column:
    """One pass of the permutation of 0 to left * right - 1: each round shifts one half by a hash of the other."""

    def turn(halves: Column, number: Column) -> Column:
        low, high = halves["low"], halves["high"]
        shift = lambda half, sides: F.pmod(F.xxhash64(F.lit(seed), number, half), F.lit(sides))
        return F.when(number % 2 == 0, F.struct(((low + shift(high, left)) % left).alias("low"), high.alias("high"))).otherwise(
            F.struct(low.alias("low"), ((high + shift(low, right)) % right).alias("high"))
        )

    start = F.struct((place % left).cast("bigint").alias("low"), F.floor(place / F.lit(left)).cast("bigint").alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda halves: halves["low"] + halves["high"] * left)


def permuted(number: Column, total: int, seed: int) -> Column:
    """Where row ``number`` of ``total`` goes, from 0 to ``total`` - 1; no two numbers meet.

    The permutation covers the least rectangle of near-equal sides with room for ``total``.
    A place beyond the last row walks on along its cycle until it is inside. Fewer places
    than one side are outside, so that many steps always suffice; beyond 64 steps, a walk
    from over 4,096 rows is less likely than 1 in 2 ** 380."""
    left = max(1, isqrt(max(total - 1, 0)) + 1)
    right = max(1, -(-total // left))
    steps = min(left * right - total, 64)
    first = _once(number, left, right, seed)
    if not steps:
        return first.cast("bigint")
    walk = lambda start: F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), start, lambda place, _: F.when(place < total, place).otherwise(_once(place, left, right, seed))
    )
    return F.transform(F.array(first.cast("bigint")), lambda place: F.when(place < total, place).otherwise(walk(place)))[0].cast("bigint")


def numbered(rows: DataFrame, order: list[str], name: str = "row_number") -> tuple[DataFrame, int]:
    """Number all rows from 0 without a gap, and count them.

    Rows fall into buckets by a hash of the ``order`` columns and are sorted within them;
    equal rows may swap numbers among themselves. The table of bucket sizes is small, as each
    bucket holds tens of thousands of rows. Stores ``rows``, which should be narrow."""
    rows = stage(rows, "numbered")
    total = rows.count()
    buckets = max(1, total // ROWS_PER_BUCKET)
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1
    placed = rows.withColumn("_within", within).join(offsets, "_bucket")
    return placed.withColumn(name, F.col("_offset") + F.col("_within")).drop("_bucket", "_within", "_offset"), total


def assign_shards(docs: DataFrame, shards: int, seed: int = 17, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its key, size, text checksum, row number, shard and slot.

    The size is the text's UTF-8 length plus 16; a null text has length 0 and checksum 0.
    Shards differ by one row at most, and slots run from 0 without a gap. Null and repeated
    keys are rows like any other. An empty table gives an empty result."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"), (F.octet_length(whole) + 16).cast("bigint").alias("size"), F.crc32(whole.cast("binary")).alias("checksum")
    )
    rows, total = numbered(rows, ["key", "checksum", "size"])
    place = rows.withColumn("place", permuted(F.col("row_number"), total, seed))
    return place.withColumn("shard", (F.col("place") % shards).cast("int")).withColumn("slot", F.floor(F.col("place") / shards)).drop("place")
