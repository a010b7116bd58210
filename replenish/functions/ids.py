"""Ids in a compact form while rows are shuffled.

Order and product ids are mostly digests written as hexadecimal digits, which take twice the
bytes they stand for and make up most of a sales row.  Packed ids are equal exactly where the
ids are, so joins and groups may use them; ids of any other form keep all their characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_COLUMNS = ("order_id", "product_id")


def packed_id(name: str) -> Column:
    """An id as binary: a mark, then the bytes that its digits stand for or else its text."""
    digits = F.unhex(F.col(name))
    return F.when(F.lower(F.hex(digits)) == F.col(name), F.concat(F.unhex(F.lit("01")), digits)).otherwise(
        F.concat(F.unhex(F.lit("00")), F.col(name).cast("binary"))
    )


def unpacked_id(name: str) -> Column:
    """The id that :func:`packed_id` packed."""
    rest = F.expr(f"substring(`{name}`, 2)")
    return F.when(F.expr(f"substring(`{name}`, 1, 1)") == F.unhex(F.lit("01")), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def pack_ids(df: DataFrame) -> DataFrame:
    """``df`` with its order and product ids packed."""
    return df.withColumns({name: packed_id(name) for name in ID_COLUMNS if name in df.columns})


def unpack_ids(df: DataFrame) -> DataFrame:
    """``df`` with its packed order and product ids as they were."""
    return df.withColumns({name: unpacked_id(name) for name in ID_COLUMNS if name in df.columns})
