"""Column functions for purchase and run times.

All parsing is independent of the session time zone: purchase text is UTC by
definition, so it is parsed with an explicit ``Z`` offset and its date is read
from the text itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted purchase-time layout: YYYY-MM-DD HH:MM:SS.
PURCHASE_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def purchase_ts(text: str | Column) -> Column:
    """Parse UTC text of the exact form ``YYYY-MM-DD HH:MM:SS`` to a TIMESTAMP.

    NULL, empty text, other layouts and impossible dates (month 13, all zeros,
    30 February) give NULL instead of failing the job under ANSI mode.
    """
    t = _col(text)
    return F.when(
        t.rlike(PURCHASE_TS_PATTERN),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def purchase_date(text: str | Column) -> Column:
    """UTC calendar date of a purchase-time text; NULL when it does not parse."""
    t = _col(text)
    return F.when(purchase_ts(t).isNotNull(), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def utc_instant(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware datetime (zoneless values are UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc))


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding the UTC wall-clock time of ``value``
    (zoneless values are taken as UTC), independent of any time zone setting."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def ntz_as_utc(ntz: str | Column) -> Column:
    """Read a zoneless TIMESTAMP_NTZ as a UTC instant (TIMESTAMP)."""
    c = _col(ntz)
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), c).cast("timestamp")


def utc_ntz(ts: str | Column) -> Column:
    """A TIMESTAMP instant as zoneless UTC wall-clock time (TIMESTAMP_NTZ)."""
    c = _col(ts)
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))


def utc_date_of(ts: str | Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant, whatever the session zone."""
    c = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
