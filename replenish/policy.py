"""Replenishment policy parameters and run-time handling.

A policy is a small frozen value object. Operators read it to build column
expressions, so every parameter ends up as a literal inside the Spark plan and
is constant-folded by Catalyst.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Order statuses that count as a sale, compared exactly (case and blanks matter).
VALID_STATUSES = ("delivered", "shipped", "invoiced", "processing", "approved")

# Status labels of a recommendation.
NO_SALES = "NO_SALES"
LOW_STOCK = "LOW_STOCK"
OK = "OK"
OVERSTOCK = "OVERSTOCK"
STATUSES = (NO_SALES, LOW_STOCK, OK, OVERSTOCK)

# Start of time for a pipeline that has never run.
INITIAL_WATERMARK = dt.datetime(2016, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class Policy:
    """Reorder policy: opening stock, demand window and thresholds."""

    starting_stock: int = 100
    window_days: int = 30
    lead_time_days: int = 7
    safety_factor: float = 0.3
    overstock_days: int = 60
    valid_statuses: tuple[str, ...] = field(default=VALID_STATUSES)

    def __post_init__(self) -> None:
        if self.starting_stock < 0:
            raise ValueError("starting_stock must be >= 0")
        if self.window_days < 1:
            raise ValueError("window_days must be >= 1")
        if self.lead_time_days < 0:
            raise ValueError("lead_time_days must be >= 0")
        if self.safety_factor < 0:
            raise ValueError("safety_factor must be >= 0")
        if self.overstock_days < 0:
            raise ValueError("overstock_days must be >= 0")
        if not self.valid_statuses:
            raise ValueError("valid_statuses must not be empty")


DEFAULT_POLICY = Policy()


def parse_run_ts(run_ts: str | dt.datetime | None = None) -> dt.datetime:
    """Return the run time as an aware UTC datetime.

    Accepts an ISO text (``2026-01-17 03:10:00`` or ``2026-01-17T03:10:00``,
    optionally with an offset), a datetime, or ``None``/blank for now.  Zoneless
    values are read as UTC.  Malformed text is rejected up front, because a
    NULL run time would silently empty the demand window.
    """
    if run_ts is None or (isinstance(run_ts, str) and not run_ts.strip()):
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if isinstance(run_ts, dt.datetime):
        value = run_ts
    elif isinstance(run_ts, str):
        text = run_ts.strip()
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        try:
            value = dt.datetime.fromisoformat(text)
        except ValueError as exc:
            raise ValueError(f"malformed run_ts: {run_ts!r}") from exc
    else:
        raise TypeError(f"run_ts must be text or datetime, not {type(run_ts).__name__}")
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def as_utc(value: str | dt.datetime) -> dt.datetime:
    """Read a zoneless or aware time (text or datetime) as an aware UTC datetime."""
    if value is None:
        raise ValueError("a time is required")
    return parse_run_ts(value)


def utc_date(value: dt.datetime) -> dt.date:
    """Calendar date of an aware datetime, in UTC."""
    return value.astimezone(dt.timezone.utc).date()
